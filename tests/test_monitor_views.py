"""Monitoring-view tables on rows the tests build, checked against brute force."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from skywatch.operators import monitor
from skywatch.operators.anomaly import batch_totals
from skywatch.plans import monitor as monitor_jobs
from skywatch.sources import stored

T0 = dt.datetime(2026, 4, 12, 6, 0, 0)


def cleaned_frame(spark, rows):
    """rows: (offset, batch second, country, callsign, altitude, velocity)."""
    data = [(0, o, "a", cs, c, 1.0, 2.0, alt, vel, 0.0, 0.0, False, 1, T0 + dt.timedelta(seconds=b))
            for o, b, c, cs, alt, vel in rows]
    return spark.createDataFrame(data, "topic_partition int, topic_offset long, icao24 string, callsign string, "
                                       "origin_country string, longitude double, latitude double, "
                                       "baro_altitude double, velocity double, vertical_rate double, "
                                       "heading double, on_ground boolean, timestamp long, processing_time timestamp")


def refreshes_frame(spark, rows):
    return spark.createDataFrame([(i, T0 + dt.timedelta(seconds=s), t) for i, s, t in rows],
                                 "refresh_id long, refreshed_at timestamp, search_text string")


def totals_of(cleaned, is_anomaly):
    """Batch totals as the scoring stream stores them, every row scored alike."""
    return batch_totals(cleaned.withColumns({
        "batch_id": F.unix_seconds("processing_time"), "known_velocity": F.col("velocity"),
        "is_anomaly": F.lit(is_anomaly), "rule_based_anomaly": F.lit(False)}))


def brute_recent(cleaned: pd.DataFrame, refreshes: pd.DataFrame):
    out = {}
    for _, r in refreshes.iterrows():
        batches = sorted({t for t in cleaned["processing_time"] if t <= r["refreshed_at"]})[-5:]
        out[r["refresh_id"]] = set(cleaned[cleaned["processing_time"].isin(batches)]["topic_offset"])
    return out


def test_recent_rows_match_brute_force(spark):
    rows = [(i, 10 * (i // 3) + (7200 if i > 40 else 0), f"C{i % 4}", f"F{i % 5}", 100.0 * i, None if i % 7 == 0 else 5.0 * i)
            for i in range(60)]
    cleaned = cleaned_frame(spark, rows)
    refreshes = refreshes_frame(spark, [(1, -5, None), (2, 0, None), (3, 25, None), (4, 4000, None),
                                        (5, 7205, None), (6, 9999, None)])
    got = {}
    for r in monitor.recent_rows(refreshes, cleaned).collect():
        got.setdefault(r["refresh_id"], set()).add(r["topic_offset"])
    expected = brute_recent(cleaned.toPandas(), refreshes.toPandas())
    assert {k: v for k, v in expected.items() if v} == got

    kpis = monitor.dashboard_kpis(refreshes, totals_of(cleaned, is_anomaly=True))
    pdf = cleaned.toPandas()
    for k in kpis.collect():
        subset = pdf[pdf["topic_offset"].isin(expected[k["refresh_id"]])]
        assert k["flights"] == len(subset)
        assert k["anomalies"] == int((pdf["processing_time"] <= k["refreshed_at"]).sum())
        assert k["alt"] == (subset["baro_altitude"].mean() if len(subset) else 0.0)
        vel = subset["velocity"].dropna()
        assert abs(k["vel"] - (vel.mean() if len(vel) else 0.0)) < 1e-9

    deltas = monitor.kpi_deltas(kpis).orderBy("refresh_id").toPandas()
    assert deltas.iloc[0][["d_flights", "d_anomalies", "d_alt", "d_vel"]].tolist() == [0, 0, 0.0, 0.0]
    assert (deltas["d_flights"].iloc[1:].to_numpy() == deltas["flights"].diff().iloc[1:].to_numpy()).all()


def test_search_is_case_insensitive_and_survives_bad_patterns(spark):
    rows = [(0, 0, "Saint Orlé", "A", 1.0, 1.0), (1, 0, "SAINT ORLÉ", "B", 1.0, 1.0),
            (2, 0, None, "C", 1.0, 1.0), (3, 0, "Tarvik", "D", 1.0, 1.0)]
    cleaned = cleaned_frame(spark, rows)
    refreshes = refreshes_frame(spark, [(1, 5, "orlé"), (2, 5, "("), (3, 5, ""), (4, 5, None), (5, 5, " orl"),
                                        (6, 5, "x" * 3000)])
    recent = monitor.recent_rows(refreshes, cleaned)
    got = {}
    for r in monitor.search_country(refreshes, recent).collect():
        got.setdefault(r["refresh_id"], set()).add(r["topic_offset"])
    assert got == {1: {0, 1}, 3: {0, 1, 2, 3}, 4: {0, 1, 2, 3}, 5: {0, 1}}


def test_explore_keeps_last_fifty_oldest_first(spark):
    rows = [(i, 10 * (i // 30), "C", "F", 1.0, 1.0) for i in range(120)]
    cleaned = cleaned_frame(spark, rows)
    refreshes = refreshes_frame(spark, [(1, 100, None)])
    matches = monitor.search_country(refreshes, monitor.recent_rows(refreshes, cleaned))
    out = monitor.explore_flights(matches).orderBy("explore_position").collect()
    assert [r["explore_position"] for r in out] == list(range(1, 51))
    assert [r["topic_offset"] for r in out] == list(range(70, 120))


def test_explorer_finds_the_last_matches_without_pairing_refreshes_with_all_rows(spark, monkeypatch):
    countries = ["Norvalia", "Tarvik", None]
    rows = [(i, 10 * (i // 200), countries[i % 7 % 3], "F", 1.0, 1.0) for i in range(1200)]
    texts = [None, "", "norv", "TAR", "(", "r"]
    refreshes = [(i, 10 * (i % 7) - 5, texts[i % 6]) for i in range(42)]
    cleaned, asked, seen = cleaned_frame(spark, rows), refreshes_frame(spark, refreshes), []
    explore = monitor.explore_flights
    monkeypatch.setattr(monitor_jobs, "_cleaned", lambda *_: cleaned)
    monkeypatch.setattr(monitor_jobs, "refreshes_of", lambda *_: asked)
    monkeypatch.setattr(monitor, "explore_flights", lambda matches: (seen.append(matches.count()), explore(matches))[1])
    got = {}
    for r in monitor_jobs.explore_flights_job(spark, "").orderBy("refresh_id", "explore_position").collect():
        got.setdefault(r["refresh_id"], []).append(r["topic_offset"])

    expected = {}
    for number, second, text in refreshes:
        recent = sorted({b for _, b, *_ in rows if b <= second})[-5:]
        expected[number] = [o for o, b, c, *_ in rows if b in recent and text != "(" and
                            (not text or (c is not None and text.lower() in c.lower()))][-50:]
    assert got == {k: v for k, v in expected.items() if v}
    assert max(seen) <= len(refreshes) * 5 * 50


def test_mark_flagged_matches_on_callsign(spark):
    rows = [(0, 0, "C", "", 1.0, 1.0), (1, 0, "C", "", 1.0, 1.0), (2, 0, "C", None, 1.0, 1.0),
            (3, 0, "C", "FL1", 1.0, 1.0), (4, 0, "C", "FL2", 1.0, 1.0)]
    cleaned = cleaned_frame(spark, rows)
    flagged = spark.createDataFrame([("",), ("FL1",)], "callsign string")
    marks = {r["topic_offset"]: r["flagged"] for r in monitor.mark_flagged(cleaned, flagged).collect()}
    assert marks == {0: True, 1: True, 2: False, 3: True, 4: False}


def test_stored_readers_skip_bad_lines_and_tolerate_missing_folders(spark, tmp_path):
    folder = tmp_path / "windows"
    folder.mkdir()
    # Made-up stored lines, one of them deliberately corrupted.
    (folder / "part-0.json").write_text(
        '{"window_start":"2026-04-12T06:02:00.000Z","window_end":"2026-04-12T06:04:00.000Z","flight_count":3,"avg_vertical_rate":-0.5}\n'
        '{"window_start": broken\n'
        '{"window_start":"2026-04-12T06:00:00.000Z","window_end":"2026-04-12T06:02:00.000Z","flight_count":2}\n')
    trend = stored.traffic_trend(stored.read_window_stats(spark, str(folder))).collect()
    assert [r["flight_count"] for r in trend] == [2, 3]
    assert stored.read_window_stats(spark, str(tmp_path / "absent")).count() == 0
    assert stored.read_cleaned(spark, str(tmp_path / "absent")).columns[-1] == "processing_time"
    fresh = {r["dataset"]: r["last_written"] for r in
             stored.output_freshness(spark, {"w": str(folder), "x": str(tmp_path / "absent")}).collect()}
    assert fresh["x"] is None and len(fresh["w"]) == 8


def test_view_jobs_on_the_small_tables(spark, sf0001):
    points = monitor_jobs.flight_map_points_job(spark, sf0001).collect()
    for p in points:
        assert p["latitude"] is not None and p["longitude"] is not None
        assert (p["color_r"], p["color_g"], p["color_b"]) == ((220, 50, 50) if p["is_anomaly"] else (30, 130, 230))
    feed = monitor_jobs.flagged_feed_job(spark, sf0001).collect()
    assert all(r["is_anomaly"] or r["rule_based_anomaly"] for r in feed)
    assert [r["feed_position"] for r in feed] == list(range(1, len(feed) + 1))


def test_single_pattern_search_and_bag_union(spark):
    rows = cleaned_frame(spark, [(0, 0, "Saint Orlé", "A", 1.0, 1.0), (1, 0, None, "B", 1.0, 1.0)])
    assert monitor.matching_country(rows, "ORLÉ").count() == 1
    assert monitor.matching_country(rows, "").count() == 2
    assert monitor.matching_country(rows, "(").count() == 0
    both = stored.union_batches(rows.select("topic_offset", "callsign"), rows.select("topic_offset"))
    assert both.count() == 4 and both.filter(F.col("callsign").isNull()).count() == 2


def test_kpis_without_any_speed_give_zero(spark):
    cleaned = cleaned_frame(spark, [(0, 0, "C", "F", 100.0, None), (1, 0, "C", "F", 300.0, None)])
    refreshes = refreshes_frame(spark, [(1, 5, None), (2, -5, None)])
    got = {r["refresh_id"]: (r["flights"], r["anomalies"], r["alt"], r["vel"])
           for r in monitor.dashboard_kpis(refreshes, totals_of(cleaned, is_anomaly=False)).collect()}
    assert got == {1: (2, 0, 200.0, 0.0), 2: (0, 0, 0.0, 0.0)}


def test_feed_holds_the_last_scored_rows_of_the_view(spark, sf0001):
    from skywatch.plans import models

    until = max(r["refreshed_at"] for r in monitor_jobs.refreshes_of(spark, sf0001).collect())
    scored = [r.asDict() for r in models.detect_anomalies_job(spark, sf0001).collect()]
    scored = sorted((r for r in scored if dt.datetime.fromisoformat(r["processing_time"]) <= until),
                    key=lambda r: (r["processing_time"], r["topic_partition"], r["topic_offset"]))[-20:]
    feed = [r.asDict() for r in monitor_jobs.anomaly_feed_job(spark, sf0001).orderBy("feed_position").collect()]
    assert [r.pop("feed_position") for r in feed] == list(range(1, len(scored) + 1)) and feed
    assert feed == [{k: r[k] for k in monitor.FEED_COLUMNS} for r in scored]


def test_current_view_equals_the_recent_rows_of_its_refresh(spark, sf001):
    rows, view = monitor_jobs._view_rows(spark, sf001)
    expected = monitor_jobs.recent_flights(spark, sf001).filter(F.col("refresh_id") == view["refresh_id"]).select(*rows.columns)
    assert rows.count() == expected.count() > 0
    assert rows.exceptAll(expected).count() == 0


def test_views_read_stored_scores_without_parsing_or_scoring(spark, sf0001, monkeypatch):
    from skywatch.plans import models, streams, telemetry
    from skywatch.streaming import scoring

    scored = models.scored_history(spark, sf0001)
    alerts = scored.filter("is_anomaly or rule_based_anomaly")
    expected_counts = {tuple(r) for r in alerts.groupBy("batch_id").count().collect()}
    expected_names = {r[0] for r in alerts.select("callsign").distinct().collect()} - {None}
    view = max((r["refreshed_at"], r["refresh_id"]) for r in monitor_jobs.refreshes_of(spark, sf0001).collect())
    last = (alerts.filter(F.to_timestamp("processing_time") <= F.lit(view[0]))
            .orderBy(*[F.desc(c) for c in ("processing_time", "topic_partition", "topic_offset")]).limit(20).collect())
    streams.scored_folder(spark, sf0001)

    def refuse(*args, **kwargs):
        raise AssertionError("stored scores must do")

    for module, name in ((models, "trained_model"), (streams, "trained_model"), (scoring, "detect_anomalies"),
                         (telemetry, "parse_messages")):
        monkeypatch.setattr(module, name, refuse)
    assert {tuple(r) for r in monitor_jobs.alert_counts_by_batch_job(spark, sf0001).collect()} == expected_counts
    assert {r[0] for r in monitor_jobs.flagged_callsigns_job(spark, sf0001).collect()} == expected_names
    feed = monitor_jobs.flagged_feed_job(spark, sf0001).orderBy(F.desc("feed_position")).collect()
    assert [(r["topic_partition"], r["topic_offset"]) for r in feed] == [(r["topic_partition"], r["topic_offset"]) for r in last]
    assert monitor_jobs.anomaly_feed_job(spark, sf0001).count() == 20
    kpis = monitor_jobs.dashboard_kpis_job(spark, sf0001)
    assert kpis.count() == monitor_jobs.refreshes_of(spark, sf0001).count()
    newest = {r["refresh_id"]: r["anomalies"] for r in kpis.collect()}[view[1]]
    assert newest == scored.filter(F.col("is_anomaly") & (F.to_timestamp("processing_time") <= F.lit(view[0]))).count()


def test_feed_is_empty_before_anything_was_scored(spark, sf0001, monkeypatch):
    early = refreshes_frame(spark, [(1, -5, None)])
    monkeypatch.setattr(monitor_jobs, "refreshes_of", lambda *_: early)
    assert monitor_jobs.anomaly_feed_job(spark, sf0001).collect() == []


def test_alert_feed_is_empty_without_alerts(spark, sf0001, monkeypatch):
    path = monitor_jobs.scored_folder(spark, sf0001)
    calm = stored.read_batch_totals(spark, path).withColumn("alerts", F.lit(0))
    monkeypatch.setattr(stored, "read_batch_totals", lambda *_: calm)
    assert monitor_jobs.flagged_feed_job(spark, sf0001).collect() == []


def test_alert_feed_is_scored_again_after_its_store_was_cleared(spark, sf0001, tmp_path, monkeypatch):
    from skywatch.plans import streams

    expected = monitor_jobs.flagged_feed_job(spark, sf0001).orderBy("feed_position").collect()
    monkeypatch.setitem(streams._SCORED, streams._scored_key(spark, sf0001), str(tmp_path / "cleared"))
    assert monitor_jobs.flagged_feed_job(spark, sf0001).orderBy("feed_position").collect() == expected != []
