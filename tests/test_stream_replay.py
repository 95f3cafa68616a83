"""Streaming jobs replayed from ordered files: watermark, restart and repeated batches."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skywatch.operators import watermark
from skywatch.operators.model import fit_model
from skywatch.sources import stored
from skywatch.sources.messages import landed_message_stream
from skywatch.streaming.ingest import cleaned_stream, start_ingest
from skywatch.streaming.windows import start_window_series
from skywatch.streaming.pipeline import await_all
from tests.test_forest import states_frame

BASE = 1775973600  # a multiple of 120 s
SCHEMA = pa.schema([("topic_partition", pa.int32()), ("topic_offset", pa.int64()),
                    ("broker_time", pa.timestamp("us", tz="UTC")), ("msg_key", pa.binary()),
                    ("payload", pa.binary())])

# Event times (seconds after BASE) of each micro-batch; None is a missing timestamp.
BATCHES = [[10, 130, None], [200], [400], [20, 370], [330], [700]]


def write_batches(folder, batches=BATCHES, only=None):
    offset = 0
    for k, times in enumerate(batches):
        if only is not None and k not in only:
            offset += len(times)
            continue
        rows = []
        for t in times:
            payload = {"icao24": f"a{offset}", "callsign": "FL1", "origin_country": "Tarvik",
                       "longitude": 1.0, "latitude": 2.0, "baro_altitude": 9000.0, "velocity": 200.0,
                       "vertical_rate": 1.0, "heading": 3.0, "on_ground": False,
                       "timestamp": None if t is None else BASE + t}
            broker = dt.datetime.fromtimestamp(BASE + 1000 + 10 * k, dt.timezone.utc)
            rows.append((0, offset, broker, None, json.dumps(payload).encode()))
            offset += 1
        table = pa.Table.from_pylist([dict(zip(SCHEMA.names, r)) for r in rows], SCHEMA)
        path = os.path.join(folder, f"batch-{k:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (BASE + k, BASE + k))


def test_watermark_replay_matches_the_batch_rule(spark, tmp_path):
    source = tmp_path / "landed"
    source.mkdir()
    write_batches(str(source))
    stream = landed_message_stream(spark, str(source), max_files_per_trigger=1)
    q = start_window_series(cleaned_stream(stream), str(tmp_path / "windows"), str(tmp_path / "ck"),
                            trigger="available-now")
    await_all(spark, [q])
    streamed = {(int(r["window_start"].timestamp()) - BASE, r["flight_count"])
                for r in stored.read_window_stats(spark, str(tmp_path / "windows")).collect()}
    assert streamed == {(0, 1), (120, 2), (240, 1), (360, 2)}

    batch = spark.read.parquet(str(source))
    cleaned = cleaned_stream(batch)
    closed = {(int(r["window_start"].timestamp()) - BASE, r["flight_count"])
              for r in watermark.closed_windows(cleaned).collect()}
    assert closed == streamed
    dropped = watermark.dropped_rows(cleaned).collect()
    assert [(int(r["event_time"].timestamp()) - BASE, int(r["watermark"].timestamp()) - BASE) for r in dropped] \
        == [(20, 340)]


def test_ingest_restart_writes_each_row_once(spark, tmp_path):
    source = tmp_path / "landed"
    source.mkdir()
    write_batches(str(source), only={0, 1, 2})
    out, ck = str(tmp_path / "cleaned"), str(tmp_path / "ck")
    await_all(spark, [start_ingest(landed_message_stream(spark, str(source)), out, ck, "available-now")])
    assert stored.read_cleaned(spark, out).count() == 5
    write_batches(str(source), only={3, 4, 5})
    await_all(spark, [start_ingest(landed_message_stream(spark, str(source)), out, ck, "available-now")])
    rows = stored.read_cleaned(spark, out)
    assert rows.count() == 9
    assert rows.select("topic_offset").distinct().count() == 9


def test_scoring_replay_replaces_its_own_rows_only(spark, tmp_path, capsys):
    from skywatch.streaming.scoring import start_scoring

    first, second = (fit_model(spark, states_frame(spark, 80), trees=t) for t in (5, 7))
    source = tmp_path / "landed"
    source.mkdir()
    write_batches(str(source), [[10, 130, None], [200], [400]], only={0, 1})
    out, ck = str(tmp_path / "scored"), tmp_path / "ck"

    def run(model):
        stream = cleaned_stream(landed_message_stream(spark, str(source), max_files_per_trigger=1))
        await_all(spark, [start_scoring(spark, stream, model, out, str(ck), "available-now")])
        return {r["topic_offset"]: r["anomaly_score"] for r in stored.read_scored(spark, out).collect()}

    before = run(first)
    assert sorted(before) == [0, 1, 2, 3]
    # Forget the last commit (a file this test's run made) so the restart runs that micro-batch again.
    last = max(int(n) for n in os.listdir(ck / "commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if (ck / "commits" / name).exists():
            os.remove(ck / "commits" / name)
    write_batches(str(source), [[10, 130, None], [200], [400]], only={2})
    after = run(second)
    assert stored.read_scored(spark, out).count() == 5 and sorted(after) == [0, 1, 2, 3, 4]
    assert [after[k] for k in (0, 1, 2)] == [before[k] for k in (0, 1, 2)] and after[3] != before[3]
    assert start_scoring(spark, cleaned_stream(landed_message_stream(spark, str(source))), None, out,
                         str(tmp_path / "ck3")) is None


def test_broker_batch_split_over_micro_batches_keeps_both_parts_and_prints_every_alert(spark, tmp_path, capsys):
    from skywatch.streaming.scoring import start_scoring

    source = tmp_path / "landed"
    source.mkdir()
    write_batches(str(source), [[10] * 40, [10] * 30])
    for k in (0, 1):                            # made-up overspeed flights, all in one broker batch
        path = str(source / f"batch-{k:03d}.parquet")
        rows = pq.read_table(path).to_pylist()
        for row in rows:
            row["payload"] = row["payload"].replace(b'"velocity": 200.0', b'"velocity": 450.0')
            row["broker_time"] = dt.datetime.fromtimestamp(BASE, dt.timezone.utc)
        pq.write_table(pa.Table.from_pylist(rows, SCHEMA), path)
    stream = cleaned_stream(landed_message_stream(spark, str(source), max_files_per_trigger=1))
    model = fit_model(spark, states_frame(spark, 80), trees=5)
    out = str(tmp_path / "scored")
    await_all(spark, [start_scoring(spark, stream, model, out, str(tmp_path / "ck"), "available-now")])
    rows = stored.read_scored(spark, out)
    assert rows.count() == 70 and rows.select("batch_id").distinct().count() == 1
    printed = capsys.readouterr().out
    assert printed.count("topic_offset=") == 70
    assert "40 flights" in printed and "30 flights" in printed


def test_new_checkpoint_on_filled_output_is_refused(spark, tmp_path):
    import pytest

    source = tmp_path / "landed"
    source.mkdir()
    write_batches(str(source), only={0})
    out = str(tmp_path / "cleaned")
    await_all(spark, [start_ingest(landed_message_stream(spark, str(source)), out, str(tmp_path / "a"), "available-now")])
    with pytest.raises(ValueError, match="another checkpoint"):
        start_ingest(landed_message_stream(spark, str(source)), out, str(tmp_path / "b"), "available-now")


def test_country_table_grows_and_ends_equal_to_the_batch_ranking(spark, tmp_path):
    from skywatch.operators.traffic import country_stats, rank_countries
    from skywatch.streaming.country import start_country_table

    source = tmp_path / "landed"
    source.mkdir()
    write_batches(str(source))
    emitted = []

    def keep(ranked, batch_id):
        emitted.append([tuple(r) for r in ranked.collect()])

    stream = landed_message_stream(spark, str(source), max_files_per_trigger=1)
    q = start_country_table(cleaned_stream(stream), str(tmp_path / "ck"), trigger="available-now",
                            on_trigger=keep, partitions=3)
    await_all(spark, [q])
    recorded = json.loads(open(tmp_path / "ck" / "offsets" / "0").read().splitlines()[1])
    assert recorded["conf"]["spark.sql.shuffle.partitions"] == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert len(emitted) == len(BATCHES)
    counts = [rows[0][2] for rows in emitted]
    assert counts == sorted(counts) and counts[-1] == 9
    expected = [tuple(r) for r in rank_countries(country_stats(
        cleaned_stream(spark.read.parquet(str(source))))).collect()]
    assert emitted[-1] == expected


def test_await_all_surfaces_a_failed_query(spark, tmp_path):
    import pytest
    from pyspark.errors import StreamingQueryException

    source = tmp_path / "landed"
    source.mkdir()
    write_batches(str(source), only={0})

    def explode(batch, batch_id):
        raise RuntimeError("made-up failure for the test")

    failing = (cleaned_stream(landed_message_stream(spark, str(source))).writeStream
               .foreachBatch(explode).option("checkpointLocation", str(tmp_path / "ck1"))
               .trigger(availableNow=True).start())
    healthy = start_ingest(landed_message_stream(spark, str(source)), str(tmp_path / "out"),
                           str(tmp_path / "ck2"), "available-now")
    with pytest.raises(StreamingQueryException):
        await_all(spark, [failing, healthy])
    assert not failing.isActive and not healthy.isActive


def test_alert_report_prints_counts_per_batch_and_nothing_without_alerts(spark, capsys):
    from skywatch.streaming.scoring import report_alerts

    rows = [(5, 0, 1, True, False), (5, 0, 2, False, True), (5, 0, 3, False, False), (6, 0, 4, False, False)]
    scored = spark.createDataFrame(rows, "batch_id long, topic_partition int, topic_offset long, "
                                         "is_anomaly boolean, rule_based_anomaly boolean")
    assert report_alerts(scored) == 2
    out = capsys.readouterr().out
    assert "alerts in batch 5: 2 flights" in out and "batch 6" not in out
    assert report_alerts(scored.filter("batch_id = 6")) == 0
    assert capsys.readouterr().out == ""


def test_live_pipeline_starts_four_queries_and_stops_cleanly(spark, tmp_path):
    from skywatch.streaming.pipeline import OutputLayout, start_pipeline

    source = tmp_path / "landed"
    source.mkdir()
    write_batches(str(source))
    model = fit_model(spark, states_frame(spark, 80), trees=5)
    layout = OutputLayout(root=str(tmp_path / "out"), checkpoints=str(tmp_path / "ck"))
    queries = start_pipeline(spark, landed_message_stream(spark, str(source)), layout, model,
                             trigger="1 second")
    try:
        assert len(queries) == 4
        for q in queries:                        # ingest comes first; the others read what it stored
            q.processAllAvailable()
        assert stored.read_cleaned(spark, layout.cleaned).count() == 9
        assert stored.read_scored(spark, layout.scored).count() == 9
    finally:
        for q in queries:
            q.stop()
    assert all(q.exception() is None for q in queries)
