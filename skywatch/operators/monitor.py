"""Tables behind the monitoring view: recent slice, KPIs, map, rankings, feeds, search.

Every refresh of the view sees the rows of the five newest processing batches
at or before its time.  Instead of pairing refreshes with rows, batches are
numbered along the time line once, each refresh finds the number of its newest
batch (an as-of lookup), and the five batch numbers join the rows by equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywatch.functions import ordered
from skywatch.functions.columns import case_insensitive_pattern, valid_pattern
from skywatch.operators.anomaly import is_alert
from skywatch.schema import FLAGGED_COLOR, NORMAL_COLOR
from skywatch.session import materialize

RECENT_BATCHES = 5
EXPLORED_ROWS = 50


def batch_timeline(cleaned: DataFrame) -> DataFrame:
    """One row per processing batch, numbered along time (``batch_seq``)."""
    return numbered_batches(cleaned.select("processing_time").distinct())


def numbered_batches(batches: DataFrame) -> DataFrame:
    """Processing batches numbered along time (``batch_seq``).

    The table has one row per 10-second batch, whatever the row volume; it is
    written to the shared checkpoint folder once, because every refresh lookup
    reads it several times and recomputing it would re-read its input.
    """
    return materialize(ordered.global_position(batches, ["processing_time"], ordered.time_bucket("processing_time"),
                                               name="batch_seq"))


def refresh_anchors(refreshes: DataFrame, timeline: DataFrame) -> DataFrame:
    """Each refresh with ``newest_seq``: the number of its newest batch (0 before any batch)."""
    return ordered.as_of_position(
        refreshes.select("refresh_id", "refreshed_at"), "refreshed_at", timeline, "processing_time",
        "batch_seq", ordered.time_bucket, "newest_seq")


def refresh_batches(refreshes: DataFrame, timeline: DataFrame, batches: int = RECENT_BATCHES,
                    anchors: DataFrame | None = None) -> DataFrame:
    """(refresh_id, batch_seq) for the ``batches`` newest batches at or before each refresh."""
    anchored = anchors if anchors is not None else refresh_anchors(refreshes, timeline)
    return (anchored.filter(F.col("newest_seq") > 0)
            .select("refresh_id", "refreshed_at", "newest_seq", F.explode(F.sequence(
                F.greatest(F.col("newest_seq") - (batches - 1), F.lit(1)), F.col("newest_seq")))
                .alias("batch_seq")))


def recent_rows(refreshes: DataFrame, cleaned: DataFrame, timeline: DataFrame | None = None,
                batches: int = RECENT_BATCHES) -> DataFrame:
    """Each refresh's rows: cleaned rows of its newest batches (five), all columns kept.

    The few batch times of each refresh go to the tasks that hold the rows, never the
    other way round, so the many rows that come out are spread as the messages are.
    """
    timeline = timeline if timeline is not None else batch_timeline(cleaned)
    pairs = (refresh_batches(refreshes, timeline, batches)
             .join(timeline.select("batch_seq", "processing_time"), "batch_seq")
             .select("refresh_id", "processing_time"))
    return cleaned.join(F.broadcast(pairs), "processing_time").select("refresh_id", *cleaned.columns)


def view_refresh(refreshes: DataFrame):
    """The refresh the view shows now: greatest time, then greatest id.

    A distributed top-1; only that one row reaches the driver.  ``None`` when
    there are no refreshes.
    """
    return refreshes.orderBy(F.desc("refreshed_at"), F.desc("refresh_id")).select(
        "refresh_id", "refreshed_at").first()


def scored_time(scored: DataFrame) -> DataFrame:
    return scored.withColumn("_pt", F.try_to_timestamp(F.col("processing_time")))


def dashboard_kpis(refreshes: DataFrame, totals: DataFrame) -> DataFrame:
    """Per refresh: recent rows, model anomalies to date, mean altitude and speed of recent rows.

    ``totals`` holds one row per processing batch (``skywatch.sources.stored.read_batch_totals``):
    the recent slice is five of them, and no observation is read.  Anomalies count
    ``is_anomaly`` alone over all scored history up to the refresh.
    """
    timeline = numbered_batches(totals)
    cumulative = ordered.running_total(timeline, "anomalies", ["processing_time"],
                                       ordered.time_bucket("processing_time"), "anomalies_to_date")
    anchors = refresh_anchors(refreshes, timeline)
    pairs = refresh_batches(refreshes, timeline, anchors=anchors)
    recent = (pairs.join(timeline, "batch_seq")
              .groupBy("refresh_id")
              .agg(F.sum("rows").alias("flights"), F.sum("alt_sum").alias("alt_sum"),
                   F.sum("alt_n").alias("alt_n"), F.sum("vel_sum").alias("vel_sum"),
                   F.sum("vel_n").alias("vel_n")))
    to_date = cumulative.select(F.col("batch_seq").alias("newest_seq"), "anomalies_to_date")
    return (anchors.join(recent, "refresh_id", "left")
            .join(to_date, "newest_seq", "left")
            .select("refresh_id", "refreshed_at",
                    F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
                    F.coalesce("anomalies_to_date", F.lit(0)).cast("bigint").alias("anomalies"),
                    F.coalesce(F.try_divide("alt_sum", "alt_n"), F.lit(0.0)).alias("alt"),
                    F.coalesce(F.try_divide("vel_sum", "vel_n"), F.lit(0.0)).alias("vel")))


def kpi_deltas(kpis: DataFrame) -> DataFrame:
    """Each KPI minus its value at the previous refresh; zero on the first refresh."""
    values = ["flights", "anomalies", "alt", "vel"]
    prev = ordered.previous_values(materialize(kpis), values, ["refreshed_at", "refresh_id"],
                                   ordered.time_bucket("refreshed_at"))
    out = [F.col("refresh_id")]
    for v in values:
        out += [F.col(v), (F.col(v) - F.coalesce(F.col(f"prev_{v}"), F.col(v))).alias(f"d_{v}")]
    return prev.select(*out)


def scored_until(scored: DataFrame, view_time) -> DataFrame:
    """Scored rows whose processing time is at or before ``view_time``."""
    return scored_time(scored).filter(F.col("_pt") <= F.lit(view_time)).drop("_pt")


def newest_batches(totals: DataFrame, view_time, candidates: str, n: int) -> list[int]:
    """Numbers of the ``n`` newest batches up to ``view_time`` with any rows counted in ``candidates``.

    They hold the last ``n`` such rows.
    """
    shown = totals.filter((F.col("processing_time") <= F.lit(view_time).cast("timestamp")) & (F.col(candidates) > 0))
    return [r["batch_id"] for r in shown.orderBy(F.desc("processing_time")).limit(n).collect()]


def mark_flagged(rows: DataFrame, flagged: DataFrame) -> DataFrame:
    """Add ``flagged``: the row's callsign is among ``flagged``; row count unchanged."""
    marks = flagged.select("callsign", F.lit(True).alias("_mark"))
    return (rows.join(marks, "callsign", "left")
            .withColumn("flagged", F.coalesce("_mark", F.lit(False))).drop("_mark"))


def map_points(marked: DataFrame) -> DataFrame:
    """Positions with their mark and display colour; rows without coordinates are left out."""
    flagged = F.col("flagged")
    return (marked.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("topic_partition", "topic_offset", "latitude", "longitude", "callsign",
                    "origin_country", "baro_altitude", "velocity", flagged.alias("is_anomaly"),
                    *[F.when(flagged, F.lit(a)).otherwise(F.lit(b)).cast("int").alias(n)
                      for n, a, b in zip(("color_r", "color_g", "color_b"), FLAGGED_COLOR, NORMAL_COLOR)]))


def map_center(rows: DataFrame) -> DataFrame:
    """Plain mean latitude and longitude of rows with both coordinates (not spherical)."""
    located = rows.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.agg(F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon"))


def top_countries(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most rows; ties by name in code-point order; null excluded."""
    counts = (rows.filter(F.col("origin_country").isNotNull())
              .groupBy("origin_country").agg(F.count(F.lit(1)).alias("flight_count")))
    top = counts.orderBy(F.desc("flight_count"), F.asc("origin_country")).limit(k)
    w = Window.orderBy(F.desc("flight_count"), F.asc("origin_country"))
    return top.select(F.row_number().over(w).cast("int").alias("rank_position"),
                      "origin_country", "flight_count")


FEED_COLUMNS = ["topic_partition", "topic_offset", "callsign", "origin_country", "baro_altitude",
                "velocity", "vertical_rate", "is_anomaly", "rule_based_anomaly", "processing_time"]


def last_rows(df: DataFrame, n: int, name: str) -> DataFrame:
    """The last ``n`` rows by (processing_time, partition, offset), numbered oldest first."""
    order = ["processing_time", "topic_partition", "topic_offset"]
    tail = df.orderBy(*[F.desc(c) for c in order]).limit(n)
    return tail.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def anomaly_feed(scored: DataFrame, view_time, n: int = 20, alerts_only: bool = False) -> DataFrame:
    """The last ``n`` scored rows at or before the view time, oldest first; flagged or not
    unless ``alerts_only``."""
    candidates = scored_until(scored, view_time)
    if alerts_only:
        candidates = candidates.filter(is_alert())
    return last_rows(candidates, n, "feed_position").select("feed_position", *FEED_COLUMNS)


def search_patterns(refreshes: DataFrame) -> DataFrame:
    """Each refresh's search as a case-insensitive Java regex; null keeps every row.

    A text that does not compile drops its refresh; the check runs on the
    executors and never fails the job.
    """
    text = F.col("search_text")
    blank = text.isNull() | (text == "")
    pattern = F.when(blank, F.lit(None)).otherwise(case_insensitive_pattern(text))
    return (refreshes.select("refresh_id", "refreshed_at", pattern.alias("_pattern"), blank.alias("_all"))
            .filter(F.col("_all") | valid_pattern(F.col("_pattern"))))


def matching_country(rows: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose country matches one search text (case-insensitive Java regex, anywhere).

    An empty or missing text keeps every row; a null country never matches; a
    text that is not a valid expression matches nothing.
    """
    if not pattern:
        return rows
    full = "(?iu)" + pattern
    check = rows.sparkSession.range(1).select(valid_pattern(F.lit(full)).alias("ok")).first()
    if not check["ok"]:
        return rows.filter(F.lit(False))
    return rows.filter(F.coalesce(F.col("origin_country").rlike(full), F.lit(False)))


def search_country(refreshes: DataFrame, recent: DataFrame) -> DataFrame:
    """Each refresh's recent rows whose country matches its search text anywhere."""
    patterns = search_patterns(refreshes).select("refresh_id", "_pattern", "_all")
    matched = recent.join(patterns, "refresh_id").filter(
        F.col("_all") | F.coalesce(
            F.when(F.col("_pattern").isNotNull(), F.regexp(F.col("origin_country"), F.col("_pattern"))),
            F.lit(False)))
    return matched.drop("_pattern", "_all")


def newest_by_country(cleaned: DataFrame, n: int = EXPLORED_ROWS) -> DataFrame:
    """The last ``n`` rows of every batch and country (a missing country counts as one).

    A search takes a country whole or not at all, so its last ``n`` matches are among them.
    """
    newest = Window.partitionBy("processing_time", "origin_country").orderBy(
        F.desc("topic_partition"), F.desc("topic_offset"))
    return cleaned.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= n).drop("_rn")


def batch_searches(refreshes: DataFrame, timeline: DataFrame) -> DataFrame:
    """(refresh_id, search): the batch times each refresh searches, with its text ('' for none)."""
    text = refreshes.select("refresh_id", F.coalesce("search_text", F.lit("")).alias("search_text"))
    return (refresh_batches(refreshes, timeline).select("refresh_id", "batch_seq")
            .join(timeline.select("batch_seq", "processing_time"), "batch_seq").join(text, "refresh_id")
            .select("refresh_id", F.struct("processing_time", "search_text").alias("search")))


def rows_of_countries(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Each refresh's rows, given the batches and countries it matched."""
    group = F.struct("processing_time", "origin_country").alias("_group")       # equal also where a country is null
    return rows.select("*", group).join(countries.select("refresh_id", group), "_group").drop("_group")


def explore_flights(matches: DataFrame, n: int = EXPLORED_ROWS) -> DataFrame:
    """Per refresh, the last ``n`` matching rows numbered oldest first.

    A group limit keeps at most ``n`` rows per refresh in each task before the
    shuffle, so a refresh with many matches stays cheap.
    """
    order = ["processing_time", "topic_partition", "topic_offset"]
    newest = Window.partitionBy("refresh_id").orderBy(*[F.desc(c) for c in order])
    kept = matches.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= n).drop("_rn")
    oldest = Window.partitionBy("refresh_id").orderBy(*order)
    return kept.withColumn("explore_position", F.row_number().over(oldest).cast("int"))
