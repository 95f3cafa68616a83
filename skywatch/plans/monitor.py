"""Jobs behind the monitoring view, over landed messages, snapshots and refreshes.

Scores, alerts and the totals behind the headline numbers are read as the scoring
stream stored them; no observation is scored again.  Recent observations are those
of the few newest batches, cleaned from the landed messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywatch.operators import monitor
from skywatch.plans.streams import scored_folder
from skywatch.plans.telemetry import cleaned_between, cleaned_messages
from skywatch.schema import BATCH_SECONDS, CLEANED_SCHEMA, STATE_COLUMNS
from skywatch.session import materialize, use_utc
from skywatch.sources import stored, tables

FEED_ROWS = 20
CLEANED_COLUMNS = [f.name for f in CLEANED_SCHEMA.fields]


def refreshes_of(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.dashboard_refreshes(spark, folder)


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_messages(spark, folder).select(*CLEANED_COLUMNS)


def _view(spark: SparkSession, folder: str):
    refreshes = refreshes_of(spark, folder)
    return refreshes, monitor.view_refresh(refreshes)


def _newest_batches(spark: SparkSession, folder: str, until: int) -> int:
    """Start (epoch seconds) of the last broker batches with cleaned rows that the view shows before ``until``.

    Looks back ten minutes, and further only while there are too few such batches.
    """
    oldest = tables.position_messages(spark, folder).agg(F.min(F.unix_seconds("broker_time"))).first()[0]
    span = 600
    while True:
        ends = (cleaned_between(spark, folder, until - span, until).select(F.unix_seconds("processing_time").alias("t"))
                .distinct().orderBy(F.desc("t")).limit(monitor.RECENT_BATCHES).collect())
        if len(ends) == monitor.RECENT_BATCHES or oldest is None or until - span <= oldest:
            return min((r["t"] for r in ends), default=until) - BATCH_SECONDS
        span *= 8


def _view_rows(spark: SparkSession, folder: str):
    """The rows the view shows now, and the view's refresh (None without refreshes)."""
    _, view = _view(spark, folder)
    if view is None:
        return _cleaned(spark, folder).limit(0).withColumn("refresh_id", F.lit(None).cast("bigint")), None
    until = int(view["refreshed_at"].timestamp()) // BATCH_SECONDS * BATCH_SECONDS      # batches that have ended
    rows = cleaned_between(spark, folder, _newest_batches(spark, folder, until), until)
    return rows.select(F.lit(view["refresh_id"]).cast("bigint").alias("refresh_id"), *CLEANED_COLUMNS), view


def dashboard_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four headline numbers at every refresh."""
    return monitor.dashboard_kpis(refreshes_of(spark, folder),
                                  stored.read_batch_totals(spark, scored_folder(spark, folder)))


def kpi_deltas_job(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each headline number since the previous refresh."""
    return monitor.kpi_deltas(dashboard_kpis_job(spark, folder))


def alert_counts_by_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged scored messages per broker batch; batches without any are absent."""
    return (stored.read_batch_totals(spark, scored_folder(spark, folder)).filter("alerts > 0")
            .select("batch_id", "alerts"))


def flagged_callsigns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Callsigns ever flagged by the model or a rule."""
    return stored.read_flagged_callsigns(spark, scored_folder(spark, folder)).select("callsign")


def _marked_view(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the view shows now, ``flagged`` if their callsign had an alert by then."""
    rows, view = _view_rows(spark, folder)
    if view is None:
        return rows.withColumn("flagged", F.lit(False))
    alerts = stored.read_flagged_callsigns(spark, scored_folder(spark, folder))
    return monitor.mark_flagged(rows, alerts.filter(F.col("first_alert") <= F.lit(view["refreshed_at"])))


def mark_flagged_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the view shows now, marked when their callsign was ever flagged."""
    return _marked_view(spark, folder).select("topic_partition", "topic_offset", "callsign", "flagged")


def flight_map_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Map layer: the view's positions with flagged mark and colour."""
    return monitor.map_points(_marked_view(spark, folder))


def map_center_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plain mean position of the rows the view shows now."""
    rows, _ = _view_rows(spark, folder)
    return monitor.map_center(rows)


def top_countries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten busiest countries among the rows the view shows now."""
    rows, _ = _view_rows(spark, folder)
    return monitor.top_countries(rows)


def _feed(spark: SparkSession, folder: str, candidates: str) -> DataFrame:
    """The last scored rows up to the view time, read from the few batches that can hold them."""
    _, view = _view(spark, folder)
    until, path = view and view["refreshed_at"], scored_folder(spark, folder)
    batches = monitor.newest_batches(stored.read_batch_totals(spark, path), until, candidates, FEED_ROWS)
    return monitor.anomaly_feed(stored.read_scored(spark, path, batches), until, FEED_ROWS, alerts_only=candidates == "alerts")


def anomaly_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The last twenty scored rows up to the view time, flagged or not, oldest first."""
    return _feed(spark, folder, "rows")


def flagged_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The last twenty alerts up to the view time, oldest first."""
    return _feed(spark, folder, "alerts")


def recent_flights(spark: SparkSession, folder: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Every refresh's rows of the five newest processing batches."""
    cleaned = cleaned if cleaned is not None else _cleaned(spark, folder)
    return monitor.recent_rows(refreshes_of(spark, folder), cleaned)


def search_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each refresh's recent rows whose country matches its search text."""
    matches = monitor.search_country(refreshes_of(spark, folder), recent_flights(spark, folder))
    return matches.select("refresh_id", "topic_partition", "topic_offset", "origin_country", "processing_time")


def explore_flights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each refresh's last fifty search matches, all columns, oldest first.

    Many refreshes search the same batch for the same text.  Each such search is made
    once, over the countries seen in the batch, and keeps its last fifty rows; a refresh
    then picks from those of its five batches.  So no refresh meets all recent rows.
    """
    rows = materialize(monitor.newest_by_country(_cleaned(spark, folder)), "newest")
    timeline = monitor.batch_timeline(rows)
    asked = materialize(monitor.batch_searches(refreshes_of(spark, folder), timeline), "searches")
    searches = asked.select("search").distinct().select(
        F.col("search").alias("refresh_id"), F.col("search.processing_time").alias("refreshed_at"), "search.search_text")
    countries = rows.select("processing_time", "origin_country").distinct()
    matches = monitor.search_country(searches, monitor.recent_rows(searches, countries, timeline, batches=1))
    found = monitor.explore_flights(monitor.rows_of_countries(rows, matches)).drop("explore_position")
    return monitor.explore_flights(asked.join(found.withColumnRenamed("refresh_id", "search"), "search")).select(
        "refresh_id", "explore_position", "topic_partition", "topic_offset", *STATE_COLUMNS, "processing_time")
