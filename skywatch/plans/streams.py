"""Streaming jobs run over the landed message table, and readers of their output.

Each job streams ``position_messages`` from the landed folder into a fresh work
folder under the session's checkpoint folder, drains it (available-now
trigger), and returns what the job stored, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywatch.operators import monitor, watermark
from skywatch.operators.model import load_model, save_model
from skywatch.plans.models import landed_files, model_key, trained_model
from skywatch.plans.telemetry import cleaned_messages
from skywatch.session import materialize, use_utc, work_folder
from skywatch.sources import stored, tables
from skywatch.sources.messages import landed_message_stream
from skywatch.streaming.common import DRAIN
from skywatch.streaming.contact import read_lost_contacts, start_lost_contacts
from skywatch.streaming.country import start_country_table
from skywatch.streaming.ingest import cleaned_stream, start_ingest
from skywatch.streaming.pipeline import OutputLayout, await_all, start_pipeline
from skywatch.streaming.scoring import start_scoring
from skywatch.streaming.windows import start_window_series

MESSAGES_FILE = f"{tables.POSITION_MESSAGES}.parquet"


def message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The landed message table as a stream, whether it is one file or a folder of files."""
    table = tables.table_path(folder, tables.POSITION_MESSAGES)
    if tables.is_folder(spark, table):
        return landed_message_stream(spark, table)
    return landed_message_stream(spark, folder, MESSAGES_FILE)


def _layout(spark: SparkSession, name: str) -> OutputLayout:
    root = work_folder(spark, name)
    return OutputLayout(root=f"{root}/output", checkpoints=f"{root}/checkpoints")


def ingest_position_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream, parse and clean every landed message into the cleaned folder; read it back."""
    use_utc(spark)
    layout = _layout(spark, "ingest")
    q = start_ingest(message_stream(spark, folder), layout.cleaned, layout.checkpoint("cleaned"), DRAIN)
    await_all(spark, [q])
    return stored.read_cleaned(spark, layout.cleaned)


def read_recent_flights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each refresh's rows of the five newest batches, read from the stored cleaned folder."""
    cleaned = ingest_position_stream_job(spark, folder)
    return monitor.recent_rows(tables.dashboard_refreshes(spark, folder), cleaned)


def country_traffic_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running ranked country table over the message stream; the last emitted table."""
    use_utc(spark)
    layout = _layout(spark, "countries")
    table_path = f"{layout.root}/country_table"

    def store(ranked: DataFrame, batch_id: int) -> None:
        ranked.write.mode("overwrite").parquet(table_path)

    q = start_country_table(cleaned_stream(message_stream(spark, folder)), layout.checkpoint("countries"),
                            trigger=DRAIN, on_trigger=store, partitions=spark.sparkContext.defaultParallelism)
    await_all(spark, [q])
    return spark.read.parquet(table_path)


def _stored_model(spark: SparkSession, folder: str):
    """Train on the snapshots, store the model, and load it back as a stream would at start."""
    path = work_folder(spark, "anomaly-model")
    save_model(spark, trained_model(spark, folder), path)
    return load_model(spark, path)


_SCORED: dict[tuple, str] = {}


def _scored_key(spark: SparkSession, folder: str) -> tuple:
    return *model_key(spark, folder), *landed_files(tables.position_messages(spark, folder))


def _score_all(spark: SparkSession, folder: str) -> str:
    """Run the scoring stream over all landed messages; the folder it stored them in."""
    use_utc(spark)
    layout = _layout(spark, "scoring")
    await_all(spark, [start_scoring(spark, cleaned_stream(message_stream(spark, folder)), _stored_model(spark, folder),
                                    layout.scored, layout.checkpoint("scoring"), DRAIN)])
    _SCORED[_scored_key(spark, folder)] = layout.scored
    return layout.scored


def scored_folder(spark: SparkSession, folder: str) -> str:
    """Where the scoring stream stored the scores and summaries of the landed messages.

    The stream runs once for the same files in an application; later jobs only read.
    It runs again if what it stored has been cleared since.
    """
    path = _SCORED.get(_scored_key(spark, folder))
    if path is None or stored.committed_runs(spark, path).isEmpty():
        return _score_all(spark, folder)
    return path


def score_position_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every micro-batch of the message stream, store it, print each batch's alerts; the stored rows."""
    return stored.read_scored(spark, _score_all(spark, folder))


def _stored_windows(spark: SparkSession, folder: str) -> str:
    """Stream the window series over the landed messages; the folder it was appended to.

    Draining may put many broker batches into one micro-batch, so the watermark
    each broker batch starts with is joined to the stream to drop its late rows.
    """
    use_utc(spark)
    layout = _layout(spark, "windows")
    marks = materialize(watermark.batch_watermarks(cleaned_messages(spark, folder)), "watermarks")
    cleaned = watermark.on_time(cleaned_stream(message_stream(spark, folder)), marks)
    await_all(spark, [start_window_series(cleaned, layout.windows, layout.checkpoint("windows"), DRAIN,
                                          partitions=spark.sparkContext.defaultParallelism)])
    return layout.windows


def traffic_windows_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The window series that the watermarked stream appends to its folder."""
    return stored.read_window_stats(spark, _stored_windows(spark, folder))


def watermark_dropped_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned messages the window stream drops as too late, with the dropping watermark."""
    return watermark.dropped_rows(cleaned_messages(spark, folder))


def traffic_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored window series in the order of the trend charts."""
    return stored.traffic_trend(stored.read_window_stats(spark, _stored_windows(spark, folder)))


def _run_pipeline(spark: SparkSession, folder: str, with_model: bool = True) -> OutputLayout:
    use_utc(spark)
    model = _stored_model(spark, folder) if with_model else None
    layout = _layout(spark, "monitor")
    queries = start_pipeline(spark, message_stream(spark, folder), layout, model, DRAIN)
    await_all(spark, queries)
    return layout


def _outputs(layout: OutputLayout) -> dict[str, str]:
    return {"cleaned_flights": layout.cleaned, "windowed_stats": layout.windows, "anomalies": layout.scored}


def flight_monitor_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole live pipeline over the landed messages; per output, rows stored and last write."""
    layout = _run_pipeline(spark, folder)
    counts = (stored.read_cleaned(spark, layout.cleaned).select(F.lit("cleaned_flights").alias("dataset"))
              .unionByName(stored.read_window_stats(spark, layout.windows)
                           .select(F.lit("windowed_stats").alias("dataset")))
              .unionByName(stored.read_scored(spark, layout.scored).select(F.lit("anomalies").alias("dataset")))
              .groupBy("dataset").agg(F.count(F.lit(1)).alias("rows")))
    return stored.output_freshness(spark, _outputs(layout)).join(counts, "dataset", "left")


def output_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Newest write time of each output of a pipeline run without a model (no scored output)."""
    layout = _run_pipeline(spark, folder, with_model=False)
    return stored.output_freshness(spark, _outputs(layout))


def lost_contact_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed messages and alert on airborne aircraft that fall silent for over 15 minutes; all alerts."""
    use_utc(spark)
    root = work_folder(spark, "lost-contacts")
    await_all(spark, [start_lost_contacts(message_stream(spark, folder), f"{root}/alerts", f"{root}/checkpoint", DRAIN,
                                          partitions=spark.sparkContext.defaultParallelism)])
    return read_lost_contacts(spark, f"{root}/alerts")
