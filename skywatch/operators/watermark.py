"""What the streaming window job keeps and drops, computed in batch.

The stream's watermark before a batch is the greatest event time seen in all
earlier batches minus the allowed lateness; a row is dropped when its window
ends at or before that watermark.  Structured Streaming applies the rule but
does not report which rows it dropped; these operators state it over stored
rows, as an audit, and give the folder content the stream leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatch.functions import ordered
from skywatch.functions.columns import epoch_timestamp, round_half_up
from skywatch.operators.traffic import window_start_of
from skywatch.session import materialize
from skywatch.schema import ALLOWED_LATENESS_SECONDS, WINDOW_SECONDS


def batch_watermarks(cleaned: DataFrame, lateness: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """The watermark each batch (``processing_time``) starts with; null for the first."""
    per_batch = materialize(cleaned.filter(epoch_timestamp("timestamp").isNotNull())
                            .groupBy("processing_time").agg(F.max("timestamp").alias("_max_t")))
    marks = ordered.running_max_before(per_batch, "_max_t", ["processing_time"],
                                       ordered.time_bucket("processing_time"), "_seen")
    return marks.select("processing_time", F.timestamp_seconds(F.col("_seen") - lateness).alias("watermark"))


def watermarked_rows(cleaned: DataFrame, lateness: int = ALLOWED_LATENESS_SECONDS,
                     size: int = WINDOW_SECONDS) -> DataFrame:
    """Cleaned rows with a timestamp, their window and the watermark of their batch.

    ``processing_time`` identifies the batch.  ``watermark`` is null for rows of
    the first batch; ``late`` marks rows the stream drops.
    """
    timed = (cleaned.filter(epoch_timestamp("timestamp").isNotNull())
             .withColumn("window_start", window_start_of("timestamp", size)))
    marks = batch_watermarks(cleaned, lateness)
    window_end = F.col("window_start") + F.make_interval(secs=F.lit(size))
    return (timed.join(marks, "processing_time")
            .withColumn("event_time", epoch_timestamp("timestamp"))
            .withColumn("late", F.coalesce(window_end <= F.col("watermark"), F.lit(False))))


def on_time(cleaned: DataFrame, marks: DataFrame, size: int = WINDOW_SECONDS) -> DataFrame:
    """Cleaned rows (batch or stream) whose window is still open at the watermark of their batch."""
    window_end = window_start_of("timestamp", size) + F.make_interval(secs=F.lit(size))
    return (cleaned.join(marks, "processing_time", "left")
            .filter(F.coalesce(window_end > F.col("watermark"), F.lit(True))).select(*cleaned.columns))


def dropped_rows(cleaned: DataFrame, lateness: int = ALLOWED_LATENESS_SECONDS,
                 size: int = WINDOW_SECONDS) -> DataFrame:
    """Rows the window stream drops as too late, with the watermark that dropped them."""
    return (watermarked_rows(cleaned, lateness, size).filter("late")
            .select("topic_partition", "topic_offset", "icao24", "event_time", "window_start", "watermark"))


def closed_windows(cleaned: DataFrame, lateness: int = ALLOWED_LATENESS_SECONDS,
                   size: int = WINDOW_SECONDS) -> DataFrame:
    """The windows the stream has appended once all rows are read.

    Counts over kept rows only; a window appears once the final watermark (the
    greatest event time minus the lateness) has passed its end.
    """
    rows = watermarked_rows(cleaned, lateness, size)
    last_event = rows.agg(F.max("timestamp").alias("t")).first()["t"]
    if last_event is None:
        return (rows.limit(0).select("window_start", F.col("window_start").alias("window_end"),
                                     F.lit(0).cast("bigint").alias("flight_count"),
                                     F.lit(None).cast("double").alias("avg_vertical_rate")))
    kept = ~F.col("late")
    stats = (rows.groupBy("window_start")
             .agg(F.count(F.when(kept, F.col("icao24"))).alias("flight_count"),
                  round_half_up(F.avg(F.when(kept, F.col("vertical_rate")))).alias("avg_vertical_rate"),
                  F.count_if(kept).alias("_kept"))
             .withColumn("window_end", F.col("window_start") + F.make_interval(secs=F.lit(size))))
    final_watermark = last_event - lateness
    return (stats.filter((F.col("_kept") > 0) & (F.unix_seconds("window_end") <= F.lit(final_watermark)))
            .select("window_start", "window_end", "flight_count", "avg_vertical_rate"))
