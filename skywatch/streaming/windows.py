"""Two-minute traffic windows with one minute allowed lateness, appended once closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skywatch.functions.columns import round_half_up
from skywatch.operators.cleaning import with_event_time
from skywatch.streaming.common import require_own_output, state_partitions, with_trigger


def watermarked_window_stats(cleaned: DataFrame, size: str = "2 minutes", lateness: str = "1 minute") -> DataFrame:
    """Window statistics with a watermark: each window is final once emitted.

    Late rows for a window the watermark has passed are dropped; rows without a
    timestamp never reach a window.
    """
    timed = with_event_time(cleaned).filter(F.col("event_time").isNotNull())
    return (timed.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", size))
            .agg(F.count("icao24").alias("flight_count"),
                 round_half_up(F.avg("vertical_rate")).alias("avg_vertical_rate"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "flight_count", "avg_vertical_rate"))


def start_window_series(cleaned: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                        size: str = "2 minutes", lateness: str = "1 minute",
                        name: str = "windowed_stats", partitions: int | None = None) -> StreamingQuery:
    """Append each closed window once to ``path`` as JSON lines; state lives in the checkpoint."""
    require_own_output(cleaned.sparkSession, path, checkpoint)
    writer = (watermarked_window_stats(cleaned, size, lateness).writeStream.queryName(name)
              .outputMode("append").format("json").option("path", path)
              .option("checkpointLocation", checkpoint))
    with state_partitions(cleaned.sparkSession, partitions):
        return with_trigger(writer, trigger).start()
