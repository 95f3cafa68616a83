"""Trigger handling shared by the streaming jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

LIVE_TRIGGER = "10 seconds"
DRAIN = "available-now"


def require_own_output(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Refuse to start anew on a folder that another checkpoint's stream has filled.

    Micro-batches are numbered by the checkpoint: with a new one, the first of them
    would count as runs of batches already stored, and their rows would be lost.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    output, started = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(checkpoint, "metadata")
    files = output.getFileSystem(conf)
    if files.exists(output) and len(files.listStatus(output)) and not started.getFileSystem(conf).exists(started):
        raise ValueError(f"{path} holds the output of another checkpoint; name that one, or a new output folder")


def with_trigger(writer, trigger: str | None):
    """``None`` or a duration runs continuously; ``"available-now"`` drains and stops."""
    if trigger == DRAIN:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or LIVE_TRIGGER)


@contextmanager
def state_partitions(spark, partitions: int | None):
    """Start a stateful query with ``partitions`` state partitions.

    The count is fixed in the checkpoint at the first start; a running table with
    few keys (countries, open windows) needs far fewer than the session default.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
