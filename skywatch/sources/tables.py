"""Landed input tables, one Parquet dataset each, under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSITION_MESSAGES = "position_messages"
API_SNAPSHOTS = "api_snapshots"
DASHBOARD_REFRESHES = "dashboard_refreshes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of files, not as one file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(conf).getFileStatus(found).isDirectory()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table."""
    return spark.read.parquet(table_path(folder, name))


def position_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker messages as landed: partition, offset, broker time, key, payload."""
    return read_table(spark, folder, POSITION_MESSAGES)


def api_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Raw responses of the position REST service, one row per poll."""
    return read_table(spark, folder, API_SNAPSHOTS)


def dashboard_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per refresh of the monitoring view with its search text."""
    return read_table(spark, folder, DASHBOARD_REFRESHES)
