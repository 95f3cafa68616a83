"""Read back what the streaming jobs store: cleaned rows, scored rows, window series.

Stored files are JSON lines read with declared schemas.  A malformed line is
skipped on its own; a missing folder reads as an empty table of the same schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skywatch.schema import CLEANED_SCHEMA, SCORED_SCHEMA, WINDOW_STATS_SCHEMA

_RUN = T.StructField("run", T.StringType(), True)
_RUNS_SCHEMA = "micro_batch long, attempt long, run string"
_TOTALS_SCHEMA = ("batch_id long, processing_time string, rows long, alt_sum double, alt_n long, vel_sum double, "
                  "vel_n long, anomalies long, alerts long, run string")


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str,
                    folders: list[str] | None = None) -> DataFrame:
    """Read stored JSON lines; a folder written by a streaming file sink is read
    through its commit log, so only committed files count.  ``folders`` names the
    partitions to look at, when the others need not even be listed; none of them, no rows."""
    if folders is not None and not folders:
        return spark.createDataFrame([], schema)
    try:
        return (spark.read.schema(schema).option("mode", "DROPMALFORMED")
                .option("basePath", path).json(path if folders is None else [f"{path}/{f}" for f in folders]))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """All cleaned rows stored by the ingest stream."""
    return read_json_lines(spark, path, CLEANED_SCHEMA)


def committed_runs(spark: SparkSession, path: str, micro_batch: int | None = None) -> DataFrame:
    """The complete runs of the scoring stream, of all micro-batches or of one."""
    folders = None if micro_batch is None else [f"micro_batch={micro_batch}"]
    return read_json_lines(spark, f"{path}/runs", _RUNS_SCHEMA, folders)


def _committed(spark: SparkSession, path: str, table: str, schema: T.StructType | str,
               folders: list[str] | None = None) -> DataFrame:
    """Rows of one stored table that belong to the last complete run of their micro-batch."""
    last = committed_runs(spark, path).groupBy("micro_batch").agg(F.max_by("run", "attempt").alias("run"))
    rows = read_json_lines(spark, f"{path}/{table}", schema, folders)
    return rows.join(last.select("run"), "run", "left_semi").drop("run")


def read_scored(spark: SparkSession, path: str, batches: list[int] | None = None) -> DataFrame:
    """Scored rows stored by the scoring stream, of all broker batches or of some, with their ``batch_id``."""
    schema = T.StructType([T.StructField("batch_id", T.LongType(), True), *SCORED_SCHEMA.fields, _RUN])
    folders = None if batches is None else [f"batch_id={b}" for b in batches]
    return _committed(spark, path, "rows", schema, folders).select("batch_id", *SCORED_SCHEMA.names)


def read_batch_totals(spark: SparkSession, path: str) -> DataFrame:
    """Totals of every broker batch that was scored, however many micro-batches it came in."""
    parts = _committed(spark, path, "totals", _TOTALS_SCHEMA)
    return (parts.groupBy("batch_id", F.to_timestamp("processing_time").alias("processing_time"))
            .agg(*[F.sum(c).alias(c) for c in parts.columns if c not in ("batch_id", "processing_time")]))


def read_flagged_callsigns(spark: SparkSession, path: str) -> DataFrame:
    """Every callsign ever flagged, with the time of its ``first_alert``."""
    parts = _committed(spark, path, "callsigns", "callsign string, first_alert string, run string")
    return parts.groupBy("callsign").agg(F.min(F.to_timestamp("first_alert")).alias("first_alert"))


def read_window_stats(spark: SparkSession, path: str) -> DataFrame:
    """All window rows stored by the window stream, both bounds as UTC timestamps."""
    return read_json_lines(spark, path, WINDOW_STATS_SCHEMA)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Bag union by column name: duplicates kept, columns missing on one side null."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def traffic_trend(windows: DataFrame) -> DataFrame:
    """Flight count and mean vertical rate by ascending window start; gaps stay gaps."""
    return windows.select("window_start", "flight_count", "avg_vertical_rate").orderBy("window_start")


def output_freshness(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """Newest data-file write time of each output as ``HH:mm:ss`` (UTC); null without files.

    Only data files count: commit logs and checkpoints are not looked at.
    """
    frames = []
    for name, path in outputs.items():
        try:
            files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                     .option("pathGlobFilter", "*.json").load(path).select("modificationTime"))
            newest = files.agg(F.max("modificationTime").alias("t"))
        except AnalysisException:
            newest = spark.createDataFrame([(None,)], "t timestamp")
        frames.append(newest.select(F.lit(name).alias("dataset"),
                                    F.date_format("t", "HH:mm:ss").alias("last_written")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
