"""Ingest: parse and clean every micro-batch and append the rows as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skywatch.operators.cleaning import clean_states
from skywatch.schema import CLEANED_SCHEMA
from skywatch.sources.messages import parse_messages
from skywatch.streaming.common import require_own_output, with_trigger

CLEANED_COLUMNS = [f.name for f in CLEANED_SCHEMA.fields]


def cleaned_stream(messages: DataFrame) -> DataFrame:
    """Parsed and cleaned messages; ``processing_time`` is the end of the broker batch."""
    parsed = parse_messages(messages, carry=("topic_partition", "topic_offset", "broker_time"))
    return clean_states(parsed).select(*CLEANED_COLUMNS)


def start_ingest(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                 name: str = "cleaned_flights") -> StreamingQuery:
    """Append cleaned rows to ``path``; the checkpoint (outside ``path``) makes restarts exact.

    The file sink commits each micro-batch once, so a restart neither loses nor
    repeats rows.
    """
    require_own_output(messages.sparkSession, path, checkpoint)
    writer = (cleaned_stream(messages).writeStream.queryName(name).outputMode("append")
              .format("json").option("path", path).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def stored_stream(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned rows that ``start_ingest`` appends to ``path``, as a stream of their own.

    Only committed files are read.  The folder is created if ingest has not written yet.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(conf).mkdirs(folder)
    return spark.readStream.schema(CLEANED_SCHEMA).json(path)
