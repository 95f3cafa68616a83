"""Position messages: payload parsing and the broker stream source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skywatch.schema import MESSAGE_SCHEMA, STATE_SCHEMA


_STRINGS = [f.name for f in STATE_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
# Members declared as strings are read as they come, since a plain string would take any JSON type.
_PAYLOAD_SCHEMA = T.StructType([T.StructField(f.name, T.VariantType() if f.name in _STRINGS else f.dataType)
                                for f in STATE_SCHEMA.fields])
_STRICT = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_END = "end of payload"


def json_object(payload: Column, members: T.StructType | None = None) -> Column:
    """The ``members`` of a payload that is one JSON object and nothing else; otherwise null.

    Spark's parser stops after the first value.  So the payload is parsed as the first
    item of a list, and a mark of its own must follow as the second: text or another
    object after the payload then breaks the list or moves the mark.
    """
    item = T.StructType([*(members.fields if members else []), T.StructField(_END, T.StringType())])
    mark = F.hex(F.xxhash64(payload))
    items = F.from_json(F.concat(F.lit("["), payload, F.lit(f',{{"{_END}":"'), mark, F.lit('"}]')),
                        T.ArrayType(item), _STRICT)
    whole = (F.size(items) == 2) & (F.get(items, F.lit(1)).getField(_END) == mark)
    return F.when(whole, F.get(items, F.lit(0)))


def parse_messages(messages: DataFrame, carry: Sequence[str] = ("topic_partition", "topic_offset"),
                   payload: str = "payload") -> DataFrame:
    """Decode each message's UTF-8 JSON payload into the eleven state fields.

    The schema is declared, never inferred.  A payload that is not a JSON object
    yields a row of nulls; a member of the wrong JSON type is null on its own, and
    so are NaN and infinities, which JSON lacks; extra members are ignored.
    Columns in ``carry`` pass through unchanged.  Works on batch and streaming
    DataFrames.
    """
    state = json_object(F.col(payload).cast("string"), _PAYLOAD_SCHEMA)
    # Filters are not pushed through a generator, so each payload is parsed once.  Members get their
    # types inside it: Spark takes variants for wide, and would take a table of millions of rows
    # without them for one small enough to broadcast.
    typed = F.transform(F.array(state), lambda s: F.struct(*[_member(s, f.name, f.dataType) for f in STATE_SCHEMA.fields]))
    parsed = messages.select(*carry, F.explode_outer(typed).alias("_state"))
    return parsed.select(*carry, *[F.col(f"_state.{f.name}") for f in STATE_SCHEMA.fields])


def _member(state: Column, name: str, kind: T.DataType) -> Column:
    value = state.getField(name)
    if name in _STRINGS:
        value = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    elif isinstance(kind, T.DoubleType):
        value = F.when(F.abs(value) < float("inf"), value)
    return value.alias(name)


def kafka_source_options(servers: str, topic: str, min_partitions: int | None = None) -> dict[str, str]:
    """Options of the live subscription: latest offsets, tolerant of lost offsets.

    ``min_partitions`` splits the offset ranges of a topic with few partitions
    (three, say) into that many tasks, so parsing uses the whole cluster without
    a shuffle.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def kafka_source(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Subscribe to the position topic and shape records like landed messages.

    Needs the Kafka connector on the classpath.  The record's own ``timestamp``
    becomes ``broker_time`` so it cannot clash with the payload's ``timestamp``.
    """
    reader = spark.readStream.format("kafka")
    cores = spark.sparkContext.defaultParallelism
    for key, value in kafka_source_options(servers, topic, min_partitions=cores).items():
        reader = reader.option(key, value)
    return as_landed_messages(reader.load())


def as_landed_messages(records: DataFrame) -> DataFrame:
    """Map Kafka record columns to the landed-message columns."""
    return records.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("topic_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def landed_message_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed message files (Parquet) arriving in ``folder``.

    ``file_glob`` picks which files of the folder belong to the stream.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
