"""Encode state rows as position messages and publish them to the broker topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatch.schema import STATE_COLUMNS


def encode_messages(states: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One UTF-8 JSON object per row holding exactly the eleven state members.

    Nulls are written out as JSON null.  Parsing the payload back gives the same
    eleven values.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in STATE_COLUMNS]), {"ignoreNullFields": "false"})
    return states.select(*carry, payload.cast("binary").alias("payload"))


def kafka_records(messages: DataFrame, topic: str, payload: str = "payload") -> DataFrame:
    """Shape encoded messages as unkeyed Kafka records (no key column at all)."""
    return messages.select(F.lit(topic).alias("topic"), F.col(payload).alias("value"))


def kafka_sink_options(servers: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers}


def publish(messages: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Write messages to the topic, in batch or as a stream.  Needs the Kafka connector.

    A streaming input returns the started query; it needs ``checkpoint``.
    """
    records = kafka_records(messages, topic)
    if records.isStreaming:
        writer = records.writeStream.format("kafka").option("checkpointLocation", checkpoint)
        for key, value in kafka_sink_options(servers).items():
            writer = writer.option(key, value)
        return writer.start()
    writer = records.write.format("kafka")
    for key, value in kafka_sink_options(servers).items():
        writer = writer.option(key, value)
    writer.save()
    return None
