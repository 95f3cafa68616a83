"""Cleaning of parsed position messages, and feature preparation for scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywatch.functions.columns import batch_end, epoch_timestamp, present, trim_spaces
from skywatch.schema import FEATURES
from skywatch.sources.messages import json_object


def drop_incomplete(states: DataFrame) -> DataFrame:
    """Drop rows missing the aircraft id or a position coordinate (null or NaN)."""
    return states.filter(F.col("icao24").isNotNull() & present("latitude")
                         & present("longitude") & present("baro_altitude"))


def keep_plausible(states: DataFrame) -> DataFrame:
    """Keep rows with positive altitude OR non-negative speed.

    A comparison with null is false, so altitude <= 0 with unknown speed is
    dropped, while a negative altitude with a valid speed survives.
    """
    speed_ok = (F.col("velocity") >= 0) & ~F.isnan("velocity")
    return states.filter(F.coalesce((F.col("baro_altitude") > 0) | speed_ok, F.lit(False)))


def trim_labels(states: DataFrame) -> DataFrame:
    """Trim U+0020 around callsign and country; tabs, case and accents stay."""
    return (states.withColumn("callsign", trim_spaces("callsign"))
            .withColumn("origin_country", trim_spaces("origin_country")))


def stamp_processing_time(states: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``processing_time``: the end of the message's 10-second broker batch.

    Pass ``clock=F.current_timestamp()`` for the live wall-clock variant.
    """
    return states.withColumn("processing_time", clock if clock is not None else batch_end("broker_time"))


def keep_observations(states: DataFrame) -> DataFrame:
    """Complete and plausible rows with trimmed labels."""
    return states.transform(drop_incomplete).transform(keep_plausible).transform(trim_labels)


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Parsed messages that cleaning drops, with the ``reason`` and the ``missing_fields``.

    ``parsed`` still carries ``payload``: it tells an object that lacks everything
    (incomplete) from bytes that are no JSON object (unreadable).
    """
    missing = F.array_compact(F.array(
        F.when(F.col("icao24").isNull(), F.lit("icao24")),
        *[F.when(~present(c), F.lit(c)) for c in ("latitude", "longitude", "baro_altitude")]))
    speed_ok = F.coalesce(F.col("velocity") >= 0, F.lit(False))
    readable = json_object(F.col("payload").cast("string"))
    return (parsed.withColumn("missing", missing)
            .filter((F.size("missing") > 0) | ~((F.col("baro_altitude") > 0) | speed_ok))
            .withColumn("reason", F.when(readable.isNull(), "unreadable")
                        .when(F.size("missing") > 0, "incomplete").otherwise("implausible"))
            .withColumn("missing_fields", F.when(F.col("reason") == "incomplete", F.col("missing"))
                        .otherwise(F.array().cast("array<string>"))))


def clean_states(states: DataFrame, clock: Column | None = None) -> DataFrame:
    """Drop incomplete and implausible rows, trim labels, stamp the batch time.

    No deduplication: re-sent copies stay.  ``states`` needs ``broker_time``
    unless a ``clock`` column is given.  Works on batch and streaming input.
    """
    out = stamp_processing_time(keep_observations(states), clock)
    return out.drop("broker_time") if clock is None and "broker_time" in states.columns else out


def with_event_time(states: DataFrame) -> DataFrame:
    """Epoch-second ``timestamp`` as a UTC ``event_time`` timestamp."""
    return states.withColumn("event_time", epoch_timestamp("timestamp"))


def impute_features(states: DataFrame, value: float = 0.0) -> DataFrame:
    """Every model feature that is null or NaN becomes ``value`` (0 by default)."""
    return states.withColumns({
        f: F.when(present(f), F.col(f)).otherwise(F.lit(value)) for f in FEATURES
    })
