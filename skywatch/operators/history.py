"""Position history of every aircraft, its tracks, and safety incidents along them.

An aircraft's time line is scanned in hourly parts, so one that sends a large
share of all positions does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywatch.functions import ordered
from skywatch.functions.columns import low_airborne, overspeed, steep_descent
from skywatch.operators.cleaning import keep_observations
from skywatch.schema import STATE_COLUMNS
from skywatch.session import materialize

TRACK_GAP_SECONDS = 900
EARTH_RADIUS_KM = 6371.0


def last_observations(messages: DataFrame, states: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per aircraft and second of both feeds, from the rows that ``keep`` leaves.

    The observation that arrived last gives the values, a message before a state, and
    ``observations`` counts all of them.  Rows without a ``timestamp`` are left out.
    """
    def arrived(rows: DataFrame, *order: Column) -> DataFrame:
        return keep(rows).select(*STATE_COLUMNS, F.struct(*[
            c.alias(n) for c, n in zip(order, ("time", "feed", "number", "place"))]).alias("arrival"))

    both = arrived(messages, F.col("broker_time"), F.lit(1), F.col("topic_offset"), F.col("topic_partition")).unionByName(
        arrived(states, F.col("fetched_at"), F.lit(0), F.col("snapshot_id"), -F.col("state_index")))
    values = [c for c in STATE_COLUMNS if c not in ("icao24", "timestamp")]
    return (both.where("timestamp is not null").groupBy(F.lower("icao24").alias("icao24"), "timestamp")
            .agg(F.max_by(F.struct(*values), "arrival").alias("last"), F.count("*").alias("observations"))
            .select("icao24", "timestamp", *[f"last.{c}" for c in values], "observations"))


def position_history(messages: DataFrame, states: DataFrame) -> DataFrame:
    """One row per aircraft and second from parsed messages and decoded snapshot states, both cleaned alike."""
    return last_observations(messages, states, keep_observations)


def hour() -> Column:
    return F.floor(F.col("timestamp") / 3600)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    north, east = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    chord = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def with_track_starts(history: DataFrame, gap: int = TRACK_GAP_SECONDS) -> DataFrame:
    """Add the previous position and ``starts``: contact was lost for more than ``gap`` seconds before."""
    rows = ordered.previous_values(history, ["timestamp", "latitude", "longitude"], ["timestamp"], hour(), by=["icao24"])
    lost = F.try_subtract("timestamp", "prev_timestamp") > gap          # null: no row before, or too far to count
    return rows.withColumn("starts", F.coalesce(lost, F.lit(True)))


def flight_tracks(history: DataFrame, gap: int = TRACK_GAP_SECONDS) -> DataFrame:
    """One row per unbroken track: time span, positions, distance, greatest altitude, last callsign."""
    rows = materialize(with_track_starts(history, gap).withColumn("start", F.col("starts").cast("int")), "steps")
    step = distance_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    named = F.when(F.col("callsign") != "", F.col("timestamp"))
    return (ordered.running_total(rows, "start", ["timestamp"], hour(), "track_number", by=["icao24"])
            .groupBy("icao24", F.col("track_number").cast("int").alias("track_number"))
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.count("*").alias("positions"), F.sum(F.when(F.col("starts"), 0.0).otherwise(step)).alias("distance_km"),
                 F.max("baro_altitude").alias("max_altitude"), F.max_by("callsign", named).alias("callsign")))


def safety_incidents(history: DataFrame, gap: int = TRACK_GAP_SECONDS) -> DataFrame:
    """One row per unbroken run of positions of a track that each break a safety rule."""
    rules = {"descent": steep_descent(), "low": low_airborne(), "fast": overspeed()}
    breaks = F.col("descent") | F.col("low") | F.col("fast")
    rows = with_track_starts(history, gap).withColumns(rules)
    rows = materialize(rows.withColumn("cut", (F.col("starts") | ~breaks).cast("int")), "steps")
    return (ordered.running_total(rows, "cut", ["timestamp"], hour(), "run", by=["icao24"]).where(breaks)
            .groupBy("icao24", "run")
            .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
                 F.count("*").alias("positions"), *[F.bool_or(r).alias(r) for r in rules]).drop("run"))
