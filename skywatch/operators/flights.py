"""Flight log, impossible positions and close encounters, from the observations of both feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywatch.functions import ordered
from skywatch.functions.columns import trim_spaces
from skywatch.operators.history import EARTH_RADIUS_KM, TRACK_GAP_SECONDS, distance_km, hour, last_observations
from skywatch.schema import SPEED_LIMIT
from skywatch.session import materialize

SEPARATION_KM = 9.26
SEPARATION_METRES = 300
SEPARATION_SECONDS = 10
CELL_KM = 30                                    # cells of the search for neighbours; any size gives the same pairs
CELL_SECONDS = 60


def ground_reports(messages: DataFrame, states: DataFrame) -> DataFrame:
    """Every report that tells whether an aircraft is on the ground, also without a position; one per second."""
    return last_observations(messages, states, lambda rows: rows.where(
        "icao24 is not null and on_ground is not null").withColumn("callsign", trim_spaces("callsign")))


def flight_legs(reports: DataFrame, gap: int = TRACK_GAP_SECONDS) -> DataFrame:
    """One row per stretch in the air, with take-off and landing if contact held on both sides of them.

    Reports are numbered by the legs begun so far, so those on the ground after a leg
    carry its number and the first of them is its landing.
    """
    rows = ordered.previous_values(reports, ["timestamp", "on_ground"], ["timestamp"], hour(), by=["icao24"])
    held = F.coalesce(F.try_subtract("timestamp", "prev_timestamp") <= gap, F.lit(False))
    rows = rows.withColumns({"after_air": held & ~F.col("prev_on_ground"), "after_ground": held & F.col("prev_on_ground")})
    rows = materialize(rows.withColumn("begins", (~F.col("on_ground") & ~F.col("after_air")).cast("int")), "reports")
    air = ~F.col("on_ground")
    return (ordered.running_total(rows, "begins", ["timestamp"], hour(), "leg", by=["icao24"]).groupBy("icao24", "leg")
            .agg(F.min(F.when(air, F.col("timestamp"))).alias("first_airborne"),
                 F.max(F.when(air, F.col("timestamp"))).alias("last_airborne"),
                 F.max(F.when(air & F.col("after_ground"), F.col("prev_timestamp"))).alias("departed_at"),
                 F.max(F.when(~air & F.col("after_air"), F.col("timestamp"))).alias("landed_at"),
                 F.count_if(air).alias("positions"),
                 F.max_by("callsign", F.when(air & (F.col("callsign") != ""), F.col("timestamp"))).alias("callsign"))
            .where("positions > 0").drop("leg"))


def position_jumps(history: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """Positions that an aircraft can only have reached from its previous one faster than ``limit`` (m/s)."""
    rows = ordered.previous_values(history, ["timestamp", "latitude", "longitude"], ["timestamp"], hour(), by=["icao24"])
    far = distance_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    seconds = F.col("timestamp").cast("double") - F.col("prev_timestamp")
    return (rows.withColumn("distance_km", far).withColumn("implied_speed", F.col("distance_km") * 1000 / seconds)
            .where(F.col("implied_speed") > limit)
            .select("icao24", "timestamp", F.col("prev_timestamp").alias("previous_timestamp"), "distance_km",
                    "implied_speed", "velocity"))


def _cells(value: Column, size: float, reach: float) -> Column:
    """Numbers of all cells that hold a value within ``reach``."""
    return F.sequence(F.floor((value - reach) / size), F.floor((value + reach) / size))


def close_pairs(history: DataFrame) -> DataFrame:
    """Pairs of airborne positions of two aircraft that are too close: ``a`` < ``b``, ``moment`` and ``km``.

    Positions are points in space, cut into cubes and minutes: no seam at the poles or
    the 180th meridian.  One side of a pair lies in a single cell and the other is copied
    to every cell within reach, about six, so each pair meets exactly once.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    rows = (history.where("not on_ground").select("icao24", "timestamp", "latitude", "longitude", "baro_altitude")
            .withColumns({k: v * EARTH_RADIUS_KM for k, v in place.items()})
            .withColumn("t", F.col("timestamp").cast("double")))
    sizes = {"x": (CELL_KM, SEPARATION_KM + 0.01), "y": (CELL_KM, SEPARATION_KM + 0.01),
             "z": (CELL_KM, SEPARATION_KM + 0.01), "t": (CELL_SECONDS, SEPARATION_SECONDS)}
    one = rows.withColumns({f"cell_{k}": F.floor(F.col(k) / size) for k, (size, _) in sizes.items()})
    other = rows
    for k, (size, reach) in sizes.items():
        other = other.withColumn(f"cell_{k}", F.explode(_cells(F.col(k), size, reach)))
    cells = [f"cell_{k}" for k in sizes]
    a = one.select(*cells, *[F.col(c).alias(f"a_{c}") for c in history.columns if c in rows.columns])
    b = other.select(*cells, *[F.col(c).alias(f"b_{c}") for c in history.columns if c in rows.columns])
    km = distance_km(F.col("a_latitude"), F.col("a_longitude"), F.col("b_latitude"), F.col("b_longitude"))
    return (a.join(b, cells).where(F.col("a_icao24") < F.col("b_icao24"))
            .where(F.abs(F.col("a_timestamp") - F.col("b_timestamp")) <= SEPARATION_SECONDS)
            .where(F.abs(F.col("a_baro_altitude") - F.col("b_baro_altitude")) < SEPARATION_METRES)
            .select(F.col("a_icao24").alias("a"), F.col("b_icao24").alias("b"),
                    F.greatest("a_timestamp", "b_timestamp").alias("timestamp"), km.alias("km"))
            .where(F.col("km") < SEPARATION_KM))


def close_encounters(history: DataFrame, gap: int = TRACK_GAP_SECONDS) -> DataFrame:
    """One row per encounter: moments at which two aircraft were too close, at most ``gap`` seconds apart."""
    moments = close_pairs(history).groupBy("a", "b", "timestamp").agg(F.count("*").alias("pairs"), F.min("km").alias("km"))
    rows = ordered.previous_values(materialize(moments, "moments"), ["timestamp"], ["timestamp"], hour(), by=["a", "b"])
    held = F.coalesce(F.try_subtract("timestamp", "prev_timestamp") <= gap, F.lit(False))
    rows = materialize(rows.withColumn("begins", (~held).cast("int")), "moments")
    return (ordered.running_total(rows, "begins", ["timestamp"], hour(), "number", by=["a", "b"])
            .groupBy(F.col("a").alias("icao24_a"), F.col("b").alias("icao24_b"), "number")
            .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
                 F.sum("pairs").alias("close_pairs"), F.min("km").alias("closest_km")).drop("number"))
