"""Traffic statistics: per country, per event-time window, per safety rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywatch.functions.columns import (epoch_timestamp, low_airborne, overspeed, round_half_up,
                                        steep_descent)
from skywatch.operators.cleaning import impute_features
from skywatch.schema import WINDOW_SECONDS


def country_stats(cleaned: DataFrame) -> DataFrame:
    """Observations, mean speed and mean altitude per origin country.

    Counts observations (rows with an aircraft id), not aircraft; means use the
    unfilled values and are rounded to two places.  A null country is a group.
    Partial aggregation runs before the shuffle, so a dominant country costs no
    more than any other.
    """
    return (cleaned.groupBy("origin_country")
            .agg(F.count("icao24").alias("active_flights"),
                 round_half_up(F.avg("velocity")).alias("avg_velocity"),
                 round_half_up(F.avg("baro_altitude")).alias("avg_altitude")))


def rank_countries(stats: DataFrame, n: int | None = None) -> DataFrame:
    """Number countries 1, 2, ... by observations, busiest first.

    Ties go to the country name in code-point order, the null country last.  The
    input holds one row per country, so the single ordered window is small.
    """
    order = Window.orderBy(F.desc("active_flights"), F.asc_nulls_last("origin_country"))
    ranked = stats.withColumn("rank_position", F.row_number().over(order).cast("int"))
    if n is not None:
        ranked = ranked.filter(F.col("rank_position") <= n)
    return ranked.select("rank_position", "origin_country", "active_flights",
                         "avg_velocity", "avg_altitude")


def window_start_of(timestamp: str = "timestamp", seconds: int = WINDOW_SECONDS):
    """Start of the tumbling window holding an epoch-second time, as a timestamp."""
    t = F.col(timestamp)
    return epoch_timestamp(t - F.pmod(t, F.lit(seconds)))


def window_stats(cleaned: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Observations and mean vertical rate per global tumbling event-time window.

    Windows are ``[start, start + size)`` aligned to the epoch; rows without a
    timestamp are left out and empty windows are absent.  This is the batch form;
    the streaming job adds a watermark.
    """
    return (cleaned.filter(epoch_timestamp("timestamp").isNotNull())
            .groupBy(window_start_of("timestamp", seconds).alias("window_start"))
            .agg(F.count("icao24").alias("flight_count"),
                 round_half_up(F.avg("vertical_rate")).alias("avg_vertical_rate"))
            .select("window_start",
                    (F.col("window_start") + F.make_interval(secs=F.lit(seconds))).alias("window_end"),
                    "flight_count", "avg_vertical_rate"))


def rule_hits_by_country(cleaned: DataFrame) -> DataFrame:
    """Per origin country: observations and hits of each safety rule.

    Missing features count as zero, as they do when rows are scored.
    """
    filled = impute_features(cleaned)
    descent, low, fast = steep_descent(), low_airborne(), overspeed()
    return (filled.groupBy("origin_country")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_if(descent).alias("descent_hits"),
                 F.count_if(low).alias("low_hits"),
                 F.count_if(fast).alias("fast_hits"),
                 F.count_if(descent | low | fast).alias("rule_hits")))


def distinct_aircraft(states: DataFrame) -> DataFrame:
    """Total rows and exact number of distinct ``icao24`` values (null is one value).

    Two-step aggregation: a partially aggregated shuffle on ``icao24``, then a
    global sum, so no single task ever holds the set of ids.
    """
    per_id = states.groupBy("icao24").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("state_rows"),
                      F.count(F.lit(1)).cast("bigint").alias("aircraft"))


def approx_distinct_aircraft(states: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Exact row count and a HyperLogLog estimate of distinct non-null ``icao24``.

    A DataSketches HLL sketch with 2**16 buckets has a relative standard error
    of about 0.4%, so the estimate lies within 2% of the exact count at about
    five standard errors.  Sketches merge map-side: one pass, a tiny shuffle.
    """
    sketch = F.hll_sketch_agg("icao24", lg_config_k)
    return states.agg(F.count(F.lit(1)).cast("bigint").alias("messages"),
                      F.hll_sketch_estimate(sketch).cast("double").alias("aircraft_estimate"))
