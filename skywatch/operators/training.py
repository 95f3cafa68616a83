"""Training-set preparation from decoded snapshot states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywatch.functions.columns import present
from skywatch.schema import BASELINE_MAX_CALLS, BASELINE_TARGET, FEATURES, MIN_TRAINING_ROWS


def fit_for_training(on_ground="on_ground"):
    """Airborne (a null flag is not), every feature present, altitude > 0, speed >= 0."""
    cond = F.coalesce(F.col(on_ground) == F.lit(False), F.lit(False))
    for f in FEATURES:
        cond = cond & present(f)
    return cond & (F.col("baro_altitude") > 0) & (F.col("velocity") >= 0)


def training_filter(states: DataFrame) -> DataFrame:
    """Keep states fit for training: all conditions must hold (stream cleaning uses OR)."""
    return states.filter(fit_for_training())


def latest_per_aircraft(states: DataFrame, tiebreak: tuple = ("fetched_at", "snapshot_id")) -> DataFrame:
    """The row with the greatest ``timestamp`` of every aircraft; null ids form one group.

    Null timestamps sort last; ties go to the later poll, then the smaller list
    position.  Spark plans this as a group limit: each map task keeps one row per
    aircraft before the shuffle, so a very busy aircraft does not skew it.
    """
    order = [F.desc_nulls_last("timestamp")]
    order += [F.desc(c) for c in tiebreak if c in states.columns]
    order += [F.asc("state_index")]
    w = Window.partitionBy("icao24").orderBy(*order)
    return (states.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def first_polls(snapshots: DataFrame, max_calls: int = BASELINE_MAX_CALLS) -> DataFrame:
    """The first ``max_calls`` polls by (fetched_at, snapshot_id), numbered from 1.

    A distributed top-k, after which at most ``max_calls`` rows remain.
    """
    first = snapshots.orderBy("fetched_at", "snapshot_id").limit(max_calls)
    w = Window.orderBy("fetched_at", "snapshot_id")
    return first.withColumn("call_number", F.row_number().over(w).cast("int"))


def collect_baseline(polls: DataFrame, states: DataFrame, target: int = BASELINE_TARGET) -> DataFrame:
    """Whole polls in arrival order, up to the first where distinct aircraft reach ``target``.

    ``polls`` is the output of ``first_polls`` (at most the poll limit); ``states``
    holds the decoded states of those polls with their ``call_number``.  The
    threshold is tested before any cleaning and the last poll is kept whole; a
    null aircraft id counts as one value.
    """
    first_seen = states.groupBy("icao24").agg(F.min("call_number").alias("call_number"))
    new_per_call = first_seen.groupBy("call_number").agg(F.count(F.lit(1)).alias("new_aircraft"))
    running = Window.orderBy("call_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    chosen = (polls.select("call_number")
              .join(new_per_call, "call_number", "left")
              .withColumn("seen", F.sum(F.coalesce("new_aircraft", F.lit(0))).over(running))
              .withColumn("last_call", F.coalesce(
                  F.min(F.when(F.col("seen") >= target, F.col("call_number"))).over(everything),
                  F.max("call_number").over(everything)))
              .filter(F.col("call_number") <= F.col("last_call"))
              .select("call_number"))
    return states.join(chosen, "call_number", "left_semi")


def training_funnel(states: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Rows collected, rows fit for training, aircraft left after taking the latest row.

    One shuffle on ``icao24`` with partial aggregation, then a global sum.
    """
    per_id = (states.groupBy("icao24")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(fit_for_training()).alias("fit")))
    totals = per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("collected_rows"),
        F.coalesce(F.sum("fit"), F.lit(0)).cast("bigint").alias("filtered_rows"),
        F.count_if(F.col("fit") > 0).cast("bigint").alias("prepared_rows"))
    return totals.select("*", F.lit(min_rows).cast("int").alias("min_rows"),
                         (F.col("prepared_rows") >= min_rows).alias("enough"))
