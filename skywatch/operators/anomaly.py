"""Anomaly detection of cleaned observations: forest score plus safety rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywatch.functions.columns import rule_flag
from skywatch.operators.cleaning import impute_features
from skywatch.operators.model import AnomalyModel, anomaly_columns
from skywatch.schema import DESCENT_LIMIT, FLOOR_ALTITUDE, SCORED_COLUMNS, SPEED_LIMIT

TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def scored_projection(scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The stored scored columns (plus ``keep``); ``processing_time`` becomes UTC text."""
    cols = [F.date_format("processing_time", TIME_TEXT).alias("processing_time")
            if c == "processing_time" else F.col(c) for c in SCORED_COLUMNS]
    return scored.select(*keep, *cols)


def detect_anomalies(spark: SparkSession, cleaned: DataFrame, model: AnomalyModel | None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Score every cleaned row with the forest and the safety rules; one row out per row in.

    Missing features are filled with zero first, and the filled speed and vertical
    rate are what the output carries.  Without a model the result is empty: the
    rules do not run alone here (``rule_flags`` does that).  Stateless, so it
    serves batch and streaming input alike.
    """
    filled = impute_features(cleaned).withColumn("rule_based_anomaly", rule_flag())
    if model is None:
        empty = (filled.withColumn("anomaly_score", F.lit(None).cast("double"))
                 .withColumn("is_anomaly", F.lit(None).cast("boolean")).filter(F.lit(False)))
        return scored_projection(empty, keep)
    return scored_projection(anomaly_columns(spark, filled, model), keep)


def rule_flags(cleaned: DataFrame, descent: float = DESCENT_LIMIT, floor: float = FLOOR_ALTITUDE,
               speed: float = SPEED_LIMIT) -> DataFrame:
    """Add ``rule_based_anomaly`` after zero-filling missing features; works without a model."""
    return impute_features(cleaned).withColumn("rule_based_anomaly", rule_flag(descent, floor, speed))


def is_alert():
    return F.col("is_anomaly") | F.col("rule_based_anomaly")


def alert_rows(scored: DataFrame) -> DataFrame:
    """Scored rows flagged by the model or by a rule."""
    return scored.filter(is_alert())


def alert_severity(scored: DataFrame) -> DataFrame:
    """Display label of each row: 'rule' wins over 'model', else 'none'; never null."""
    return scored.withColumn(
        "severity",
        F.when(F.coalesce(F.col("rule_based_anomaly"), F.lit(False)), F.lit("rule"))
        .when(F.coalesce(F.col("is_anomaly"), F.lit(False)), F.lit("model"))
        .otherwise(F.lit("none")))


def alert_counts(scored: DataFrame, by: str = "batch_id") -> DataFrame:
    """Flagged rows per batch; batches with none are absent."""
    return alert_rows(scored).groupBy(by).agg(F.count(F.lit(1)).alias("alerts"))


def flagged_callsigns(scored: DataFrame) -> DataFrame:
    """Distinct non-null callsigns of rows flagged by the model or a rule."""
    return alert_rows(scored).select("callsign").filter(F.col("callsign").isNotNull()).distinct()


def batch_totals(scored: DataFrame) -> DataFrame:
    """One row per broker batch of scored rows: what the headline numbers and the feeds need to know.

    ``scored`` still carries ``known_velocity``, since unknown speeds don't count in means.
    """
    return scored.groupBy("batch_id", "processing_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("baro_altitude").alias("alt_sum"), F.count("baro_altitude").alias("alt_n"),
        F.sum("known_velocity").alias("vel_sum"), F.count("known_velocity").alias("vel_n"),
        F.count_if("is_anomaly").alias("anomalies"), F.count_if(is_alert()).alias("alerts"))


def first_alerts(scored: DataFrame) -> DataFrame:
    """Flagged callsigns with the processing time of their first alert."""
    return (alert_rows(scored).filter(F.col("callsign").isNotNull())
            .groupBy("callsign").agg(F.min("processing_time").alias("first_alert")))
