"""Jobs over landed position messages: parsing, cleaning and traffic statistics.

Each job reads the landed tables under ``folder`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywatch.operators import anomaly, cleaning, traffic
from skywatch.session import use_utc
from skywatch.sources import tables
from skywatch.sources.messages import parse_messages
from skywatch.schema import FEATURES, STATE_COLUMNS


def parsed_messages(spark: SparkSession, folder: str, with_broker_time: bool = False) -> DataFrame:
    use_utc(spark)
    carry = ["topic_partition", "topic_offset"] + (["broker_time"] if with_broker_time else [])
    return parse_messages(tables.position_messages(spark, folder), carry=carry)


def cleaned_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned observations of every landed message, stamped with their batch end."""
    return cleaning.clean_states(parsed_messages(spark, folder, with_broker_time=True))


def cleaned_between(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Cleaned observations of messages landed from ``start`` until before ``end`` (epoch seconds).

    Both bounds reach the Parquet scan, so older and newer row groups are not read.
    """
    use_utc(spark)
    landed = F.col("broker_time")
    messages = tables.position_messages(spark, folder).filter(
        (landed >= F.timestamp_seconds(F.lit(start))) & (landed < F.timestamp_seconds(F.lit(end))))
    return cleaning.clean_states(parse_messages(messages, carry=["topic_partition", "topic_offset", "broker_time"]))


def parse_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed message parsed into the eleven typed state fields."""
    return parsed_messages(spark, folder)


def clean_states_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed message parsed and cleaned; one row per kept message."""
    return cleaned_messages(spark, folder).select(
        "topic_partition", "topic_offset", *STATE_COLUMNS, "processing_time")


def country_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-country observations, mean speed and mean altitude over all cleaned messages."""
    return traffic.country_stats(cleaned_messages(spark, folder))


def rank_countries_job(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Per-country statistics numbered busiest first, with a total order."""
    return traffic.rank_countries(traffic.country_stats(cleaned_messages(spark, folder)), n)


def window_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Observations and mean vertical rate per two-minute event-time window."""
    return traffic.window_stats(cleaned_messages(spark, folder))


def rule_hits_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-country counts of safety-rule hits over all cleaned messages."""
    return traffic.rule_hits_by_country(cleaned_messages(spark, folder))


def impute_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned messages with missing model features set to zero."""
    filled = cleaning.impute_features(cleaned_messages(spark, folder))
    return filled.select("topic_partition", "topic_offset", *FEATURES, "on_ground")


def rule_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Safety-rule flag of every cleaned message (features zero-filled first)."""
    flagged = anomaly.rule_flags(cleaned_messages(spark, folder))
    return flagged.select("topic_partition", "topic_offset", "rule_based_anomaly")


def approx_distinct_aircraft_job(spark: SparkSession, folder: str) -> DataFrame:
    """Message count and an estimate of distinct aircraft across the whole stream."""
    return traffic.approx_distinct_aircraft(parsed_messages(spark, folder))
