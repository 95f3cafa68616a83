"""Jobs that keep what the live view forgets: position history, flights, incidents, rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skywatch.operators import flights, history
from skywatch.operators.cleaning import rejected_messages
from skywatch.plans.models import decoded_states
from skywatch.plans.telemetry import parsed_messages
from skywatch.session import materialize, store_lasting, tables_folder, use_utc
from skywatch.sources import tables
from skywatch.sources.messages import parse_messages


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return history.position_history(parsed_messages(spark, folder, with_broker_time=True), decoded_states(spark, folder))


def position_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store one row per aircraft and second of both feeds as a lasting table, and read it back."""
    return store_lasting(_history(spark, folder), f"{tables_folder(spark, folder)}/position_history")


def flight_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks of every aircraft, cut where contact was lost for over 15 minutes."""
    return history.flight_tracks(materialize(_history(spark, folder), "position-history"))


def safety_incidents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches in which an aircraft breaks a safety rule without a break."""
    return history.safety_incidents(materialize(_history(spark, folder), "position-history"))


def position_jumps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Positions out of reach from the one before: garbled or spoofed reports."""
    return flights.position_jumps(materialize(_history(spark, folder), "position-history"))


def close_encounters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where two airborne aircraft came closer than the usual separation."""
    return flights.close_encounters(materialize(_history(spark, folder), "position-history"))


def flight_legs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flight log of both feeds: every stretch in the air, with take-off and landing where they were seen."""
    return flights.flight_legs(materialize(flights.ground_reports(
        parsed_messages(spark, folder, with_broker_time=True), decoded_states(spark, folder)), "reports"))


def quarantine_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the messages that cleaning rejects as a lasting table, with the reason and the original bytes."""
    use_utc(spark)
    parsed = parse_messages(tables.position_messages(spark, folder),
                            carry=("topic_partition", "topic_offset", "broker_time", "payload"))
    return store_lasting(rejected_messages(parsed).select(
        "topic_partition", "topic_offset", "broker_time", "reason", "missing_fields", "payload"),
        f"{tables_folder(spark, folder)}/rejected_messages")
