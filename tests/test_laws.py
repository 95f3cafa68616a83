"""Invariants of the model, alert and estimate jobs, checked on the landed test tables."""

import pytest
from pyspark.sql import functions as F

from skywatch.plans import models, monitor, telemetry
from skywatch.sources.messages import parse_messages


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return models.scored_history(spark, sf001).persist()


def test_every_cleaned_row_is_scored(spark, sf001, scored):
    assert scored.count() == telemetry.clean_states_job(spark, sf001).count()
    assert scored.filter(F.col("anomaly_score").isNull()).count() == 0
    assert scored.filter(F.col("is_anomaly") != (F.col("anomaly_score") < 0)).count() == 0


def test_alert_rows_counts_and_severity(spark, sf001, scored):
    alerts = models.alert_rows_job(spark, sf001)
    rule_rows = scored.filter("rule_based_anomaly").count()
    assert alerts.filter("rule_based_anomaly").count() == rule_rows
    assert alerts.filter("NOT rule_based_anomaly AND anomaly_score >= 0").count() == 0
    per_batch = monitor.alert_counts_by_batch_job(spark, sf001)
    rules = scored.filter("rule_based_anomaly").groupBy("batch_id").agg(F.count(F.lit(1)).alias("r"))
    assert per_batch.join(rules, "batch_id", "right").filter(
        F.coalesce(F.col("alerts"), F.lit(0)) < F.col("r")).count() == 0
    severity = models.alert_severity_job(spark, sf001)
    assert severity.filter(~F.col("severity").isin("rule", "model", "none")).count() == 0
    assert severity.filter("severity = 'rule'").count() == rule_rows


def test_flagged_callsigns_cover_rule_hits(spark, sf001, scored):
    flagged = monitor.flagged_callsigns_job(spark, sf001)
    missing = (scored.filter("rule_based_anomaly AND callsign IS NOT NULL").select("callsign").distinct()
               .join(flagged, "callsign", "left_anti"))
    assert missing.count() == 0


def test_training_scores_and_calibrated_share(spark, sf001):
    scores = models.anomaly_scores_job(spark, sf001).toPandas()
    offset = models.calibrate_threshold_job(spark, sf001).first()["offset"]
    raw = scores["anomaly_score"] + offset
    assert ((raw >= -1) & (raw < 0)).all()
    assert abs(scores["is_anomaly"].mean() - 0.05) <= 0.02
    report = models.training_report_job(spark, sf001).collect()
    assert [r["position"] for r in report] == list(range(6))
    assert abs(report[0]["flagged_pct"] - 5.0) <= 2.0
    approx = models.approx_calibrate_threshold_job(spark, sf001).first()["offset"]
    share = (scores["anomaly_score"] + offset < approx).mean()
    assert 0.04 - 1 / len(scores) <= share <= 0.06 + 1 / len(scores)


def test_standardized_features_have_unit_moments(spark, sf001):
    z = models.standardize_features_job(spark, sf001)
    stats = z.agg(*[e for c in z.columns[1:] for e in (F.avg(c), F.stddev_pop(c))]).first()
    for i in range(0, len(stats), 2):
        assert abs(stats[i]) < 1e-9 and abs(stats[i + 1] - 1) < 1e-9


def test_distinct_estimate_within_two_percent(spark, sf001):
    estimate = telemetry.approx_distinct_aircraft_job(spark, sf001).first()
    exact = telemetry.parse_messages_job(spark, sf001).filter("icao24 IS NOT NULL") \
        .select("icao24").distinct().count()
    assert abs(estimate["aircraft_estimate"] - exact) <= 0.02 * exact


def test_published_messages_parse_back_to_decoded_states(spark, sf001):
    published = models.publish_snapshot_messages_job(spark, sf001)
    back = parse_messages(published, carry=("snapshot_id", "state_index"))
    decoded = models.decode_snapshots_job(spark, sf001).drop("fetched_at")
    assert published.count() == decoded.count()
    assert back.exceptAll(decoded.select(*back.columns)).count() == 0
