"""Feature drift against a statement of the same result and a brute-force statistic."""

import pytest

from skywatch.operators.drift import feature_drift
from skywatch.plans import expected_sql as sql
from skywatch.plans import models
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(models.feature_drift_job(spark, folder), folder, sql.FEATURE_DRIFT_SQL) == 6


def drift(spark, train, live):
    frames = [spark.createDataFrame([(v,) for v in side], "velocity double") for side in (train, live)]
    return feature_drift(*frames, features=["velocity"]).first()


def test_statistic_equals_brute_force_and_ignores_repetition(spark):
    train, live = [float(i % 97) for i in range(900)], [0.0] * 50 + [float(i % 130) for i in range(700)]
    expected = max(abs(sum(v <= x for v in train) / len(train) - sum(v <= x for v in live) / len(live))
                   for x in train + live)
    once, twice = drift(spark, train, live), drift(spark, train, live * 2)
    assert once["ks"] == pytest.approx(expected, abs=1e-12)
    assert (once["live_rows"], twice["live_rows"]) == (750, 1500)
    assert twice["ks"] == pytest.approx(once["ks"]) and twice["shift"] == pytest.approx(once["shift"])


def test_empty_sides_give_nulls(spark):
    no_live, no_train = drift(spark, [1.0, 2.0], []), drift(spark, [], [1.0, 3.0])
    assert tuple(no_live)[2:] == (2, 0, None, None, None)
    assert tuple(no_train)[2:] == (0, 2, 2.0, None, None)
    assert tuple(drift(spark, [], []))[2:] == (0, 0, None, None, None)
