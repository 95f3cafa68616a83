"""Snapshot decoding and training preparation against DuckDB statements of the same results."""

import pytest

from skywatch.plans import models
from skywatch.plans import expected_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (models.decode_snapshots_job, sql.DECODE_SNAPSHOTS_SQL),
    (models.distinct_aircraft_job, sql.DISTINCT_AIRCRAFT_SQL),
    (models.training_filter_job, sql.TRAINING_FILTER_SQL),
    (models.latest_per_aircraft_job, sql.LATEST_PER_AIRCRAFT_SQL),
    (models.training_funnel_job, sql.TRAINING_FUNNEL_SQL),
    (models.fit_scaler_job, sql.FIT_SCALER_SQL),
    (models.standardize_features_job, sql.STANDARDIZE_FEATURES_SQL),
    (models.collect_baseline_job, sql.COLLECT_BASELINE_SQL),
    (models.prepare_training_set_job, sql.PREPARE_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, statement):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), folder, statement) > 0
