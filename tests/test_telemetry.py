"""Parsing, cleaning and traffic statistics against DuckDB statements of the same results."""

import pytest

from skywatch.plans import expected_sql as sql
from skywatch.plans import telemetry
from tests.oracle import assert_same_rows

CASES = [
    (telemetry.parse_messages_job, sql.PARSE_MESSAGES_SQL),
    (telemetry.clean_states_job, sql.CLEAN_STATES_SQL),
    (telemetry.country_stats_job, sql.COUNTRY_STATS_SQL),
    (telemetry.rank_countries_job, sql.RANK_COUNTRIES_SQL),
    (telemetry.window_stats_job, sql.WINDOW_STATS_SQL),
    (telemetry.impute_features_job, sql.IMPUTE_FEATURES_SQL),
    (telemetry.rule_flags_job, sql.RULE_FLAGS_SQL),
    (telemetry.rule_hits_by_country_job, sql.RULE_HITS_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, statement):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), folder, statement) > 0
