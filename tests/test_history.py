"""Position history, flights, incidents, alerts and rejected messages against statements of the same results."""

import pytest

from skywatch.plans import expected_sql as sql
from skywatch.plans import history, streams
from tests.oracle import assert_same_rows

CASES = [
    (history.position_history_job, sql.POSITION_HISTORY_SQL),
    (history.flight_tracks_job, sql.FLIGHT_TRACKS_SQL),
    (history.safety_incidents_job, sql.SAFETY_INCIDENTS_SQL),
    (history.quarantine_messages_job, sql.QUARANTINE_MESSAGES_SQL),
    (history.position_jumps_job, sql.POSITION_JUMPS_SQL),
    (history.close_encounters_job, sql.CLOSE_ENCOUNTERS_SQL),
    (history.flight_legs_job, sql.FLIGHT_LEGS_SQL),
    (streams.lost_contact_stream_job, sql.LOST_CONTACT_STREAM_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, statement):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), folder, statement) > 0
