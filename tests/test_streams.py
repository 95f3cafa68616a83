"""Streaming jobs and stored-output readers against DuckDB statements of the same results."""

import pytest

from skywatch.plans import monitor, streams, telemetry
from skywatch.plans import expected_sql as sql
from skywatch.sources import tables
from tests.oracle import assert_same_rows

CASES = [
    (streams.ingest_position_stream_job, sql.CLEAN_STATES_SQL),
    (streams.country_traffic_stream_job, sql.RANK_COUNTRIES_SQL),
    (streams.traffic_windows_stream_job, sql.TRAFFIC_WINDOWS_STREAM_SQL),
    (streams.watermark_dropped_rows_job, sql.WATERMARK_DROPPED_ROWS_SQL),
    (streams.traffic_trend_job, sql.TRAFFIC_TREND_SQL),
    (streams.read_recent_flights_job, sql.READ_RECENT_FLIGHTS_SQL),
    (monitor.map_center_job, sql.MAP_CENTER_SQL),
    (monitor.top_countries_job, sql.TOP_COUNTRIES_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, statement):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), folder, statement) > 0


def test_trend_is_ordered(spark, sf001):
    starts = [r["window_start"] for r in streams.traffic_trend_job(spark, sf001).collect()]
    assert starts == sorted(starts)


def test_stream_reads_a_table_stored_as_a_folder_of_files(spark, sf0001, tmp_path):
    table = f"{tables.POSITION_MESSAGES}.parquet"
    spark.read.parquet(f"{sf0001}/{table}").repartition(3).write.parquet(f"{tmp_path}/{table}")
    ranked = [r.asDict() for r in streams.country_traffic_stream_job(spark, str(tmp_path)).orderBy("rank_position").collect()]
    expected = telemetry.rank_countries_job(spark, sf0001).orderBy("rank_position").collect()
    assert ranked == [r.asDict() for r in expected] and ranked
