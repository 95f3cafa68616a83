"""Physical plans keep the properties the jobs rely on at scale."""

import os

from skywatch.plans import models, monitor, telemetry


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_stats_aggregates_before_the_shuffle(spark, sf0001):
    plan = plan_of(telemetry.country_stats_job(spark, sf0001))
    assert "partial_count" in plan and "partial_avg" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "payload" in scan and "topic_offset" not in scan


def test_latest_per_aircraft_limits_groups_before_the_shuffle(spark, sf0001):
    plan = plan_of(models.latest_per_aircraft_job(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_explore_limits_each_refresh_before_the_shuffle(spark, sf0001):
    plan = plan_of(monitor.explore_flights_job(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


def test_top_k_views_use_a_distributed_top_k(spark, sf0001):
    plan = plan_of(monitor.anomaly_feed_job(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_current_view_reads_only_its_own_time_span(spark, sf0001):
    plan = plan_of(monitor.top_countries_job(spark, sf0001))
    assert "GreaterThanOrEqual(broker_time" in plan and "LessThan(broker_t" in plan


def test_rule_hits_stay_in_generated_code(spark, sf0001):
    plan = plan_of(telemetry.rule_hits_by_country_job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_job_pairs_every_row_with_every_row(spark, sf0001):
    from skywatch.plans import streams

    jobs = [telemetry.rank_countries_job, telemetry.window_stats_job, models.collect_baseline_job,
            models.prepare_training_set_job, models.detect_anomalies_job, monitor.dashboard_kpis_job,
            monitor.kpi_deltas_job, monitor.mark_flagged_job, monitor.search_country_job,
            monitor.explore_flights_job, monitor.flagged_feed_job, monitor.top_countries_job,
            streams.watermark_dropped_rows_job, streams.traffic_windows_stream_job]
    for job in jobs:
        plan = plan_of(job(spark, sf0001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_parsed_messages_are_not_taken_for_a_small_table(spark, sf001):
    from skywatch.plans import telemetry

    rows = telemetry.cleaned_messages(spark, sf001).select("topic_partition", "topic_offset", "icao24", "processing_time")
    landed = os.path.getsize(f"{sf001}/position_messages.parquet")
    assert rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > landed / 10


def test_searched_observations_are_not_taken_for_a_small_table(spark, sf001):
    landed = os.path.getsize(f"{sf001}/position_messages.parquet")
    rows = monitor._cleaned(spark, sf001)
    assert rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > landed / 4


def test_search_sends_refreshes_to_the_messages(spark, sf0001):
    join = monitor.recent_flights(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    line = next(x for x in join.splitlines() if "Join [processing_time" in x)
    assert "BroadcastHashJoin" in line and "BuildRight" in line
