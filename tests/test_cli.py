"""The command-line entry point."""

from skywatch.__main__ import available_jobs, main


def test_lists_and_runs_a_job(spark, sf0001, capsys, tmp_path):
    assert {"country_stats", "dashboard_kpis", "score_position_stream", "flight_tracks"} <= set(available_jobs())
    assert main(["--list"]) == 0
    assert "rank_countries" in capsys.readouterr().out
    assert main(["rank_countries", sf0001, "--show", "2"]) == 0
    assert "rank_position" in capsys.readouterr().out
    out = str(tmp_path / "countries")
    assert main(["country_stats", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
