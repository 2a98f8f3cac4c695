import os

from pitchside.__main__ import available_jobs, main


def test_runs_a_job_and_writes_it(spark, data_dir, scratch):
    assert "team_stats" in available_jobs() and "stream_team_stats" in available_jobs()
    out = os.path.join(scratch, "standings")
    main(["league_standings", os.path.join(data_dir, "sf0.001"), out, "--format", "csv"])
    written = spark.read.option("header", "true").csv(out)
    assert written.count() > 0 and "position" in written.columns
