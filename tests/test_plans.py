"""Plan shape: pruning and pushdown reach the scan, no Python in the cleaning path, few shuffles."""

import os
import re

import pytest

from pitchside import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan):
    return [m.group(1) for m in re.finditer(r"ReadSchema: struct<([^>\n]*)>", plan)]


def test_projection_reaches_the_scan(spark, folder):
    plan = _plan(jobs.cast_goals_job(spark, folder))
    assert _read_schemas(plan) == ["goals_home:string,goals_away:string"]


def test_cleaning_filters_are_pushed_down(spark, folder):
    from pitchside.plans.matches import prepare_matches, team_stats

    df = team_stats(prepare_matches(jobs._feed(spark, folder)))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(season), IsNotNull(competition_day)]" in text


def test_team_stats_is_jvm_only_with_one_full_row_shuffle(spark, folder):
    from pitchside.plans.matches import prepare_matches, team_stats

    text = _plan(team_stats(prepare_matches(jobs._feed(spark, folder))))
    assert "Python" not in text
    # shuffles: the full-row copy count (read by both expansion branches) and the
    # spreading of very large copy groups; matchday dates are not needed and pruned away
    keys = {re.sub(r"#\d+", "", k) for k in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)}
    assert {k.split(",")[0] for k in keys} == {"season", "_content_hash"}


def test_matchday_dates_read_four_columns(spark, folder):
    from pitchside.plans.matches import prepare_matches

    text = prepare_matches(jobs._feed(spark, folder))._jdf.queryExecution().executedPlan().toString()
    assert "season:string,competition_day:string,date:string,time:string" in _read_schemas(text)


def test_top_k_ranks_within_salted_buckets_first(spark, folder):
    text = _plan(jobs.biggest_wins_top10_job(spark, folder))
    windows = re.findall(r"windowspecdefinition\(([^,]+), ([^,]+),", text)
    assert any("_bucket" in w[1] for w in windows)
