"""League tables without hindsight, against a replay of the records received by each month's end."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from pitchside import jobs
from pitchside.operators.records import apply_match_updates, latest_match_records, match_version_history
from pitchside.plans.as_known import standings_as_known
from pitchside.plans.current import current_matches, team_match_results
from pitchside.plans.results import league_standings
from pitchside.sources import tables

TABLE = ["league", "season_start_year", "team", "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points", "position"]
HISTORY = (
    "season string, competition_day string, team_home string, team_away string, goals_home string, goals_away string, "
    "deleted boolean, valid_from timestamp, valid_to timestamp")


def test_tables_equal_a_replay(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    feed, updates = tables.match_feed(spark, folder), tables.match_updates(spark, folder)
    found = jobs.standings_as_known_job(spark, folder).cache()
    assert found.count() == found.select("as_of", *TABLE[:3]).distinct().count() > 0
    dates = [r.as_of for r in found.select("as_of").distinct().orderBy("as_of").collect()]
    for as_of in (dates[len(dates) // 2], dates[-1]):
        # the tables of league seasons with a record in the month before as_of, from nothing but what had arrived
        known = lambda df: df.where(F.col("received_at") < F.lit(as_of))
        merged = apply_match_updates(latest_match_records(known(feed)), known(updates))
        rows = merged.select(*[c for c in merged.columns if c not in ("changed_at", "origin")])
        replay = league_standings(team_match_results(current_matches(rows.withColumns({"received_at": F.lit(as_of), "source_file": F.lit("x")}))))
        own = found.where(F.col("as_of") == F.lit(as_of)).select(*TABLE)
        seasons = {(r.league, r.season_start_year) for r in own.select(*TABLE[:2]).distinct().collect()}
        want = {tuple(r) for r in replay.select(*TABLE).collect() if (r.league, r.season_start_year) in seasons}
        assert {tuple(r) for r in own.collect()} == want


def test_late_corrections_change_only_later_tables(spark):
    at = lambda month, day=5: datetime(2016, month, day, tzinfo=timezone.utc)
    match = lambda score, received: ("l-2016-2017", "1", "A", "B", None, None, *score, None, None, None, None, "f", received)
    columns = "season string, competition_day string, team_home string, team_away string, date string, time string, goals_home string, goals_away string, local string, away string, players string, events string"
    feed = spark.createDataFrame([match(("1", "0"), at(9)), match(("1", "1"), at(9, 30)), match(("0", "2"), at(11))], columns + ", source_file string, received_at timestamp")
    gone = [(1, at(12), "delete", "l-2016-2017", "1", "A", "B", *[None] * 8)]
    updates = spark.createDataFrame(gone, "update_id long, received_at timestamp, op string, " + columns)
    found = standings_as_known(match_version_history(feed, updates)).where("team = 'A'").orderBy("as_of")
    assert [(r.month, r.played, r.points, r.goal_diff) for r in found.select(F.month("as_of").alias("month"), "*").collect()] == [(10, 1, 1, 0), (12, 1, 0, -2)]


def test_totals_are_summed_before_they_are_spread_over_the_tables(spark):
    """A league season with very many teams and months must not be gathered by team and table in one task."""
    history = spark.createDataFrame(
        [("l-2016-2017", "1", "A", "B", "1", "0", False, datetime(2016, 9, 5, tzinfo=timezone.utc), None)],
        HISTORY)
    plan = standings_as_known(history)._jdf.queryExecution().optimizedPlan().toString()
    after_join, join, _ = plan.partition("Join ")
    assert join and "Aggregate" not in after_join


def test_totals_stand_until_they_change(spark):
    at = lambda month: datetime(2016, month, 5, tzinfo=timezone.utc)
    version = lambda home, away, since, until=None, deleted=False: (
        "l-2016-2017", "1", home, away, *((None, None) if deleted else ("1", "0")), deleted, at(since), until and at(until))
    history = spark.createDataFrame(
        [version("A", "B", 8, 10), version("A", "B", 10, 11, deleted=True), version("A", "B", 11), version("C", "D", 9), version("C", "E", 12)],
        HISTORY)
    found = {}
    for r in standings_as_known(history).select(F.date_format("as_of", "yyyy-MM").alias("month"), "team", "played").collect():
        found.setdefault(r.month, {})[r.team] = r.played
    assert found == {
        "2016-09": {"A": 1, "B": 1}, "2016-10": {"A": 1, "B": 1, "C": 1, "D": 1}, "2016-11": {"C": 1, "D": 1},
        "2016-12": {"A": 1, "B": 1, "C": 1, "D": 1}, "2017-01": {"A": 1, "B": 1, "C": 2, "D": 1, "E": 1}}
