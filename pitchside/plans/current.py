"""Current matches and each team's result in them.

Current matches are the latest version of every match (see
``operators.records.latest_match_records``) cleaned by ``prepare_matches``.
Since there is one row per natural key, the copy count is skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.records import latest_match_records
from pitchside.plans.matches import prepare_matches

RESULT_COLUMNS = [
    "match_id", "side", "league", "season_start_year", "season_end_year", "competition_day",
    "kickoff", "team", "opponent", "goals_for", "goals_against", "result", "points",
]


def current_matches(feed: DataFrame) -> DataFrame:
    """Cleaned latest version of every match (one row per natural key with season and matchday)."""
    return prepare_matches(latest_match_records(feed), distinct_rows=True)


def result_letter(goals_for, goals_against):
    return F.when(goals_for > goals_against, "W").when(goals_for == goals_against, "D").otherwise("L")


def team_match_results(current: DataFrame) -> DataFrame:
    """Two rows per current match, one from each team's point of view."""

    def side(name, team, opponent, gf, ga):
        return F.struct(
            F.col("id").alias("match_id"), F.lit(name).alias("side"), "league", "season_start_year",
            "season_end_year", "competition_day", F.col("date").alias("kickoff"),
            F.col(team).alias("team"), F.col(opponent).alias("opponent"),
            F.col(gf).alias("goals_for"), F.col(ga).alias("goals_against"),
        )

    both = current.select(F.inline(F.array(
        side("home", "team_home", "team_away", "goals_home", "goals_away"),
        side("away", "team_away", "team_home", "goals_away", "goals_home"),
    )))
    letter = result_letter(F.col("goals_for"), F.col("goals_against"))
    return both.select(
        "*", letter.alias("result"),
        F.when(letter == "W", 3).when(letter == "D", 1).otherwise(0).alias("points"),
    ).select(*RESULT_COLUMNS)


def home_results(current: DataFrame) -> DataFrame:
    """The home rows of ``team_match_results``: one per current match, without the fan-out."""
    return current.select(
        F.col("id").alias("match_id"), "league", "season_start_year", "season_end_year", "competition_day",
        F.col("date").alias("kickoff"), "team_home", "team_away", "goals_home", "goals_away",
        result_letter(F.col("goals_home"), F.col("goals_away")).alias("result"),
    )
