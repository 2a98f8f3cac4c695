"""The cleaning steps of a raw feed, each usable on its own.

Every function takes a frame of raw feed records (all match columns as text)
and returns a frame; none of them collects data. ``plans.matches`` fuses them
into one pass for the full cleaning job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions import payloads
from pitchside.functions.kickoff import kickoff
from pitchside.functions.numbers import integer_part
from pitchside.functions.seasons import season_parts


def cast_goals(feed: DataFrame) -> DataFrame:
    """Both scores as integers next to their raw text; unreadable scores are null."""
    return feed.select(
        F.col("goals_home").alias("goals_home_text"),
        F.col("goals_away").alias("goals_away_text"),
        integer_part(F.col("goals_home")).alias("goals_home"),
        integer_part(F.col("goals_away")).alias("goals_away"),
    )


def parse_kickoff(feed: DataFrame) -> DataFrame:
    """Raw date and time with the kickoff timestamp they give (UTC wall clock)."""
    return feed.select("date", "time", kickoff(F.col("date"), F.col("time")).alias("kickoff"))


def wrap_json_columns(feed: DataFrame) -> DataFrame:
    """Raw players and events, each wrapped undecoded in a one-field JSON object."""
    return feed.select(
        "players", "events",
        payloads.wrap_json(F.col("players"), "players").alias("players_json"),
        payloads.wrap_json(F.col("events"), "events").alias("events_json"),
    )


def split_season(feed: DataFrame) -> DataFrame:
    """Season text split by position into league, start year and end year."""
    league, start, end = season_parts(F.col("season"))
    return feed.select(
        "season", league.alias("league"), start.alias("season_start_year"), end.alias("season_end_year")
    )


def repair_json_columns(feed: DataFrame) -> DataFrame:
    """Home and away payloads next to their quote-repaired texts."""
    return feed.select(
        "local", "away",
        payloads.repair_quotes(F.col("local")).alias("local_repaired"),
        payloads.repair_quotes(F.col("away")).alias("away_repaired"),
    )


def _with_parsed(feed: DataFrame, sides=("local", "away")) -> DataFrame:
    """Add ``<side>_repaired`` and, in a separate projection, ``<side>_parsed``.

    The parse sits in its own projection so Spark evaluates each from_json once
    even though validation and decoding both read it.
    """
    repaired = feed.select(
        "*", *[payloads.repair_quotes(F.col(s)).alias(f"{s}_repaired") for s in sides]
    )
    return repaired.select(
        "*", *[payloads.parse_object(F.col(f"{s}_repaired")).alias(f"{s}_parsed") for s in sides]
    )


def validate_json_columns(feed: DataFrame) -> DataFrame:
    """Repaired payloads and their validated form: the text itself or '{}'."""
    parsed = _with_parsed(feed.select("local", "away"))
    return parsed.select(
        "local_repaired", "away_repaired",
        *[
            payloads.validated_text(F.col(f"{s}_repaired"), F.col(f"{s}_parsed")).alias(f"{s}_valid")
            for s in ("local", "away")
        ],
    )


def parse_stat_maps(feed: DataFrame) -> DataFrame:
    """Raw payloads and their decoded string maps (empty when missing or rejected)."""
    parsed = _with_parsed(feed.select("local", "away"))
    return parsed.select(
        "local", "away",
        *[
            payloads.stat_map(F.col(f"{s}_repaired"), F.col(f"{s}_parsed")).alias(f"{s}_map")
            for s in ("local", "away")
        ],
    )


def payload_outcome(raw: Column, repaired: Column, parsed: Column) -> Column:
    """'missing', 'rejected', 'empty' or 'accepted' for one side's payload."""
    valid = payloads.is_object_text(repaired, parsed)
    return (
        F.when(raw.isNull(), "missing")
        .when(~valid, "rejected")
        .when(F.size(parsed) == 0, "empty")
        .otherwise("accepted")
    )


def matchday_dates(feed: DataFrame) -> DataFrame:
    """Earliest readable kickoff and row count per exact (season, matchday) pair.

    An aggregate with map-side partial results: a matchday holding a large
    share of the rows is combined per partition before the shuffle.
    """
    return (
        feed.select("season", "competition_day", kickoff(F.col("date"), F.col("time")).alias("kickoff"))
        .groupBy("season", "competition_day")
        .agg(F.min("kickoff").alias("competition_date"), F.count(F.lit(1)).alias("matches"))
    )


def impute_kickoff(feed: DataFrame) -> DataFrame:
    """Kickoff of rows with season and matchday, missing ones filled from their matchday."""
    keyed = feed.where(F.col("season").isNotNull() & F.col("competition_day").isNotNull())
    rows = keyed.select(
        "season", "competition_day", "team_home", "team_away",
        kickoff(F.col("date"), F.col("time")).alias("kickoff"),
    )
    dates = (
        rows.where(F.col("kickoff").isNotNull())
        .groupBy("season", "competition_day")
        .agg(F.min("kickoff").alias("competition_date"))
    )
    filled = rows.join(dates, ["season", "competition_day"], "left")
    return filled.select(
        "season", "competition_day", "team_home", "team_away", "kickoff",
        F.coalesce("kickoff", "competition_date").alias("kickoff_filled"),
        (F.col("kickoff").isNull() & F.col("competition_date").isNotNull()).alias("imputed"),
    )
