"""Cleaning a raw feed into matches, and reshaping matches into team statistics.

``prepare_matches`` is the cleaning job. It types scores and kickoffs, fills a
missing kickoff with the earliest kickoff of the same season and matchday,
repairs and decodes both statistics payloads, splits the season and assigns
ids. ``team_stats`` turns every match with home statistics into one row per
side with the thirteen statistic columns, all kept as text.

Plan shape of ``prepare_matches`` over a feed:

* one aggregate over the full rows counts exact copies (map-side combined),
  so all parsing below runs once per distinct row;
* the matchday dates are a second, narrow aggregate: Spark reads only season,
  matchday, date and time for it and combines partial minima on the map side.
  It is joined back with a plain equi-join, which adaptive execution turns
  into a broadcast when the dates table is small and a skew-split sort-merge
  join when it is not. On current matches (one row per natural key) both
  sides share the latest-version shuffle;
* copies are re-expanded at the end and numbered for their ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions import payloads
from pitchside.functions.kickoff import kickoff
from pitchside.functions.numbers import integer_part
from pitchside.functions.seasons import season_parts
from pitchside.operators import keys
from pitchside.schema import MATCH_COLUMNS, MATCHES_COLUMNS, STAT_KEYS, TEAM_STATS_COLUMNS

SIDES = ("local", "away")


def _check_columns(df: DataFrame, needed: list[str]) -> None:
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"feed lacks match columns: {', '.join(missing)}")


def prepare_matches(feed: DataFrame, *, distinct_rows: bool = False, with_own_kickoff: bool = False,
                    hot_copies: int = keys.HOT_COPIES) -> DataFrame:
    """Cleaned matches: one row per feed row with season and matchday, repeats kept.

    Columns beyond the twelve match columns (such as ``source_file`` and
    ``received_at``) pass through after the cleaned ones. Set
    ``distinct_rows=True`` when no two input rows can be identical, which skips
    the copy count. ``with_own_kickoff=True`` appends ``own_kickoff``, the
    kickoff the row's own date and time give before imputation. Groups of
    more than ``hot_copies`` identical rows are re-created by several tasks.
    """
    _check_columns(feed, MATCH_COLUMNS)
    extra = [c for c in feed.columns if c not in MATCH_COLUMNS]
    keyed = feed.where(F.col("season").isNotNull() & F.col("competition_day").isNotNull())

    if distinct_rows:
        counted = keyed.withColumn(keys.COPIES, F.lit(1).cast("bigint"))
    else:
        counted = keys.count_copies(keyed)

    league, start_year, end_year = season_parts(F.col("season"))
    typed = counted.select(
        "season", "competition_day", "team_home", "team_away", *extra, keys.COPIES,
        kickoff(F.col("date"), F.col("time")).alias("_kickoff"),
        F.coalesce(integer_part(F.col("goals_home")), F.lit(0)).alias("goals_home"),
        F.coalesce(integer_part(F.col("goals_away")), F.lit(0)).alias("goals_away"),
        *[payloads.repair_quotes(F.col(s)).alias(f"_{s}_repaired") for s in SIDES],
        payloads.wrap_json(F.col("players"), "players").alias("players"),
        payloads.wrap_json(F.col("events"), "events").alias("events"),
        keys.content_hash(counted, [c for c in counted.columns if c != keys.COPIES]).alias(keys.CONTENT_HASH),
        league.alias("league"), start_year.alias("season_start_year"), end_year.alias("season_end_year"),
    )
    parsed = typed.select(
        "*", *[payloads.parse_object(F.col(f"_{s}_repaired")).alias(f"_{s}_parsed") for s in SIDES]
    )

    # dates come from the same frame as the rows: for a feed Spark prunes them down to a
    # four-column scan, for current matches both sides share the latest-version shuffle
    dates = (
        parsed.where(F.col("_kickoff").isNotNull())
        .groupBy("season", "competition_day")
        .agg(F.min("_kickoff").alias("_competition_date"))
    )
    filled = parsed.join(dates, ["season", "competition_day"], "left")

    cleaned = filled.select(
        "competition_day",
        F.coalesce("_kickoff", "_competition_date").alias("date"),
        "team_home", "team_away", "goals_home", "goals_away",
        *[payloads.stat_map(F.col(f"_{s}_repaired"), F.col(f"_{s}_parsed")).alias(s) for s in SIDES],
        "players", "events", keys.CONTENT_HASH, keys.COPIES,
        "league", "season_start_year", "season_end_year", *extra,
        *([F.col("_kickoff").alias("own_kickoff")] if with_own_kickoff else []),
    )
    if distinct_rows:
        numbered = cleaned.withColumn("_copy", F.lit(0))
    else:
        numbered = keys.expand_copies(cleaned, hot_copies)
    return numbered.select(
        *[
            keys.match_id(F.col(keys.CONTENT_HASH), F.col("_copy")).alias("id") if c == "id" else F.col(c)
            for c in MATCHES_COLUMNS
        ],
        *extra,
        *(["own_kickoff"] if with_own_kickoff else []),
    )


def match_views(matches: DataFrame) -> dict[str, DataFrame]:
    """The general-info, individual and event views: each is the cleaned table itself."""
    return {"general_info": matches, "individual_stats": matches, "event_stats": matches}


def unpivot_sides(matches: DataFrame) -> DataFrame:
    """Home and away rows of every match whose home map has a key.

    The home-map test and the fan-out are one generator (``inline`` of a null
    array yields nothing), so the decoded maps are not recomputed by a filter
    pushed below the projection.
    """
    sides = F.array(
        F.struct(F.col("id").alias("match_id"), F.lit("home").alias("side"),
                 F.col("team_home").alias("team"), F.col("local").alias("stats")),
        F.struct(F.col("id").alias("match_id"), F.lit("away").alias("side"),
                 F.col("team_away").alias("team"), F.col("away").alias("stats")),
    )
    return matches.select(F.inline(F.when(F.size("local") > 0, sides)))


def widen_stats(sides: DataFrame, keep: tuple[str, ...] = ("side",)) -> DataFrame:
    """Statistics map to thirteen text columns; payload 'match_id'/'team' keys override the real ones."""
    stats = F.col("stats")

    def override(name: str):
        return F.when(F.map_contains_key(stats, name), F.try_element_at(stats, F.lit(name))).otherwise(F.col(name))

    return sides.select(
        *keep,
        override("match_id").alias("match_id"),
        override("team").alias("team"),
        *[F.try_element_at(stats, F.lit(k)).alias(k) for k in STAT_KEYS],
    )


def fill_stat_zeros(wide: DataFrame) -> DataFrame:
    """Missing cards become '0'; missing shot breakdowns become '0' only where shots is known."""
    shots_known = F.col("shots").isNotNull()
    fills = {
        "yellow_cards": F.coalesce("yellow_cards", F.lit("0")),
        "red_cards": F.coalesce("red_cards", F.lit("0")),
        **{k: F.coalesce(F.col(k), F.when(shots_known, F.lit("0"))) for k in
           ("shots_on_goal", "deflected_shots", "shots_out")},
    }
    return wide.select(*[fills[c].alias(c) if c in fills else F.col(c) for c in wide.columns])


def team_stats(matches: DataFrame) -> DataFrame:
    """One row per side of every match with home statistics, thirteen text columns."""
    wide = widen_stats(unpivot_sides(matches), keep=())
    return fill_stat_zeros(wide).select(*TEAM_STATS_COLUMNS)
