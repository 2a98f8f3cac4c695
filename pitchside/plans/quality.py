"""Feed quality: problem rows, per-season and per-file audits, payload and name checks.

Most audits first collapse exact repeats into one row with a copy count, so
per-row checks (regexes, JSON parses) run once per distinct record and counts
are weighted by copies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitchside.functions import payloads
from pitchside.functions.kickoff import kickoff
from pitchside.functions.numbers import integer_part
from pitchside.functions.seasons import season_parts
from pitchside.operators.cleaning import payload_outcome
from pitchside.operators.keys import COPIES, count_copies
from pitchside.operators.records import NON_KEY_COLUMNS, latest_match_records
from pitchside.schema import FEED_COLUMNS, NATURAL_KEY

REASONS = [
    "null_season", "null_matchday", "bad_season", "missing_kickoff", "bad_kickoff", "bad_goals",
    "rejected_local", "rejected_away",
]


def _bad_goal(text: Column) -> Column:
    return text.isNotNull() & integer_part(text).isNull()


def _rejected(text: Column) -> Column:
    accepted = payloads.once(payloads.repair_quotes(text), lambda r: payloads.is_object_text(r, payloads.parse_object(r)))
    return text.isNotNull() & ~accepted


def reason_flags(df: DataFrame) -> list[Column]:
    """One boolean column per problem reason, named after it."""
    _, start, end = season_parts(F.col("season"))
    return [
        F.col("season").isNull().alias("null_season"),
        F.col("competition_day").isNull().alias("null_matchday"),
        (F.col("season").isNotNull() & (start.isNull() | end.isNull())).alias("bad_season"),
        (F.col("date").isNull() | F.col("time").isNull()).alias("missing_kickoff"),
        (F.col("date").isNotNull() & F.col("time").isNotNull()
         & kickoff(F.col("date"), F.col("time")).isNull()).alias("bad_kickoff"),
        (_bad_goal(F.col("goals_home")) | _bad_goal(F.col("goals_away"))).alias("bad_goals"),
        _rejected(F.col("local")).alias("rejected_local"),
        _rejected(F.col("away")).alias("rejected_away"),
    ]


def _reasons_array() -> Column:
    return F.filter(
        F.array(*[F.when(F.col(f"_r_{r}"), F.lit(r)) for r in REASONS]), lambda x: x.isNotNull()
    )


def quarantine_feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows with a problem, one row per row and reason (repeats repeat)."""
    # for a plain explode, Spark would check every row a second time, to leave out those without reasons beforehand
    flagged = feed.select(*FEED_COLUMNS, *[c.alias(f"_r_{r}") for c, r in zip(reason_flags(feed), REASONS)])
    return flagged.select(*FEED_COLUMNS, F.explode_outer(_reasons_array()).alias("reason")).where("reason IS NOT NULL")


def fit_for_cleaning(feed: DataFrame) -> DataFrame:
    """Rows that cleaning keeps (season and matchday present), whatever other problems they carry."""
    return feed.where(F.col("season").isNotNull() & F.col("competition_day").isNotNull())


def _distinct_with_reasons(feed: DataFrame) -> DataFrame:
    counted = count_copies(feed.select(*FEED_COLUMNS))
    return counted.select(*FEED_COLUMNS, COPIES, *reason_flags(counted))


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Rows, distinct rows and rows per problem reason for every season text."""
    rows = _distinct_with_reasons(feed)
    return rows.groupBy("season").agg(
        F.sum(COPIES).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(F.when(F.col(r), F.col(COPIES)).otherwise(0)).alias(r) for r in REASONS],
    )


def feed_file_summary(feed: DataFrame) -> DataFrame:
    """Records, repeats, distinct matches, problem rows and arrival span per delivered file."""
    rows = _distinct_with_reasons(feed)
    problem = F.greatest(*[F.col(r) for r in REASONS])
    return rows.groupBy("source_file").agg(
        F.sum(COPIES).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.struct(*NATURAL_KEY)).alias("matches"),
        F.sum(F.when(problem, F.col(COPIES)).otherwise(0)).alias("problem_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def season_format_anomalies(feed: DataFrame) -> DataFrame:
    """Season texts that break the league-startYear-endYear form, with the problem and row count."""
    counts = feed.where(F.col("season").isNotNull()).groupBy("season").agg(F.count(F.lit(1)).alias("rows"))
    tokens = F.split(F.col("season"), "-")

    def year(i):
        return F.get(tokens, i)

    problem = (
        F.when(F.size(tokens) != 3, "token_count")
        .when(~(year(1).rlike(r"^[0-9]{4}\z") & year(2).rlike(r"^[0-9]{4}\z")), "bad_year")
        .when(year(2).cast("int") != year(1).cast("int") + 1, "year_gap")
    )
    return counts.select("season", problem.alias("problem"), "rows").where(F.col("problem").isNotNull())


def _lag_micros(feed: DataFrame) -> Column:
    return F.unix_micros("received_at") - F.unix_micros(kickoff(F.col("date"), F.col("time")))


def late_arrival_report(feed: DataFrame, late_days: int = 7) -> DataFrame:
    """How late records arrive after kickoff per league season; records over ``late_days`` are late."""
    league, start, _ = season_parts(F.col("season"))
    rows = feed.select(league.alias("league"), start.alias("season_start_year"), _lag_micros(feed).alias("lag"))
    return rows.groupBy("league", "season_start_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("lag").alias("with_kickoff"),
        F.count_if(F.col("lag") > F.lit(late_days * 86_400_000_000)).alias("late"),
        (F.max("lag") / F.lit(86_400_000_000.0)).alias("max_lag_days"),
        (F.avg("lag") / F.lit(3_600_000_000.0)).alias("mean_lag_hours"),
    )


def arrival_lag_quantiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival lag in hours per league.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is
    at most n / accuracy.
    """
    league, _, _ = season_parts(F.col("season"))
    rows = feed.select(league.alias("league"), (_lag_micros(feed) / F.lit(3_600_000_000.0)).alias("lag_hours"))
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy)
    agg = rows.where(F.col("lag_hours").isNotNull()).groupBy("league").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("league", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def _side_texts(feed: DataFrame) -> DataFrame:
    """Distinct (side, payload text) pairs with their row counts."""
    sides = feed.select(F.inline(F.array(
        F.struct(F.lit("local").alias("side"), F.col("local").alias("text")),
        F.struct(F.lit("away").alias("side"), F.col("away").alias("text")),
    )))
    counted = sides.groupBy("side", "text").agg(F.count(F.lit(1)).alias("rows"))
    repaired = counted.select("*", payloads.repair_quotes(F.col("text")).alias("repaired"))
    return repaired.select("*", payloads.parse_object(F.col("repaired")).alias("parsed"))


def payload_rejection_summary(feed: DataFrame) -> DataFrame:
    """Payloads per side that are missing, rejected, accepted empty or accepted with values."""
    texts = _side_texts(feed)
    outcome = payload_outcome(F.col("text"), F.col("repaired"), F.col("parsed"))
    return texts.select("side", outcome.alias("outcome"), "rows").groupBy("side", "outcome").agg(
        F.sum("rows").alias("rows")
    )


def payload_key_inventory(feed: DataFrame) -> DataFrame:
    """Statistic names per side with how often they appear, are null, and their distinct values."""
    texts = _side_texts(feed)
    maps = texts.select("side", "rows", payloads.stat_map(F.col("repaired"), F.col("parsed")).alias("m"))
    # for a plain explode, Spark would also decode the text of every single row, to leave out empty maps beforehand
    entries = maps.select("side", "rows", F.explode_outer("m").alias("key", "value")).where("key IS NOT NULL")
    return entries.groupBy("side", "key").agg(
        F.sum("rows").alias("payloads"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("null_values"),
        F.count_distinct("value").alias("distinct_values"),
    )


def _team_names(feed: DataFrame) -> DataFrame:
    names = feed.select(F.explode(F.array("team_home", "team_away")).alias("name"))
    return names.where(F.col("name").isNotNull())


@F.pandas_udf(StringType())
def normal_name(names):
    """NFKC form, Unicode lower case, trimmed, inner white space runs collapsed to one space."""
    import re
    import unicodedata

    return names.map(lambda s: re.sub(r"\s+", " ", unicodedata.normalize("NFKC", s).lower().strip()))


def team_name_variants(feed: DataFrame) -> DataFrame:
    """Normal name forms written in two or more raw ways, with the variants and occurrences.

    Names are counted first, so the Python normalisation runs once per distinct name.
    """
    counted = _team_names(feed).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    normal = counted.select("name", "n", normal_name(F.col("name")).alias("normal_name"))
    grouped = normal.groupBy("normal_name").agg(
        F.array_sort(F.collect_list("name")).alias("variants"), F.sum("n").alias("occurrences")
    )
    return grouped.where(F.size("variants") >= 2)


def club_spellings(feed: DataFrame) -> DataFrame:
    """Every raw team ``name`` with its club's ``spelling``.

    Names with the same normal form are one club. It is spelled the way that
    occurs most often, the least in binary order among equals.
    """
    counted = _team_names(feed).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    normal = counted.select("name", "n", normal_name(F.col("name")).alias("normal_name"))
    best = normal.groupBy("normal_name").agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("spelling"))
    return normal.join(best, "normal_name").select("name", "spelling")


def unify_team_names(feed: DataFrame, spellings: DataFrame) -> DataFrame:
    """Current match records under one spelling per club, with the number of team pairs ``merged`` into each.

    ``spellings`` has each raw ``name`` once with its ``spelling``; null names
    stay null. The latest version per raw key is taken first. It holds each raw
    pair of names once, and re-sends need not pass through the joins.
    """
    renamed = latest_match_records(feed)
    for side in ("team_home", "team_away"):
        clubs = spellings.select(F.col("name").alias(side), F.col("spelling").alias("_spelling"))
        renamed = renamed.join(clubs, side, "left").withColumn(side, F.col("_spelling")).drop("_spelling")
    version = F.struct("received_at", "source_file", *NON_KEY_COLUMNS)
    latest = renamed.groupBy(*NATURAL_KEY).agg(F.max(version).alias("_latest"), F.count(F.lit(1)).alias("merged"))
    return latest.select(*NATURAL_KEY, "_latest.*", "merged").select(*FEED_COLUMNS, "merged")


def heavy_hitter_teams(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Team names making up at least ``share`` of all team-name occurrences, with their counts.

    Counts are exact: a distributed aggregate with map-side combining, then a
    threshold taken from the sum of those counts through a scalar subquery
    (which reads the same aggregate, not the feed again).
    """
    counts = _team_names(feed).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return counts.where(F.col("n") >= F.lit(share) * total.scalar()).select(
        F.col("name").alias("team"), F.col("n").cast("double").alias("estimated_count")
    )


def approx_distinct_teams(current: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact matches and a HyperLogLog++ estimate of distinct team names per league."""
    sides = current.select(
        "league",
        F.inline(F.array(
            F.struct(F.lit(True).alias("is_home"), F.col("team_home").alias("team")),
            F.struct(F.lit(False).alias("is_home"), F.col("team_away").alias("team")),
        )),
    )
    return sides.groupBy("league").agg(
        F.count_if("is_home").alias("matches"),
        F.approx_count_distinct("team", relative_error).cast("double").alias("teams_estimate"),
    )


def _deletion_variants(name: Column) -> Column:
    """The name and every string made from it by deleting one or two characters."""
    def drop(s, i):
        return F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1))

    ones = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: drop(name, i))
    twos = F.flatten(F.transform(ones, lambda v: F.transform(F.sequence(F.lit(1), F.greatest(F.length(v), F.lit(1))), lambda j: drop(v, j))))
    return F.array_distinct(F.concat(F.array(name), ones, twos))


def similar_team_names(current: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of different team names in one league within two edits (Levenshtein over code points).

    Exact without comparing all pairs: two names within two edits share a
    string obtained by deleting at most two characters from each, so names are
    joined on those deletion variants and the candidates verified.
    """
    names = (
        current.select("league", F.explode(F.array("team_home", "team_away")).alias("name"))
        .where(F.col("name").isNotNull()).distinct()
    )
    variants = names.select("league", "name", F.explode(_deletion_variants(F.col("name"))).alias("variant"))
    a, b = variants.alias("a"), variants.alias("b")
    cand = a.join(
        b, F.col("a.league").eqNullSafe(F.col("b.league")) & (F.col("a.variant") == F.col("b.variant"))
        & (F.col("a.name") < F.col("b.name")),
    ).select(F.col("a.league").alias("league"), F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b")).distinct()
    dist = F.levenshtein("name_a", "name_b")
    return cand.select("league", "name_a", "name_b", dist.alias("distance")).where(
        (F.col("distance") >= 1) & (F.col("distance") <= max_distance)
    )
