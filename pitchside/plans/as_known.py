"""League tables as they stood at each month's end, from the records known by then."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.numbers import integer_part
from pitchside.functions.seasons import season_parts
from pitchside.plans.current import result_letter

LS = ["league", "season_start_year"]
COUNTS = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "points"]


def month_end(instant: Column) -> Column:
    """First instant of the next calendar month in UTC, whatever the session's time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))
    return F.timestamp_seconds(F.unix_date(F.add_months(F.trunc(day, "month"), 1)) * 86_400)


def standings_as_known(history: DataFrame) -> DataFrame:
    """Every league table at the end of each month in which one of its records arrived or changed.

    ``history`` has the versions of every match with the time they were valid.
    A table counts each match's last version received before ``as_of``, and no
    deleted ones. Later records never change it.

    A version adds its result to the table of the month it arrived in and takes
    it back in the month its successor did. Running sums over these changes give
    all tables, so no match is repeated for every table that counts it. The sums
    are made before they are spread over the tables: a league season can have
    very many teams and months, so nothing is gathered by team after that.
    """
    league, start, _ = season_parts(F.col("season"))
    versions = history.where(F.col("season").isNotNull() & F.col("competition_day").isNotNull()).select(
        league.alias("league"), start.alias("season_start_year"), "team_home", "team_away", "deleted",
        *[F.coalesce(integer_part(F.col(c)), F.lit(0)).alias(c) for c in ("goals_home", "goals_away")],
        month_end(F.col("valid_from")).alias("added"), month_end(F.col("valid_to")).alias("removed"))
    change = lambda as_of, sign: F.struct(F.col(as_of).alias("as_of"), F.lit(sign).alias("sign"))
    side = lambda team, goals, against: F.struct(F.col(team).alias("team"), F.col(goals).alias("goals_for"), F.col(against).alias("goals_against"))
    # versions replaced within their month are in no table
    changes = versions.where(~F.col("deleted") & ~F.col("added").eqNullSafe(F.col("removed"))).select(
        *LS, F.explode(F.array(side("team_home", "goals_home", "goals_away"), side("team_away", "goals_away", "goals_home"))).alias("side"),
        F.array(change("added", 1), change("removed", -1)).alias("changes"))
    changes = changes.select(*LS, "side.*", F.inline("changes")).where("as_of IS NOT NULL")
    result = result_letter(F.col("goals_for"), F.col("goals_against"))
    counted = changes.select(
        *LS, "team", "as_of", F.col("sign").alias("played"), *[(F.col("sign") * (result == letter).cast("int")).alias(name) for name, letter in (("won", "W"), ("drawn", "D"), ("lost", "L"))],
        (F.col("sign") * F.col("goals_for")).alias("goals_for"), (F.col("sign") * F.col("goals_against")).alias("goals_against"))
    monthly = counted.withColumn("points", 3 * F.col("won") + F.col("drawn")).groupBy(*LS, "team", "as_of").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS])

    # a team's totals stand in every table of its league season until they change again
    in_order = Window.partitionBy(*LS, "team").orderBy("as_of")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    totals = monthly.select(
        *LS, "team", F.col("as_of").alias("since"), F.lead("as_of").over(in_order).alias("until"),
        *[F.sum(c).over(so_far).alias(c) for c in COUNTS]).where("played > 0")
    tables = versions.select(*LS, F.col("added").alias("as_of")).distinct()
    s, t = totals.alias("s"), tables.alias("t")
    standing = s.join(t, [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in LS] + [F.expr("as_of >= since AND (until IS NULL OR as_of < until)")])
    standing = standing.select("as_of", "s.*").drop("since", "until")
    standing = standing.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    order = Window.partitionBy("as_of", *LS).orderBy(F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"))
    return standing.select(
        "as_of", *LS, "team", *COUNTS[:6], "goal_diff", "points", F.rank().over(order).alias("position"))
