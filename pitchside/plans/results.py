"""League tables, records and match-result analytics over current matches.

Inputs are ``team_match_results`` (two rows per match) or ``home_results``
(one row per match). Groupings use league and season_start_year, where a null
is its own group. Windows are partitioned at most by league season (and team),
which real competitions bound. Computations over a whole team or league split
their windows: by time bucket with a carry table (``rest_days``), or by hash
bucket with a second round over the few survivors (``biggest_wins_top10``).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LS = ["league", "season_start_year"]


def _count_if(cond):
    return F.count_if(cond)


def league_standings(results: DataFrame) -> DataFrame:
    """Every team's league table line and position per league season (ties share, then skip)."""
    table = results.groupBy(*LS, "team").agg(
        F.count(F.lit(1)).alias("played"),
        _count_if(F.col("result") == "W").alias("won"),
        _count_if(F.col("result") == "D").alias("drawn"),
        _count_if(F.col("result") == "L").alias("lost"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.sum("points").cast("bigint").alias("points"),
    ).withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    order = Window.partitionBy(*LS).orderBy(F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"))
    return table.select(
        *LS, "team", "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points",
        F.rank().over(order).alias("position"),
    )


def standings_by_matchday(results: DataFrame) -> DataFrame:
    """Cumulative record and position of each team after every numbered matchday it played.

    The ranking after matchday m covers every team with a row up to m, so each
    team's totals are carried forward over the league season's matchdays from
    its first one; the carried grid is at most teams x matchdays per league
    season, the same order as the output itself.
    """
    numbered = results.where(F.col("competition_day").rlike(r"^[0-9]+\z")).withColumn(
        "matchday", F.col("competition_day").try_cast("int")
    ).where(F.col("matchday").isNotNull())
    per_day = numbered.groupBy(*LS, "team", "matchday").agg(
        F.count(F.lit(1)).alias("d_played"),
        F.sum("points").cast("bigint").alias("d_points"),
        F.sum("goals_for").cast("bigint").alias("d_gf"),
        F.sum("goals_against").cast("bigint").alias("d_ga"),
    )
    days = per_day.select(*LS, "matchday").distinct()
    first = per_day.groupBy(*LS, "team").agg(F.min("matchday").alias("first_day"))
    # null-safe keys: a hyphenated league code leaves season_start_year null
    f, d = first.alias("f"), days.alias("d")
    grid = f.join(d, [F.col(f"f.{c}").eqNullSafe(F.col(f"d.{c}")) for c in LS], "inner").where(
        F.col("d.matchday") >= F.col("f.first_day")
    ).select(*[F.col(f"f.{c}").alias(c) for c in LS], F.col("f.team").alias("team"), F.col("d.matchday").alias("matchday"))
    # null-safe join keys: league and season may be null
    g, d = grid.alias("g"), per_day.alias("d")
    cond = [F.col(f"g.{c}").eqNullSafe(F.col(f"d.{c}")) for c in LS + ["team", "matchday"]]
    carried = g.join(d, cond, "left").select(
        *[F.col(f"g.{c}").alias(c) for c in LS + ["team", "matchday"]],
        F.col("d.d_played").isNotNull().alias("played_today"),
        *[F.coalesce(F.col(f"d.{c}"), F.lit(0)).alias(c) for c in ("d_played", "d_points", "d_gf", "d_ga")],
    )
    running = Window.partitionBy(*LS, "team").orderBy("matchday").rowsBetween(Window.unboundedPreceding, 0)
    cum = carried.select(
        *LS, "team", "matchday", "played_today",
        F.sum("d_played").over(running).alias("played"),
        F.sum("d_points").over(running).alias("points"),
        F.sum("d_gf").over(running).alias("goals_for"),
        F.sum("d_ga").over(running).alias("goals_against"),
    )
    order = Window.partitionBy(*LS, "matchday").orderBy(
        F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for")
    )
    ranked = cum.withColumn("position", F.rank().over(order))
    return ranked.where("played_today").select(
        *LS, "team", "matchday", *[F.col(c).cast("bigint").alias(c) for c in ("played", "points", "goals_for", "goals_against")],
        "position",
    )


def home_away_split(results: DataFrame) -> DataFrame:
    """Games, points and goals of each team at home and away per league season."""
    def side_sum(side, col):
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(col))), F.lit(0)).cast("bigint")

    return results.groupBy(*LS, "team").agg(
        _count_if(F.col("side") == "home").alias("home_played"),
        side_sum("home", "points").alias("home_points"),
        side_sum("home", "goals_for").alias("home_goals_for"),
        side_sum("home", "goals_against").alias("home_goals_against"),
        _count_if(F.col("side") == "away").alias("away_played"),
        side_sum("away", "points").alias("away_points"),
        side_sum("away", "goals_for").alias("away_goals_for"),
        side_sum("away", "goals_against").alias("away_goals_against"),
    )


def head_to_head(home: DataFrame) -> DataFrame:
    """Meetings of every unordered pair of distinct teams over all leagues and seasons."""
    pairs = home.where(
        F.col("team_home").isNotNull() & F.col("team_away").isNotNull() & (F.col("team_home") != F.col("team_away"))
    ).select(
        F.least("team_home", "team_away").alias("team_a"),
        F.greatest("team_home", "team_away").alias("team_b"),
        F.when(F.col("team_home") < F.col("team_away"), F.col("goals_home")).otherwise(F.col("goals_away")).alias("a_goals"),
        F.when(F.col("team_home") < F.col("team_away"), F.col("goals_away")).otherwise(F.col("goals_home")).alias("b_goals"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        _count_if(F.col("a_goals") > F.col("b_goals")).alias("team_a_wins"),
        _count_if(F.col("a_goals") < F.col("b_goals")).alias("team_b_wins"),
        _count_if(F.col("a_goals") == F.col("b_goals")).alias("draws"),
        F.sum("a_goals").cast("bigint").alias("team_a_goals"),
        F.sum("b_goals").cast("bigint").alias("team_b_goals"),
    )


def home_advantage_by_league(home: DataFrame) -> DataFrame:
    """Shares of home wins, draws and away wins and mean goals per side, per league season."""
    agg = home.groupBy(*LS).agg(
        F.count(F.lit(1)).alias("matches"),
        _count_if(F.col("result") == "W").alias("home_wins"),
        _count_if(F.col("result") == "D").alias("draws"),
        _count_if(F.col("result") == "L").alias("away_wins"),
        F.avg("goals_home").alias("mean_home_goals"),
        F.avg("goals_away").alias("mean_away_goals"),
    )
    return agg.select(
        *LS, "matches", "home_wins", "draws", "away_wins",
        (F.col("home_wins") / F.col("matches")).alias("home_win_share"),
        "mean_home_goals", "mean_away_goals",
    )


def scoreline_frequency(home: DataFrame) -> DataFrame:
    """How often each final score occurs per league, with its share of the league's matches."""
    counts = home.groupBy("league", "goals_home", "goals_away").agg(F.count(F.lit(1)).alias("matches"))
    league_total = F.sum("matches").over(Window.partitionBy("league"))
    return counts.select("league", "goals_home", "goals_away", "matches", (F.col("matches") / league_total).alias("share"))


def _both_teams(current: DataFrame, *extra) -> DataFrame:
    """One row per distinct team name of a current match (home and away), with ``extra`` columns."""
    return current.select(*extra, F.explode(F.array_distinct(F.array("team_home", "team_away"))).alias("team"))


def season_summary(current: DataFrame) -> DataFrame:
    """Matches, goals, teams, matches with statistics and kickoff span per league season."""
    sides = current.select(
        *LS, "date",
        F.inline(F.array(
            F.struct(F.lit(True).alias("is_home"), F.col("team_home").alias("team"),
                     (F.col("goals_home") + F.col("goals_away")).alias("goals"),
                     (F.size("local") > 0).alias("has_stats")),
            F.struct(F.lit(False).alias("is_home"), F.col("team_away").alias("team"),
                     F.lit(0).alias("goals"), F.lit(False).alias("has_stats")),
        )),
    )
    agg = sides.groupBy(*LS).agg(
        _count_if(F.col("is_home")).alias("matches"),
        F.sum("goals").cast("bigint").alias("total_goals"),
        _count_if(F.col("has_stats")).alias("with_stats"),
        F.count_distinct("team").alias("teams"),
        F.min("date").alias("first_kickoff"),
        F.max("date").alias("last_kickoff"),
    )
    return agg.select(
        *LS, "matches", "total_goals", (F.col("total_goals") / F.col("matches")).alias("mean_goals"),
        "with_stats", "teams", "first_kickoff", "last_kickoff",
    )


FORM_ORDER = ["kickoff", "competition_day", "opponent", "side", "goals_for", "goals_against"]


def team_form_last5(results: DataFrame) -> DataFrame:
    """Letters and points of each team's previous five matches in the same league season."""
    rows = results.where(F.col("kickoff").isNotNull())
    prev5 = Window.partitionBy("team", *LS).orderBy(*FORM_ORDER).rowsBetween(-5, -1)
    return rows.select(
        "match_id", "side", "team", *LS, "kickoff",
        F.array_join(F.collect_list("result").over(prev5), "").alias("form"),
        F.coalesce(F.sum("points").over(prev5), F.lit(0)).cast("int").alias("form_points"),
    )


def unbeaten_streaks(results: DataFrame) -> DataFrame:
    """Longest unbeaten and winning runs, and the unbeaten run at the end, per team and league season."""
    rows = results.where(F.col("kickoff").isNotNull())
    ordered = Window.partitionBy("team", *LS).orderBy(*FORM_ORDER)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    runs = rows.select(
        "team", *LS, "result",
        F.sum(F.when(F.col("result") == "L", 1).otherwise(0)).over(upto).alias("loss_run"),
        F.sum(F.when(F.col("result") != "W", 1).otherwise(0)).over(upto).alias("win_run"),
    )
    unbeaten = runs.groupBy("team", *LS, "loss_run").agg(_count_if(F.col("result") != "L").alias("n"))
    winning = runs.groupBy("team", *LS, "win_run").agg(_count_if(F.col("result") == "W").alias("n"))
    last_run = runs.groupBy("team", *LS).agg(F.count(F.lit(1)).alias("matches"), F.max("loss_run").alias("last_loss_run"))
    u = unbeaten.groupBy("team", *LS).agg(F.max("n").alias("longest_unbeaten"))
    final = unbeaten.alias("x").join(
        last_run.alias("y"),
        [F.col(f"x.{c}").eqNullSafe(F.col(f"y.{c}")) for c in ["team"] + LS]
        + [F.col("x.loss_run") == F.col("y.last_loss_run")],
    ).select(*[F.col(f"x.{c}").alias(c) for c in ["team"] + LS], F.col("x.n").alias("final_unbeaten"), "y.matches")
    w = winning.groupBy("team", *LS).agg(F.max("n").alias("longest_winning"))
    keys = ["team"] + LS
    joined = final.join(u, _nse(final, u, keys)).select(*[final[c] for c in keys], "matches", "final_unbeaten", "longest_unbeaten")
    out = joined.join(w, _nse(joined, w, keys)).select(*[joined[c] for c in keys], "matches", "longest_unbeaten", "longest_winning", "final_unbeaten")
    return out.select(
        *LS, "team", "matches", *[F.col(c).cast("int").alias(c) for c in ("longest_unbeaten", "longest_winning", "final_unbeaten")]
    )


def _nse(left, right, keys):
    """Null-safe equality of ``keys`` between two frames."""
    return [left[c].eqNullSafe(right[c]) for c in keys]


def clean_sheets(results: DataFrame) -> DataFrame:
    """Matches without conceding and without scoring per team and league season."""
    return results.groupBy(*LS, "team").agg(
        F.count(F.lit(1)).alias("played"),
        _count_if(F.col("goals_against") == 0).alias("clean_sheets"),
        _count_if(F.col("goals_for") == 0).alias("failed_to_score"),
    )


def biggest_wins_top10(home: DataFrame, top: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``top`` most one-sided matches of every league, ties at the cut included.

    A league may hold a large share of all matches, so ranking is done in two
    rounds: first within (league, hash bucket of the match id), keeping rank <=
    ``top`` (a match's rank within its bucket never exceeds its rank in the
    league, so no candidate is lost), then within each league over those few
    candidates per bucket.
    """
    margin = F.abs(F.col("goals_home") - F.col("goals_away"))
    rows = home.select(
        "*", margin.alias("margin"), (F.col("goals_home") + F.col("goals_away")).alias("total"),
        F.pmod(F.xxhash64("match_id"), F.lit(salt_buckets)).alias("_bucket"),
    )
    order = [F.desc("margin"), F.desc("total"), F.col("kickoff").asc_nulls_last()]
    local = rows.withColumn("_local", F.rank().over(Window.partitionBy("league", "_bucket").orderBy(*order)))
    candidates = local.where(F.col("_local") <= top)
    ranked = candidates.withColumn("rank", F.rank().over(Window.partitionBy("league").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select(
        "league", "rank", "match_id", "season_start_year", "kickoff", "team_home", "team_away",
        "goals_home", "goals_away", "margin",
    )


def rest_days(results: DataFrame, bucket_days: int = 28) -> DataFrame:
    """Days since each team's previous match in any competition.

    A team's whole history would be one window partition, and a few clubs
    appear in a large share of all rows. The timeline is therefore cut into
    buckets of ``bucket_days``: the previous kickoff is looked up within the
    bucket, and for a bucket's first match it comes from the latest kickoff of
    the team's earlier buckets (a per-team table with one row per bucket).
    """
    rows = results.where(F.col("kickoff").isNotNull()).select(
        "match_id", "side", "team", "kickoff", F.unix_micros("kickoff").alias("_t"),
    ).withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_days * 86_400_000_000)))
    earlier = Window.partitionBy("team", "_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_prev_t", F.max("_t").over(earlier))
    buckets = rows.groupBy("team", "_bucket").agg(F.max("_t").alias("_last_t"))
    before = Window.partitionBy("team").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("team", "_bucket", F.max("_last_t").over(before).alias("_carry_t"))
    joined = within.join(carried, [within["team"].eqNullSafe(carried["team"]), within["_bucket"] == carried["_bucket"]], "left")
    prev_t = F.coalesce(F.col("_prev_t"), F.col("_carry_t"))
    return joined.select(
        "match_id", "side", within["team"], "kickoff",
        F.timestamp_micros(prev_t).alias("previous_kickoff"),
        ((F.col("_t") - prev_t) / F.lit(86_400_000_000.0)).alias("rest_days"),
    )


def points_per_game_trend(standings: DataFrame) -> DataFrame:
    """Points per game per team, league and season, with the change from the previous season."""
    cur = standings.where(F.col("season_start_year").isNotNull()).select(
        "league", "season_start_year", "team", (F.col("points") / F.col("played")).alias("ppg")
    )
    prev = cur.select(
        F.col("league").alias("p_league"), (F.col("season_start_year") + 1).alias("p_year"),
        F.col("team").alias("p_team"), F.col("ppg").alias("previous_ppg"),
    )
    joined = cur.join(
        prev,
        [cur["league"].eqNullSafe(prev["p_league"]), cur["season_start_year"] == prev["p_year"],
         cur["team"].eqNullSafe(prev["p_team"])],
        "left",
    )
    return joined.select(
        "league", "season_start_year", "team", "ppg", "previous_ppg", (F.col("ppg") - F.col("previous_ppg")).alias("change")
    )


def tier_movement(results: DataFrame, leagues: DataFrame) -> DataFrame:
    """Each team's division tier per season against its tier the season before."""
    rows = results.where(F.col("season_start_year").isNotNull()).select("team", "season_start_year", "league")
    tiers = rows.join(leagues.select(F.col("code").alias("league"), "tier"), "league", "left")
    per_season = tiers.groupBy("team", "season_start_year").agg(F.min("tier").alias("tier"))
    prev = per_season.select(
        F.col("team").alias("p_team"), (F.col("season_start_year") + 1).alias("p_year"),
        F.col("tier").alias("previous_tier"),
    )
    j = per_season.join(
        prev, [per_season["team"].eqNullSafe(prev["p_team"]), per_season["season_start_year"] == prev["p_year"]], "left"
    )
    movement = (
        F.when(F.col("tier").isNull() | F.col("previous_tier").isNull(), F.lit(None))
        .when(F.col("tier") < F.col("previous_tier"), "up")
        .when(F.col("tier") > F.col("previous_tier"), "down")
        .otherwise("same")
    )
    return j.select("team", "season_start_year", "tier", "previous_tier", movement.alias("movement"))


def league_country_summary(current: DataFrame, leagues: DataFrame) -> DataFrame:
    """Current matches per country and tier of their league (matches of unlisted leagues left out)."""
    listed = current.join(leagues.select(F.col("code").alias("league"), "country", "tier"), "league", "inner")
    agg = listed.groupBy("country", "tier").agg(
        F.count_distinct("league").alias("leagues"),
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("goals_home") + F.col("goals_away")).cast("bigint").alias("total_goals"),
    )
    return agg.select("country", "tier", "leagues", "matches", "total_goals", (F.col("total_goals") / F.col("matches")).alias("mean_goals"))


def unknown_league_codes(current: DataFrame, leagues: DataFrame) -> DataFrame:
    """League codes of current matches that the league list lacks."""
    unknown = current.where(F.col("league").isNotNull()).join(
        leagues.select(F.col("code").alias("league")), "league", "left_anti"
    )
    return unknown.groupBy("league").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("season_start_year").alias("seasons"),
        F.min("date").alias("first_kickoff"),
        F.max("date").alias("last_kickoff"),
    )


def utc_weekday_hour(ts):
    """ISO weekday (1 = Monday) and hour of an instant, both in UTC."""
    secs = F.unix_seconds(ts)
    days = F.floor(secs / 86400)
    return (F.pmod(days + 3, 7) + 1).cast("int"), F.pmod(F.floor(secs / 3600), 24).cast("int")


def kickoff_hour_profile(current: DataFrame) -> DataFrame:
    """Matches per league, weekday and kickoff hour (UTC)."""
    weekday, hour = utc_weekday_hour(F.col("date"))
    return (
        current.where(F.col("date").isNotNull())
        .select("league", weekday.alias("weekday"), hour.alias("hour"))
        .groupBy("league", "weekday", "hour")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def matchday_calendar(current: DataFrame) -> DataFrame:
    """Matches, kickoff span and imputed/unknown kickoffs of every matchday of every league season.

    Expects the ``own_kickoff`` column that ``prepare_matches(..., with_own_kickoff=True)`` adds.
    """
    return current.groupBy(*LS, "competition_day").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("date").alias("first_kickoff"),
        F.max("date").alias("last_kickoff"),
        _count_if(F.col("own_kickoff").isNull() & F.col("date").isNotNull()).alias("imputed"),
        _count_if(F.col("date").isNull()).alias("unknown"),
    )


def round_robin_check(current: DataFrame) -> DataFrame:
    """Teams, matches, and missing or repeated home-away pairings per league season."""
    teams = _both_teams(current, *LS).groupBy(*LS).agg(F.count_distinct("team").alias("teams"))
    matches = current.groupBy(*LS).agg(F.count(F.lit(1)).alias("matches"))
    pairs = (
        current.where(F.col("team_home").isNotNull() & F.col("team_away").isNotNull() & (F.col("team_home") != F.col("team_away")))
        .groupBy(*LS, "team_home", "team_away").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*LS).agg(F.count(F.lit(1)).alias("played_pairs"), _count_if(F.col("n") > 1).alias("repeated"))
    )
    j = matches.join(teams, _nse(matches, teams, LS), "left").select(*[matches[c] for c in LS], "matches", "teams")
    j2 = j.join(pairs, _nse(j, pairs, LS), "left").select(*[j[c] for c in LS], "matches", "teams", "played_pairs", "repeated")
    teams_n = F.coalesce(F.col("teams"), F.lit(0))
    expected = teams_n * (teams_n - 1)
    return j2.select(
        *LS, teams_n.alias("teams"), "matches", expected.alias("expected"),
        (expected - F.coalesce(F.col("played_pairs"), F.lit(0))).alias("missing"),
        F.coalesce(F.col("repeated"), F.lit(0)).alias("repeated"),
    )


def team_directory(current: DataFrame) -> DataFrame:
    """Every team seen in each league with match count, season span and kickoff span."""
    teams = _both_teams(current, "league", "season_start_year", "date").where(F.col("team").isNotNull())
    return teams.groupBy("league", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("season_start_year").alias("first_season"),
        F.max("season_start_year").alias("last_season"),
        F.min("date").alias("first_kickoff"),
        F.max("date").alias("last_kickoff"),
    )
