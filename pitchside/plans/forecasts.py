"""Forecasts of how seasons end."""

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LS = ["league", "season_start_year"]
FORECAST = "league string, season_start_year int, team string, known_points long, points double, titles double"


def _goals(random: np.random.Generator, means: np.ndarray, draws: int) -> np.ndarray:
    """``draws`` Poisson numbers for each of the ``means``, along the last axis.

    For usual means, even numbers from 0 to 1 are compared with the distribution
    function, which takes a fraction of the time of NumPy's own draws.
    """
    shape = (*means.shape, draws)
    means = means[..., None]
    if means.max() > 30:
        return random.poisson(means, shape)
    even, goals = random.random(shape, dtype="float32"), np.zeros(shape, "int8")
    chance = below = np.exp(-means)
    number = 0
    while (more := even >= below.astype("float32")).any():
        goals += more
        number += 1
        chance = chance * means / number
        below = below + chance
    return goals


def _play(key: tuple, teams: pd.DataFrame, pairs: pd.DataFrame, batches: int, draws: int, at_once: int = 100) -> pd.DataFrame:
    """Draw a league season's open matches: each team's sum of points and titles over ``batches`` of ``draws``."""
    teams = teams.sort_values("team", ignore_index=True)
    place = pd.Index(teams["team"])
    pairs = pairs.sort_values(["team_home", "team_away"])
    # teams without known matches count as average ones
    home, away = place.get_indexer(pairs["team_home"]), place.get_indexer(pairs["team_away"])
    attack, defence = teams["attack"].to_numpy(), teams["defence"].to_numpy()
    goals = teams[["mean_home", "mean_away"]].iloc[0].to_numpy(float) if len(teams) else (0, 0)
    home, away = np.repeat(home, pairs["matches"]), np.repeat(away, pairs["matches"])
    means = np.stack([goals[0] * attack[home] * defence[away], goals[1] * attack[away] * defence[home]], axis=1)
    start = [teams[c].to_numpy(float)[:, None] for c in ("known_points", "scored", "difference")]
    points_sum, titles = np.zeros(len(teams)), np.zeros(len(teams))
    for batch in range(1, batches + 1):
        random = np.random.default_rng(int.from_bytes(sha256(repr((*key, str(batch))).encode()).digest()[:8]))
        # a row per team, so that a match changes draws that stand together
        points, scored, difference = (np.repeat(s, draws, axis=1) for s in start)
        for first_match in range(0, len(home), at_once):
            part = slice(first_match, first_match + at_once)
            drawn = _goals(random, means[part], draws).astype(float)
            margin = drawn[:, 0] - drawn[:, 1]
            level = margin == 0
            ours, theirs = 3.0 * (margin > 0) + level, 3.0 * (margin < 0) + level
            for match, (i, j) in enumerate(zip(home[part], away[part])):
                points[i] += ours[match]
                points[j] += theirs[match]
                scored[i] += drawn[match, 0]
                scored[j] += drawn[match, 1]
                difference[i] += margin[match]
                difference[j] -= margin[match]
        first = np.ones_like(points, dtype=bool)
        for measure in (points, difference, scored):
            first &= measure == measure.max(axis=0, where=first, initial=-np.inf)
        points_sum += points.sum(axis=1)
        titles += (first / first.sum(axis=0)).sum(axis=1)
    return teams[[*LS, "team", "known_points"]].assign(points=points_sum, titles=titles)


def title_race_forecast(home_rows: DataFrame, batches: int = 10, draws: int = 1_000) -> DataFrame:
    """Expected final points and title chance of every team in every league season, known up to half of its matchdays.

    ``home_rows`` has a row per current match. Goals of open matches are drawn
    from Poisson distributions, by each team's mean goals for and against in
    known matches. Teams level at the top in points, goal difference and goals
    share the title.

    Each league season is drawn in ``batches`` of ``draws``, one after the
    other, and the seasons are spread over tasks. Matches go there summed up by
    pair of teams. Seeds come from the league season and the batch, so reruns
    agree. Seasons without known matches are left out.
    """
    matches = home_rows.where(
        F.col("season_start_year").isNotNull() & F.col("competition_day").rlike(r"^[0-9]+\z") & ~F.col("team_home").eqNullSafe(F.col("team_away")))
    matches = matches.select(*LS, F.col("competition_day").try_cast("decimal(38,0)").alias("day"), "team_home", "team_away", "goals_home", "goals_away")
    halves = matches.groupBy(*LS).agg(F.floor(F.max("day") / 2).alias("half"))
    known = F.col("day") <= F.col("half")
    m, h = matches.alias("m"), halves.alias("h")
    split = m.join(h, F.col("m.league").eqNullSafe(F.col("h.league")) & (F.col("m.season_start_year") == F.col("h.season_start_year"))).select("m.*", known.alias("known"))

    side = lambda team, other, goals, against: F.struct(
        F.col(team).alias("team"), F.col(goals).alias("goals"), F.col(against).alias("against"))
    sides = split.select(*LS, "known", F.inline(F.array(
        side("team_home", "team_away", "goals_home", "goals_away"), side("team_away", "team_home", "goals_away", "goals_home"))))
    only = lambda c: F.when(F.col("known"), c)
    won = F.when(F.col("goals") > F.col("against"), 3).when(F.col("goals") == F.col("against"), 1).otherwise(0)
    sum_known = lambda c: F.coalesce(F.sum(only(c)), F.lit(0)).cast("long")
    teams = sides.groupBy(*LS, "team").agg(
        sum_known(won).alias("known_points"), sum_known(F.col("goals")).alias("scored"), sum_known(F.col("goals") - F.col("against")).alias("difference"),
        F.avg(only(F.col("goals"))).alias("goals"), F.avg(only(F.col("against"))).alias("against"))
    means = split.where("known").groupBy(*LS).agg(F.avg("goals_home").alias("mean_home"), F.avg("goals_away").alias("mean_away"))
    t, n = teams.alias("t"), means.alias("n")
    rated = t.join(n, F.col("t.league").eqNullSafe(F.col("n.league")) & (F.col("t.season_start_year") == F.col("n.season_start_year")))
    mean = (F.col("mean_home") + F.col("mean_away")) / 2
    relative = lambda c: F.when(mean > 0, F.coalesce(F.col(c) / F.nullif(mean, F.lit(0.0)), F.lit(1.0))).otherwise(1.0)
    rated = rated.select("t.*", "mean_home", "mean_away", relative("goals").alias("attack"), relative("against").alias("defence"))
    open_pairs = split.where(~F.col("known")).groupBy(*LS, "team_home", "team_away").agg(F.count(F.lit(1)).alias("matches"))

    def play(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pairs = rows["matches"].notna()
        if pairs.all():
            return pd.DataFrame(columns=[*LS, "team", "known_points", "points", "titles"])
        return _play(tuple(None if pd.isna(k) else str(k) for k in key), rows[~pairs], rows[pairs].astype({"matches": int}), batches, draws)

    both = rated.unionByName(open_pairs, allowMissingColumns=True)
    # the rows are few for the work they cause, so a fixed number of partitions keeps them apart
    partitions = int(both.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = both.repartition(partitions, *LS).groupBy(*LS).applyInPandas(play, FORECAST)
    return drawn.select(
        *LS, "team", "known_points", (F.col("points") / (batches * draws)).alias("expected_points"),
        (F.col("titles") / (batches * draws)).alias("title_chance"))
