"""Statistical models of match outcomes.

The Poisson goals model is fitted per league season with ``applyInPandas``.
Matches are summed up by home and away team first, which leaves the maximum
where it is. So a task holds a row per pair of teams, however many matches they
played, and the seasons are fitted in parallel.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POISSON_SCHEMA = (
    "league string, season_start_year int, team string, attack double, defence double, intercept double, home double"
)

#: Expected goals this far below one have no limit above zero.
VANISHED = 1e-9


def _fit_poisson(pairs: pd.DataFrame, max_steps: int, tolerance: float = 1e-10) -> pd.DataFrame:
    """Newton's method with shortened steps, which reaches the maximum wherever there is one."""
    pairs = pairs.sort_values(["team_home", "team_away"], ignore_index=True)
    league, season = pairs["league"].iloc[0], pairs["season_start_year"].iloc[0]
    teams = sorted(set(pairs["team_home"]) | set(pairs["team_away"]))
    n, m = len(teams), len(pairs)
    index = {t: i for i, t in enumerate(teams)}
    h, a = (pairs[c].map(index).to_numpy() for c in ("team_home", "team_away"))
    result = pd.DataFrame({"league": league, "season_start_year": season, "team": teams, "attack": None, "defence": None, "intercept": None, "home": None})

    # sum-to-zero contrasts: attack = C @ alpha, defence = C @ delta, with C of shape (n, n-1)
    contrast = np.vstack([np.eye(n - 1), -np.ones((1, n - 1))])
    x = np.zeros((2 * m, 2 * n))
    x[:, 0] = 1.0
    x[:m, 1] = 1.0
    x[:m, 2:n + 1] = contrast[h]
    x[:m, n + 1:] = -contrast[a]
    x[m:, 2:n + 1] = contrast[a]
    x[m:, n + 1:] = -contrast[h]
    goals = np.concatenate([pairs["goals_home"].to_numpy(float), pairs["goals_away"].to_numpy(float)])
    matches = np.tile(pairs["matches"].to_numpy(float), 2)
    if not goals.any() or np.linalg.matrix_rank(x) < 2 * n:
        return result  # no goals, or groups of teams that never met

    def likelihood(beta):
        with np.errstate(over="ignore"):
            return goals @ (x @ beta) - matches @ np.exp(x @ beta)

    beta = np.zeros(2 * n)
    beta[0] = np.log(goals.sum() / matches.sum())
    for _ in range(max_steps):
        mean = np.exp(x @ beta)
        if mean.min() < VANISHED:
            return result  # the likelihood grows on as some expected goals go to zero
        expected = matches * mean
        step = np.linalg.solve(x.T @ (x * expected[:, None]), x.T @ (goals - expected))
        if np.abs(step).max() < tolerance:
            return result.assign(
                attack=contrast @ beta[2:n + 1], defence=contrast @ beta[n + 1:], intercept=beta[0], home=beta[1])
        size, before = 1.0, likelihood(beta)
        while likelihood(beta + size * step) < before - 1e-9 * abs(before) and size > 1e-6:
            size /= 2
        beta = beta + size * step
    raise RuntimeError(f"the goals model of {league} {season} has not converged after {max_steps} steps")


def goals_poisson_model(home_rows: DataFrame, max_steps: int = 200) -> DataFrame:
    """Attack, defence, intercept and home advantage per league season and team.

    All are null where the likelihood has no single maximum, as with a team
    that never scored. A fit that doesn't converge raises an error.
    """
    rows = home_rows.where(
        F.col("season_start_year").isNotNull() & F.col("team_home").isNotNull() & F.col("team_away").isNotNull()
        & (F.col("team_home") != F.col("team_away"))
    )
    pairs = rows.groupBy("league", "season_start_year", "team_home", "team_away").agg(
        F.sum("goals_home").alias("goals_home"), F.sum("goals_away").alias("goals_away"), F.count(F.lit(1)).alias("matches"))
    return pairs.groupBy("league", "season_start_year").applyInPandas(lambda group: _fit_poisson(group, max_steps), POISSON_SCHEMA)
