"""Elo ratings: a sequential recurrence run per connected component.

Ratings depend on every earlier match of both teams, so matches must be
processed in kickoff order. Teams that never meet through any chain of
matches are independent, so each connected component of the match graph is
one sequential unit. Its matches are range-partitioned to one task, sorted
there by kickoff (Spark's external sort), and streamed through ``mapInPandas``
batch by batch, carrying only the current ratings between batches.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ELO_SCHEMA = "component string, team string, rating double, matches bigint, last_kickoff timestamp"


def _elo_partition(batches: Iterator[pd.DataFrame], k: float, start: float) -> Iterator[pd.DataFrame]:
    ratings: dict = {}
    played: dict = {}
    last: dict = {}
    comp_of: dict = {}
    pending: list = []
    pending_key = None

    def settle(rows):
        deltas: dict = {}
        for comp, home, away, score, t in rows:
            rh, ra = ratings.get((comp, home), start), ratings.get((comp, away), start)
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
            change = k * (score - expected)
            deltas[(comp, home)] = deltas.get((comp, home), 0.0) + change
            deltas[(comp, away)] = deltas.get((comp, away), 0.0) - change
            for team in (home, away):
                played[(comp, team)] = played.get((comp, team), 0) + 1
                last[(comp, team)] = t
                comp_of[(comp, team)] = comp
        for key, d in deltas.items():
            ratings[key] = ratings.get(key, start) + d

    for batch in batches:
        for row in batch.itertuples(index=False):
            key = (row.component, row.kickoff)
            if key != pending_key and pending:
                settle(pending)
                pending = []
            pending_key = key
            pending.append((row.component, row.team_home, row.team_away, row.score, row.kickoff))
    if pending:
        settle(pending)
    keys = list(played)
    yield pd.DataFrame({
        "component": [c for c, _ in keys],
        "team": [t for _, t in keys],
        "rating": [ratings.get(x, start) for x in keys],
        "matches": [played[x] for x in keys],
        "last_kickoff": [last[x] for x in keys],
    })


def elo_ratings(matches: DataFrame, components: DataFrame, k: float = 20.0, start: float = 1500.0) -> DataFrame:
    """Final rating, matches played and last kickoff per team.

    ``matches``: team_home, team_away, kickoff, goals_home, goals_away (home
    rows of results). ``components``: node, component. Matches with equal
    kickoff form one round rated from the ratings before it.
    """
    rows = matches.join(components.select(F.col("node").alias("team_home"), "component"), "team_home").select(
        "component", "team_home", "team_away", "kickoff",
        F.when(F.col("goals_home") > F.col("goals_away"), 1.0)
        .when(F.col("goals_home") == F.col("goals_away"), 0.5).otherwise(0.0).alias("score"),
    )
    ordered = rows.repartitionByRange("component").sortWithinPartitions("component", "kickoff")
    rated = ordered.mapInPandas(lambda it: _elo_partition(it, k, start), ELO_SCHEMA)
    return rated.select("team", "rating", "matches", "last_kickoff")
