"""Lasting changes in a team's form."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Totals this close count as equal, as they differ only by rounding.
ROUNDING = 1e-8


@dataclass(slots=True)
class Cut:
    """A place between two rows of a series where a stretch may begin, with the best division of the rows before it."""

    rows: int
    total: float
    previous: "Cut | None" = None
    last_kickoff: int | None = None
    next_kickoff: int | None = None


class SteadyStretches:
    """Divides a series, given row by row, into stretches of steady values.

    The division has the least sum of squared distances from the means of the
    stretches, plus ``penalty`` for each stretch. Of equally good ones, that
    with the longest last stretch wins, then the longest last but one, and so on.

    A cut that is worse than the newest one can never win again and is dropped,
    so only the cuts still in question and the divisions behind them are held.
    """

    def __init__(self, penalty: float):
        self.penalty = penalty
        self.cuts = [Cut(0, 0.0)]
        # of each cut: cost of the best division before it, then number, sum and sum of squares of the values after it
        self.costs, self.after = np.zeros(1), np.zeros((3, 1))

    def add(self, kickoff: int, value: float) -> None:
        newest = self.cuts[-1]
        newest.next_kickoff = kickoff
        self.after += np.array([[1.0], [value], [value * value]])
        rows, sums, squares = self.after
        costs = self.costs + squares - sums * sums / rows
        least = costs.min()
        # cuts stand in rising order, so the first of equals leaves the longest last stretch
        best = self.cuts[int(np.argmax(costs <= least + ROUNDING))]
        kept = costs <= least + self.penalty + ROUNDING
        self.cuts = [cut for cut, keep in zip(self.cuts, kept) if keep]
        self.cuts.append(Cut(newest.rows + 1, newest.total + value, best, kickoff))
        self.costs = np.append(self.costs[kept], least + self.penalty)
        self.after = np.hstack([self.after[:, kept], np.zeros((3, 1))])

    def stretches(self) -> list[tuple]:
        """First and last kickoff, number of rows and mean value of every stretch, in order."""
        found, end = [], self.cuts[-1]
        while start := end.previous:
            rows = end.rows - start.rows
            found.append((start.next_kickoff, end.last_kickoff, rows, (end.total - start.total) / rows))
            end = start
        return found[::-1]


def form_breaks(results: DataFrame, penalty: float = 20.0) -> DataFrame:
    """Each team's matches, over all leagues and seasons, divided into stretches of steady goal difference.

    ``results`` is as from ``team_match_results``. Matches without kickoff or
    team don't count. A team's matches pass one task in order, as a stretch can
    span any of them. It holds the cuts still in question, at most about one for
    each match since the form last changed for sure, and compares them at every match.
    """
    order = ["team", "kickoff", "competition_day", "opponent", "side", "goals_for", "goals_against"]
    series = results.where("kickoff IS NOT NULL AND team IS NOT NULL").select(*order).repartition("team").sortWithinPartitions(*order)
    series = series.select(
        "team", F.unix_micros("kickoff").alias("kickoff"), (F.col("goals_for").cast("double") - F.col("goals_against")).alias("difference"))
    columns = ["team", "stretch_no", "first", "last", "matches", "mean_goal_diff"]

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, form = None, None

        def finished() -> pd.DataFrame:
            return pd.DataFrame([(current, i, *stretch) for i, stretch in enumerate(form.stretches(), 1)], columns=columns)

        for batch in batches:
            for team, kickoff, difference in batch.itertuples(index=False):
                if team != current:
                    if form:
                        yield finished()
                    current, form = team, SteadyStretches(penalty)
                form.add(kickoff, difference)
        if form:
            yield finished()

    found = series.mapInPandas(divide, "team string, stretch_no int, first long, last long, matches long, mean_goal_diff double")
    return found.select(
        "team", "stretch_no", F.timestamp_micros("first").alias("first_kickoff"), F.timestamp_micros("last").alias("last_kickoff"),
        "matches", "mean_goal_diff")
