"""Stretches of steady form against a search over all divisions of short made-up series."""

import random
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest

from pitchside.plans.form import SteadyStretches, form_breaks

RESULTS = "team string, kickoff timestamp, competition_day string, opponent string, side string, goals_for int, goals_against int"


def best_division(values, penalty):
    """Lengths of the stretches, by trying every set of cuts in exact arithmetic."""
    def cost(part):
        return sum(x * x for x in part) - Fraction(sum(part) ** 2, len(part)) + penalty

    divisions = []
    for n in range(len(values)):
        for cuts in combinations(range(1, len(values)), n):
            ends = [0, *cuts, len(values)]
            lengths = [b - a for a, b in zip(ends, ends[1:])]
            divisions.append((sum(cost(values[a:b]) for a, b in zip(ends, ends[1:])), [-x for x in lengths[::-1]], lengths))
    return min(divisions)[2]


def test_stretches_equal_a_search_over_all_divisions():
    pick = random.Random(2)
    for _ in range(150):
        penalty = pick.choice([1, 2, 5, 20])
        values = [pick.choice([-1, 0, 1, pick.randint(-6, 6)]) for _ in range(pick.randint(1, 9))]
        form = SteadyStretches(penalty)
        for i, value in enumerate(values):
            form.add(i, value)
        found = form.stretches()
        assert [rows for _, _, rows, _ in found] == best_division(values, penalty)
        at = 0
        for first, last, rows, mean in found:
            assert (first, last) == (at, at + rows - 1) and mean == pytest.approx(sum(values[at : at + rows]) / rows)
            at += rows


def test_steady_series_keep_few_cuts():
    form, pick = SteadyStretches(20), random.Random(3)
    for i in range(5000):
        form.add(i, pick.choice([-1, 0, 1]) + (4 if i % 1000 < 500 else -4))
    assert len(form.stretches()) == 10 and len(form.cuts) < 600


def test_form_breaks(spark):
    day = lambda n: datetime(2016, 8, 1) + timedelta(days=n)
    rows = [("A", day(i), "1", "B", "home", 5 if i < 6 else 0, 0 if i < 6 else 4) for i in range(12)]
    rows += [("B", day(3), None, None, "away", 1, 1), (None, day(1), "1", "A", "home", 1, 0), ("A", None, "1", "C", "home", 9, 0)]
    random.Random(1).shuffle(rows)
    found = sorted(map(tuple, form_breaks(spark.createDataFrame(rows, RESULTS)).collect()))
    assert found == [("A", 1, day(0), day(5), 6, 5.0), ("A", 2, day(6), day(11), 6, -4.0), ("B", 1, day(3), day(3), 1, 0.0)]
    assert form_breaks(spark.createDataFrame([], RESULTS)).count() == 0
