"""Where the Poisson goals model has a maximum, and where not. All matches are made up."""

import pytest
from pyspark.errors import PySparkException

from pitchside.operators.models import goals_poisson_model

COLUMNS = "league string, season_start_year int, team_home string, team_away string, goals_home int, goals_away int"
ROUND = [("A", "B", 2, 1), ("B", "A", 1, 1), ("A", "C", 3, 1), ("C", "A", 1, 2), ("B", "C", 2, 2), ("C", "B", 1, 0)]


def fit(spark, matches, **kw):
    frame = spark.createDataFrame([("l", 2016, *m) for m in matches], COLUMNS)
    return {r.team: r for r in goals_poisson_model(frame, **kw).collect()}


def test_repeated_matches_count_each(spark):
    once, twice = fit(spark, ROUND), fit(spark, ROUND * 2)
    assert once["A"].attack > once["C"].attack
    for team, r in once.items():
        assert tuple(twice[team])[3:] == pytest.approx(tuple(r)[3:], abs=1e-8)


@pytest.mark.parametrize("matches", [
    [m if "C" not in m[:2] else (*m[:2], *(0 if t == "C" else g for t, g in zip(m[:2], m[2:]))) for m in ROUND],
    [*ROUND, ("D", "E", 1, 1), ("E", "D", 1, 2)],
    [(*m[:2], 0, 0) for m in ROUND],
    [(*m[:2], m[2], 0) for m in ROUND],
], ids=["a team without goals", "teams that never met", "no goals", "no away goals"])
def test_no_values_without_a_single_maximum(spark, matches):
    found = fit(spark, matches)
    assert found and all(r[c] is None for r in found.values() for c in ("attack", "defence", "intercept", "home"))


def test_a_fit_cut_short_is_an_error(spark):
    with pytest.raises(PySparkException, match="not converged"):
        fit(spark, ROUND, max_steps=2)
