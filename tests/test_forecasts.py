"""Title forecasts against exact chances, player ratings against a dense solution. All matches are made up."""

import random
from itertools import product
from math import exp, factorial

import numpy as np
import pytest
from pitchside.plans.forecasts import title_race_forecast

HOME_ROWS = "league string, season_start_year int, competition_day string, team_home string, team_away string, goals_home int, goals_away int"


def test_title_chances_equal_an_exact_count(spark):
    season = [("1", "A", "B", 1, 1), ("2", "C", "A", 0, 1), ("2", "B", "C", 2, 1), ("3", "A", "C", 9, 0), ("4", "B", "A", 0, 9), ("04", "C", None, 1, 1)]
    rows = [("l", 2016, *m) for m in season] + [(None, 2016, "1", "A", "B", 0, 0), (None, 2016, "2", "B", "A", 1, 1)]
    rows += [("l", 2017, "R1", "A", "B", 1, 0), ("l", 2018, "1", "A", "B", 1, 0), ("l", None, "1", "A", "B", 1, 0), ("l", 2016, "1", "A", "A", 5, 5)]
    frame = spark.createDataFrame(rows, HOME_ROWS)
    found = {(r.league, r.season_start_year, r.team): r for r in title_race_forecast(frame).collect()}
    assert found.keys() == {*(("l", 2016, t) for t in ("A", "B", "C", None)), (None, 2016, "A"), (None, 2016, "B")}
    assert all(tuple(r) == tuple(found[r.league, r.season_start_year, r.team]) for r in title_race_forecast(frame.repartition(5)).collect())

    known = [m[1:] for m in season[:3]]
    mean_home, mean_away = (sum(m[k] for m in known) / 3 for k in (2, 3))
    mean = (mean_home + mean_away) / 2
    goals = {t: [(m[2], m[3]) if m[0] == t else (m[3], m[2]) for m in known if t in m[:2]] for t in ("A", "B", "C", None)}
    attack, defence = ({t: sum(g[k] for g in own) / len(own) / mean if own else 1 for t, own in goals.items()} for k in (0, 1))
    chance = lambda n, m: exp(-m) * m**n / factorial(n)
    titles, points = dict.fromkeys(goals, 0.0), dict.fromkeys(goals, 0.0)
    outcomes = []
    for _, home, away, *_ in season[3:]:
        means = mean_home * attack[home] * defence[away], mean_away * attack[away] * defence[home]
        outcomes.append([(home, away, i, j, chance(i, means[0]) * chance(j, means[1])) for i, j in product(range(9), repeat=2)])
    for drawn in product(*outcomes):
        table = {t: [0, 0, 0] for t in goals}
        for home, away, i, j, *_ in (*known, *drawn):
            for t, own, other in ((home, i, j), (away, j, i)):
                table[t] = [a + b for a, b in zip(table[t], (3 if own > other else own == other, own - other, own))]
        p = np.prod([d[4] for d in drawn])
        best = [t for t in table if table[t] == max(table.values())]
        for t in table:
            points[t] += p * table[t][0]
            titles[t] += p * (t in best) / len(best)
    for t in goals:
        r = found["l", 2016, t]
        assert r.known_points == sum(3 if a > b else a == b for a, b in goals[t])
        assert r.expected_points == pytest.approx(points[t], abs=0.1) and r.title_chance == pytest.approx(titles[t], abs=0.02)


def dense(y, x, penalty):
    """The minimum by a direct solution, the constant last."""
    x = np.column_stack([x, np.ones(len(y))])
    return np.linalg.solve(x.T @ x + penalty * np.diag([1.0] * (x.shape[1] - 1) + [0.0]), x.T @ y)


KEY = "season string, competition_day string, team_home string, team_away string"
