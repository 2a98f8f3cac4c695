"""Queries without reference SQL against direct Python computations on the same rows."""

import math
import os
import re
from collections import defaultdict

import numpy as np
import pytest

from pitchside import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def result_rows(spark, folder):
    return [r.asDict() for r in jobs._results(spark, folder).collect()]


def _order_key(r):
    return (r["kickoff"], r["competition_day"], r["opponent"] or "", r["side"], r["goals_for"], r["goals_against"])


def _by_team_season(rows):
    groups = defaultdict(list)
    for r in rows:
        if r["kickoff"] is not None:
            groups[(r["team"], r["league"], r["season_start_year"])].append(r)
    for g in groups.values():
        g.sort(key=_order_key)
    return groups


def test_form_and_streaks(spark, folder, result_rows):
    groups = _by_team_season(result_rows)
    form = {(r.match_id, r.side): (r.form, r.form_points) for r in jobs.team_form_last5_job(spark, folder).collect()}
    for g in groups.values():
        for i, r in enumerate(g):
            prev = g[max(0, i - 5):i]
            assert form[(r["match_id"], r["side"])] == ("".join(p["result"] for p in prev), sum(p["points"] for p in prev))
    streaks = {(r.team, r.league, r.season_start_year): r for r in jobs.unbeaten_streaks_job(spark, folder).collect()}
    for key, g in groups.items():
        letters = "".join(r["result"] for r in g)
        s = streaks[key]
        assert s.matches == len(g)
        assert s.longest_unbeaten == max((len(x) for x in letters.split("L")), default=0)
        assert s.longest_winning == max((len(x) for x in re.split("[LD]", letters)), default=0)
        assert s.final_unbeaten == len(letters.split("L")[-1])


def test_rest_days(spark, folder, result_rows):
    kicks = defaultdict(list)
    for r in result_rows:
        if r["kickoff"] is not None:
            kicks[r["team"]].append(r["kickoff"])
    got = {(r.match_id, r.side): r for r in jobs.rest_days_job(spark, folder).collect()}
    for r in result_rows:
        if r["kickoff"] is None:
            continue
        earlier = [k for k in kicks[r["team"]] if k < r["kickoff"]]
        prev = max(earlier) if earlier else None
        g = got[(r["match_id"], r["side"])]
        assert g.previous_kickoff == prev
        if prev is not None:
            assert math.isclose(g.rest_days, (r["kickoff"] - prev).total_seconds() / 86400)


def test_standings_by_matchday(spark, folder, result_rows):
    rows = [r for r in result_rows if re.fullmatch("[0-9]+", r["competition_day"] or "")]
    seasons = defaultdict(list)
    for r in rows:
        seasons[(r["league"], r["season_start_year"])].append(r)
    got = {(r.league, r.season_start_year, r.team, r.matchday): r for r in jobs.standings_by_matchday_job(spark, folder).collect()}
    expected = 0
    for (league, year), rs in seasons.items():
        days = sorted({int(r["competition_day"]) for r in rs})
        for d in days:
            tot = defaultdict(lambda: [0, 0, 0, 0])
            for r in rs:
                if int(r["competition_day"]) <= d:
                    t = tot[r["team"]]
                    t[0] += 1
                    t[1] += r["points"]
                    t[2] += r["goals_for"]
                    t[3] += r["goals_against"]
            keyed = {t: (v[1], v[2] - v[3], v[2]) for t, v in tot.items()}
            for team in {r["team"] for r in rs if int(r["competition_day"]) == d}:
                pos = 1 + sum(1 for v in keyed.values() if v > keyed[team])
                g = got[(league, year, team, d)]
                assert (g.played, g.points, g.goals_for, g.goals_against, g.position) == (*tot[team], pos)
                expected += 1
    assert expected == len(got)


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur_row = [i]
        for j, cb in enumerate(b, 1):
            cur_row.append(min(prev[j] + 1, cur_row[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur_row
    return prev[-1]


def test_similar_team_names(spark, folder):
    current = jobs._current(spark, folder).select("league", "team_home", "team_away").collect()
    names = defaultdict(set)
    for r in current:
        for t in (r.team_home, r.team_away):
            if t is not None:
                names[r.league].add(t)
    expected = set()
    for league, ns in names.items():
        ns = sorted(ns)
        for i, a in enumerate(ns):
            for b in ns[i + 1:]:
                d = _lev(a, b)
                if 1 <= d <= 2:
                    expected.add((league, a, b, d))
    got = {tuple(r) for r in jobs.similar_team_names_job(spark, folder).collect()}
    assert got == expected


def test_team_graph_queries(spark, folder):
    home = [r for r in jobs._home(spark, folder).collect()]
    played = [r for r in home if r.team_home and r.team_away and r.team_home != r.team_away]
    teams = sorted({t for r in played for t in (r.team_home, r.team_away)})
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for r in played:
        h, a = idx[r.team_home], idx[r.team_away]
        if r.goals_home > r.goals_away:
            w[a, h] += 1
        elif r.goals_home < r.goals_away:
            w[h, a] += 1
        else:
            w[h, a] += 0.5
            w[a, h] += 0.5
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        s_new = 0.15 / n + 0.85 * (((s / np.where(out > 0, out, 1))[:, None] * w).sum(axis=0) + s[out == 0].sum() / n)
        if np.abs(s_new - s).sum() < 1e-15:
            s = s_new
            break
        s = s_new
    got = {r.team: r for r in jobs.team_strength_rank_job(spark, folder).collect()}
    for t in teams:
        assert math.isclose(got[t].score, s[idx[t]], rel_tol=1e-8)
        assert got[t].rank == 1 + int((s > s[idx[t]] + 1e-15).sum())

    # connected components by union-find over all current matches
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in jobs._current(spark, folder).select("team_home", "team_away").collect():
        for t in (r.team_home, r.team_away):
            if t is not None:
                find(t)
        if r.team_home is not None and r.team_away is not None:
            parent[find(r.team_home)] = find(r.team_away)
    members = defaultdict(list)
    for t in parent:
        members[find(t)].append(t)
    comps = {r.team: r for r in jobs.team_components_job(spark, folder).collect()}
    assert set(comps) == set(parent)
    for ms in members.values():
        for t in ms:
            assert comps[t].component == min(ms) and comps[t].component_size == len(ms)


def test_elo(spark, folder):
    rows = [r for r in jobs._home(spark, folder).collect()
            if r.kickoff and r.team_home and r.team_away and r.team_home != r.team_away]
    rating, games, last = defaultdict(lambda: 1500.0), defaultdict(int), {}
    rounds = defaultdict(list)
    for r in rows:
        rounds[r.kickoff].append(r)
    for k in sorted(rounds):
        delta = defaultdict(float)
        for r in rounds[k]:
            e = 1 / (1 + 10 ** ((rating[r.team_away] - rating[r.team_home]) / 400))
            s = 1.0 if r.goals_home > r.goals_away else 0.5 if r.goals_home == r.goals_away else 0.0
            delta[r.team_home] += 20 * (s - e)
            delta[r.team_away] -= 20 * (s - e)
            for t in (r.team_home, r.team_away):
                games[t] += 1
                last[t] = k
        for t, d in delta.items():
            rating[t] += d
    got = {r.team: r for r in jobs.elo_ratings_job(spark, folder).collect()}
    assert set(got) == set(games)
    for t, r in got.items():
        assert math.isclose(r.rating, rating[t], rel_tol=1e-9) and r.matches == games[t] and r.last_kickoff == last[t]


def test_poisson_model_is_a_constrained_maximum(spark, folder):
    fits = [r for r in jobs.goals_poisson_model_job(spark, folder).collect() if r.attack is not None]
    assert fits
    home = [r for r in jobs._home(spark, folder).collect() if r.team_home != r.team_away and r.season_start_year is not None]
    by_season = defaultdict(dict)
    for r in fits:
        by_season[(r.league, r.season_start_year)][r.team] = r
    for key, teams in list(by_season.items())[:5]:
        ms = [m for m in home if (m.league, m.season_start_year) == key]
        any_row = next(iter(teams.values()))
        c, hadv = any_row.intercept, any_row.home
        assert abs(sum(t.attack for t in teams.values())) < 1e-8 and abs(sum(t.defence for t in teams.values())) < 1e-8
        # score equations: for each team, observed goals scored equal expected goals scored
        for name in teams:
            obs = exp = 0.0
            for m in ms:
                mu_h = math.exp(c + hadv + teams[m.team_home].attack - teams[m.team_away].defence)
                mu_a = math.exp(c + teams[m.team_away].attack - teams[m.team_home].defence)
                if m.team_home == name:
                    obs, exp = obs + m.goals_home, exp + mu_h
                if m.team_away == name:
                    obs, exp = obs + m.goals_away, exp + mu_a
            assert math.isclose(obs, exp, rel_tol=1e-6)
        total_obs = sum(m.goals_home + m.goals_away for m in ms)
        total_exp = sum(math.exp(c + hadv + teams[m.team_home].attack - teams[m.team_away].defence)
                        + math.exp(c + teams[m.team_away].attack - teams[m.team_home].defence) for m in ms)
        assert math.isclose(total_obs, total_exp, rel_tol=1e-6)


def test_lineups_events_and_sample(spark, folder):
    raw = jobs._current_raw(spark, folder).collect()
    item = re.compile(r"""u'[^']*'|u"[^"]*\"""")
    full = re.compile(rf"^\[(?:(?:{item.pattern})(?:, (?:{item.pattern}))*)?\]$")
    appearances = defaultdict(int)
    for r in raw:
        if r.players is not None and full.match(r.players):
            for name in {m[2:-1] for m in item.findall(r.players)}:
                appearances[(r.league, r.season_start_year, name)] += 1
    got = {(r.league, r.season_start_year, r.player): r.appearances for r in jobs.player_appearances_job(spark, folder).collect()}
    assert got == dict(appearances)

    import json

    goals = defaultdict(int)
    for r in raw:
        if r.events is None:
            continue
        text = re.sub(r"'([\s}:,])", r'"\1', re.sub(r"([\s{:,])'", r'\1"', r.events)).replace("u'", '"')
        try:
            items = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        if not isinstance(items, list) or not all(isinstance(o, dict) for o in items):
            continue
        for o in items:
            m = o.get("minute")
            if o.get("type") == "goal" and isinstance(m, int) and not isinstance(m, bool) and 1 <= m <= 120:
                goals[(r.league, 1 + (min(m, 90) - 1) // 15)] += 1
    got = {(r.league, r.bucket): r.goals for r in jobs.goal_minute_profile_job(spark, folder).collect()}
    assert got == dict(goals)

    scorers, cards = defaultdict(int), defaultdict(lambda: [0, 0])
    for r in raw:
        if r.events is None:
            continue
        text = re.sub(r"'([\s}:,])", r'"\1', re.sub(r"([\s{:,])'", r'\1"', r.events)).replace("u'", '"')
        try:
            items = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        if not isinstance(items, list) or not all(isinstance(o, dict) for o in items):
            continue
        for o in items:
            player = o.get("player")
            if not isinstance(player, str):
                continue
            key = (r.league, r.season_start_year, player)
            if o.get("type") == "goal":
                scorers[key] += 1
            elif o.get("type") in ("yellow_card", "red_card"):
                cards[key][0 if o["type"] == "yellow_card" else 1] += 1
    got_scorers = {(r.league, r.season_start_year, r.player): r.goals for r in jobs.top_scorers_job(spark, folder).collect()}
    assert got_scorers == dict(scorers)
    got_cards = {(r.league, r.season_start_year, r.player): [r.yellow_cards, r.red_cards]
                 for r in jobs.player_cards_job(spark, folder).collect()}
    assert got_cards == dict(cards)

    current = jobs._current(spark, folder)
    sample = jobs.stratified_match_sample_job(spark, folder)
    assert sorted(r.id for r in sample.collect()) == sorted(r.id for r in jobs.stratified_match_sample_job(spark, folder).collect())
    n = defaultdict(int)
    k = defaultdict(int)
    for r in current.select("league", "season_start_year").collect():
        n[(r.league, r.season_start_year)] += 1
    for r in sample.select("league", "season_start_year").collect():
        k[(r.league, r.season_start_year)] += 1
    for key, cnt in n.items():
        assert abs(k[key] - 0.1 * cnt) <= 4 * math.sqrt(0.09 * cnt) + 1


def test_sketch_bounds(spark, folder):
    feed = jobs._feed(spark, folder).collect()
    names = [t for r in feed for t in (r.team_home, r.team_away) if t is not None]
    total = len(names)
    counts = defaultdict(int)
    for t in names:
        counts[t] += 1
    got = {r.team: r.estimated_count for r in jobs.heavy_hitter_teams_job(spark, folder).collect()}
    assert all(t in got for t, c in counts.items() if c >= 0.01 * total)
    assert all(counts[t] >= 0.005 * total and abs(got[t] - counts[t]) <= 0.001 * total for t in got)

    current = jobs._current(spark, folder).collect()
    teams = defaultdict(set)
    for r in current:
        teams[r.league] |= {t for t in (r.team_home, r.team_away) if t is not None}
    for r in jobs.approx_distinct_teams_job(spark, folder).collect():
        assert abs(r.teams_estimate - len(teams[r.league])) <= 0.05 * len(teams[r.league])

    from pyspark.sql import functions as F

    from pitchside.functions.kickoff import kickoff
    from pitchside.functions.seasons import season_parts

    league, _, _ = season_parts(F.col("season"))
    lags = defaultdict(list)
    rows = jobs._feed(spark, folder).select(
        league.alias("league"), "received_at", kickoff(F.col("date"), F.col("time")).alias("k")
    ).collect()
    for r in rows:
        if r.k is not None:
            lags[r.league].append((r.received_at - r.k).total_seconds() / 3600)
    for r in jobs.arrival_lag_quantiles_job(spark, folder).collect():
        values = sorted(lags[r.league])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            # some rank of v in ascending order lies within 0.01 n of q n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_results_are_two_per_match(spark, folder, result_rows):
    per_match = defaultdict(list)
    for r in result_rows:
        per_match[r["match_id"]].append(r)
    assert all(len(v) == 2 and {x["side"] for x in v} == {"home", "away"} for v in per_match.values())


def test_team_name_variants(spark, folder):
    import unicodedata

    feed = jobs._feed(spark, folder).select("team_home", "team_away").collect()
    groups = defaultdict(lambda: [set(), 0])
    for r in feed:
        for t in (r.team_home, r.team_away):
            if t is not None:
                key = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", t).lower().strip())
                groups[key][0].add(t)
                groups[key][1] += 1
    expected = {k: (sorted(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2}
    got = {r.normal_name: (r.variants, r.occurrences) for r in jobs.team_name_variants_job(spark, folder).collect()}
    assert got == expected
