from datetime import datetime

from pyspark.sql import functions as F

from pitchside.operators import cleaning
from pitchside.plans.matches import prepare_matches, team_stats
from tests.feed_rows import EDGE_ROWS, feed_frame


def test_cast_goals(spark):
    texts = ["3", " 3", "2.7", "-3.0", "+4", "-", "n/a", "", "1e2", "2.", "99999999999", None]
    df = spark.createDataFrame([(t, t) for t in texts], "goals_home string, goals_away string")
    got = {r.goals_home_text: r.goals_home for r in cleaning.cast_goals(df).collect()}
    assert got == {"3": 3, " 3": 3, "2.7": 2, "-3.0": -3, "+4": 4, "-": None, "n/a": None, "": None,
                   "1e2": None, "2.": None, "99999999999": None, None: None}


def test_parse_kickoff(spark):
    pairs = [("26.08.2016", "20:30"), ("1.8.2016", "9:05"), ("26.08.2016", "20:30:00"), ("31.02.2017", "18:00"),
             ("2016-08-26", "20:30"), ("26.08.16", "20:30"), ("26.08.2016", None), (None, "20:30"),
             ("26.08.2016", "24:00"), ("26.08.2016", "20:3")]
    df = spark.createDataFrame(pairs, "date string, time string")
    got = [r.kickoff for r in cleaning.parse_kickoff(df).collect()]
    assert got == [datetime(2016, 8, 26, 20, 30), datetime(2016, 8, 1, 9, 5), datetime(2016, 8, 26, 20, 30),
                   None, None, None, None, None, None, None]


def test_split_season(spark):
    df = spark.createDataFrame([("liga-2016-2017",), ("ros-nordal-2016-2017",), ("liga-2016",), ("cup",), (None,)],
                               "season string")
    got = [tuple(r)[1:] for r in cleaning.split_season(df).collect()]
    assert got == [("liga", 2016, 2017), ("ros", None, 2016), ("liga", 2016, None), ("cup", None, None),
                   (None, None, None)]


def test_wrap_json_columns(spark):
    df = spark.createDataFrame([("[u'P1', u\"O'N\"]", None)], "players string, events string")
    row = cleaning.wrap_json_columns(df).first()
    assert row.players_json == '{"players":"[u\'P1\', u\\"O\'N\\"]"}'
    assert row.events_json == "{}"


def test_edge_feed_matches(spark):
    m = prepare_matches(feed_frame(spark, EDGE_ROWS))
    rows = {r.team_home: r for r in m.collect()}
    assert set(rows) == {"A", "C", "E", "G", "K", "M", "O", "Q"}
    a, c, e, g, k, mm, q = (rows[x] for x in "ACEGKMQ")
    assert a.date == datetime(2016, 8, 26, 20, 30) and (a.goals_home, a.goals_away) == (3, 1)
    assert len(a.local) == 11 and len(a.away) == 2
    assert a.players == '{"players":"[u\'P1\']"}' and a.events == "{}"
    assert c.date == datetime(2016, 8, 26, 20, 30) and (c.goals_home, c.goals_away) == (0, 0)
    assert e.goals_home == 2 and e.local == {} and len(e.away) == 1
    assert g.date is None and g.local == {} and g.away == {}
    assert (k.league, k.season_start_year, k.season_end_year) == ("premier", None, 2016)
    assert k.date == datetime(2016, 8, 1, 9, 5) and len(k.local) == 3 and k.away == {}
    assert mm.date == datetime(2016, 9, 17, 15, 30)
    assert q.date is None and (q.league, q.season_start_year, q.season_end_year) == ("cup", None, None)
    assert len({r.id for r in rows.values()}) == 8


def test_edge_feed_team_stats(spark):
    ts = team_stats(prepare_matches(feed_frame(spark, EDGE_ROWS)))
    got = sorted(tuple(r)[1:] for r in ts.collect())
    n = None
    assert got == sorted([
        ("A", "61%", "12", "6", "2", "4", "1", "7", "0", "9", "2", "1"),
        ("B", n, "4", "1", "0", "0", n, n, n, n, "0", "0"),
        ("C", n, n, n, n, n, n, "5", n, n, "0", "0"),
        ("D", n, n, n, n, n, n, n, n, n, "0", "0"),
        ("Passau", n, "7", "0", "0", "0", n, n, n, n, "0", "0"),
        ("L", n, n, n, n, n, n, n, n, n, "0", "0"),
        ("Q", n, "", "0", "0", "0", n, n, n, n, "0", ""),
        ("R", n, n, n, n, n, n, n, n, "8", "0", "0"),
    ])
    ids = [r.match_id for r in ts.collect()]
    assert all(ids.count(i) == 2 for i in ids if i is not None)


def test_ids_unique_and_stable_under_copies_and_layout(spark):
    rows = EDGE_ROWS + EDGE_ROWS[:3]  # three rows delivered twice
    a = prepare_matches(feed_frame(spark, rows)).select("id", "team_home")
    b = prepare_matches(feed_frame(spark, list(reversed(rows))).repartition(5)).select("id", "team_home")
    ida, idb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ida == idb
    assert len({i for i, _ in ida}) == len(ida) == 11


def test_payload_override_with_null_team(spark):
    rows = [("liga-2016-2017", "1", "26.08.2016", "20:30", "A", "B", "1", "0",
             '{"team": null, "match_id": "X", "shots": "3", "shots": "5"}', None, None, None)]
    ts = team_stats(prepare_matches(feed_frame(spark, rows))).collect()
    home = [r for r in ts if r.match_id == "X"][0]
    assert home.team is None and home.shots == "5"
    away = [r for r in ts if r.match_id != "X"][0]
    assert away.team == "B" and away.red_cards == "0" and away.shots is None


def test_matchday_fill_uses_earliest(spark):
    from pitchside.operators.cleaning import impute_kickoff

    rows = [("l-2000-2001", "1", "05.08.2000", "15:00", "A", "B", "1", "1", None, None, None, None),
            ("l-2000-2001", "1", "04.08.2000", "18:00", "C", "D", "1", "1", None, None, None, None),
            ("l-2000-2001", "1", None, "18:00", "E", "F", "1", "1", None, None, None, None)]
    out = {r.team_home: r for r in impute_kickoff(feed_frame(spark, rows)).collect()}
    assert out["E"].kickoff_filled == datetime(2000, 8, 4, 18, 0) and out["E"].imputed
    assert not out["A"].imputed and F is not None


def test_hot_copy_groups_expand_in_chunks(spark):
    rows = EDGE_ROWS * 7  # every row delivered seven times
    normal = prepare_matches(feed_frame(spark, rows)).select("id", "team_home")
    chunked = prepare_matches(feed_frame(spark, rows), hot_copies=3).select("id", "team_home")
    a, b = sorted(map(tuple, normal.collect())), sorted(map(tuple, chunked.collect()))
    assert a == b and len(a) == 8 * 7 and len({i for i, _ in a}) == len(a)
