"""Results queries on small made-up seasons, including one whose start year is unreadable."""

from pitchside.plans import results
from pitchside.plans.current import current_matches, team_match_results
from tests.feed_rows import feed_frame


def _match(season, day, home, away, gh, ga):
    return (season, day, "0%d.09.2016" % int(day), "15:00", home, away, gh, ga, None, None, None, None)


def test_matchday_tables_keep_seasons_without_a_start_year(spark):
    # 'ros-nordal-2016-2017' splits into league 'ros' and an unreadable start year
    season = "ros-nordal-2016-2017"
    rows = [
        _match(season, "1", "A", "B", "2", "0"),
        _match(season, "2", "B", "C", "1", "1"),
        _match(season, "3", "C", "A", "0", "1"),
    ]
    res = team_match_results(current_matches(feed_frame(spark, rows)))
    got = {(r.team, r.matchday): (r.played, r.points, r.position)
           for r in results.standings_by_matchday(res).collect()}
    assert all(r.league == "ros" and r.season_start_year is None for r in results.standings_by_matchday(res).collect())
    # after day 2: A 3 pts (1 played), B 1 pt (2 played, gd -2), C 1 pt (gd 0) -> A 1, C 2, B 3
    assert got == {
        ("A", 1): (1, 3, 1), ("B", 1): (1, 0, 2),
        ("B", 2): (2, 1, 3), ("C", 2): (1, 1, 2),
        ("A", 3): (2, 6, 1), ("C", 3): (2, 1, 2),
    }
    table = {r.team: (r.points, r.position) for r in results.league_standings(res).collect()}
    assert table == {"A": (6, 1), "C": (1, 2), "B": (1, 3)}
