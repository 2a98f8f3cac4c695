"""One spelling per club, on made-up rows."""

from datetime import datetime

from pitchside.plans.quality import club_spellings, unify_team_names
from tests.feed_rows import feed_frame


def _match(day, home, away, goals_home):
    return ("liga-2016-2017", day, "01.09.2016", "15:00", home, away, goals_home, "0", None, None, None, None)


def test_matches_under_two_spellings_become_one(spark):
    early = feed_frame(spark, [
        _match("1", "FC Adler", "SV Biber", "1"), _match("1", "FC Adler", "SV Biber", "1"),
        _match("2", "FC Adler", None, "2"), _match("3", "Dachs", "FC Adler", "4"),
    ])
    late = feed_frame(spark, [_match("1", " fc  ADLER", "sv biber", "3"), _match("4", "dachs", "SV Biber", "5")], datetime(2017, 2, 1))
    feed = early.union(late)
    spellings = club_spellings(feed)
    assert {r.name: r.spelling for r in spellings.collect()} == {
        "FC Adler": "FC Adler", " fc  ADLER": "FC Adler", "SV Biber": "SV Biber", "sv biber": "SV Biber",
        "Dachs": "Dachs", "dachs": "Dachs",  # once each: the least in binary order
    }
    found = unify_team_names(feed, spellings)
    assert found.columns == [*feed.columns, "merged"]
    assert {(r.competition_day, r.team_home, r.team_away, r.goals_home, r.merged) for r in found.collect()} == {
        ("1", "FC Adler", "SV Biber", "3", 2), ("2", "FC Adler", None, "2", 1),
        ("3", "Dachs", "FC Adler", "4", 1), ("4", "Dachs", "SV Biber", "5", 1),
    }
