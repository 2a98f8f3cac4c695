"""Views of the matches, the filter on home statistics and the outcome model, on small made-up feeds."""

import os

from pitchside import jobs
from pitchside.plans.current import current_matches
from pitchside.plans.matches import match_views, prepare_matches
from pitchside.plans.outcomes import match_outcome_model, prematch_features
from tests.feed_rows import EDGE_ROWS, feed_frame


def test_views_are_the_cleaned_matches(spark):
    cleaned = prepare_matches(feed_frame(spark, EDGE_ROWS))
    views = match_views(cleaned)
    assert set(views) == {"general_info", "individual_stats", "event_stats"}
    for view in views.values():
        assert view.columns == cleaned.columns and sorted(r.id for r in view.collect()) == sorted(r.id for r in cleaned.collect())


def test_only_matches_with_home_statistics_stay(spark, scratch):
    feed_frame(spark, EDGE_ROWS).write.parquet(os.path.join(scratch, "match_feed.parquet"))
    found = {r.team_home: (r.team_away, r.local.get("corners")) for r in jobs.filter_home_stats_job(spark, scratch).collect()}
    # empty values count; a bare None makes the text of G unreadable, and the match of I has no matchday
    assert found == {"A": ("B", "7"), "C": ("D", "5"), "K": ("L", None), "Q": ("R", None)}


def _seasons(years):
    # the strong club wins at home and away, in every season
    clubs = ["Strong", "Mid", "Weak"]
    for year in years:
        pairs = [(h, a) for h in clubs for a in clubs if h != a] * 2
        for day, (home, away) in enumerate(pairs, 1):
            score = ("2", "0") if clubs.index(home) < clubs.index(away) else ("0", "2")
            yield (f"liga-{year}-{year + 1}", str(day), f"{day:02}.09.{year}", "15:00", home, away, *score, *[None] * 4)


def _predictions(spark, years):
    rows = list(_seasons(years))
    feed = feed_frame(spark, rows) if rows else feed_frame(spark, list(_seasons([2000]))).limit(0)
    return match_outcome_model(prematch_features(current_matches(feed)))


def test_model_predicts_later_seasons_from_earlier_ones(spark):
    found = _predictions(spark, range(2005, 2012)).collect()
    assert {r.season_start_year for r in found} == {2009, 2010, 2011} and len(found) == 36
    assert sum(r.correct for r in found) > 0.7 * len(found)
    assert all(abs(r.p_home_win + r.p_draw + r.p_away_win - 1) < 1e-9 for r in found)


def test_no_prediction_without_earlier_seasons(spark):
    assert _predictions(spark, []).count() == _predictions(spark, [2010, 2011]).count() == 0
