"""Features of a match come from earlier matches only. All rows are made up."""

from pitchside.plans.current import current_matches
from pitchside.plans.outcomes import prematch_features
from tests.feed_rows import feed_frame

STATS = "{u'shots_on_goal': u'%d', u'ball_control': u'%d%%'}"


def _season(last_score):
    def match(day, home, away, gh, ga, shots=None):
        stats = (STATS % (shots, 60), STATS % (1, 40)) if shots else (None, None)
        return ("liga-2016-2017", str(day), f"0{day}.09.2016", "15:00", home, away, gh, ga, *stats, None, None)

    return [match(1, "A", "B", "2", "0", 6), match(2, "B", "A", "1", "1"), match(2, "C", "D", "0", "3"), match(3, "A", "C", last_score, "1", 8),
            match(4, "C", "A", "0", "0")]


def _features(spark, last_score):
    rows = prematch_features(current_matches(feed_frame(spark, _season(last_score)))).collect()
    return {(r.team_home, r.team_away, r.kickoff.day): r.asDict() for r in rows}


def test_records_before_each_match(spark):
    found = _features(spark, "4")
    first, third = found["A", "B", 1], found["A", "C", 3]
    assert first["outcome"] == "H" and first["home_played"] == first["away_played"] == 0
    assert first["home_points"] is first["home_ball_control"] is first["away_rest_days"] is None
    assert {k[5:]: v for k, v in third.items() if k.startswith("home_")} == {
        "played": 2, "points": 2.0, "goals_for": 1.5, "goals_against": 0.5, "shots_on_goal": 6.0, "ball_control": 60.0, "rest_days": 1.0}
    assert (third["away_played"], third["away_points"], third["away_goals_against"], third["away_shots_on_goal"]) == (1, 0.0, 3.0, None)


def test_a_score_changes_no_feature_up_to_its_own_kickoff(spark):
    won, lost = _features(spark, "4"), _features(spark, "0")
    for key, row in won.items():
        same = all(lost[key][c] == v for c, v in row.items() if c not in ("match_id", "outcome"))
        assert same == (key[2] <= 3)
