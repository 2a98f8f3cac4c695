"""Choosing current records and merging corrections, on small made-up rows."""

from datetime import datetime

from pitchside.operators.records import (
    apply_match_updates, dedupe_feed_rows, latest_match_records, match_version_history, rejected_updates,
)
from pitchside.schema import FEED_COLUMNS, MATCH_COLUMNS
from tests.feed_rows import feed_frame

T1, T2, T3 = datetime(2017, 1, 1), datetime(2017, 1, 2), datetime(2017, 1, 3)

UPDATE_SCHEMA = (
    "update_id bigint, received_at timestamp, op string, season string, competition_day string, "
    "team_home string, team_away string, date string, time string, goals_home string, goals_away string, "
    "local string, away string, players string, events string"
)


def _row(home, goals="1", date="01.01.2017"):
    return ("l-2016-2017", "1", date, "15:00", home, "X", goals, "0", None, None, None, None)


def _feed(spark, rows):
    frames = [feed_frame(spark, [r], received=t, source=src) for r, t, src in rows]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _update(uid, t, op, home, goals):
    return (uid, t, op, "l-2016-2017", "1", home, "X", "01.01.2017", "15:00", goals, "0", None, None, None, None)


def test_latest_version_tie_breaks(spark):
    feed = _feed(spark, [
        (_row("A", "1"), T1, "f1.csv"), (_row("A", "2"), T2, "f1.csv"),          # later arrival wins
        (_row("B", "1"), T1, "a.csv"), (_row("B", "2"), T1, "b.csv"),            # same arrival: greater file
        (_row("C", "1", None), T1, "f.csv"), (_row("C", "2", "02.01.2017"), T1, "f.csv"),  # then columns, nulls lowest
        (_row("D", "5"), T1, "f.csv"), (_row("D", "5"), T1, "f.csv"),            # exact repeat collapses
    ])
    got = {r.team_home: r.goals_home for r in latest_match_records(feed).collect()}
    assert got == {"A": "2", "B": "2", "C": "2", "D": "5"}
    copies = {r.team_home: r.copies for r in dedupe_feed_rows(feed).collect() if r.team_home == "D"}
    assert copies == {"D": 2}


def test_corrections_newest_information_wins(spark):
    feed = _feed(spark, [
        (_row("K1", "1"), T1, "f.csv"),
        (_row("K2", "1"), T2, "f.csv"),
        (_row("K3", "3"), T2, "f.csv"),
        (_row("K4", "1"), T1, "f.csv"),
        (_row("K5", "1"), T1, "f.csv"),
    ])
    updates = spark.createDataFrame([
        _update(1, T1, "upsert", "K1", "9"),        # tie with the feed row: the correction wins
        _update(2, T3, "delete", "K2", None),       # later delete removes the match
        _update(3, T1, "delete", "K3", None),       # earlier delete loses to a later feed row
        _update(7, T2, "upsert", "K4", "7"),        # same arrival: greater update_id wins
        _update(5, T2, "upsert", "K4", "5"),
        _update(8, T2, " UPSERT ", "K5", "8"),      # op is trimmed and lower-cased
        _update(9, T3, "merge", "K5", "0"),         # unknown op: set aside
        _update(10, T1, "upsert", "K6", "6"),       # unknown key: inserted
    ], UPDATE_SCHEMA)
    merged = {r.team_home: (r.goals_home, r.origin) for r in
              apply_match_updates(latest_match_records(feed), updates).collect()}
    assert merged == {"K1": ("9", "update"), "K3": ("3", "feed"), "K4": ("7", "update"),
                      "K5": ("8", "update"), "K6": ("6", "update")}
    assert [r.update_id for r in rejected_updates(updates).collect()] == [9]


def test_latest_records_up_to_a_column_keep_its_values(spark, data_dir):
    from pitchside.operators.records import latest_match_records
    from pitchside.sources.tables import match_feed

    feed = match_feed(spark, f"{data_dir}/sf0.001")
    key = ["season", "competition_day", "team_home", "team_away", "date", "time", "goals_home", "goals_away"]
    whole, part = latest_match_records(feed), latest_match_records(feed, "goals_away")
    assert part.columns == whole.columns and part.where("local IS NOT NULL OR events IS NOT NULL").isEmpty()
    assert part.select(key).exceptAll(whole.select(key)).isEmpty() and whole.select(key).exceptAll(part.select(key)).isEmpty()


def test_version_history(spark):
    day = lambda n: datetime(2020, 1, n)
    key = {"season": "s", "competition_day": "1", "team_home": "A", "team_away": None}
    feed = [{**key, "goals_home": g, "source_file": f, "received_at": day(d)}
            for g, f, d in [("1", "f1", 1), ("1", "f1", 1), ("1", "f2", 2), ("2", "f3", 3), ("3", "f2", 3)]]
    updates = [{**key, "update_id": i, "op": op, "received_at": day(d), "goals_home": g}
               for i, op, d, g in [(2, "delete", 3, "9"), (1, "UPSERT ", 3, "4"), (3, None, 4, "5"), (4, "upsert", 5, "6")]]
    types = lambda names: ", ".join(f"{c} {'timestamp' if c == 'received_at' else 'bigint' if c == 'update_id' else 'string'}" for c in names)
    names = [*MATCH_COLUMNS, "update_id", "op", "received_at"]
    found = match_version_history(
        spark.createDataFrame([tuple(r.get(c) for c in FEED_COLUMNS) for r in feed], types(FEED_COLUMNS)),
        spark.createDataFrame([tuple(r.get(c) for c in names) for r in updates], types(names))).orderBy("version_no").collect()
    assert [(r.version_no, r.goals_home, r.deleted, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [
        (1, "1", False, 1, 3), (2, "3", False, 3, 3), (3, "2", False, 3, 3), (4, "4", False, 3, 3), (5, None, True, 3, 5), (6, "6", False, 5, None)]
    assert [r.changed for r in found] == [[]] + [["goals_home"]] * 5
