"""Texts are decoded once, and results stay those of the plain definitions. All rows are made up."""

from pathlib import Path

import numpy as np
import pytest

from pitchside import jobs
from pitchside.functions import literals
from pitchside.llm.toxicity import best_threshold
from pitchside.plans import batch, forecasts, quality
from pitchside.schema import MATCH_COLUMNS
from pitchside.session import shared_dir
from pitchside.sources import feed_csv
from pitchside.streaming import feed_streams
from pitchside.streaming.feed_streams import StreamPaths
from tests.feed_rows import EDGE_ROWS, feed_frame


def optimized(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_payload_keys_are_decoded_after_equal_texts_are_counted(spark):
    plan = optimized(quality.payload_key_inventory(feed_frame(spark, EDGE_ROWS)))
    assert "from_json" not in plan[plan.rindex("Aggregate"):]


def test_rows_are_checked_once_for_the_quarantine(spark):
    plan = optimized(quality.quarantine_feed_rows(feed_frame(spark, EDGE_ROWS)))
    assert not [line for line in plan.splitlines() if "Filter" in line and "size(" in line]


HEADER = ",".join(MATCH_COLUMNS)
RECORD = 'liga-2016-2017,1,26.08.2016,20:30,"A, B",C,3,1,"{\'shots\': \'12\'}",,,'


def feed_lines(spark, *texts):
    return spark.createDataFrame([("f.csv", n, text) for n, text in texts], "file_name string, line_no bigint, line string")


def test_cleaning_does_not_split_the_lines_of_a_feed_again(spark, scratch, monkeypatch):
    given = []
    monkeypatch.setattr(batch, "prepare_matches", lambda records, clean=batch.prepare_matches: given.append(optimized(records)) or clean(records))
    # line 3 comes twice, and both count as matches of their own
    lines = feed_lines(spark, (1, HEADER), (2, 'open,"x'), (3, RECORD), (3, RECORD))
    stats = batch.process_feed(spark, lines, scratch)["team_stats"].collect()
    assert given and "regexp_extract_all" not in given[0] and "RepartitionByExpression [file_name" in given[0]
    assert sorted((r.team, r.shots) for r in stats) == [("A, B", "12"), ("A, B", "12"), ("C", None), ("C", None)]
    assert len({r.match_id for r in stats}) == 2
    assert [r.line_no for r in spark.read.parquet(f"{scratch}/malformed_lines").collect()] == [2]
    left = Path(shared_dir(spark, "split_lines").removeprefix("file:"))
    assert not [*left.glob("*")]


def test_loading_cleans_stored_records(spark, scratch, monkeypatch):
    given = []
    monkeypatch.setattr(batch, "prepare_matches", lambda records, clean=batch.prepare_matches, **kw: given.extend(records.inputFiles()) or clean(records, **kw))
    Path(scratch, "a.csv").write_text(f'{HEADER}\n{RECORD}\nopen,"x\n{RECORD}\n')
    Path(scratch, "b.csv").write_text(f"{HEADER}\n")
    matches = jobs.load_csv_path_job(spark, scratch)
    assert given and not [f for f in given if f.endswith(".csv")]
    assert [r.team_home for r in matches.collect()] == ["A, B"] * 2 and matches.select("id").distinct().count() == 2


def test_a_feed_without_lines_gives_empty_tables(spark, scratch):
    none = feed_lines(spark, (1, HEADER)).limit(0)
    assert batch.process_feed(spark, none, f"{scratch}/out")["team_stats"].count() == 0
    Path(scratch, "none.csv").touch()
    assert jobs.load_csv_path_job(spark, f"{scratch}/none.csv").count() == 0


def test_split_lines_give_the_same_tables_as_lines(spark, scratch):
    lines = feed_lines(spark, (1, HEADER + "\r"), (2, ""), (3, HEADER), (4, 'open,"x'), (5, "a,b"), (6, RECORD + "\r"), (7, "," * 11), (None, RECORD), (0, RECORD))
    lines = lines.union(spark.createDataFrame([("headless.csv", 2, RECORD)], lines.schema))
    feed_csv.split_lines(lines).write.parquet(f"{scratch}/split")
    split = spark.read.parquet(f"{scratch}/split")
    for table in (feed_csv.read_matches_csv, feed_csv.malformed_lines):
        assert sorted(map(tuple, table(split).collect()), key=repr) == sorted(map(tuple, table(lines).collect()), key=repr)
    assert sorted(r.line_no for r in feed_csv.read_matches_csv(split).collect()) == [6, 7]
    with pytest.raises(ValueError, match="lack match columns"):
        feed_csv.read_matches_csv(feed_csv.split_lines(feed_lines(spark, (1, "season,date"))))


@pytest.mark.parametrize("text", [
    "[{'a': 1.5, 'a': 1}]", "[{'a': [], 'a': 1}]", "[{'a': {}, 'a': 1}]", "['{']", "[{'a': true}]", "{'a': 1}", "[{'a': 007}]", "[{'a': 'b' 'c'}]"])
def test_lists_of_other_values_stay_rejected(text):
    assert literals.read_dicts(text) is None


def test_quotes_inside_texts_survive():
    assert literals.read_dicts("""[{u'a': u"O'Neil", 'b': 'x", "c": "y', 'd': -3}]""") == [{"a": "O'Neil", "b": 'x", "c": "y', "d": -3}]


def test_goals_follow_their_means():
    means = np.array([[0.0, 0.4], [1.7, 6.0]])
    goals = forecasts._goals(np.random.default_rng(1), means, 200_000).astype(float)
    assert np.allclose(goals.mean(axis=-1), means, atol=0.03) and np.allclose(goals.var(axis=-1), means, atol=0.1)


def test_a_value_counts_for_all_its_texts():
    values, toxic, texts = np.array([5.0, 1.0, 1.0, 0.0]), np.array([1, 1, 0, 0]), np.array([50, 50, 30, 70])
    spread = [np.repeat(x, texts) for x in (values, toxic)]
    assert best_threshold(values, toxic, {0: 900, 1: 100}, texts) == best_threshold(*spread, {0: 900, 1: 100}) == 3.0


@pytest.mark.parametrize("stream", ["stream_arrival_counts", "stream_league_standings", "stream_prepare_matches"])
def test_tables_are_the_only_state(spark, scratch, stream):
    feed_frame(spark, EDGE_ROWS).coalesce(1).write.parquet(f"{scratch}/in/match_feed.parquet")
    paths = StreamPaths(f"{scratch}/{stream}")
    assert getattr(feed_streams, stream)(spark, f"{scratch}/in", paths).count() > 0
    assert not list(Path(paths.root, "checkpoints").rglob("state"))
