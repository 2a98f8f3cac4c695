"""Merged stream tables stay in few files however many leagues and days there are. All matches are made up."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from pitchside.streaming import feed_streams
from pitchside.streaming.feed_streams import StreamPaths
from tests.feed_rows import feed_frame

TABLES = {
    "stream_apply_updates": "out",
    "stream_league_standings": "out",
    "stream_arrival_counts": "per_file",
}


@pytest.mark.parametrize("stream", TABLES)
def test_many_leagues_and_days_get_few_files(spark, scratch, stream):
    folder = Path(scratch, "landing")
    match = lambda i: (f"l{i}-2016-2017", "1", "04.10.2016", "12:00", "A", "B", "1", "0", *[None] * 4)
    days = [feed_frame(spark, [match(i)], datetime(2016, 10, 5) + timedelta(days=i)) for i in range(40)]
    feed = days[0]
    for day in days[1:]:
        feed = feed.union(day)
    feed.coalesce(1).write.parquet(f"{folder}/match_feed.parquet")
    updates = feed.limit(0).selectExpr("cast(null as bigint) update_id", "cast(null as string) op", "*").drop("source_file")
    updates.coalesce(1).write.parquet(f"{folder}/match_updates.parquet")
    paths = StreamPaths(f"{scratch}/{stream}")
    assert getattr(feed_streams, stream)(spark, str(folder), paths).count() > 0
    assert len(list(Path(paths.sink(TABLES[stream])).rglob("*.parquet"))) <= 16
