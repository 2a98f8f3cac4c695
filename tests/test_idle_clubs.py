"""Silences of clubs in a stream. All matches are made up."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from pitchside.streaming.feed_streams import StreamPaths, stream_idle_clubs
from tests.feed_rows import feed_frame


def _match(date, home, away):
    return ("l-2016-2017", "1", date, "12:00", home, away, "1", "0", *[None] * 4)


def test_silences_are_reported_once_and_corrected(spark, scratch):
    folder, paths = os.path.join(scratch, "landing"), StreamPaths(os.path.join(scratch, "idle"))
    batches = [
        [_match("01.01.2016", "A", "B"), _match("01.01.2016", "A", "B"), _match("01.12.2016", "A", None), _match(None, "B", "C")],
        # a late record splits the silence of A, and one ends that of B
        [_match("01.03.2016", "A", "C"), _match("20.11.2016", "B", "C")],
        [_match("30.04.2017", None, None)],
    ]
    days, kickoffs = defaultdict(set), {"01.01.2016": 0, "01.03.2016": 60, "20.11.2016": 324, "01.12.2016": 335, "30.04.2017": 485}
    for number, rows in enumerate(batches):
        name = "match_feed.parquet" if number == 0 else f"match_feed-{number}.parquet"
        feed_frame(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))
        for _ in range(2):  # the second run has nothing new
            found = stream_idle_clubs(spark, folder, paths)
        for _, _, date, _, home, away, *_ in rows:
            if date:
                days[home].add(kickoffs[date])
                days[away].add(kickoffs[date])
        last = max(max(d) for d in days.values())
        want = []
        for team, played in days.items():
            ends = [*sorted(played)[1:], None]
            want += [(team, start, end, (last if end is None else end) - start) for start, end in zip(sorted(played), ends)
                     if team and (last if end is None else end) - start > 120]
        day = lambda c: F.datediff(c, F.lit("2016-01-01"))
        own = found.select("team", day("idle_from"), day("idle_to"), "idle_days").collect()
        assert sorted(map(tuple, own), key=str) == sorted(want, key=str) and want

    # what was reported and not withdrawn is what holds now, each silence once
    open_notices = Counter()
    for r in spark.read.parquet(paths.sink("notices")).collect():
        open_notices[r.team, r.idle_from, r.idle_to] += 1 if r.notice == "reported" else -1
    assert +open_notices == Counter((r.team, r.idle_from, r.idle_to) for r in found.collect())
