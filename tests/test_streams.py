"""Streaming jobs fed in several files across restarts equal their batch counterparts."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pitchside import jobs
from pitchside.streaming import feed_streams
from pitchside.streaming.feed_streams import StreamPaths


def _land_in_parts(src_folder, dst_folder, parts):
    """Copy match_feed (and match_updates) into dst as several files, returning a function landing part i."""
    feed = pq.read_table(os.path.join(src_folder, "match_feed.parquet"))
    upd = pq.read_table(os.path.join(src_folder, "match_updates.parquet"))
    # rows in reverse order, so later files hold earlier kickoffs and older versions
    feed = feed.take(list(reversed(range(feed.num_rows))))
    step_f, step_u = -(-feed.num_rows // parts), -(-upd.num_rows // parts)

    def land(i):
        name = "match_feed.parquet" if i == 0 else f"match_feed-{i}.parquet"
        pq.write_table(feed.slice(i * step_f, step_f), os.path.join(dst_folder, name))
        uname = "match_updates.parquet" if i == 0 else f"match_updates-{i}.parquet"
        pq.write_table(upd.slice(i * step_u, step_u), os.path.join(dst_folder, uname))

    return land


def _multiset(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_streams_equal_batch_after_restarts(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    land = _land_in_parts(src, folder, 3)
    runs = {}
    names = ["stream_team_stats", "stream_dedupe_feed", "stream_prepare_matches", "stream_league_standings",
             "stream_apply_updates", "stream_quarantine", "stream_arrival_counts"]
    for i in range(3):
        land(i)
        for name in names:
            runs[name] = getattr(feed_streams, name)(spark, folder, StreamPaths(os.path.join(scratch, name)))
    # a restart with nothing new changes nothing
    again = feed_streams.stream_dedupe_feed(spark, folder, StreamPaths(os.path.join(scratch, "stream_dedupe_feed")))
    assert again.count() == runs["stream_dedupe_feed"].count()

    assert _multiset(runs["stream_team_stats"], ["match_id"]) == _multiset(jobs.team_stats_job(spark, src), ["match_id"])
    assert _multiset(runs["stream_dedupe_feed"]) == _multiset(jobs.dedupe_feed_rows_job(spark, src), ["copies"])
    prepared = runs["stream_prepare_matches"].withColumn("local", F.map_entries("local")).withColumn("away", F.map_entries("away"))
    batch = jobs.prepare_matches_job(spark, src).withColumn("local", F.map_entries("local")).withColumn("away", F.map_entries("away"))
    assert _multiset(prepared, ["id"]) == _multiset(batch, ["id"])
    assert _multiset(runs["stream_league_standings"]) == _multiset(jobs.league_standings_job(spark, src))
    assert _multiset(runs["stream_apply_updates"]) == _multiset(jobs.apply_match_updates_job(spark, src))
    assert _multiset(runs["stream_quarantine"]) == _multiset(jobs.quarantine_feed_rows_job(spark, src))
    feed = jobs._feed(spark, src).collect()
    from pitchside.operators.cleaning import parse_kickoff

    kick = {}
    for r in parse_kickoff(spark.createDataFrame([(f.date, f.time) for f in feed], "date string, time string")).collect():
        kick[(r.date, r.time)] = r.kickoff
    per_day = {}
    for f in feed:
        d = f.received_at.date()
        rows, late, files = per_day.get(d, (0, 0, set()))
        k = kick.get((f.date, f.time))
        is_late = k is not None and (f.received_at - k).total_seconds() > 7 * 86400
        per_day[d] = (rows + 1, late + int(is_late), files | {f.source_file})
    expected = {d: (v[0], v[1], len(v[2])) for d, v in per_day.items()}
    got = {r.arrival_date: (r.rows, r.late, r.files) for r in runs["stream_arrival_counts"].collect()}
    assert got == expected

def test_watermark_drops_records_behind_it(spark, scratch):
    import pyarrow as pa

    from pitchside.schema import FEED_COLUMNS

    folder = os.path.join(scratch, "wm")
    os.makedirs(folder)

    def land(name, rows):
        # made-up records: only season, date and time matter here
        cols = {c: [None] * len(rows) for c in FEED_COLUMNS}
        cols["season"] = ["liga-2016-2017"] * len(rows)
        cols["date"] = [d for d, _ in rows]
        cols["time"] = [t for _, t in rows]
        cols["source_file"] = [name] * len(rows)
        table = pa.table({c: pa.array(v, pa.string()) for c, v in cols.items() if c != "received_at"})
        table = table.append_column("received_at", pa.array([None] * len(rows), pa.timestamp("us")))
        import pyarrow.parquet as pq

        pq.write_table(table, os.path.join(folder, name))

    paths = StreamPaths(os.path.join(scratch, "wm_stream"))
    land("match_feed.parquet", [("05.09.2016", "15:30"), ("12.11.2016", "15:30")])
    feed_streams.stream_kickoff_windows_watermarked(spark, folder, paths)
    # behind the watermark (12.11 - 30 days): dropped; within it: counted
    land("match_feed-1.parquet", [("01.08.2016", "15:30"), ("20.10.2016", "15:30"), ("13.11.2016", "18:00")])
    out = feed_streams.stream_kickoff_windows_watermarked(spark, folder, paths)
    weeks = {r.week_start.date().isoformat(): r.matches for r in out.collect()}
    assert weeks == {"2016-09-05": 1, "2016-10-17": 1, "2016-11-07": 2}
