"""Incremental ingestion and the batch feed job: reruns and stops leave no loss or duplicates."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from pitchside import jobs
from pitchside.plans.batch import process_feed
from pitchside.plans.ingest import FeedIngest
from pitchside.plans.matches import prepare_matches
from pitchside.sources import tables


def _rows(df):
    cols = [c for c in df.columns if c != "id"]
    return sorted((tuple(r) for r in df.select(*cols).withColumn("local", F.map_entries("local"))
                   .withColumn("away", F.map_entries("away")).collect()), key=repr)


def test_ingest_any_order_with_a_stop(spark, data_dir, scratch):
    feed = jobs._feed(spark, os.path.join(data_dir, "sf0.001"))
    group = F.pmod(F.xxhash64("source_file"), F.lit(3))
    ingest = FeedIngest(spark, os.path.join(scratch, "ingest"))
    ingest.ingest(feed.where(group == 1))
    # a stop after a batch's rows were written but before its ledger entry: the rows are never read
    orphan = prepare_matches(feed.where(group == 2).withColumn("_season", F.col("season")), with_own_kickoff=True)
    orphan.write.parquet(os.path.join(scratch, "ingest", "rows", "batch=borphan"))
    ingest.ingest(feed.where(group == 1))           # offered again: skipped
    ingest.ingest(feed.where(group != 1))           # the rest, including the stopped batch's files
    assert _rows(ingest.matches()) == _rows(prepare_matches(feed))
    again = ingest.ingest(feed)
    assert again == 0


def test_a_partly_written_ledger_commits_only_its_files(spark, data_dir, scratch):
    feed = jobs._feed(spark, os.path.join(data_dir, "sf0.001"))
    ingest, root = FeedIngest(spark, os.path.join(scratch, "ingest")), os.path.join(scratch, "ingest")
    first = feed.agg(F.min("source_file")).first()[0]
    rows = prepare_matches(feed.withColumn("_season", F.col("season")), with_own_kickoff=True)
    rows.write.parquet(os.path.join(root, "rows", "batch=b1"))
    os.makedirs(os.path.join(root, "ledger", "batch=b0", "_temporary"))
    assert ingest.ingested_files().count() == 0
    # all rows were written, but only one file came into the ledger before the stop
    spark.createDataFrame([(first,)], "source_file string").write.parquet(os.path.join(root, "ledger", "batch=b1"))
    assert _rows(ingest.matches().where(F.col("source_file") != first)) == []
    ingest.ingest(feed)
    assert _rows(ingest.matches()) == _rows(prepare_matches(feed))


def test_a_broken_ledger_is_an_error(spark, data_dir, scratch):
    folder = os.path.join(scratch, "ingest", "ledger", "batch=b1")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.parquet"), "w") as f:
        f.write("deliberately corrupted for this test")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        FeedIngest(spark, os.path.join(scratch, "ingest")).ingest(jobs._feed(spark, os.path.join(data_dir, "sf0.001")))


def test_process_feed_rerun_replaces_outputs(spark, data_dir, scratch):
    lines = tables.feed_lines(spark, os.path.join(data_dir, "sf0.001"))
    out = os.path.join(scratch, "batch")
    first = sorted(map(tuple, process_feed(spark, lines, out)["team_stats"].drop("match_id").collect()), key=repr)
    second_bundle = process_feed(spark, lines, out)
    second = sorted(map(tuple, second_bundle["team_stats"].drop("match_id").collect()), key=repr)
    assert first == second and len(second) > 0
    stored_ids = {r.id for r in spark.read.parquet(os.path.join(out, "matches")).select("id").collect()}
    assert {r.match_id for r in second_bundle["team_stats"].collect() if r.match_id is not None} <= stored_ids
