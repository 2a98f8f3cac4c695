"""Streaming versions of the feed jobs.

Each job reads its table folder as a file stream (new files are picked up as
they land), keeps progress and operator state in a checkpoint, and writes to
a sink table. With ``trigger(availableNow=True)`` a run processes everything
that has arrived and stops; running again resumes from the checkpoint, so
stops and restarts neither lose nor repeat rows.

Exactly-once output comes from Spark's own mechanisms and idempotent writes:
file sinks commit through their metadata log; stateless ``foreachBatch``
writers overwrite a folder named after the batch id; jobs that keep a table
current replace just the partitions that a batch's keys touch with a per-key
merge, so a batch replayed after a failure writes the same result again.
"""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from pitchside.functions.kickoff import kickoff, utc_instant
from pitchside.functions.seasons import season_parts
from pitchside.operators import keys
from pitchside.operators.records import NON_KEY_COLUMNS, counted_op, latest_match_records
from pitchside.plans import current as cur
from pitchside.plans import matches as mplans
from pitchside.plans import quality
from pitchside.plans.results import league_standings
from pitchside.schema import FEED_COLUMNS, MATCH_COLUMNS, NATURAL_KEY


@dataclass
class StreamPaths:
    """Checkpoint and sink folders of one streaming job."""

    root: str

    def checkpoint(self, name: str = "main") -> str:
        return f"{self.root}/checkpoints/{name}"

    def sink(self, name: str = "out") -> str:
        return f"{self.root}/tables/{name}"


def read_table_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A table as a stream, whether it is one file, several or a folder of part files.

    Files and folders whose names begin with the table's are read, so new ones
    can be added beside the first. Zone-less timestamps become UTC instants.
    """
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")
    ntz = {f.name for f in schema.fields if isinstance(f.dataType, TimestampNTZType)}
    return stream.select(*[utc_instant(F.col(c)).alias(c) if c in ntz else F.col(c) for c in stream.columns])


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_writer(sink: str, build):
    """foreachBatch function writing build(batch, batch_id) to ``sink/batch=<id>`` (idempotent)."""

    def write(batch: DataFrame, batch_id: int):
        build(batch, batch_id).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def _with_batch_ids(prepared: DataFrame, batch_id: int) -> DataFrame:
    """Make ids unique across batches: identical rows arriving in different batches differ by batch."""
    return prepared.withColumn("id", F.concat(F.col("id"), F.lit(f"-b{batch_id}")))


# --- jobs -----------------------------------------------------------------------------------

def stream_team_stats(spark: SparkSession, folder: str, paths: StreamPaths) -> DataFrame:
    """Team statistics appended batch by batch; rows lacking season or matchday never produce output."""
    feed = read_table_stream(spark, folder, "match_feed")

    def build(batch, batch_id):
        return mplans.team_stats(_with_batch_ids(mplans.prepare_matches(batch), batch_id))

    _run(feed.writeStream.foreachBatch(_batch_writer(paths.sink(), build)).option("checkpointLocation", paths.checkpoint()))
    return spark.read.parquet(paths.sink()).drop("batch")


def stream_dedupe_feed(spark: SparkSession, folder: str, paths: StreamPaths) -> DataFrame:
    """Each distinct feed row once; the state keeps the content hash of every row emitted."""
    feed = read_table_stream(spark, folder, "match_feed")
    hashed = feed.withColumn("_h", keys.content_hash(feed, FEED_COLUMNS))
    distinct = hashed.dropDuplicates(["_h"]).drop("_h")
    _run(distinct.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint())
         .option("path", paths.sink()).outputMode("append"))
    return spark.read.parquet(paths.sink())


def stream_quarantine(spark: SparkSession, folder: str, paths: StreamPaths) -> DataFrame:
    """Problem rows with reasons go to a quarantine table; rows with season and matchday go on to cleaning."""
    feed = read_table_stream(spark, folder, "match_feed")

    def write(batch: DataFrame, batch_id: int):
        # each table reads the batch's files anew, which takes less than keeping whole decoded rows for the second one
        quality.quarantine_feed_rows(batch).write.mode("overwrite").parquet(f"{paths.sink('quarantine')}/batch={batch_id}")
        quality.fit_for_cleaning(batch).write.mode("overwrite").parquet(f"{paths.sink('to_clean')}/batch={batch_id}")

    _run(feed.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint()))
    return spark.read.parquet(paths.sink("quarantine")).drop("batch")


def stream_arrival_counts(spark: SparkSession, folder: str, paths: StreamPaths, late_days: int = 7) -> DataFrame:
    """Rows, late rows and distinct files per UTC arrival day, updated as rows arrive.

    Each batch adds its counts per (arrival day, file) to a table, in a folder
    named after the batch, so a replayed batch replaces its own counts and
    nothing is counted twice. The counts of all batches add up when read.
    """
    feed = read_table_stream(spark, folder, "match_feed")
    lag = F.unix_micros("received_at") - F.unix_micros(kickoff(F.col("date"), F.col("time")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))

    def count(batch: DataFrame, batch_id: int):
        return batch.groupBy(day.alias("arrival_date"), "source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.coalesce(lag > F.lit(late_days * 86_400_000_000), F.lit(False))).alias("late"),
        )

    _run(feed.writeStream.foreachBatch(_batch_writer(paths.sink("per_file"), count))
         .option("checkpointLocation", paths.checkpoint()))
    per_file = spark.read.parquet(paths.sink("per_file")).groupBy("arrival_date", "source_file").agg(
        F.sum("rows").alias("rows"), F.sum("late").alias("late"))
    return per_file.groupBy("arrival_date").agg(
        F.sum("rows").alias("rows"), F.sum("late").alias("late"), F.count(F.lit(1)).alias("files")
    )


def stream_kickoff_windows_watermarked(spark: SparkSession, folder: str, paths: StreamPaths,
                                       delay: str = "30 days") -> DataFrame:
    """Matches per league and kickoff week (Monday to Monday, UTC); records behind a 30-day watermark are dropped.

    The watermark trails the latest kickoff seen by ``delay``; a record whose
    week has fallen behind it is dropped and the week's state is released.
    Counts are emitted in update mode, so weeks still open are visible too:
    each batch replaces the changed (league, week) rows in a table
    partitioned by year.
    """
    feed = read_table_stream(spark, folder, "match_feed")
    league = F.get(F.split(F.col("season"), "-"), 0)
    timed = feed.select(league.alias("league"), kickoff(F.col("date"), F.col("time")).alias("kickoff")).where(
        F.col("kickoff").isNotNull()
    )
    counts = (
        timed.withWatermark("kickoff", delay)
        .groupBy("league", F.window("kickoff", "7 days", startTime="4 days").alias("week"))
        .agg(F.count(F.lit(1)).alias("matches"))
        .select("league", F.col("week.start").alias("week_start"), F.col("week.end").alias("week_end"), "matches")
    )
    table_path = paths.sink()

    def write(batch: DataFrame, batch_id: int):
        # by days since 1970, so that the session's time zone doesn't move a week to another year
        day = F.date_from_unix_date(F.floor(F.unix_seconds("week_start") / 86400).cast("int"))
        _merge(spark, batch.withColumn(YEAR, F.year(day)), table_path, ["league", "week_start"])

    _run(counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", paths.checkpoint()))
    return spark.read.parquet(table_path).drop(YEAR)


def silences(kickoffs: DataFrame, idle_days: int) -> DataFrame:
    """Stretches of more than ``idle_days`` after a club's kickoff without another one.

    ``kickoffs`` has distinct rows of ``team`` and ``kickoff``. A club's last
    stretch is open (``idle_to`` is null) and lasts up to the latest kickoff of
    all clubs.
    """
    latest = kickoffs.agg(F.max("kickoff")).scalar()
    following = F.lead("kickoff").over(Window.partitionBy("team").orderBy("kickoff"))
    gaps = kickoffs.where("team IS NOT NULL").select("team", F.col("kickoff").alias("idle_from"), following.alias("idle_to"))
    until = F.coalesce(F.col("idle_to"), latest)
    days = (F.unix_micros(until) - F.unix_micros("idle_from")) / 86_400_000_000
    return gaps.select("team", "idle_from", "idle_to", days.alias("idle_days")).where(F.col("idle_days") > idle_days)


def stream_idle_clubs(spark: SparkSession, folder: str, paths: StreamPaths, idle_days: int = 120) -> DataFrame:
    """Clubs whose results stop coming, corrected when late records fill the gap.

    The state lets every kickoff of a club through once. After each batch the
    table ``notices`` gets what changed: silences ``reported`` for the first
    time, and earlier ones ``withdrawn`` because they ended, were split or
    never were. A replayed batch writes the same notices again.
    """
    feed = read_table_stream(spark, folder, "match_feed")
    played = feed.select(F.explode(F.array("team_home", "team_away")).alias("team"), kickoff(F.col("date"), F.col("time")).alias("kickoff"))
    seen = played.where(F.col("kickoff").isNotNull()).dropDuplicates(["team", "kickoff"])

    def write(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{paths.sink('kickoffs')}/batch={batch_id}")
        stored = spark.read.parquet(paths.sink("kickoffs"))
        known = lambda upto: silences(stored.where(F.col("batch") <= upto), idle_days).drop("idle_days")
        before, after = known(batch_id - 1), known(batch_id)
        changes = after.subtract(before).withColumn("notice", F.lit("reported")).union(
            before.subtract(after).withColumn("notice", F.lit("withdrawn")))
        changes.write.mode("overwrite").parquet(f"{paths.sink('notices')}/batch={batch_id}")

    _run(seen.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint()))
    return silences(spark.read.parquet(paths.sink("kickoffs")), idle_days)


#: Partition column of the merged tables. Years stay few however many leagues there are, so a batch writes few files.
YEAR = "_year"


def _with_year(df: DataFrame) -> DataFrame:
    """Add the season start year as the partition column."""
    return df.withColumn(YEAR, season_parts(F.col("season"))[1])


def _read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored table with the columns and types of ``like``; empty if nothing was stored yet."""
    try:
        return spark.read.schema(like.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.limit(0)


def _touched(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Rows of ``stored`` in the partitions that ``changed`` touches."""
    years = changed.select(YEAR).distinct()
    return stored.join(years, stored[YEAR].eqNullSafe(years[YEAR]), "left_semi")


def _spread(df: DataFrame, keys: list[str], files: int = 8) -> DataFrame:
    """Bring the rows of a partition together in up to ``files`` tasks, so that each partition gets few files."""
    return df.repartition(YEAR, F.pmod(F.hash(*keys), F.lit(files)))


def _overwrite_partitions(df: DataFrame, path: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    ``df`` may read from ``path``: the old files go once all new ones are written.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(YEAR).parquet(path)


def _merge(spark: SparkSession, changed: DataFrame, path: str, keys: list[str]) -> None:
    """Put ``changed`` rows in place of the stored rows with the same ``keys``, rewriting only the partitions they touch."""
    # a batch comes out of the stream's state, which would be updated anew for each use
    changed = changed.persist()
    if changed.isEmpty():
        changed.unpersist()
        return
    touched = _touched(_read_or_empty(spark, path, changed), changed)
    keep = touched.join(changed.select(*keys), [touched[c].eqNullSafe(changed[c]) for c in keys], "left_anti")
    _overwrite_partitions(_spread(keep.unionByName(changed), keys), path)
    changed.unpersist()


def stream_league_standings(spark: SparkSession, folder: str, paths: StreamPaths) -> DataFrame:
    """League tables kept current as records stream in; a newer version of a match replaces the older one.

    The state is a table of the latest version per natural key, with the
    columns up to the scores, partitioned by season start year. Each batch
    merges its own latest versions into the years they touch (a per-key
    maximum, so a replayed batch gives the same result), recomputes the
    standings of those years only, and overwrites just those partitions.
    """
    feed = read_table_stream(spark, folder, "match_feed")
    latest_path, standings_path = paths.sink("latest"), paths.sink()

    def write(batch: DataFrame, batch_id: int):
        fit = quality.fit_for_cleaning(batch)
        seasons = _with_year(fit.select("season"))
        if seasons.isEmpty():
            return
        changed = _with_year(latest_match_records(fit, "goals_away"))
        candidates = _touched(_read_or_empty(spark, latest_path, changed), seasons).unionByName(changed)
        merged = _with_year(latest_match_records(candidates, "goals_away"))
        _overwrite_partitions(_spread(merged, NATURAL_KEY), latest_path)
        stored = _touched(spark.read.schema(changed.schema).parquet(latest_path), seasons)
        current = mplans.prepare_matches(stored.select(*FEED_COLUMNS), distinct_rows=True)
        table = league_standings(cur.team_match_results(current)).withColumn(YEAR, F.col("season_start_year"))
        _overwrite_partitions(_spread(table, ["league"]), standings_path)

    _run(feed.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint()))
    return spark.read.parquet(standings_path).drop(YEAR)


def stream_prepare_matches(spark: SparkSession, folder: str, paths: StreamPaths) -> DataFrame:
    """The cleaned matches table, current with every batch.

    Rows are cleaned once and appended with their own kickoff. Each batch also
    adds the earliest kickoff of its matchdays to a small table, whose minimum
    per matchday is the state. The table joins the two when read, so a row
    imputed earlier shows the earliest date of its matchday over all rows seen
    so far without rewriting rows.
    """
    feed = read_table_stream(spark, folder, "match_feed")

    def write(batch: DataFrame, batch_id: int):
        keyed = quality.fit_for_cleaning(batch)
        prepared = mplans.prepare_matches(keyed.withColumn("_season", F.col("season")), with_own_kickoff=True)
        # the date is filled in when the table is read
        rows = f"{paths.sink('rows')}/batch={batch_id}"
        _with_batch_ids(prepared, batch_id).drop("date").write.mode("overwrite").parquet(rows)
        dates = _earliest(spark.read.parquet(rows), F.col("own_kickoff"))
        dates.write.mode("overwrite").parquet(f"{paths.sink('matchday_dates')}/batch={batch_id}")

    _run(feed.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint("rows")))
    return read_prepared_matches(spark, paths)


def _earliest(rows: DataFrame, instant: Column) -> DataFrame:
    return rows.groupBy("_season", "competition_day").agg(F.min(instant).alias("competition_date"))


def read_prepared_matches(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current view of the streamed matches table: appended rows joined with matchday dates."""
    stored = spark.read.parquet(paths.sink("rows")).drop("batch")
    dates = _earliest(spark.read.parquet(paths.sink("matchday_dates")), F.col("competition_date"))
    joined = stored.join(dates, ["_season", "competition_day"], "left")
    extra = [c for c in stored.columns if c not in mplans.MATCHES_COLUMNS and c not in ("_season", "own_kickoff")]
    return joined.select(
        *[F.coalesce("own_kickoff", "competition_date").alias("date") if c == "date" else F.col(c)
          for c in mplans.MATCHES_COLUMNS],
        *extra,
    )


def stream_apply_updates(spark: SparkSession, folder: str, paths: StreamPaths) -> DataFrame:
    """Feed rows and corrections merged continuously by natural key; the newest information wins.

    Both streams feed one candidate stream whose per-key maximum is state, so
    the winner depends only on received_at and update_id, never on arrival
    order. In update mode a batch carries only keys whose winner changed; the
    merged table is partitioned by season start year, and each
    batch rewrites only the partitions those keys touch. A key whose winner is
    a delete is kept as a tombstone and left out when the table is read.
    Corrections with an unknown op are set aside in their own table.
    """
    feed = read_table_stream(spark, folder, "match_feed")
    updates = read_table_stream(spark, folder, "match_updates")
    feed_side = feed.select(*NATURAL_KEY, F.struct(
        F.col("received_at"), F.lit(0).alias("_is_update"), F.lit(None).cast("bigint").alias("update_id"),
        F.col("source_file").alias("_source"), F.lit("upsert").alias("op"), *[F.col(c) for c in NON_KEY_COLUMNS],
    ).alias("_c"))
    known = updates.where(counted_op().isNotNull())
    update_side = known.select(*NATURAL_KEY, F.struct(
        F.col("received_at"), F.lit(1).alias("_is_update"), F.col("update_id"),
        F.lit(None).cast("string").alias("_source"), counted_op().alias("op"), *[F.col(c) for c in NON_KEY_COLUMNS],
    ).alias("_c"))
    merged_state = feed_side.unionByName(update_side).groupBy(*NATURAL_KEY).agg(F.max("_c").alias("_w"))
    table_path = paths.sink()
    out_cols = MATCH_COLUMNS + ["changed_at", "origin"]

    def write(batch: DataFrame, batch_id: int):
        # a deleted key stays as a tombstone row, so a touched partition is never left empty
        _merge(spark, _with_year(batch.select(
            *[F.col(c) if c in NATURAL_KEY else F.col(f"_w.{c}").alias(c) for c in MATCH_COLUMNS],
            F.col("_w.received_at").alias("changed_at"),
            F.when(F.col("_w._is_update") == 1, "update").otherwise("feed").alias("origin"),
            (F.col("_w.op") == "delete").alias("_deleted"),
        )), table_path, NATURAL_KEY)

    _run(merged_state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", paths.checkpoint()))
    rejected = updates.where(counted_op().isNull())
    _run(rejected.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint("rejected"))
         .option("path", paths.sink("rejected_updates")))
    return spark.read.parquet(table_path).where(~F.col("_deleted")).select(*out_cols)
