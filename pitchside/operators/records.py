"""Choosing current records: exact repeats, re-sends and corrections of a match.

A match is identified by its natural key (season, matchday and both team
names as exact text). All choices here are aggregates with map-side partial
results, so a key with very many versions is combined per partition before
any shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.schema import FEED_COLUMNS, MATCH_COLUMNS, NATURAL_KEY

NON_KEY_COLUMNS = [c for c in MATCH_COLUMNS if c not in NATURAL_KEY]


def dedupe_feed_rows(feed: DataFrame) -> DataFrame:
    """One row per distinct feed row (nulls equal, exact text) with its number of ``copies``."""
    return feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def latest_match_records(feed: DataFrame, last_column: str | None = None) -> DataFrame:
    """The most recently received version of every match, unchanged.

    Ties on received_at go to the greater source_file, then to the greater row
    comparing the remaining columns as text in table order (nulls lowest).

    With ``last_column``, the columns after it in that order are not read and
    come back null. The others keep their values, because the greatest row
    begins with the greatest first part.
    """
    end = NON_KEY_COLUMNS.index(last_column) + 1 if last_column else len(NON_KEY_COLUMNS)
    unread = [F.lit(None).cast("string").alias(c) for c in NON_KEY_COLUMNS[end:]]
    ranked = F.struct("received_at", "source_file", *NON_KEY_COLUMNS[:end])
    latest = feed.groupBy(*NATURAL_KEY).agg(F.max(ranked).alias("_latest"))
    return latest.select(*NATURAL_KEY, "_latest.*", *unread).select(*FEED_COLUMNS)


def counted_op(op_col="op"):
    """Lower-cased, trimmed operation name when it is a known one, else null."""
    op = F.lower(F.trim(F.col(op_col)))
    return F.when(op.isin("upsert", "delete"), op)


def apply_match_updates(latest: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge corrections into current records; the newest information per key wins.

    Candidates per key are the current feed row and every correction with a
    known op. The greatest received_at wins; on a tie a correction beats the
    feed row and a greater update_id beats a smaller one. A winning delete
    removes the key. Corrections with an unknown op are ignored here (see
    ``rejected_updates``).
    """
    feed_side = latest.select(
        *NATURAL_KEY,
        F.struct(
            F.col("received_at"), F.lit(0).alias("_is_update"), F.lit(None).cast("bigint").alias("update_id"),
            F.lit("upsert").alias("op"), *[F.col(c) for c in NON_KEY_COLUMNS],
        ).alias("_candidate"),
    )
    update_side = updates.where(counted_op().isNotNull()).select(
        *NATURAL_KEY,
        F.struct(
            F.col("received_at"), F.lit(1).alias("_is_update"), F.col("update_id"),
            counted_op().alias("op"), *[F.col(c) for c in NON_KEY_COLUMNS],
        ).alias("_candidate"),
    )
    winners = (
        feed_side.unionByName(update_side)
        .groupBy(*NATURAL_KEY)
        .agg(F.max("_candidate").alias("_w"))
        .where(F.col("_w.op") == "upsert")
    )
    return winners.select(
        *[F.col(c) if c in NATURAL_KEY else F.col(f"_w.{c}").alias(c) for c in MATCH_COLUMNS],
        F.col("_w.received_at").alias("changed_at"),
        F.when(F.col("_w._is_update") == 1, "update").otherwise("feed").alias("origin"),
    )


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Corrections set aside because their op is neither upsert nor delete."""
    return updates.where(counted_op().isNull())


def match_version_history(feed: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every match over re-sends and corrections, with the time it was valid.

    Versions follow each other by received_at; at a tie feed rows come first,
    in the order of ``latest_match_records``, then corrections by update_id. A
    version equal to the one before it is left out. ``changed`` lists the value
    columns that differ from the version before; a delete has null values.
    """
    op = counted_op()
    value = lambda c: F.when(op == "upsert", F.col(c)).alias(c)
    received = feed.select(
        *NATURAL_KEY, "received_at", F.lit(False).alias("is_update"), F.lit(None).cast("bigint").alias("update_id"),
        "source_file", F.lit(False).alias("deleted"), *NON_KEY_COLUMNS)
    corrected = updates.where(op.isNotNull()).select(
        *NATURAL_KEY, "received_at", F.lit(True).alias("is_update"), "update_id",
        F.lit(None).cast("string").alias("source_file"), (op == "delete").alias("deleted"), *map(value, NON_KEY_COLUMNS))
    # exact repeats go first, so that a record sent very often does not fill one task
    versions = received.unionByName(corrected).distinct()

    state = F.struct("deleted", *NON_KEY_COLUMNS)
    in_order = Window.partitionBy(*NATURAL_KEY).orderBy(
        "received_at", "is_update", "update_id", "source_file", *NON_KEY_COLUMNS)
    kept = versions.withColumn("before", F.lag(state).over(in_order)).where(~F.col("before").eqNullSafe(state))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in NON_KEY_COLUMNS]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return kept.select(
        *NATURAL_KEY, F.row_number().over(in_order).alias("version_no"), *NON_KEY_COLUMNS, "deleted",
        changed.alias("changed"), F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to"))
