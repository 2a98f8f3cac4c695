"""Surrogate match ids that are unique per row and stable across runs and layouts.

A row's id is a hash of its full content plus its copy number among exactly
identical rows: ``<32 hex digits>-<n>``. Identical rows are interchangeable, so
numbering them 0..k-1 in any order gives the same multiset of (row, id) pairs
whatever the file or partition layout.

Copies are counted with an aggregate rather than a window: partial counts are
combined on the map side, so even a group of copies holding a large share of
all rows is shuffled as one row per input partition. Re-creating the copies
of such a group is split over many tasks (``expand_copies``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

COPIES = "_copies"
CONTENT_HASH = "_content_hash"


def content_hash(df: DataFrame, columns: list[str] | None = None) -> Column:
    """128-bit hex digest of the row's values.

    The digest covers a canonical text of the row: each value as
    ``<length>:<text>`` (timestamps as epoch microseconds) or ``-`` for null,
    joined by ``|``. The text is unambiguous, so distinct rows get distinct
    digests, and SQL engines with sha256 can recompute it.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name in columns or df.columns:
        c = F.col(name)
        if isinstance(types[name], TimestampType):
            c = F.unix_micros(c)
        elif isinstance(types[name], TimestampNTZType):
            c = F.unix_micros(c.cast("timestamp"))
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 32)


def count_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df`` with its number of copies in ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


# A group of identical rows larger than this is re-created by several tasks.
HOT_COPIES = 100_000


def expand_copies(df: DataFrame, chunk: int = HOT_COPIES) -> DataFrame:
    """Re-create each counted row ``_copies`` times with its copy number in ``_copy``.

    Groups of at most ``chunk`` copies expand where they are. Larger groups are
    cut into chunks of copy numbers; the chunks are spread over the session's
    shuffle partitions (a fixed count, so adaptive execution does not merge
    them back) and expanded there, so no single task writes a huge group.
    ``df`` must carry ``_content_hash``.
    """
    zero = F.lit(0).cast("bigint")
    small = df.where(F.col(COPIES) <= chunk).withColumn("_copy", F.explode(F.sequence(zero, F.col(COPIES) - 1)))
    starts = df.where(F.col(COPIES) > chunk).withColumn(
        "_start", F.explode(F.sequence(zero, F.col(COPIES) - 1, F.lit(chunk).cast("bigint")))
    )
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = starts.repartition(partitions, CONTENT_HASH, "_start")
    large = spread.withColumn(
        "_copy", F.explode(F.sequence(F.col("_start"), F.least(F.col("_start") + chunk, F.col(COPIES)) - 1))
    ).drop("_start")
    return small.unionByName(large)


def match_id(hash_col: Column, copy_col: Column) -> Column:
    return F.concat(hash_col, F.lit("-"), copy_col.cast("string"))


def assign_match_id(feed: DataFrame, *, distinct_rows: bool = False) -> DataFrame:
    """All input columns plus ``id``.

    With ``distinct_rows=True`` the caller guarantees that no two rows are
    identical (for example one row per natural key), and the copy count and its
    shuffle are skipped.
    """
    cols = feed.columns
    if distinct_rows:
        return feed.select(*cols, match_id(content_hash(feed), F.lit(0)).alias("id"))
    counted = count_copies(feed)
    hashed = counted.select("*", content_hash(counted, cols).alias(CONTENT_HASH))
    expanded = expand_copies(hashed)
    return expanded.select(*cols, match_id(F.col(CONTENT_HASH), F.col("_copy")).alias("id"))
