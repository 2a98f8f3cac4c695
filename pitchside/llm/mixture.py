"""Mixing the sources of a corpus to target weights, by whole epochs and an exact cut."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.ranks import number_rows
from pitchside.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Share the total of ``source_size`` among sources by weight, none above ``max_epochs`` times its own size.

    ``sizes`` has one row per ``source``. Weights go to the sources in
    code-point order, null last, and repeat. What a capped source cannot take
    is shared again among the others until none is above its cap.
    """
    ranked = number_rows(sizes, F.col("source").asc_nulls_last(), name="place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    table = ranked.select(
        "source", "source_size", weight.alias("weight"), (F.col("source_size") * max_epochs).alias("cap")).checkpoint()
    total = table.agg(F.sum("source_size")).first()[0] or 0
    per_weight, before = 0.0, -1.0
    while per_weight != before:
        over = F.col("weight") * per_weight > F.col("cap")
        capped, free = table.agg(
            F.coalesce(F.sum(F.when(over, F.col("cap"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0))).first()
        before, per_weight = per_weight, max(per_weight, (total - capped) / free if free else per_weight)
    share = F.least(F.col("weight") * per_weight, F.col("cap").cast("double"))
    return table.select("source", "source_size", share.alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3,
                seed: int = 17, keep: Sequence[str] = ("doc_id",), bucket_rows: int = 2_000,
                broadcast_sources: int = 100_000) -> DataFrame:
    """How many words the mix takes of each document.

    Returns the columns ``keep``, ``size``, ``source_size``, ``target`` (of the
    document's source) and ``taken``. A source is repeated for as many whole
    epochs as its target holds; the rest is taken in an order of hash-random
    keys, cut at the exact word. So each source's ``taken`` adds up to its
    rounded target. Empty and null texts have size 0 and are taken 0 times.
    A null source is a source of its own. Repeated rows count each.

    Keys depend on the row's ``keep`` columns and text, so reruns agree. The
    order within a source is cut into ranges of keys of about ``bucket_rows``
    rows, and prefix sums over the ranges start each one, so that no task sorts
    a whole source. The table of sources is broadcast while it has at most
    ``broadcast_sources`` rows, so that a large source need not move to one task.
    """
    checkpoint_dir(docs.sparkSession)
    names = [f"keep_{i}" for i in range(len(keep))]
    # sign bit moved so that keys sort as unsigned and fall into ranges evenly
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in keep], "text"), 1)
    rows = docs.select(
        *[F.col(c).alias(n) for c, n in zip(keep, names)], "source", size.alias("size"), key.alias("key")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")).checkpoint()
    plan = source_targets(sizes.select("source", "source_size"), weights, max_epochs)
    ranges = F.ceil(F.col("rows") / bucket_rows)
    plan = plan.join(sizes.select(F.col("source").alias("s"), ranges.alias("ranges")), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    if sizes.count() <= broadcast_sources:
        plan = F.broadcast(plan)

    placed = rows.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    placed = placed.withColumn("range", F.floor(F.col("key") / F.lit(2.0**63) * F.col("ranges")))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source", "range").agg(F.sum("size").alias("in_range")).select(
        F.col("source").alias("s"), F.col("range").alias("r"),
        F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("range_start"))
    before = Window.partitionBy("source", "range").orderBy("key", *names).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))

    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("range_start") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)], "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, with all their columns.

    A document that the cut runs through stays whole, so a source can exceed
    its target by less than one document. Texts without words are not taken.
    Of repeated rows with the same id and text, one is repeated for all.
    """
    names = docs.columns
    marked = docs.select(
        F.struct(*[docs[c] for c in names]).alias("row"), "doc_id", "source", "text",
        F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text").alias("row_key"))
    mixed = mix_sources(marked, word_count(F.col("text")), weights, max_epochs, keep=("row_key",))
    copies = mixed.where("taken > 0").groupBy("row_key").agg(F.sum(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
    single = marked.select("row", "row_key").dropDuplicates(["row_key"])
    return single.join(copies, "row_key").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
