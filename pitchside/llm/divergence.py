"""How far the sources of a corpus differ in their words, within each language.

A source's share of a term depends only on how often the source uses it, its
count level. So the difference of two sources follows from a small table: how
many terms stand at level a in one source and at level b in the other. One
matrix product gives all of these tables. Its factor has a row per term and a
column per source and level, with a 1 where the source uses the term that often.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.terms import term_counts, term_table
from pitchside.session import shared_dir

#: Shares are whole numbers of this unit, plus one.
UNIT = 1_000_000_000
GROUP = ["lang", "source"]


def share(count: Column, size: Column, kept: Column) -> Column:
    """Smoothed share of a term used ``count`` times among ``size`` uses of ``kept`` terms, as a whole number."""
    wide = lambda c: c.cast("decimal(28,0)")
    return F.when(kept > 0, F.lit(1) + F.call_function("div", wide(count + 2) * F.lit(UNIT).cast("decimal(10,0)"), wide(size + 2 * kept)))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def count_terms(docs: DataFrame) -> DataFrame:
    """``count`` and ``in_docs`` of every term per language and source, which must not be null."""
    table = term_table(digits=False)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, doc, term, uses = term_counts(batch["text"], table)
            if not len(uses):
                continue
            lang, source = (batch[c].dictionary_encode() for c in GROUP)
            group = lang.indices.to_numpy() * len(source.dictionary) + source.indices.to_numpy().astype("int64")
            key = group[doc] << 32 | term
            order = np.argsort(key)
            key, uses = key[order], uses[order]
            first = np.flatnonzero(np.diff(key, prepend=-1))
            group, term = key[first] >> 32, key[first] & 0xFFFFFFFF
            yield pa.record_batch({
                "lang": lang.dictionary.take(pa.array(group // len(source.dictionary))),
                "source": source.dictionary.take(pa.array(group % len(source.dictionary))), "term": found.take(pa.array(term)),
                "count": np.add.reduceat(uses, first), "in_docs": np.diff(first, append=len(key))})

    parts = docs.mapInArrow(count, "lang string, source string, term string, count long, in_docs long")
    # batches are counted already, so combining them again before the shuffle would save little
    return parts.repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("count").alias("count"), F.sum("in_docs").alias("in_docs"))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches cut so that all rows of a term are in one of them; terms must stand together."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = ((batch["lang"] == batch["lang"].iloc[-1]) & (batch["term"] == batch["term"].iloc[-1])).to_numpy() if len(batch) else None
        if last is None or last.all():
            rest = batch
            continue
        yield batch[~last]
        rest = batch[last]
    if rest is not None and len(rest):
        yield rest


def joint_difference(levels: DataFrame, max_columns: int = 384) -> DataFrame:
    """What terms used by both of two sources add to their difference, beyond what each source's own levels give.

    ``levels`` has ``lang``, ``term``, ``total``, ``source``, its share ``p`` of
    the term and its share ``unused`` of a term it doesn't use. Terms are
    multiplied in blocks of similar frequency, which keeps the levels in a
    block few, and a block with more than ``max_columns`` of them is halved.
    """
    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    def price(block: pd.DataFrame) -> Iterator[tuple]:
        term = pd.factorize(block["term"])[0]
        source, names = pd.factorize(block["source"], sort=True)
        # a share is below 2^31, so source and share fit one number
        level, first, column = np.unique(source * 2**31 + block["p"].to_numpy(), return_index=True, return_inverse=True)
        if len(level) > max_columns and term[-1] > 0:
            half = term <= term[-1] // 2
            yield from price(block[half])
            yield from price(block[~half])
            return
        marks = np.zeros((term[-1] + 1, len(level)), dtype="float32")
        marks[term, column] = 1
        tables = (marks.T @ marks).astype("int64")
        p, unused = (block[c].to_numpy()[first] for c in ("p", "unused"))
        p_row, unused_row = p[:, None], unused[:, None]
        cost = apart(p_row, p) - apart(p_row, unused) - apart(unused_row, p) + apart(unused_row, unused)
        starts = np.searchsorted(level, np.arange(len(names)) * 2**31)
        yield names, np.add.reduceat(np.add.reduceat(tables * cost, starts, axis=0), starts, axis=1)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _blocks(batches):
            sums: dict = defaultdict(int)
            for lang, block in batch.groupby("lang"):
                for names, values in price(block):
                    for i, source in enumerate(names):
                        for j, other in enumerate(names):
                            sums[lang, source, other] += int(values[i, j])
            yield pd.DataFrame([(*key, value) for key, value in sums.items() if key[1] != key[2]], columns=["lang", "source", "item", "joint"])

    alike = levels.repartitionByRange("lang", "total", "term").sortWithinPartitions("lang", "total", "term")
    found = alike.select("lang", "term", "source", "p", "unused").mapInPandas(multiply, "lang string, source string, item string, joint long")
    return found.groupBy(*GROUP, "item").agg(F.sum("joint").alias("joint"))


def audit_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Each source's difference from every other source of its language, and the terms that mark it most.

    Terms are runs of letters, ASCII ones in lower case. A language keeps those
    in at least ``min_docs`` of its documents. Part ``pair`` has a row per
    other source; part ``term`` has the ``top_terms`` terms that a source uses
    most beyond their share in the language. ``rank`` counts from 1 by falling
    ``value``, then by ``item``.

    A null text, language or source counts as empty; a source without kept
    terms is compared all the same, and in a language without any the
    differences are 0. Repeated rows count each. Long texts are read whole. An
    empty table gives no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = shared_dir(spark, "divergence", uuid.uuid4().hex)
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in [*GROUP, "text"]])
    counts = count_terms(named).groupBy("lang", "term").agg(
        F.sum("count").alias("total"), F.sum("in_docs").alias("in_docs"), F.collect_list(F.struct("source", "count")).alias("uses"))
    counts.where(F.col("in_docs") >= min_docs).drop("in_docs").write.parquet(f"{folder}/terms")
    kept = spark.read.parquet(f"{folder}/terms")
    uses = kept.select("lang", "term", "total", F.inline("uses"))

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("total").alias("lang_size"))
    sizes = uses.groupBy(*GROUP).agg(F.sum("count").alias("size"))
    groups = named.select(*GROUP).distinct().join(sizes, GROUP, "left").join(langs, "lang", "left").na.fill(0, ["size", "kept", "lang_size"])
    groups.withColumn("unused", share(F.lit(0), F.col("size"), F.col("kept"))).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    levels = uses.join(groups, GROUP).withColumn("p", share(F.col("count"), F.col("size"), F.col("kept")))

    # tables with a level that is "unused" follow from how many terms each source has at its own levels
    others = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("item_unused"))
    steps = levels.groupBy(*GROUP, "p", "unused").agg(F.count(F.lit(1)).alias("terms")).join(others, "lang").where("source != item")
    moved = difference(F.col("p"), F.col("item_unused")) - difference(F.col("unused"), F.col("item_unused"))
    single = steps.groupBy(*GROUP, "item").agg(F.sum(F.col("terms") * moved).alias("joint"))
    turned = single.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "joint")
    without = groups.join(others, "lang").where("source != item").select(
        *GROUP, "item", F.coalesce(F.col("kept") * difference(F.col("unused"), F.col("item_unused")), F.lit(0)).alias("joint"))
    pairs = without.union(single).union(turned).union(joint_difference(levels)).groupBy(*GROUP, "item").agg(F.sum("joint").alias("value"))
    order = [F.desc("value"), "item"]
    pairs = pairs.select(*GROUP, F.lit("pair").alias("part"), "item", "value", F.row_number().over(Window.partitionBy(*GROUP).orderBy(*order)).alias("rank"))

    q = share(F.col("total"), F.col("lang_size"), F.col("kept"))
    marked = levels.where(F.col("p") > q).select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("p"), q).alias("value"))
    # a large source has very many terms: first the best of each of 64 parts, then the best of those
    part = F.pmod(F.xxhash64("item"), F.lit(64))
    for keys in ([*GROUP, part], GROUP):
        marked = marked.drop("rank").withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top_terms)
    return pairs.union(marked)
