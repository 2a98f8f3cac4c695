"""Ranked lexical search that reads only the documents that can win.

Every document is folded into a small sketch: terms are hashed to its places,
and a place keeps the most uses of any term hashed there. A term can't have more
uses than its place says, so a query's terms, looked up in a sketch, bound the
document's score from above. The documents with the highest bounds are scored
exactly first. Their scores set the threshold that other documents' bounds must
reach to be scored at all.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.terms import term_counts, term_table
from pitchside.session import shared_dir

TABLE = term_table(digits=True)
#: A place of a sketch holds no more than this, which stands for any number of uses from here on.
MANY = 255


class Corpus(NamedTuple):
    documents: int
    terms: int


def impact(uses: np.ndarray, terms: int, corpus: Corpus) -> np.ndarray:
    """What a term with so many uses in a document of ``terms`` terms adds for each unit of its weight, as whole numbers.

    The norm is 100 for a document of mean length and nearer to 10 for a shorter one.
    """
    norm = 10 + 90 * terms * corpus.documents // corpus.terms
    return 1_000_000_000 * uses // (1000 * uses + 8 * norm)


class Queries:
    """A block of queries as arrays: their terms one after another, with each term's weight."""

    def __init__(self, texts: list[str]):
        self.terms, query, self.term, _ = term_counts(pa.array(texts, "string"), TABLE)
        self.codes = np.array([crc32(t) for t in self.terms.cast("binary").to_pylist()], dtype="int64")[self.term]
        self.starts = np.flatnonzero(np.diff(query, prepend=-1))
        #: place among the texts of each query that has terms
        self.places = query[self.starts]
        self.weights = np.zeros(len(self.term), dtype="int64")

    def weigh(self, documents: int, in_docs: dict[str, int]) -> None:
        """Rare terms weigh more; ``in_docs`` says how many documents hold a term."""
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * in_docs.get(t, 0) + 1))) for t in self.terms.to_pylist()]
        self.weights = np.array(weights, dtype="int64")[self.term]

    def sums(self, impacts: np.ndarray) -> np.ndarray:
        """Each query's score, from the impact of each of its terms."""
        return np.add.reduceat(self.weights * impacts, self.starts)


def sketch(codes: np.ndarray, uses: np.ndarray) -> bytes:
    """Most uses by place, over four places a term or more, so that long documents are told apart as well as short ones."""
    places = np.zeros(max(64, 1 << int(4 * len(codes) - 1).bit_length()), dtype="uint8")
    order = np.argsort(uses)
    # of terms in the same place, the last one stays
    places[codes[order] & (len(places) - 1)] = np.minimum(uses[order], MANY)
    return places.tobytes()


def sketch_documents(docs: DataFrame, wanted: pa.Array) -> DataFrame:
    """``sketch`` and number of ``terms`` of every document with terms, and separate rows with what a batch knows of the ``wanted`` terms.

    Those rows have ``term`` and ``in_docs``, how many of the batch's documents hold it.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, doc, term, uses = term_counts(batch["text"], TABLE)
            if not len(uses):
                continue
            codes = np.array([crc32(t) for t in found.cast("binary").to_pylist()], dtype="int64")[term]
            first = np.flatnonzero(np.diff(doc, prepend=-1))
            last = np.append(first[1:], len(doc))
            held = pc.is_in(found, wanted).to_numpy(zero_copy_only=False)
            in_docs = np.bincount(term, minlength=len(found))[held]
            n, m = len(first), len(in_docs)
            kept = batch.select(["doc_id", "text_key"]).take(pa.array(doc[first]))
            yield pa.record_batch({
                "doc_id": pa.concat_arrays([kept["doc_id"], pa.nulls(m, kept["doc_id"].type)]),
                "text_key": pa.concat_arrays([kept["text_key"], pa.nulls(m, "int64")]),
                "terms": pa.concat_arrays([pa.array(np.add.reduceat(uses, first)), pa.nulls(m, "int64")]),
                "sketch": pa.array([sketch(codes[a:b], uses[a:b]) for a, b in zip(first, last)] + [None] * m, "binary"),
                "term": pa.concat_arrays([pa.nulls(n, "string"), found.filter(pa.array(held))]),
                "in_docs": pa.concat_arrays([pa.nulls(n, "int64"), pa.array(in_docs)])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(fold, f"doc_id {kind}, text_key long, terms long, sketch binary, term string, in_docs long")


def bounds(batch: pa.RecordBatch, queries: Queries, corpus: Corpus) -> np.ndarray:
    """The highest score each document of a batch of sketches can have for each query."""
    found = np.zeros((len(batch), len(queries.starts)), dtype="int64")
    uses = np.arange(MANY + 1)
    for row, (terms, folded) in enumerate(zip(batch["terms"].to_pylist(), batch["sketch"].to_pylist())):
        places = np.frombuffer(folded, dtype="uint8")
        impacts = impact(uses, terms, corpus)
        impacts[MANY] = 1_000_000
        found[row] = queries.sums(impacts[places[queries.codes & (len(places) - 1)]])
    return found


def scores(batch: pa.RecordBatch, queries: Queries, corpus: Corpus) -> np.ndarray:
    """The exact score of each text of a batch for each query."""
    found = np.zeros((len(batch), len(queries.starts)), dtype="int64")
    held, doc, term, uses = term_counts(batch["text"], TABLE)
    if not len(uses):
        return found
    known = pc.fill_null(pc.index_in(held, queries.terms), -1).to_numpy()[term]
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    for a, b in zip(first, np.append(first[1:], len(doc))):
        # the last entry takes the terms that no query has
        by_term = np.zeros(len(queries.terms) + 1, dtype="int64")
        by_term[known[a:b]] = uses[a:b]
        found[doc[a]] = queries.sums(impact(by_term[queries.term], int(uses[a:b].sum()), corpus))
    return found


LEADERS = ["query", "value", "doc_id", "text_key"]


def leaders(before: pd.DataFrame | None, batch: pa.RecordBatch, values: np.ndarray, top: int) -> pd.DataFrame:
    """The ``top`` documents of every query among those found before and a batch."""
    least = np.partition(values, -top, axis=0)[-top] if len(values) > top else np.zeros(values.shape[1])
    row, query = np.nonzero((values >= least) & (values > 0))
    # Arrow types keep ids exact where some are null
    ids = batch.select(["doc_id", "text_key"]).take(pa.array(row)).to_pandas(types_mapper=pd.ArrowDtype)
    new = ids.assign(query=query, value=values[row, query])[LEADERS]
    both = new if before is None else pd.concat([before, new])
    return both.sort_values(LEADERS[:3], ascending=[True, False, True]).groupby("query").head(top)


def search(docs: DataFrame, queries: DataFrame, top: int = 10, block: int = 1_000, first: int = 30) -> DataFrame:
    """The ``top`` documents for every query, by how much they use the query's terms, rare ones above all, and how short they are.

    ``queries`` has ``item_id`` and ``text`` and is worked off in blocks of
    ``block`` rows, each with one pass over the texts and two over the
    sketches. For the threshold, the ``first`` documents by their bounds are
    scored.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, for scores
    above 0. Equal scores rank by ``doc_id``, nulls last. Documents without
    terms and null texts are never found and don't count in any statistic; nor
    are queries without terms answered. Repeated documents count and rank each;
    of repeated queries, one is answered. Long texts are read whole. An empty
    table gives no rows. Other columns are not read.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    numbered = queries.select("item_id", "text").where("text IS NOT NULL").distinct().orderBy("item_id", "text")
    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for start in range(0, numbered.count(), block):
        found = found.union(_search_block(keyed, numbered.offset(start).limit(block), top, first))
    return found


def _search_block(docs: DataFrame, items: DataFrame, top: int, first: int) -> DataFrame:
    spark = docs.sparkSession
    rows = items.collect()
    queries = Queries([r.text for r in rows])
    path = shared_dir(spark, "sketches", uuid.uuid4().hex)
    sketch_documents(docs, queries.terms).write.parquet(path)
    stored = spark.read.parquet(path)
    sketches = stored.where("sketch IS NOT NULL").select("doc_id", "text_key", "terms", "sketch")
    corpus = Corpus(*(int(n or 0) for n in sketches.agg(F.count(F.lit(1)), F.sum("terms")).first()))
    in_docs = stored.where("term IS NOT NULL").groupBy("term").agg(F.sum("in_docs").alias("in_docs"))
    queries.weigh(corpus.documents, {r.term: r.in_docs for r in in_docs.collect()})
    ids = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long"

    def best_by(measure: Callable, count: int) -> Callable:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = None
            for batch in batches:
                best = leaders(best, batch, measure(batch, queries, corpus), count)
            if best is not None:
                yield pa.RecordBatch.from_pandas(best, preserve_index=False)

        return find

    def ranked(df: DataFrame, count: int) -> DataFrame:
        best = Window.partitionBy("query").orderBy(F.desc("value"), F.col("doc_id").asc_nulls_last())
        return df.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

    def scored(chosen: DataFrame) -> DataFrame:
        """The best documents by their exact scores among those chosen."""
        chosen = chosen.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"))
        texts = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")), "left_semi")
        return ranked(texts.mapInArrow(best_by(scores, top), f"query long, value long, {ids}"), top)

    # at most ``first`` rows for each query of the block
    highest = F.broadcast(ranked(sketches.mapInArrow(best_by(bounds, first), f"query long, value long, {ids}"), first))
    enough = np.ones(len(queries.starts), dtype="int64")
    for r in scored(highest).where(F.col("rank") == top).select("query", "value").collect():
        enough[r.query] = r.value

    def can_win(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id", "text_key"]).filter(pa.array((bounds(batch, queries, corpus) >= enough).any(axis=1)))

    names = spark.createDataFrame([(i, rows[place].item_id) for i, place in enumerate(queries.places.tolist())], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return scored(sketches.mapInArrow(can_win, ids)).join(F.broadcast(names), "query").select(
        "item_id", "rank", "doc_id", F.col("value").alias("score"))
