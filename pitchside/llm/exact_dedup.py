"""Exact duplicates found through an extendible-hash index of whole texts."""

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.session import shared_dir

#: Bits of a key that counts are taken for, and so the largest depth of a directory.
MAX_DEPTH = 16
ENTRIES = "bucket int, key long, text string, keep_id long, group_size long"


class Directory:
    """Maps the leading bits of a 64-bit key to a bucket.

    ``counts[i]`` is the number of keys whose first MAX_DEPTH bits are ``i``. A
    bucket with more than ``bucket_keys`` is split by its next bit; when it
    already uses all bits of the directory, the directory doubles first.
    """

    def __init__(self, counts: np.ndarray, bucket_keys: int):
        before = np.concatenate([[0], np.cumsum(counts)])
        self.depth, starts = 0, [(0, 0)]  # (first key prefix, bits used) of each bucket
        waiting, starts = starts, []
        while waiting:
            first, bits = waiting.pop()
            width = 1 << (MAX_DEPTH - bits)
            if before[first + width] - before[first] > bucket_keys and bits < MAX_DEPTH:
                self.depth = max(self.depth, bits + 1)
                waiting += [(first, bits + 1), (first + width // 2, bits + 1)]
            else:
                starts.append((first, bits))
        self.buckets = len(starts)
        self.slots = np.empty(1 << self.depth, np.int32)
        for bucket, (first, bits) in enumerate(sorted(starts)):
            slot = first >> (MAX_DEPTH - self.depth)
            self.slots[slot : slot + (1 << (self.depth - bits))] = bucket

    def bucket(self, keys: np.ndarray) -> np.ndarray:
        """Bucket of each signed 64-bit key."""
        return self.slots[_leading_bits(keys.astype(np.int64).view(np.uint64), self.depth)]


def _leading_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def make_directory(docs: DataFrame, bucket_keys: int) -> Directory:
    """A directory fitted to the distinct keys of all texts. At most 65,536 counts reach the driver."""
    prefix = F.shiftrightunsigned("key", 64 - MAX_DEPTH).alias("prefix")
    found = docs.select(text_key(F.col("text")).alias("key")).distinct().groupBy(prefix).count().toPandas()
    counts = np.zeros(1 << MAX_DEPTH, np.int64)
    counts[found["prefix"].to_numpy(np.int64)] = found["count"]
    return Directory(counts, bucket_keys)


class _Chains:
    """Entries by key; texts that share a key are chained and told apart by comparing them."""

    def __init__(self):
        self.by_key: dict[int, list[list]] = {}

    def add(self, key: int, text: str, doc_id: int | None, copies: int) -> None:
        chain = self.by_key.setdefault(key, [])
        for entry in chain:
            if entry[0] == text:
                entry[1] = doc_id if entry[1] is None else entry[1] if doc_id is None else max(entry[1], doc_id)
                entry[2] += copies
                return
        chain.append([text, doc_id, copies])

    def rows(self, bucket_of) -> pd.DataFrame:
        rows = [(key, *entry) for key, chain in self.by_key.items() for entry in chain]
        keys, texts, ids, copies = zip(*rows) if rows else ((), (), (), ())
        return pd.DataFrame({
            "bucket": bucket_of(np.array(keys, np.int64)), "key": np.array(keys, np.int64), "text": pd.Series(texts, dtype=object),
            "keep_id": pd.array(ids, "Int64"), "group_size": np.array(copies, np.int64)})


def build_index(docs: DataFrame, path: str, bucket_keys: int = 4_000) -> DataFrame:
    """Write the index of all distinct texts to ``path`` and return it.

    An entry has the text's ``bucket``, ``key``, ``text_sha256``, ``keep_id``
    (the largest ``doc_id`` with that text) and ``group_size``. Copies within a
    batch are merged before the shuffle, so a very common text reaches the task
    that owns its bucket once per batch. Each owner task handles one range of
    keys and holds one key's chain at a time.
    """
    directory = make_directory(docs, bucket_keys)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chains = _Chains()
            ids = batch["doc_id"].astype("Int64")
            for key, text, doc_id, missing in zip(batch["key"].tolist(), batch["text"], ids.fillna(0).tolist(), ids.isna()):
                chains.add(key, text, None if missing else doc_id, 1)
            yield chains.rows(directory.bucket)

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chains, last = _Chains(), None
        for batch in batches:
            ids = batch["keep_id"].astype("Int64")
            for key, text, doc_id, missing, copies in zip(
                    batch["key"].tolist(), batch["text"], ids.fillna(0).tolist(), ids.isna(), batch["group_size"].tolist()):
                if key != last and len(chains.by_key) >= 1000:
                    yield chains.rows(directory.bucket)
                    chains = _Chains()
                chains.add(key, text, None if missing else doc_id, copies)
                last = key
        yield chains.rows(directory.bucket)

    text = F.coalesce("text", F.lit(""))
    merged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), text_key(F.col("text")).alias("key")).mapInPandas(merge, ENTRIES)
    owned = merged.repartitionById(directory.buckets, F.col("bucket")).sortWithinPartitions("key").mapInPandas(own, ENTRIES)
    owned.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _fresh_index(docs: DataFrame) -> DataFrame:
    return build_index(docs, shared_dir(docs.sparkSession, "text_index", uuid.uuid4().hex))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when all their characters are; null counts as empty. Of
    equal texts the row with the largest ``doc_id`` stays, a null id only if
    there is no other. Of repeated rows with that id, one stays. Other columns
    are not read.
    """
    index = _fresh_index(docs).select("key", "text_sha256", "keep_id", "group_size")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    same = rows.groupBy("doc_id", "key", "text_sha256").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    return same.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "text_sha256", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    ).select("doc_id", "keep_id", "group_size",
             (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row for each distinct text: that with the largest ``doc_id``. All columns stay."""
    kept = _fresh_index(docs).select("key", "text_sha256", "keep_id")
    marked = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"),
        text_key(F.col("text")).alias("hash"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    same = (F.col("hash") == F.col("key")) & (F.col("digest") == F.col("text_sha256")) & F.col("id").eqNullSafe(F.col("keep_id"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["hash", "digest", "id"]).select("row.*")
