"""SimHash fingerprints and groups of documents whose fingerprints differ in few bits."""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.operators.graphs import connected_components
from pitchside.session import checkpoint_dir

HASH_SEED = 42
PIECE_BYTES = 1 << 20


def _word_runs(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of a text in runs of about a megabyte; each run starts with the last ``overlap`` words before it."""
    carried: list[bytes] = []
    start = 0
    while start < len(text) or not start:
        end = min(start + PIECE_BYTES, len(text))
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        words = carried + text[start:end].split()
        yield words
        carried = words[-overlap:] if overlap else []
        start = end if end > start else len(text) + 1


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a whole text over XXH64 hashes of its word shingles.

    A-Z are lower-cased. Words are runs of anything but ASCII white space. A
    text with fewer words than a shingle has one shingle, all its words; one
    without words has fingerprint 0. A bit is 1 if more than half of the
    shingles, repeats included, have it set.
    """
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    count, bits = 0, np.zeros(64, np.int64)
    total_words: list[bytes] = []
    for words in _word_runs(data, shingle_words - 1):
        total_words = words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        count += len(hashes)
        bits += _set_bits(hashes)
    if not count:
        return xxhash.xxh64_intdigest(b" ".join(total_words), HASH_SEED) if total_words else 0
    return int.from_bytes(np.packbits(bits * 2 > count).tobytes(), "big")


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, highest bit first.

    Eight bits, one of each byte, are counted at a time in the bytes of a
    64-bit sum; 255 hashes fit such a sum.
    """
    blocks = -(-len(hashes) // 255)
    padded = np.zeros(blocks * 255, np.uint64)
    padded[: len(hashes)] = hashes
    padded = padded.reshape(blocks, 255)
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):
        lanes = ((padded >> np.uint64(bit)) & np.uint64(0x0101010101010101)).sum(axis=1, dtype=np.uint64)
        counts[:, 7 - bit] = lanes.astype(">u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return counts.ravel()


def simhash_column(text: Column, shingle_words: int) -> Column:
    """:func:`simhash` as a signed 64-bit column."""

    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return F.pandas_udf(fingerprint, "long")(text)


class DistanceTree:
    """A BK-tree over fingerprints: a child hangs under its Hamming distance to the parent."""

    def __init__(self):
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        node, at = len(self.values), 0
        self.values.append(value)
        self.children.append({})
        while node:
            distance = (value ^ self.values[at]).bit_count()
            following = self.children[at].setdefault(distance, node)
            if following == node:
                return
            at = following

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions of the values at most ``radius`` bits away; only edges that can lead there are followed."""
        open_nodes = [0] if self.values else []
        while open_nodes:
            at = open_nodes.pop()
            distance = (value ^ self.values[at]).bit_count()
            if distance <= radius:
                yield at
            for edge, child in self.children[at].items():
                if distance - radius <= edge <= distance + radius:
                    open_nodes.append(child)


def _shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the values of one shard as all pairs within the radius would, without repeating a connection."""
    tree, group = DistanceTree(), list(range(len(values)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i, value in enumerate(values):
        for j in tree.within(value, radius):
            a, b = root(i), root(j)
            if a != b:
                group[a] = b
                yield value, values[j]
        tree.add(value)


def near_links(fingerprints: DataFrame, max_bits: int = 3, tree_size: int = 4096) -> DataFrame:
    """Links (``src``, ``dst``) that connect distinct ``fingerprint`` values as all pairs within ``max_bits`` would.

    The 64 bits are cut into ``max_bits + 2`` blocks. Two fingerprints within
    the distance agree in at least two blocks, so every pair of blocks gives
    shards of fingerprints that agree there, and each shard is searched with
    its own BK-tree. A shard above ``tree_size`` is dealt into parts, and a
    tree is made for every two parts, so each tree stays bounded and no pair is
    missed.
    """
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.array(a | b, np.uint64).view(np.int64)) for a, b in combinations(blocks, 2)]
    shared = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks]))
    keyed = fingerprints.select("fingerprint", shared.alias("blocks", "bits"))
    sizes = keyed.groupBy("blocks", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / tree_size).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    shards = (
        keyed.join(sizes, ["blocks", "bits"]).select("fingerprint", "blocks", "bits", part.alias("part"), other.alias("other"))
        .select("fingerprint", F.xxhash64("blocks", "bits", F.least("part", "other"), F.greatest("part", "other")).alias("shard"))
    )
    count = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, values = None, []
        for batch in batches:
            found = []
            for shard, value in zip(batch["shard"].tolist(), batch["fingerprint"].tolist()):
                if shard != current:
                    found += _shard_links(values, max_bits)
                    current, values = shard, []
                values.append(value & 0xFFFFFFFFFFFFFFFF)
            yield as_frame(found)
        yield as_frame(list(_shard_links(values, max_bits)))

    def as_frame(links: list[tuple[int, int]]) -> pd.DataFrame:
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"src": pairs[:, 0], "dst": pairs[:, 1]})

    return (
        shards.repartition(count, "shard").sortWithinPartitions("shard", "fingerprint")
        .mapInPandas(search, "src long, dst long").distinct()
    )


def simhash_groups(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """For every distinct ``fingerprint``, the representative of its group.

    ``fingerprints`` has columns ``doc_id`` and ``fingerprint``. Returns
    ``fingerprint``, ``component_id`` (the smallest ``doc_id`` of the group)
    and ``keeper`` (the fingerprint of that document; the smallest if several
    rows share the id). Groups of copies cross the shuffle once per task.
    """
    checkpoint_dir(fingerprints.sparkSession)
    first = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    parts = connected_components(near_links(first.select("fingerprint"), max_bits).checkpoint())
    parts = parts.select(F.col("node").alias("fingerprint"), "component")
    labelled = first.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")
    best = labelled.groupBy("component").agg(F.min(order).alias("best"))
    return labelled.join(best, "component").select(
        "fingerprint", F.col("best.doc_id").alias("component_id"), F.col("best.fingerprint").alias("keeper"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Null and empty texts have fingerprint zero and are linked like any other.
    Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", simhash_column(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    return prints.join(simhash_groups(prints, max_bits), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents with one row of each near-duplicate group: that with the smallest ``doc_id``.

    All columns stay. Of rows that share that id and fingerprint, one stays.
    """
    checkpoint_dir(docs.sparkSession)
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    prints = docs.select(
        "doc_id", text_key.alias("text_key"), simhash_column(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    keepers = simhash_groups(prints.select("doc_id", "fingerprint"), max_bits).where("fingerprint = keeper")
    # the text's hash finds the document again, so texts are fingerprinted only once
    chosen = (
        prints.join(keepers, "fingerprint").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("fingerprint", "component_id").agg(F.min("text_key").alias("chosen_text"))
    )
    marked = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"), text_key.alias("hash"))
    same = F.col("id").eqNullSafe(F.col("component_id")) & (F.col("hash") == F.col("chosen_text"))
    return marked.join(chosen, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
