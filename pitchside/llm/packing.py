"""Packing tokenised documents into training sequences of bounded length."""

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.tokens import TokenEncoder, vocabulary_text
from pitchside.session import checkpoint_dir

END_OF_DOCUMENT = bytes(4)  # id 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"


def cut_points(length: int, capacity: int) -> list[int]:
    """Starts of a document's pieces: whole sequences at the end, what is left over first."""
    first = length % capacity
    return ([0] if first else []) + list(range(first, length, capacity))


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens, with the CRC-32 of their ids (little-endian, 32 bits each).

    A document is its text's ids and an end id of 0; a null text is empty. Only
    documents above ``capacity`` are cut, and only their first piece may be
    shorter than it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TokenEncoder(shared.value)
        for batch in batches:
            rows = []
            for number, text in enumerate(batch["text"]):
                ids = memoryview(encoder.encode(text or "") + END_OF_DOCUMENT)
                total = len(ids) // 4
                starts = cut_points(total, capacity)
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((number, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
            numbers, *values = np.array(rows, np.int64).reshape(-1, 5).T
            found = pd.DataFrame(dict(zip(("piece", "start", "length", "ids_crc32"), values)))
            found.insert(0, "doc_id", batch["doc_id"].array[numbers])
            yield found

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, PIECES)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, by the sum-of-squares rule.

    Lengths are placed from long to short. Each goes where the sum, over all
    residual gaps, of the squared number of open sequences with that gap
    becomes smallest: into an open sequence if any fits as well as a new one.
    """
    gaps = np.zeros(capacity + 1, np.int64)
    open_by_gap: dict[int, list[int]] = {}
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        target, gap = made, capacity
        if size < capacity:
            there = gaps[size:capacity]
            after = gaps[: capacity - size].copy()
            after[0] = 0  # a full sequence is no longer open
            # moving one sequence from gap g to g - size changes the sum by 2 (after - there) + 2
            change = np.where(there > 0, 2 * (after - there) + 2, np.iinfo(np.int64).max)
            best = int(change.argmin())
            if there[best] > 0 and change[best] <= 2 * gaps[capacity - size] + 1:
                gap = best + size
                target = open_by_gap[gap].pop()
                gaps[gap] -= 1
        made += target == made
        sequence[i], offset[i] = target, capacity - gap
        if gap > size:
            gaps[gap - size] += 1
            open_by_gap.setdefault(gap - size, []).append(target)
    return sequence, offset


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048,
                   group_pieces: int = 16_000) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, its place in the sequence. Offsets of a sequence leave no gap.
    Null and empty texts are one token, the end id. Repeated rows are packed
    each; other columns are not read.

    Pieces are dealt by hash into groups of about ``group_pieces``, and each
    group is packed on its own. That leaves about half a percent more
    sequences than the tokens fill. ``vocabulary`` is the vocabulary file's
    text, by default the one in TOKENIZER_DIR.
    """
    checkpoint_dir(docs.sparkSession)
    pieces = tokenised_pieces(docs, vocabulary or vocabulary_text(), capacity).checkpoint()
    groups = max(1, round(pieces.count() / group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=False, ignore_index=True)
        sequence, offset = place(group["length"].to_numpy(), capacity)
        number = group.pop("group").to_numpy()
        return group.assign(sequence_id=number * (1 << 32) + sequence, offset=offset)

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "length"), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(pack, PLACED)
