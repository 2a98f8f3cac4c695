"""Toxicity scores from two Kneser-Ney models of characters, one of toxic and one of ordinary documents."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a character in a sequence's number. Characters that agree in them count as one.
BITS = 10
DISCOUNT = 0.75
#: What an unseen character can be, for the lowest order.
ALPHABET = 300


def sequences(text: str | None, order: int) -> np.ndarray:
    """Each character of a text with the ``order`` characters before it, as one number.

    Case does not count, and any white space is one space. The text stands
    between spaces.
    """
    plain = " " * order + " ".join((text or "").lower().split()) + " "
    characters = np.frombuffer(plain.encode("utf-32-le"), "<u4").astype("int64") & (1 << BITS) - 1
    found = characters[order:].copy()
    for back in range(1, order + 1):
        found |= characters[order - back : len(characters) - back] << BITS * back
    return found


def backoff(seen: np.ndarray, order: int) -> np.ndarray:
    """Probability of each sequence's last character by shorter contexts.

    A shorter sequence counts by how many different characters were seen
    before it, in either class. Each length falls back to the next shorter one.
    """
    counts, longer = [], seen
    for length in range(order, 0, -1):
        counts.append(np.unique(longer & (1 << BITS * length) - 1, return_counts=True))
        longer = counts[-1][0]
    found, lower = np.zeros(1, "int64"), np.full(1, 1 / ALPHABET)
    for length, (sequence, kinds) in enumerate(reversed(counts)):
        shorter = lower[np.searchsorted(found, sequence & (1 << BITS * length) - 1)]
        _, context = np.unique(sequence >> BITS, return_inverse=True)
        own, spared = np.maximum(kinds - DISCOUNT, 0), DISCOUNT * np.bincount(context)
        found, lower = sequence, (own + spared[context] * shorter) / np.bincount(context, kinds)[context]
    return lower[np.searchsorted(found, seen & (1 << BITS * order) - 1)]


class Models(NamedTuple):
    """How much likelier a character is in toxic texts than in ordinary ones, as a logarithm.

    ``ratios`` belong to the ``seen`` sequences, in order. After a known
    context any other character has the context's own ratio, because both
    models then fall back to the same probability. After an unknown one it is 0.
    """

    order: int
    seen: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray


def fit_models(seen: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, order: int) -> Models:
    """Models from how often each of the ``seen`` sequences, which ascend, stands in either class."""
    shared = backoff(seen, order)
    contexts, context = np.unique(seen >> BITS, return_inverse=True)
    logs, spared_logs = [], []
    for counts in (toxic, ordinary):
        total = np.bincount(context, counts, len(contexts))
        spared = np.where(total > 0, DISCOUNT * np.bincount(context, counts > 0, len(contexts)) / np.maximum(total, 1), 1.0)
        own = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[context]
        logs.append(np.log(own + spared[context] * shared))
        spared_logs.append(np.log(spared))
    return Models(order, seen, logs[0] - logs[1], contexts, spared_logs[0] - spared_logs[1])


def evidence(models: tuple, text: str | None, neutral: int = 100) -> float:
    """Mean difference of the two log-likelihoods over the characters of a whole text.

    ``neutral`` more characters without a difference are counted, so that a
    short text needs more than one odd word. Empty texts have none.
    """
    order, seen, ratios, contexts, context_ratios = models
    if not text or not len(seen):
        return 0.0
    found = sequences(text, order)
    place = np.minimum(np.searchsorted(seen, found), len(seen) - 1)
    known = seen[place] == found
    after = found[~known] >> BITS
    context = np.minimum(np.searchsorted(contexts, after), len(contexts) - 1)
    total = ratios[place[known]].sum() + context_ratios[context[contexts[context] == after]].sum()
    return float(total) / (len(found) + neutral)


def best_threshold(values: np.ndarray, toxic: np.ndarray, totals: dict[int, int], texts: np.ndarray | int = 1) -> float:
    """The evidence that separates labelled texts best (highest F1) where the classes are as large as ``totals``.

    The texts given may have another mix: each class counts as much as it has
    labelled documents in all. A value can stand for several ``texts``.
    """
    texts = np.broadcast_to(texts, toxic.shape)
    if not toxic.any() or toxic.all():
        return math.inf if not toxic.any() else 1e-3
    share = [totals[c] / texts[toxic == c].sum() for c in (0, 1)]
    order = np.argsort(-values, kind="stable")
    weights = (texts * np.where(toxic == 1, share[1], share[0]))[order]
    hits = np.cumsum(weights * toxic[order])
    f1 = 2 * hits / (np.cumsum(weights) + hits[-1])
    # a threshold stands between two different values
    ends = np.append(np.diff(values[order]) < 0, True)
    best = int(np.argmax(np.where(ends, f1, 0)))
    below = values[order][best + 1] if best + 1 < len(order) else 0.0
    return max((values[order][best] + below) / 2, 1e-3)


def count_sequences(texts: DataFrame, order: int, at_once: int = 4_000_000) -> DataFrame:
    """How often each of the ``sequences`` stands in toxic and in ordinary texts.

    ``texts`` has ``text`` and ``toxic``. Returns ``sequence``, ``in_toxic``
    and ``in_ordinary``. A task counts about ``at_once`` characters at a time.
    """
    def table(parts: list[list[np.ndarray]]) -> pd.DataFrame:
        counted = [np.unique(np.concatenate(p), return_counts=True) if p else (np.zeros(0, "int64"),) * 2 for p in parts]
        (ordinary, n), (toxic, m) = counted
        return pd.DataFrame({
            "sequence": np.concatenate([toxic, ordinary]), "in_toxic": np.append(m, np.zeros_like(n)), "in_ordinary": np.append(np.zeros_like(m), n)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [[], []], 0
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = sequences(text, order)
                parts[int(toxic)].append(found)
                size += len(found)
                if size > at_once:
                    yield table(parts)
                    parts, size = [[], []], 0
        if size:
            yield table(parts)

    parts = texts.select("text", "toxic").mapInPandas(count, "sequence long, in_toxic long, in_ordinary long")
    return parts.groupBy("sequence").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_ordinary").alias("in_ordinary"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, order: int = 3, max_sequences: int = 2_000_000,
                 broadcast_labels: int = 1_000_000) -> tuple[Models, float]:
    """Models of all labelled documents but a fifth, and the threshold of evidence, set by that fifth.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is no label). Texts
    stay on the executors. The models keep the ``max_sequences`` most frequent
    sequences of ``order + 1`` characters, about 60 MB at most. The threshold is
    set on every document of that fifth, counted by its evidence to four decimal
    places, for the mix of classes among all labelled documents. Without labelled toxic documents no text reaches it. Up to
    ``broadcast_labels`` labels travel to the texts, about 50 MB; with more of
    them, the texts are shuffled.
    """
    label = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    held = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(5)) == 0
    texts = docs.select("doc_id", "text")
    few = label.count() <= broadcast_labels
    learned = label.where(~held)
    counted = count_sequences(texts.join(F.broadcast(learned) if few else learned, "doc_id"), order)
    top = counted.orderBy(F.desc(F.col("in_toxic") + F.col("in_ordinary")), "sequence").limit(max_sequences).toPandas().sort_values("sequence")
    models = fit_models(*(top[c].to_numpy() for c in ("sequence", "in_toxic", "in_ordinary")), order)
    if not top["in_toxic"].any() or not top["in_ordinary"].any():
        return models, math.inf
    judging = label.where(held)
    judged = texts.join(F.broadcast(judging) if few else judging, "doc_id").select(
        "toxic", F.round(evidence_of(models, F.col("text"), docs), 4).alias("evidence"))
    rows = judged.groupBy("toxic", "evidence").agg(F.count(F.lit(1)).alias("texts")).toPandas()
    totals = {r["toxic"]: r["count"] for r in label.groupBy("toxic").count().collect()}
    return models, best_threshold(rows["evidence"].to_numpy(float), rows["toxic"].to_numpy(int), totals, rows["texts"].to_numpy())


def evidence_of(models: Models, text: Column, docs: DataFrame) -> Column:
    """Column of the evidence in whole texts."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(models))

    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([evidence(shared.value, text) for text in texts], dtype="float64")

    return F.pandas_udf(measure, "double")(text)


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Score column of ``docs``, from 0 to 1 and 0.5 at the threshold of evidence. Null and empty texts score near 0."""
    models, threshold = fit_toxicity(docs, learning_rows(labels))
    if threshold == math.inf:
        return F.lit(0.0)
    return 1 / (1 + F.exp(4 - 4 / threshold * evidence_of(models, F.col("text"), docs)))


def learning_rows(labels: DataFrame) -> DataFrame:
    """Labels to learn from; every fifth document, by the CRC-32 of its id, is held out to measure the scores."""
    return labels.where(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Labels of held-out documents are never used. Repeated rows get the same
    score, long texts are read whole, and an empty table gives no rows. Other
    columns are not read.
    """
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    return docs.where(toxicity_score(docs, labels) < 0.5)
