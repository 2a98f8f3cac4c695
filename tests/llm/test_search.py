"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pitchside.llm import search
from pitchside.llm.terms import term_counts, term_table

WORDS = [a + b for a in "ka lo mi nu re sa te vo".split() for b in "ban dor fil gus".split()]
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def texts():
    pick = random.Random(3)
    made = [" ".join(pick.choices(WORDS, k=pick.choice([1, 5, 30, 60]))) for _ in range(150)]
    return made + [made[0]] * 30 + [None, "", " .,; ", "Ünder ÜNDER x-ray 42 42", "kaban " * 400, " ".join(pick.choices(WORDS, k=20_000))]


@pytest.mark.parametrize("first", [1, 30])
def test_search_equals_scoring_all_documents(spark, first):
    rows = [(None if i == 7 else i, t, 1, "x") for i, t in enumerate(texts())] + [(3, texts()[3], 2, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, query string").repartition(4)
    items = [(0, "KABAN dorfil, lodor"), (1, None), (2, "?"), (3, texts()[0]), (4, "ünder 42 42"), (5, "absent"), (6, "x lofil"), (6, "x lofil")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    found = [tuple(r) for r in search.search(docs, queries, top=10, block=3, first=first).collect()]

    held = [(i, Counter(words(t))) for i, t, *_ in rows if words(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    want = []
    for item, text in set(items):
        scored = []
        for doc_id, uses in held:
            norm = 100 - 90 + 90 * uses.total() * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in held) + 1)))
            score = sum(weight(t) * (10**9 * uses[t] // (1000 * uses[t] + 8 * norm)) for t in set(words(text)) if t in uses)
            scored.append((-score, doc_id is None, doc_id))
        want += [(item, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scored)[:10], 1) if s < 0]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_bounds_are_never_below_scores():
    import pyarrow as pa

    queries = search.Queries([" ".join(WORDS[:9]), "kaban"])
    corpus = search.Corpus(100, 5_000)
    queries.weigh(100, {"kaban": 50})
    table = pa.array(texts(), "string")
    found, doc, term, uses = term_counts(table, search.TABLE)
    codes = np.array([search.crc32(t.encode()) for t in found.to_pylist()])[term]
    exact = search.scores(pa.record_batch({"text": table}), queries, corpus)
    for d in np.unique(doc):
        own = doc == d
        row = pa.record_batch({"terms": [int(uses[own].sum())], "sketch": [search.sketch(codes[own], uses[own])]})
        assert (search.bounds(row, queries, corpus)[0] >= exact[d]).all()


def test_terms_are_cut_like_the_pattern():
    import pyarrow as pa

    some = pa.array([None, "skipped", *texts()], "string").slice(2)
    found, doc, term, uses = term_counts(some, term_table(digits=True))
    counted = {(d, found[t].as_py()): n for d, t, n in zip(doc.tolist(), term.tolist(), uses.tolist())}
    assert counted == {(d, t): n for d, text in enumerate(some.to_pylist()) for t, n in Counter(words(text)).items()}


def test_nothing_to_search(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs, queries).count() == search.search(docs.union(queries), queries.limit(0)).count() == 0
