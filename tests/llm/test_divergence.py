"""Differences of sources against pricing every term of every pair."""

import random
import re
from collections import Counter, defaultdict

from pitchside.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value string, item int, p int"
WORDS = [a + b for a in "ka lo mi nu re sa te vo".split() for b in "ban dor fil gus".split()]


def audit(rows, min_docs):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(found)
        holding[lang or ""].update(set(found))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in holding[lang].items() if n >= min_docs]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        own = {s: share(c) for (g, s), c in counts.items() if g == lang}
        whole = share(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        for source, p in own.items():
            pairs = [(sum(apart(p[t], q[t]) for t in kept), other) for other, q in own.items() if other != source]
            terms = [(apart(p[t], whole[t]), t) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                yield from ((lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found, 1) if part == "pair" or rank <= 10)


def test_audit_equals_pricing_every_term(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices(WORDS, weights=range(1, 33), k=pick.choice([2, 40, 300]))), pick.choice(["en", "de", None]),
             pick.choice(["web", "web", "web", "books", "", None, "é"]), "v", 1, 2) for i in range(120)]
    rows += [rows[0], (500, None, "en", "empty", None, None, None), (501, "Kaban! KABAN 7up Élan", "en", "short", "v", 1, 2), (502, "x", "fr", "a", "v", 1, 2),
             (503, "y", "fr", "b", "v", 1, 2), (504, "kaban " * 50_000, "en", "long", "v", 1, 2)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(r) for r in divergence.audit_sources(docs, min_docs=10).collect()]
    assert len(found) == len(set(found)) and set(found) == set(audit(rows, 10))


def test_blocks_of_any_width_give_the_same(spark):
    pick = random.Random(6)
    rows = [("en", t, 1, s, pick.randint(5, 900), 4) for t in WORDS for s in "abc" if pick.random() < 0.8]
    levels = spark.createDataFrame(rows, "lang string, term string, total long, source string, p long, unused long")
    wide, narrow = ({tuple(r) for r in divergence.joint_difference(levels, n).collect()} for n in (1_000, 4))
    assert wide == narrow and len(wide) == 6


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
