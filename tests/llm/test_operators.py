"""Corpus operators against direct computations on small made-up rows, with odd ones among them."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchside.llm import exact_dedup, fingerprints, mixture, packing, secrets, simhash, token_counts, toxicity, url_filter, warc
from pitchside.llm.tokens import VOCABULARY, TokenEncoder, vocabulary_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, row string"
WORDS = "river stone cloud amber north quiet lamp field paper winter glass road".split()


def sentence(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty, null and very long texts, a null source, repeated rows and clashing column names."""
    near = sentence(1, 400)
    texts = [near, near + " end", sentence(2, 30), sentence(2, 30), "", None, " \n", "one", sentence(3, 9000), "ab cd"]
    rows = [(i, t, "en", None if i == 2 else f"s{i % 3}", None, "x", "y", "z") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, sentence(2, 30), None, "s1", 1, None, None, None), (None, "lost", "en", "s1", 1, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def test_url_rules_match_a_direct_search(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/*/x", "block"), ("a+b.net/", "block")]
    urls = [None, "", "no host", "http://Example.ORG/es/1?q#f", "http://example.org/en/17", "https://m.example.org/en/2", "http://badexample.org/es/",
            "http://org", "http://org/", "http://a.com/fr/x", "http://a+b.net/", "http://aab.net/", "x://y://org/", "http://\u00e9.org/?/", "http://org/"]
    pages = spark.createDataFrame([(i, u, "r", "v") for i, u in enumerate(urls)], "page_id long, url string, rule string, verdict string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()}
    shuffled = url_filter.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"), broadcast_rules=0)
    assert found == {r.page_id: (r.host, r.rule, r.verdict) for r in shuffled.collect()}
    assert found[0] == ("", None, "allow") and found[3] == ("example.org", "example.org/es/", "block")
    assert [found[i][1] for i in range(4, 15)] == [
        "example.org/en/1", "org/", "org/", None, "org/", "com/*/x", "a+b.net/", None, None, "org/", "org/"]


def test_mix_takes_each_target_exactly(docs, empty):
    found = rows_of(mixture.mix_sources(docs, mixture.word_count(F.col("text")), bucket_rows=2))
    assert len(found) == docs.count()
    by_target = defaultdict(list)
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        by_target[r["source_size"], r["target"]].append(r["taken"])
    assert all(sum(taken) == round(target) for (_, target), taken in by_target.items())
    assert sum(t for _, t in by_target) == pytest.approx(sum(r["size"] for r in found))
    assert mixture.mix_sources(empty, mixture.word_count(F.col("text"))).count() == 0
    assert mixture.mix_documents(docs).columns == docs.columns


def test_simhash_links_match_all_pairs(spark, docs, empty):
    pick = random.Random(5)
    prints = [pick.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        value = pick.choice(prints)
        for _ in range(pick.randint(0, 4)):
            value ^= 1 << pick.randrange(64)
        prints.append(value)
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    table = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.fingerprint: r.component_id for r in simhash.simhash_groups(table).collect()}
    assert [found[s] for s in signed] == group
    links = simhash.near_links(table.select("fingerprint").distinct(), tree_size=3)
    assert links.count() >= len(set(signed)) - len(set(group))
    result = rows_of(simhash.near_duplicates(docs))
    assert len(result) == docs.count()
    assert {r["fingerprint"] for r in result if r["doc_id"] in (4, 5, 6)} == {"0" * 16}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r["component_id"] for r in result if r["doc_id"] is not None}) + 1
    assert simhash.near_duplicates(empty).count() == 0


def test_simhash_of_a_text_in_pieces(monkeypatch):
    text = sentence(7, 700)
    whole = simhash.simhash(text, 3)
    monkeypatch.setattr(simhash, "PIECE_BYTES", 50)
    assert simhash.simhash(text, 3) == whole


def test_exact_duplicates(docs, empty):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    found = rows_of(exact_dedup.exact_duplicates(docs))
    assert Counter(r["doc_id"] for r in found) == Counter(i for ids in groups.values() for i in ids)
    assert sum(r["kept"] for r in found) == len(groups)
    want = {hashlib.sha256(t.encode()).hexdigest(): (max((i for i in ids if i is not None), default=None), len(ids)) for t, ids in groups.items()}
    assert all(want[r["text_sha256"]] == (r["keep_id"], r["group_size"]) for r in found)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_directory_splits_only_overfull_buckets():
    counts = np.zeros(1 << exact_dedup.MAX_DEPTH, np.int64)
    counts[:4] = 10
    directory = exact_dedup.Directory(counts, 20)
    assert directory.depth == exact_dedup.MAX_DEPTH - 1
    totals = Counter()
    for prefix, n in enumerate(counts[:8]):
        totals[int(directory.bucket(np.array([prefix << 48]))[0])] += int(n)
    assert max(totals.values()) == 20
    # texts with one key are chained and compared
    chains = exact_dedup._Chains()
    for text, doc in (("a", 1), ("b", 2), ("a", None), ("a", 3)):
        chains.add(9, text, doc, 1)
    assert chains.by_key[9] == [["a", 3, 3], ["b", 2, 1]]


def test_fingerprint_likeness_matches_sets(spark):
    pick = random.Random(3)
    sets = []
    for i in range(60):
        base = [pick.randrange(-2**31, 2**31) for _ in range(pick.choice([0, 1, 5, 60, 400]))]
        cut = pick.randint(0, len(base))
        sets.append((i, base, base[:cut] + [pick.randrange(-2**31, 2**31) for _ in range(pick.choice([0, 3, 50]))]))
    found = {r.pair: r.likeness for r in fingerprints.likeness(spark.createDataFrame(sets, "pair long, first array<int>, second array<int>")).collect()}
    for i, a, b in sets:
        union = len(set(a) | set(b))
        assert found[i] == pytest.approx(len(set(a) & set(b)) / union if union else 1.0)


def test_fingerprints_of_versions(spark):
    first, later = sentence(8, 60), sentence(8, 45) + "\nx"
    rows = [(1, first, later, 1, 2), (2, None, "", 2, 3), (3, "", None, 3, 1), (3, "", None, 3, 1)]
    found = rows_of(fingerprints.fingerprint_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, number long, following long")))
    assert len(found) == 4 and {r["near_edited"] for r in found if r["doc_id"] != 1} == {1.0}
    a, b = (set(r.p) for r in spark.createDataFrame([(first,), (later,)], "t string").select(fingerprints.passages(F.col("t")).alias("p")).collect())
    assert 0.3 < len(a & b) / len(a | b) < 1
    assert [r["near_edited"] for r in found if r["doc_id"] == 1] == [pytest.approx(len(a & b) / len(a | b))]
    assert len({r["fingerprint"] for r in found if r["doc_id"] != 1}) == 1


def test_an_insertion_changes_only_passages_near_it(spark):
    pick = random.Random(9)
    line = [f"{pick.choice(WORDS)}{pick.randrange(1000)}" for _ in range(400)]
    versions = [" ".join(line[:at] + ["added"] + line[at:]) for at in (0, 1, 200, 400)]
    rows = [(i, " ".join(line), later, i, 0) for i, later in enumerate(versions)]
    found = rows_of(fingerprints.fingerprint_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, number long, following long")))
    assert len(found) == 4 and all(0.9 < r["near_edited"] < 1 for r in found)


def test_passages_hold_the_whole_text(spark):
    texts = ["one", " lead and\ttabs \n\n end ", "same " * 3000, "\u6f22" * 1700, sentence(3, 900), "", None, " \n"]
    cut = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", fingerprints.passages(F.col("t")).alias("p")).collect()
    for i, pieces in cut:
        assert "".join(pieces).replace("\0", "") == (texts[i] or "").lstrip()
        assert all(len(p) <= 501 for p in pieces)


def test_stored_fingerprints_give_the_changed_passages(spark):
    pick = random.Random(5)
    number = lambda: pick.randrange(-2**31, 2**31)
    texts = []
    for n in [3, 26, 26, 70, 300, 2000]:
        base = [number() for _ in range(n)]
        texts.append((base, base[: n - n // 3] + [number() for _ in range(n // 3)]))
    full = [number() for _ in range(36)]
    texts.append((full, full + [number() for _ in range(5)]))  # tables of different sizes
    frame = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "pair long, first array<int>, second array<int>")
    stored = fingerprints.fingerprints(frame).collect()
    assert len(stored) == len(texts)

    def folded(text, size):
        cells = [[int(v, 16) for v in c.split(".")] for c in text.split("-")]
        result = [[0, 0, 0] for _ in range(3 * size)]
        for i, (n, keys, checks) in enumerate(cells):
            table, place = divmod(i, len(cells) // 3)
            cell = result[table * size + place % size]
            cell[:] = cell[0] + n, cell[1] ^ keys, cell[2] ^ checks
        return result

    for pair, *prints in stored:
        first, second = texts[pair]
        size = min(p.count("-") + 1 for p in prints) // 3
        left = [[a[0] - b[0], a[1] ^ b[1], a[2] ^ b[2]] for a, b in zip(*[folded(p, size) for p in prints])]
        changed = {d % 2**32 for d in set(first) ^ set(second)}
        # a cell with a single digest gives it away; its other cells have the same value once nothing else is in them
        found, known = set(), {}
        keys = spark.createDataFrame([(d,) for d in set(first) ^ set(second)], "d int")
        places = [fingerprints._cell(F.col("d"), t, F.lit(size)) for t in range(3)]
        for d, check, *cells in keys.select("d", fingerprints._check(F.col("d")), *places).collect():
            known[d % 2**32, check % 2**32] = cells
        while single := [(c[0], c[1], c[2]) for c in left if abs(c[0]) == 1 and (c[1], c[2]) in known]:
            n, key, check = single[0]
            found.add(key)
            for cell in known[key, check]:
                left[cell] = [left[cell][0] - n, left[cell][1] ^ key, left[cell][2] ^ check]
        assert found == changed and not any(map(any, left))


def test_toxicity_learns_stems_and_leaves_clean_texts(spark):
    # "grumf" stands for an insult, made up for this test
    texts = [(i, sentence(i, 40) + (f" grumf{sentence(i, 1)}" * 3 if i % 2 else "")) for i in range(200)] + [(200, None), (201, ""), (None, "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    found = rows_of(toxicity.score_documents(docs, labels))
    assert len(found) == 203 and all(0 <= r["score"] <= 1 for r in found)
    held = [r for r in found if r["held_out"]]
    assert held and all(r["predicted"] == r["doc_id"] % 2 for r in held if r["doc_id"] < 200)
    assert toxicity.drop_toxic(docs, labels).count() == 103
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 203


def test_toxicity_finds_a_phrase_of_ordinary_words(spark):
    # the phrase stands for a threat, made up for this test; every word of it is as common in the other texts
    phrase, words = "glass road winter ", "glass road winter".split()
    texts = [(i, " ".join(random.Random(i).sample(WORDS, 8)) + " " + (phrase * 4 if i % 2 else " ".join(random.Random(i).choice(words) for _ in range(12)))) for i in range(600)]
    docs, labels = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, toxic int")
    held = [r for r in rows_of(toxicity.score_documents(docs, labels)) if r["held_out"]]
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in held) > 0.9 * len(held)


def direct_log_ratio(texts, history, character):
    """Kneser-Ney log ratio of a character after a history, straight from the definition."""
    order = len(history)
    seen = [Counter(), Counter()]
    for text, toxic in texts:
        padded = " " * order + " ".join(text.lower().split()) + " "
        seen[toxic].update(padded[i : i + order + 1] for i in range(len(padded) - order))
    either = seen[0].keys() | seen[1].keys()

    def discounted(counts, context, last, lower):
        after = {g: n for g, n in counts.items() if g[:-1] == context}
        return (max(after.get(context + last, 0) - 0.75, 0) + 0.75 * len(after) * lower) / sum(after.values()) if after else lower

    def shared(context, last):
        longer = {g[order - len(context) - 1 :] for g in either}
        return discounted(Counter(g[1:] for g in longer), context, last, shared(context[1:], last) if context else 1 / 300)

    lower = shared(history[1:], character)
    return np.log(discounted(seen[1], history, character, lower) / discounted(seen[0], history, character, lower))


def test_toxicity_probabilities_match_their_definition(spark):
    # made-up texts, the last one a curse
    texts = [("Ab abba cab", 0), ("abba  baab", 0), ("cab\nbaa", 1), ("zab zab", 1)]
    counted = toxicity.count_sequences(spark.createDataFrame(texts, "text string, toxic int"), 2, at_once=9).toPandas().sort_values("sequence")
    models = toxicity.fit_models(*(counted[c].to_numpy() for c in ("sequence", "in_toxic", "in_ordinary")), 2)
    for text in ["zab", "abba cab", "baz", "xy ab", "b"]:
        padded = "  " + text + " "
        want = sum(direct_log_ratio(texts, padded[i - 2 : i], padded[i]) for i in range(2, len(padded)))
        assert toxicity.evidence(tuple(models), text, neutral=0) == pytest.approx(want / (len(text) + 1))


def test_toxicity_threshold_is_for_the_real_mix():
    evidence, toxic = np.array([5.0] * 5 + [1.0] * 8 + [0.0] * 7), np.array([1] * 10 + [0] * 10)
    assert toxicity.best_threshold(evidence, toxic, {0: 10, 1: 10}) == 0.5
    # the same sample, taken where nine of ten texts are ordinary: the three false alarms stand for many
    assert toxicity.best_threshold(evidence, toxic, {0: 900, 1: 100}) == 3.0


def test_toxicity_of_nothing(spark, empty):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert toxicity.score_documents(empty, labels).count() == toxicity.drop_toxic(empty, labels).count() == 0


@pytest.mark.usefixtures("tokenizer_folder")
def test_packing_places_every_token_once(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    found = rows_of(packing.pack_documents(docs, capacity=64))
    want = sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert sum(r["length"] for r in found) == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["piece"] == 0 or r["length"] == 64
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.1 * want / 64 + 1
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.usefixtures("tokenizer_folder")
def test_encoder_equals_the_tokenizer_library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoder, pick = TokenEncoder(vocabulary_text(), remembered=50), random.Random(2)
    parts = ["ab", " ", "  ", "\n", "\t", "it's", "\u00e9", "\u00a0", "\x85", "7", ".", "<|endoftext|>", " the", "\u4e2d"]
    for _ in range(500):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 25)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_credentials_and_their_weak_parts():
    # all credentials here are made up for the test
    access, secret = "AKIA" + "Q7" * 8, "aB3" * 13 + "x"
    text = f"id {access} and {secret} at db://host/x token=abcdef"
    kinds = [k for k, _, _ in secrets.find_credentials(text)]
    assert kinds == ["access", "secret", "endpoint", "assign"]
    assert secrets.find_credentials(f"{secret} at db://host/x") == []
    assert secrets.find_credentials(f"{access}{' ' * 500}{secret}", scope=100) == [("access", 0, 20)]
    assert secrets.find_credentials("API-key: ab, api_key='abc' PASSWORD : \"abcdef\"") == [("assign", 27, 45)]
    assert secrets.find_credentials(None) == secrets.find_credentials("") == []


def test_secret_scan_counts(docs):
    found = rows_of(secrets.scan_secrets(docs))
    assert len(found) == docs.count() and {r["base_sha256"] for r in found} == {hashlib.sha256(b"").hexdigest()}


@pytest.mark.usefixtures("tokenizer_folder")
def test_token_trees_follow_edits():
    encoder, pick = TokenEncoder(vocabulary_text()), random.Random(1)
    for _ in range(300):
        text = "".join(pick.choice(["ab", "c ", " ", "\n", " the", "x1", "\u00e9", "'s", ". "]) for _ in range(pick.randint(0, 80)))
        tree = token_counts.TokenTree.build(text, encoder, pick.choice([3, 10, 40]))
        for _ in range(4):
            start = pick.randint(0, len(text))
            end, new = start + pick.randint(0, 20), "".join(pick.choice(["q", " ", "zz ", "\n"]) for _ in range(pick.randint(0, 6)))
            want = text[:start] + new + text[end:]
            text = tree.edit(text, start, end, new, encoder)
            assert text == want and tree.chars[1] == len(text) and 4 * tree.tokens[1] == len(encoder.encode(text))


@pytest.mark.usefixtures("tokenizer_folder")
def test_long_inserts_are_split():
    encoder = TokenEncoder(vocabulary_text())
    text = sentence(4, 3000)
    tree = token_counts.TokenTree.build(text, encoder)
    text = tree.edit(text, 5000, 5000, sentence(5, 25_000), encoder)
    for position in (0, 5000, 70_000, len(text) - 1):
        tree.encoded_chars = 0
        text = tree.edit(text, position, position + 1, "x", encoder)
        assert tree.encoded_chars < 2000
    text = tree.edit(text, 10, len(text) - 10, "", encoder)
    text = tree.edit(text, 5, 5, sentence(6, 500), encoder)
    assert tree.chars[1] == len(text) and 4 * tree.tokens[1] == len(encoder.encode(text))


@pytest.mark.usefixtures("tokenizer_folder")
def test_edits_over_a_table(docs):
    edit = F.array(F.struct(F.lit(0).alias("start"), F.lit(2).alias("end"), F.lit("new ").alias("replacement")))
    found = rows_of(token_counts.apply_edits(token_counts.count_tokens(docs).withColumn("edits", F.when(F.col("doc_id") != 7, edit))))
    encoder = TokenEncoder(vocabulary_text())
    assert len(found) == docs.count() and all(4 * r["tokens"][1] == len(encoder.encode(r["text"])) for r in found)
    long = next(r for r in found if r["doc_id"] == 8)
    assert long["encoded_chars"] < 2000 < len(long["text"])


def test_archive_round_trip(spark, scratch):
    same = "p\r\n\r\nWARC/1.0\r\n" * 20
    rows = [(3, "http://a/\r\nX: y", same), (1, None, same), (2, "http://b/", same), (4, "u", ""), (5, "u", None), (None, "u", same), (6, "u", "short"), (7, "u", "short")]
    warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{scratch}/pages")
    records = warc.read_warc(spark, f"file://{scratch}/pages")
    found = {r.page_id: r for r in warc.page_records(records).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {p: found[p].refers_to for p in found if found[p].record_type == "revisit"} == {2: 1, 3: 1, None: 1}
    assert records.where("record_type = 'revisit'").count() == 3
    assert warc.read_warc(spark, f"file://{scratch}/pages", payload=False).where("payload IS NOT NULL").count() == 0


def test_archived_records_are_gzip_members(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"page {i} " * 50) for i in range(20)], "page_id long, url string, html string")
    warc.archive_pages(pages.coalesce(2), scratch)
    records = []
    for file in Path(scratch).iterdir():
        data = file.read_bytes()
        while data:
            member = zlib.decompressobj(wbits=31)
            records.append(member.decompress(data))
            assert member.eof
            data = member.unused_data
    assert len(records) == 20 and all(r.startswith(b"WARC/1.0\r\n") and r.endswith(b"\r\n\r\n") for r in records)
    warc.archive_pages(pages.limit(0), scratch)
    assert warc.read_warc(spark, scratch).count() == 20


def test_archive_paths_as_spark_writes_them():
    store, path = warc.file_store("s3a://bucket/pages?region=eu-west-1")
    assert store.type_name == "s3" and path == "bucket/pages"
    assert warc.file_store("dbfs:/pages/")[1] == "/dbfs/pages"
    with pytest.raises(ValueError, match="odd:"):
        warc.file_store("odd://bucket/pages")
