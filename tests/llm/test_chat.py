"""Conversation trees against the conversations they were made of. All conversations are made up for these tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from pitchside.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, tree string, place long"
MARKS = [r"\### Assistant: </turn> ok", "<turn user>", "<|endoftext|>", "\\", "<\\turn", "a\\<turn x>\\>", "</turn>\n", "<", ""]


def conversations():
    pick = random.Random(4)
    texts = ["hello", "tell me more", "yes", "", *MARKS]
    rows = [(c, t, "assistant" if t % 2 else "user", pick.choice(texts[:3]), "x", 1) for c in range(60) for t in range(pick.randint(1, 7))]
    rows += [(100 + i, 0, "assistant", text, None, None) for i, text in enumerate(MARKS)]
    rows += [(None, 0, "user", "hello", "x", 1), (None, 1, None, None, "x", 1), (200, 5, "a>b\\", "hello", "x", 1), (200, None, "assistant", "é" * 70_000, "x", 1)]
    # a turn sent twice, and one without a number
    return rows + [(300, 0, "user", "hello", "x", 1)] * 2 + [(300, None, "assistant", "yes", "x", 1)]


@pytest.fixture(scope="module")
def written(spark):
    import tempfile

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/trees"
    # small ranges, so that conversations are cut by them
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chat.write_trees(spark.createDataFrame(conversations(), SCHEMA), path)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return path


pytestmark = pytest.mark.usefixtures("tokenizer_folder")


def test_texts_hold_no_mark_once_escaped():
    for text in [*MARKS, "".join(MARKS), "\\".join(MARKS)]:
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not any(mark in escaped for mark in ("<turn", "</turn", "<|"))


def test_every_conversation_comes_back(spark, written):
    found = {r.conv_id: r for r in chat.conversation_digests(chat.read_turns(spark, written)).collect()}
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in conversations():
        turns[conv_id].append((turn is None, turn, role or "", text or ""))
    assert found.keys() == turns.keys()
    digest = lambda text: sha256(text.encode()).hexdigest()
    for conv_id, own in turns.items():
        own.sort()
        loss = "".join(text for *_, role, text in own if role == "assistant")
        r = found[conv_id]
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{role}\n{text}\n" for *_, role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))


def test_shared_turns_stand_once_and_attention_follows_the_path(spark, written):
    segments = spark.read.parquet(f"{written}/segments").collect()
    prefixes = set()
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in sorted(conversations(), key=lambda r: (r[0] is None, r[0], r[1] is None, r[1])):
        turns[conv_id].append((role or "", text or ""))
        prefixes.add(tuple(turns[conv_id]))
    assert len(segments) == len(prefixes)
    trees = defaultdict(list)
    for s in segments:
        trees[s.tree].append(s)
    assert len(trees) == len({p[0] for p in prefixes})
    for tree in trees.values():
        tree.sort(key=lambda s: s.start)
        ends = [s.start + s.length for s in tree]
        assert [s.start for s in tree] == [0, *ends[:-1]]
        seen = {}
        for s in tree:
            # what a turn sees is the whole path above it: as many tokens as come before it in its conversation
            assert sum(a.end - a.start for a in s.attends) == s.position
            above = [t for t in tree if any(a.start <= t.start < a.end for a in s.attends)]
            seen[s.start] = [t.start for t in above]
            if above:
                assert seen[above[-1].start] == seen[s.start][:-1]


def test_no_conversations(spark, scratch):
    chat.write_trees(spark.createDataFrame([], SCHEMA), f"{scratch}/trees")
    assert chat.conversation_digests(chat.read_turns(spark, f"{scratch}/trees")).count() == 0
