"""Token counts that follow edits without encoding a whole document again."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.tokens import TokenEncoder, vocabulary_text

COUNTED = "doc_id long, text string, chars array<int>, tokens array<int>, encoded_chars long"


def _is_boundary(before: str, after: str) -> bool:
    """Whether tokens always end between these two characters: a space after a letter or digit begins a new one."""
    return after == " " and before.isalnum()


class TokenTree:
    """A segment tree over stretches of a text, with the characters and tokens of each.

    ``chars`` and ``tokens`` are arrays in heap order: node 1 is the whole text,
    nodes ``2i`` and ``2i + 1`` make up node ``i``, and the second half holds
    the stretches. Stretches begin only where a token always begins, so their
    counts add up.
    """

    def __init__(self, chars: Sequence[int], tokens: Sequence[int], stretch: int = 512):
        self.chars, self.tokens = [int(x) for x in chars], [int(x) for x in tokens]
        self.leaves = len(self.chars) // 2
        self.stretch = stretch
        self.encoded_chars = 0

    @classmethod
    def build(cls, text: str, encoder: TokenEncoder, stretch: int = 512) -> "TokenTree":
        tree = cls([], [], stretch)
        tree._plant(tree._stretches(text, encoder))
        return tree

    def _stretches(self, text: str, encoder: TokenEncoder) -> list[tuple[int, int]]:
        """Characters and tokens of a text's stretches, each cut at the first sure boundary after ``stretch`` characters."""
        cuts, at = [0], self.stretch
        while 0 < (at := text.find(" ", at)) < len(text):
            if text[at - 1].isalnum():
                cuts.append(at)
                at += self.stretch
            else:
                at += 1
        self.encoded_chars += len(text)
        return [(end - start, len(encoder.encode(text[start:end])) // 4) for start, end in zip(cuts, [*cuts[1:], len(text)])]

    def _plant(self, stretches: list[tuple[int, int]]) -> None:
        """Make the tree anew over these stretches."""
        self.leaves = 1 << (len(stretches) - 1).bit_length()
        rest = [0] * (self.leaves - len(stretches))
        self.chars = [0] * self.leaves + [chars for chars, _ in stretches] + rest
        self.tokens = [0] * self.leaves + [tokens for _, tokens in stretches] + rest
        for node in range(self.leaves - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _find(self, position: int) -> tuple[int, int]:
        """The stretch that holds a position, and where it begins; the last one that is not empty for the end of the text."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        self.chars[leaf], self.tokens[leaf] = chars, tokens
        while leaf > 1:
            leaf //= 2
            self._add_up(leaf)

    def edit(self, text: str, start: int, end: int, replacement: str, encoder: TokenEncoder) -> str:
        """Replace ``text[start:end]`` and return the new text. Only the stretches it touches are encoded again.

        A neighbour is taken in where the edit leaves no sure token boundary to it.
        Long replacements become several stretches. If the old ones leave too few
        places for them, the tree is made anew, without encoding the rest again.
        """
        start = max(0, min(start, len(text)))
        end = max(start, min(end, len(text)))
        new = text[:start] + replacement + text[end:]
        grown = len(new) - len(text)
        first, low = self._find(start)
        last, last_start = self._find(max(start, end - 1))
        high = last_start + self.chars[last]
        while low > 0 and (low >= len(new) or not _is_boundary(new[low - 1], new[low])):
            first, low = self._find(low - 1)
        while high < len(text) and (high + grown == 0 or not _is_boundary(new[high + grown - 1], new[high + grown])):
            last, last_start = self._find(high)
            high = last_start + self.chars[last]
        stretches = self._stretches(new[low : high + grown], encoder)
        if len(stretches) > last + 1 - first:
            leaves = list(zip(self.chars, self.tokens))
            before, after = leaves[self.leaves : first], leaves[last + 1 :]
            self._plant([leaf for leaf in before + stretches + after if leaf[0]])
            return new
        for leaf in range(first, last + 1):
            chars, tokens = stretches[leaf - first] if leaf - first < len(stretches) else (0, 0)
            if chars or self.chars[leaf]:
                self._set(leaf, chars, tokens)
        return new


def _frame(rows: list[tuple]) -> pd.DataFrame:
    ids, texts, trees = zip(*rows) if rows else ((), (), ())
    return pd.DataFrame({
        "doc_id": pd.array(ids, "Int64"), "text": pd.Series(texts, dtype=object),
        "chars": pd.Series([np.array(t.chars, np.int32) for t in trees], dtype=object),
        "tokens": pd.Series([np.array(t.tokens, np.int32) for t in trees], dtype=object),
        "encoded_chars": np.array([t.encoded_chars for t in trees], np.int64)})


def count_tokens(docs: DataFrame, vocabulary: str | None = None, stretch: int = 512) -> DataFrame:
    """Every document with its token tree: ``doc_id``, ``text``, ``chars``, ``tokens`` and ``encoded_chars``.

    ``tokens[1]`` is the document's count. A null text counts as empty, with no
    tokens; no documents give an empty table. Store the table to apply edits later.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or vocabulary_text())

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TokenEncoder(shared.value)
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            trees = [TokenTree.build(text, encoder, stretch) for text in texts]
            yield _frame(list(zip(batch["doc_id"].astype("Int64"), texts, trees)))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(build, COUNTED)


def apply_edits(counted: DataFrame, vocabulary: str | None = None, stretch: int = 512) -> DataFrame:
    """Apply each row's ``edits`` to its text and tree, in their order.

    ``counted`` is a table of :func:`count_tokens` with an array ``edits`` of
    structs ``start``, ``end`` and ``replacement``. Positions are characters of
    the text as the edits before left it; those outside are moved to its ends.
    Null edits and null replacements change nothing and insert nothing.
    Returns the same columns; ``encoded_chars`` counts the characters that had
    to be encoded for these edits.
    """
    shared = counted.sparkSession.sparkContext.broadcast(vocabulary or vocabulary_text())

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TokenEncoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text, chars, tokens, edits in batch.itertuples(index=False):
                tree = TokenTree(chars, tokens, stretch)
                for change in edits if edits is not None else ():
                    if change is not None and change["start"] is not None and change["end"] is not None:
                        text = tree.edit(text, change["start"], change["end"], change["replacement"] or "", encoder)
                rows.append((doc_id, text, tree))
            frame = _frame(rows)
            frame["doc_id"] = batch["doc_id"].astype("Int64").array
            yield frame

    return counted.select("doc_id", "text", "chars", "tokens", "edits").mapInPandas(apply, COUNTED)
