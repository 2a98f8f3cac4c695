"""Fast exact token ids of a byte-level BPE vocabulary.

The ids equal those of the ``tokenizers`` library for the same vocabulary. That
library takes about one CPU second per megabyte of text here, too slow for a
whole corpus. Such vocabularies never join a character with white space after
it, so a text is cut before single spaces between words, and each distinct piece
is encoded once per task.
"""

import json
import os
import sys
from array import array

import numpy as np
import tiktoken

#: Pre-token pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"


def vocabulary_text(folder: str | None = None) -> str:
    """The vocabulary file's text, from ``folder`` or the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file: itself, or the next free from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes, four for each id.

    ``vocabulary`` is the vocabulary file's text. Pieces are remembered up to
    ``remembered`` of them, then forgotten together, so memory stays bounded.
    """

    def __init__(self, vocabulary: str, remembered: int = 150_000):
        content = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte_of = _byte_characters()
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._special = tuple(special)
        self._remembered = remembered
        self._pieces = _Pieces(self._encode)

    def _encode(self, text: str) -> bytes:
        ids = array("I", self._encoding.encode_ordinary(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def _encode_with_special(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the whole text. The names of special tokens in it count as those tokens."""
        if any(name in text for name in self._special):
            return self._encode_with_special(text)
        if len(self._pieces) > self._remembered:
            self._pieces.clear()
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self._encode(first) + b"".join(map(self._pieces.__getitem__, rest))
            except _OpenPiece:
                pass
        return self._encode(text)

    def decode(self, ids: bytes) -> str:
        """The text that such ids stand for."""
        return self._encoding.decode_bytes(array("I", ids) if sys.byteorder == "little" else np.frombuffer(ids, "<u4").tolist()).decode()


class _OpenPiece(Exception):
    """A piece begins or ends with white space, so its ids depend on its neighbours."""


class _Pieces(dict):
    """Ids of a space and the text after it, by that text."""

    def __init__(self, encode):
        super().__init__()
        self._encode_text = encode

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _OpenPiece
        ids = self._encode_text(" " + piece)
        if len(piece) <= 64:
            self[piece] = ids
        return ids
