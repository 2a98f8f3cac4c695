"""Cutting texts into terms, the same way for every operator that counts or searches them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def term_table(digits: bool) -> bytes:
    """Translation table for UTF-8 bytes: A-Z become a-z, and ASCII characters that belong to no term become a space.

    Terms hold ASCII letters, all characters beyond ASCII and, if asked for, digits.
    """
    inside = b"abcdefghijklmnopqrstuvwxyz" + b"0123456789" * digits + bytes(range(128, 256))
    return bytes(b + 32 if 65 <= b <= 90 else b if b in inside else 32 for b in range(256))


def term_counts(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of many whole texts, and how often each text uses them.

    Returns the terms, then three arrays with an entry per text and term in it:
    the text's place, the term's place, and the number of uses. Null and empty
    texts have no entry.
    """
    valid, ends, data = texts.buffers()
    lowered = pa.py_buffer(data.to_pybytes().translate(table) if data else b"")
    cut = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), ends, lowered, valid, -1, texts.offset))
    words, text = cut.flatten(), pc.list_parent_indices(cut)
    # white space at the ends of a text gives empty words
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    if not len(coded):
        nothing = np.zeros(0, dtype="int64")
        return coded.dictionary, nothing, nothing, nothing
    pair = text.filter(real).to_numpy(zero_copy_only=False).astype("int64") << 32 | coded.indices.to_numpy()
    pair, uses = np.unique(pair, return_counts=True)
    return coded.dictionary, pair >> 32, pair & 0xFFFFFFFF, uses
