"""Reading event lists that a feed writes as Python literals."""

import ast
import json
import re
import warnings
from collections.abc import Mapping

# Quoted texts, whole numbers and None are the only values. Possessive repeats keep broken long texts cheap.
TEXT = r"""u?(?:'(?:[^'\\\n]|\\.)*+'|"(?:[^"\\\n]|\\.)*+")"""
VALUE = rf"(?:{TEXT}|[+-]?[0-9]++|None)"
ITEM = rf"{TEXT}\s*+:\s*+{VALUE}\s*+"
DICT = rf"\{{\s*+(?:{ITEM}(?:,\s*+{ITEM})*+(?:,\s*+)?)?\}}\s*+"
DICT_LIST = re.compile(rf"\s*+\[\s*+(?:{DICT}(?:,\s*+{DICT})*+(?:,\s*+)?)?\]\s*+", re.DOTALL)

# A text without escapes, by its quotes.
PLAIN = re.compile(r"""u?(?:'([^'\\]*+)'|"([^"\\]*+)")""")


def _as_json(text: str) -> list[dict] | None:
    """The dicts of a list that means the same in JSON once its quotes are changed, as most do; else None."""
    if text.count("[") != 1 or any(word in text for word in ("\\", "None", "null", "true", "false")):
        return None
    quoted = (lambda m: json.dumps(m[1] or m[2] or "")) if '"' in text else r'"\1\2"'
    try:
        found = json.loads(PLAIN.sub(quoted, text), parse_float=_refuse, parse_constant=_refuse)
    except ValueError:
        return None
    # one brace for each dict, so none inside another
    return found if isinstance(found, list) and len(found) == text.count("{") and all(isinstance(d, dict) for d in found) else None


def _refuse(number: str) -> None:
    raise ValueError(number)


def read_dicts(text: str) -> list[dict] | None:
    """The dicts of a Python list literal, or None where the text is anything else.

    Python's escapes apply, and of a repeated key the last value counts.
    """
    if (found := _as_json(text)) is not None:
        return found
    if not DICT_LIST.fullmatch(text):
        return None
    try:
        with warnings.catch_warnings():
            # an unknown escape such as \d stands for itself
            warnings.simplefilter("ignore")
            return ast.literal_eval(text.strip())
    except (SyntaxError, ValueError, MemoryError):
        return None


def text_value(record: Mapping, key: str) -> str | None:
    value = record.get(key)
    # Python 2 may write one character beyond U+FFFF as two escapes
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(value, str) else None


def whole_number(record: Mapping, key: str) -> int | None:
    """An integer value that fits 64 bits."""
    value = record.get(key)
    return value if isinstance(value, int) and -(2**63) <= value < 2**63 else None
