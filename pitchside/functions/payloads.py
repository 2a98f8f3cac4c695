"""Statistics payloads: Python 2 dict text repaired, validated and decoded to maps.

Payloads arrive as text like ``{u'shots': u'12'}``. Repair rewrites the quoting
into JSON with three ordered passes, validation keeps only texts that are one
strict JSON object, and decoding turns that object into a string map.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STAT_MAP_TYPE = "map<string,string>"

# Strict JSON: no single quotes and no NaN/Infinity (other non-standard forms are off by default).
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# A JSON string literal, written without backtracking so very long values are safe.
STRING_LITERAL = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# One object without brackets inside it, other than in strings. This settles most texts in a single pass.
FLAT_OBJECT = r'(?s)^\{[^"\[\]{}]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\[\]{}]*+)*+\}\z'

# A text with a number whose spelling Spark's JSON parser would change: 1.20, 1e5 or -0.
RESPELLED_NUMBER = r"[:\s]-?[0-9]+[.eE]|[:\s]-0"


def _top_level_number() -> str:
    """Pattern of the next number that is a value of the outermost object (group 2), and what comes before it (group 1).

    Brackets inside brackets are passed over up to four deep.
    """
    literal = STRING_LITERAL.removeprefix("(?s)")
    nested = rf'[\[{{](?:{literal}|[^"\[\]{{}}])*+[\]}}]'
    for _ in range(3):
        nested = rf'[\[{{](?:{literal}|{nested}|[^"\[\]{{}}])*+[\]}}]'
    return rf'(?s)((?:^\{{|\G)(?:{literal}|{nested}|[^"\[{{0-9-])*+)(-?[0-9][0-9.eE+-]*+)'


TOP_LEVEL_NUMBER = _top_level_number()


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and under whatever conditions it is used."""
    return F.transform(F.array(value), use)[0]


def repair_quotes(text: Column) -> Column:
    """Rewrite Python dict quoting as JSON quoting; null stays null.

    Pass (a) turns an apostrophe after white space, '{', ':' or ',' into a double
    quote, pass (b) one before white space, '}', ':' or ',', and pass (c) any
    remaining u'. The order matters: (b) before (c) keeps values ending in 'u'.
    """
    opened = F.regexp_replace(text, r"([\s{:,])'", '$1"')
    closed = F.regexp_replace(opened, r"'([\s}:,])", '"$1')
    return F.replace(closed, F.lit("u'"), F.lit('"'))


def closes_at_end(text: Column) -> Column:
    """True when the first top-level JSON value of ``text`` ends at its last character.

    String literals are removed, leaving only brackets outside strings; the
    running bracket depth must first return to zero at the final bracket.
    """
    brackets = F.regexp_replace(F.regexp_replace(text, STRING_LITERAL, ""), r"[^\[\]{}]", "")
    scan = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("pos"), F.lit(-1).alias("first_zero")),
        lambda acc, ch: F.struct(
            (acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1)).alias("depth"),
            (acc["pos"] + 1).alias("pos"),
            F.when(
                (acc["first_zero"] < 0)
                & (acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1) == 0),
                acc["pos"],
            ).otherwise(acc["first_zero"]).alias("first_zero"),
        ),
        lambda acc: acc["first_zero"] == F.length(brackets) - 1,
    )
    return F.when(text.rlike(FLAT_OBJECT), F.lit(True)).otherwise(scan)


def parse_object(repaired: Column) -> Column:
    """Strict decode of a repaired text to a raw string map (null when not JSON)."""
    return F.from_json(repaired, STAT_MAP_TYPE, STRICT_JSON)


def is_object_text(repaired: Column, parsed: Column) -> Column:
    """Whether ``repaired`` is exactly one strict JSON object between braces, given its parse."""
    return F.coalesce(
        repaired.startswith("{") & repaired.endswith("}") & parsed.isNotNull() & closes_at_end(repaired),
        F.lit(False),
    )


def validated_text(repaired: Column, parsed: Column) -> Column:
    """The repaired text when it is a valid object, else '{}' (null included)."""
    return F.when(is_object_text(repaired, parsed), repaired).otherwise(F.lit("{}"))


def last_wins(parsed: Column) -> Column:
    """Drop earlier occurrences of repeated keys so the last value of each name wins."""
    entries = F.map_entries(parsed)
    kept = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]),
    )
    distinct = F.size(F.array_distinct(F.map_keys(parsed))) == F.size(parsed)
    return F.when(distinct, parsed).otherwise(F.map_from_entries(kept))


def empty_stat_map() -> Column:
    return F.create_map().cast(STAT_MAP_TYPE)


def stat_map(repaired: Column, parsed: Column) -> Column:
    """Decoded map of a validated payload; rejected or null payloads give an empty map.

    Numbers keep their text as written: where parsing would change it, they are
    quoted first.
    """
    as_written = parse_object(F.regexp_replace(repaired, TOP_LEVEL_NUMBER, '$1"$2"'))
    decoded = F.when(repaired.rlike(RESPELLED_NUMBER), as_written).otherwise(parsed)
    return F.when(is_object_text(repaired, parsed), once(decoded, last_wins)).otherwise(empty_stat_map())


def wrap_json(value: Column, name: str) -> Column:
    """JSON text of a one-field object {name: value}, undecoded; '{}' when value is null."""
    return F.to_json(F.struct(value.alias(name)))
