"""Finding credentials in texts, and weak candidates that only count next to their other parts."""

import re
from bisect import bisect_left
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds reported wherever they stand, in the order used for ties.
SURE_KINDS = ("assign", "access", "hex")
#: Kinds reported only when a complementary part stands in the same scope.
LINKED_KINDS = ("secret", "endpoint")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
#: Lower-case parts of the names above; a text without any has no assignment.
NAME_PARTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A run as long as a signing key; it must mix upper case, lower case and digits.
SECRET = re.compile(r"[A-Za-z0-9+/]{32,}")
MIXED = re.compile(r"(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])", re.DOTALL)
ENDPOINT = re.compile(r"""[a-z][a-z0-9+]*://[^\s"'<>|]+""")

Span = tuple[int, int]
SPANS = "array<struct<kind: string, start: long, end: long>>"


def _near(part: Span, others: list[Span], scope: int) -> bool:
    """Whether one of the sorted, disjoint ``others`` lies within ``scope`` characters of ``part``."""
    at = bisect_left(others, (part[0] - scope, -1))
    # the one before may begin earlier and still reach into the scope
    return any(start <= part[1] + scope and end >= part[0] - scope for start, end in others[max(0, at - 1) : at + 1])


def _apart(parts: Iterable[Span], taken: list[Span]) -> list[Span]:
    return [p for p in parts if not _near((p[0] + 1, p[1] - 1), taken, 0)]


def find_credentials(text: str | None, scope: int = 400) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of credentials in a text, by start; positions are characters, ends exclusive.

    ``assign`` is a named value such as ``token = ...`` of six or more
    characters, ``access`` an access identifier, ``hex`` a run of 24 or more
    hexadecimal digits. A long mixed run counts as ``secret`` only within
    ``scope`` characters of an access identifier, and an address as
    ``endpoint`` only within it of an assigned or linked secret.
    """
    if not text:
        return []
    lower = text.lower()
    named = any(part in lower for part in NAME_PARTS)
    assign = [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if named else []
    access = [m.span() for m in ACCESS.finditer(text)]
    found = {"assign": assign, "access": access, "hex": [m.span() for m in HEX.finditer(text)]}
    secret: list[Span] = []
    if access:
        runs = [m.span() for m in SECRET.finditer(text) if MIXED.match(m[0])]
        for kind in SURE_KINDS:
            runs = _apart(runs, found[kind])
        secret = [r for r in runs if _near(r, access, scope)]
    endpoint: list[Span] = []
    if assign or secret:
        endpoint = [m.span() for m in ENDPOINT.finditer(text) if _near(m.span(), assign, scope) or _near(m.span(), secret, scope)]
    found |= {"secret": secret, "endpoint": endpoint}
    order = {kind: i for i, kind in enumerate(found)}
    return sorted(((k, s, e) for k, spans in found.items() for s, e in spans), key=lambda x: (x[1], order[x[0]]))


def credential_spans(text: Column, scope: int = 400) -> Column:
    """:func:`find_credentials` as a column of (kind, start, end) structs."""

    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_credentials(t, scope)] for t in texts],
                         dtype=object)

    return F.pandas_udf(spans, SPANS)(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, scope: int = 400) -> DataFrame:
    """One row per document: ``doc_id``, counts of the sure kinds, a digest of their spans, and all spans as text.

    Null and empty texts have no spans; the digest is then that of an empty
    text. Repeated rows keep their own row; other columns are not read.
    """
    found = docs.select("doc_id", credential_spans(F.col("text"), scope).alias("found"))
    sure = F.filter("found", lambda s: s["kind"].isin(*SURE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in SURE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(sure), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
