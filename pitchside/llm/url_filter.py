"""Allow and block rules for page addresses.

A rule is text such as ``example.org/en/``: a host, then the start of a path.
It fits the host itself and all its subdomains. ``*`` stands for any characters.
Each rule is filed under one of its literal tokens, the one that the fewest
addresses contain. An address fetches the rules filed under its own tokens, and
only those are run as regular expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
TOKEN = "[0-9A-Za-z]+"
#: A token of a rule that an address must hold whole: nothing may continue it on either side.
WHOLE_TOKEN = r"(?<![0-9A-Za-z*])[0-9A-Za-z]+(?![0-9A-Za-z*]|\z)"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _compiled(rules: DataFrame) -> DataFrame:
    """Rules with their regular expression and whole tokens (an empty token if there are none)."""
    host = F.translate(F.regexp_extract("rule", r"(?s)^([^/]*)(.*)$", 1), UPPER, LOWER)
    text = F.concat(host, F.regexp_extract("rule", r"(?s)^([^/]*)(.*)$", 2))
    escaped = F.regexp_replace(text, r"([\\.\[\]{}()+?^$|])", r"\\$1")
    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(WHOLE_TOKEN), F.lit(0)))
    return rules.where(F.col("rule").isNotNull() & F.col("verdict").isNotNull()).select(
        "rule", "verdict",
        F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), F.replace(escaped, F.lit("*"), F.lit(".*"))).alias("pattern"),
        F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(""))).alias("tokens"),
    ).distinct()


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow", broadcast_rules: int = 100_000) -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, the winning ``rule`` and its ``verdict``.

    ``rules`` has text columns ``rule`` and ``verdict``. The longest fitting
    rule wins; of equally long ones, the last in code-point order; of one rule
    with two verdicts, the last verdict in that order (``block`` over
    ``allow``). A page that no rule fits has a null rule and the ``default``
    verdict. A null address, or one without ``://``, has an empty host and path.
    Repeated pages each keep their row; other columns are not read.

    Each distinct address is judged once. The index is broadcast only while
    there are at most ``broadcast_rules`` rules, and joined by a shuffle beyond.
    """
    parts = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    address = F.concat("host", "path")
    addresses = parts.select(address.alias("address")).distinct()
    tokens = F.array_distinct(F.regexp_extract_all("address", F.lit(TOKEN), F.lit(0)))

    compiled = _compiled(rules)
    small = rules.count() <= broadcast_rules
    bounded = F.broadcast if small else (lambda table: table)
    filed = compiled.select("rule", "verdict", "pattern", F.explode("tokens").alias("token"))
    uses = (
        addresses.select(F.explode(tokens).alias("token"))
        .join(bounded(filed.select("token").distinct()), "token", "left_semi")
        .groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    )
    index = (
        filed.join(bounded(uses), "token", "left").groupBy("rule", "verdict", "pattern")
        .agg(F.min_by("token", F.struct(F.coalesce("uses", F.lit(0)), "token")).alias("token"))
    )
    judged = (
        addresses.select("address", F.explode(F.array_append(tokens, F.lit(""))).alias("token"))
        .join(bounded(index), "token").where(F.regexp_like("address", F.col("pattern")))
        .groupBy("address").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
    )
    return parts.join(judged, address == judged["address"], "left").select(
        key, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
