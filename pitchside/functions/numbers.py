"""Reading integers out of loosely formatted text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optionally a '.' and more digits; outer white space allowed.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"

# Only ASCII digits after trimming, as used for statistic counts.
DIGITS_TEXT = r"^\s*([0-9]+)\s*$"


def integer_part(text: Column) -> Column:
    """Integer part of a decimal text ('2.7' -> 2, ' 3' -> 3); null if unreadable or out of int range."""
    return F.regexp_extract(text, INTEGER_TEXT, 1).try_cast("int")


def digit_count(text: Column) -> Column:
    """A statistic count: trimmed text of ASCII digits only, as bigint; else null."""
    return F.regexp_extract(text, DIGITS_TEXT, 1).try_cast("bigint")


def percentage(text: Column) -> Column:
    """A share such as '61%' or '61' read as 61.0; else null."""
    return F.regexp_extract(text, r"^\s*([0-9]+)%?\s*$", 1).try_cast("double")
