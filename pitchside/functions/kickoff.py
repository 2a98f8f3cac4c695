"""Kickoff timestamps from separate day and clock texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# day.month.year hour:minute with one- or two-digit day, month and hour, a
# four-digit year and a two-digit minute; text after the minute is ignored.
KICKOFF_PREFIX = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4} [0-9]{1,2}:[0-9]{2}"


def kickoff(date: Column, time: Column) -> Column:
    """UTC kickoff instant of 'date time'; null when either is null, malformed or impossible."""
    text = F.concat(date, F.lit(" "), time)
    parts = F.split(F.regexp_extract(text, KICKOFF_PREFIX, 0), r"[.: ]")
    day, month, year, hour, minute = (F.get(parts, i).try_cast("int") for i in range(5))
    return F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC"))


def utc_instant(wall_clock: Column) -> Column:
    """Turn a zone-less UTC wall-clock timestamp into the same instant as TIMESTAMP."""
    shifted = F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall_clock)
    return shifted.cast("timestamp")
