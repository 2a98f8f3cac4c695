"""Positional reading of season texts such as 'liga-2016-2017'."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def season_parts(season: Column) -> tuple[Column, Column, Column]:
    """League, start year and end year as the first three '-' tokens (years null unless integers)."""
    tokens = F.split(season, "-")
    return (
        F.get(tokens, 0),
        F.get(tokens, 1).try_cast("int"),
        F.get(tokens, 2).try_cast("int"),
    )
