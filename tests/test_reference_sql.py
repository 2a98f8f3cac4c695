"""Compare queries with their reference SQL run in DuckDB over the same tables."""

import datetime
import math
import os

import pytest

from pitchside import jobs
from pitchside.plans import sql

duckdb = pytest.importorskip("duckdb")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sql.available())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("match_feed", "match_updates", "leagues", "feed_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    expected = _rows(con.execute(sql.load(name)).fetchall())
    got = _rows(getattr(jobs, f"{name}_job")(spark, folder).collect())
    assert got == expected
