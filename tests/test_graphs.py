"""Graph jobs and row numbers on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from pitchside.operators.graphs import connected_components, pagerank
from pitchside.operators.ranks import number_rows


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.format_string("n%03d", "id").alias("src"), F.format_string("n%03d", F.col("id") + 1).alias("dst"))
    extra = spark.createDataFrame([("x", "x"), (None, "y")], "src string, dst string")
    found = {(r.component, r.component_size) for r in connected_components(chain.union(extra)).collect()}
    assert found == {("n000", 301), ("x", 1)}


def test_scores_that_do_not_settle_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("c", "b", 1.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError, match="still change"):
        pagerank(edges, max_iterations=2, check_every=2)


def test_row_numbers_follow_the_order(spark):
    rows = number_rows(spark.range(1000).select((F.col("id") * 37 % 1000).alias("v")), F.desc("v")).collect()
    assert all(r.row_number == 1000 - r.v for r in rows)
