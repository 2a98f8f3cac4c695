"""Row numbers over a whole table without sending all rows to one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.session import checkpoint_dir


def number_rows(df: DataFrame, *order, name: str = "row_number") -> DataFrame:
    """``df`` with a column ``name`` that numbers all rows from 1 in ``order``.

    Rows are split into ranges of the order, numbered within each range, and
    shifted by the number of rows in the ranges before. Only one count per
    range is gathered in one place. Ties are numbered in any order, so give an
    order that separates rows where that matters. The table is checkpointed
    once, so pass narrow rows.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        ranged.withColumn(name, within.cast("long")).join(offsets, "_range")
        .withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before")
    )
