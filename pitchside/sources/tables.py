"""Reading the feed tables stored as Parquet, one file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from pitchside.functions.kickoff import utc_instant


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; zone-less timestamps become UTC instants."""
    df = spark.read.parquet(table_path(folder, name))
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.select(*[utc_instant(F.col(c)).alias(c) if c in ntz else F.col(c) for c in df.columns])


def match_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_feed")


def match_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_updates")


def leagues(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leagues")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")
