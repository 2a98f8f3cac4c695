"""The batch entry point: feed CSV files in, cleaned matches and team statistics out."""

from pyspark.sql import DataFrame, SparkSession

from pitchside.plans.matches import prepare_matches, team_stats
from pitchside.schema import MATCHES_COLUMNS
from pitchside.session import stored_for_now
from pitchside.sources.feed_csv import malformed_lines, read_matches_csv, split_lines


def process_feed(spark: SparkSession, lines: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Read feed files, clean them, write ``matches`` and ``team_stats`` under ``output_dir``.

    ``attendance``, ``file_name`` and ``line_no`` pass through cleaning. Team
    statistics are built from the written matches table, so every match_id is
    the id of a stored match. Both tables are overwritten, so a rerun replaces
    them without duplicates. Returns the bundle of derived tables by name.
    Malformed lines are written to ``malformed_lines`` with file and line number.
    """
    # cleaning reads its records several times, so the lines are split beforehand
    with stored_for_now(spark, split_lines(lines), "split_lines") as split:
        malformed_lines(split).write.mode("overwrite").parquet(f"{output_dir}/malformed_lines")
        # copies are counted by line, so that no task holds all the records of a large file split
        matches = prepare_matches(read_matches_csv(split).repartition("file_name", "line_no"))
        matches.write.mode("overwrite").parquet(f"{output_dir}/matches")
    stored = spark.read.parquet(f"{output_dir}/matches")
    team_stats(stored).write.mode("overwrite").parquet(f"{output_dir}/team_stats")
    return {"team_stats": spark.read.parquet(f"{output_dir}/team_stats")}


def load_matches(lines: DataFrame) -> DataFrame:
    """Cleaned matches of CSV lines, one per well-formed line with season and matchday, with the raw ``attendance``."""
    matches = prepare_matches(read_matches_csv(lines), distinct_rows=True)
    at = MATCHES_COLUMNS.index("id")
    return matches.select(*MATCHES_COLUMNS[:at], "attendance", *MATCHES_COLUMNS[at:])
