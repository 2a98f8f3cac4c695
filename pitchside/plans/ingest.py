"""Incremental ingestion of feed files into the cleaned matches table.

Layout under the ingest root (a shared folder):

* ``rows/batch=<id>/``: cleaned rows of one batch, each with the kickoff its
  own date and time give;
* ``ledger/batch=<id>/``: the source files of that batch. Writing it is the
  commit of each file in it: rows of a file without a ledger entry in their
  batch (a run stopped before or while that was written) are never read, and
  the file goes in when it is offered again.

The table is read as committed rows joined with the earliest kickoff of each
matchday over all committed rows, so a file arriving later updates imputed
dates of earlier rows without rewriting them.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitchside.plans.matches import MATCHES_COLUMNS, prepare_matches


class FeedIngest:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _ledger(self) -> DataFrame | None:
        try:
            # with a given schema, a folder without finished files is an empty ledger
            return self.spark.read.schema("source_file string, batch string").parquet(f"{self.root}/ledger")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def ingested_files(self) -> DataFrame:
        ledger = self._ledger()
        if ledger is None:
            return self.spark.createDataFrame([], "source_file string, batch string")
        return ledger

    def ingest(self, offered: DataFrame) -> int:
        """Ingest the feed rows of files not yet ingested; returns the number of new rows (0 if none).

        ``offered`` holds feed rows; its set of ``source_file`` values is the batch.
        """
        ledger = self._ledger()
        fresh = offered if ledger is None else offered.join(ledger.select("source_file"), "source_file", "left_anti")
        batch = "b" + uuid.uuid4().hex
        keyed = fresh.select(*offered.columns).withColumn("_season", F.col("season"))
        rows = prepare_matches(keyed, with_own_kickoff=True).withColumn("id", F.concat("id", F.lit(f"-{batch[:9]}")))
        rows.write.mode("overwrite").parquet(f"{self.root}/rows/batch={batch}")
        written = self.spark.read.parquet(f"{self.root}/rows/batch={batch}").count()
        files = fresh.select("source_file").distinct()
        files.write.mode("overwrite").parquet(f"{self.root}/ledger/batch={batch}")
        return written

    def matches(self) -> DataFrame:
        """The cleaned matches table over all committed batches."""
        ledger = self._ledger()
        if ledger is None:
            raise ValueError("nothing ingested yet")
        rows = self.spark.read.parquet(f"{self.root}/rows").join(ledger, ["batch", "source_file"], "left_semi").drop("batch")
        dates = (
            rows.where(F.col("own_kickoff").isNotNull())
            .groupBy("_season", "competition_day").agg(F.min("own_kickoff").alias("_competition_date"))
        )
        joined = rows.join(dates, ["_season", "competition_day"], "left")
        extra = [c for c in rows.columns if c not in MATCHES_COLUMNS and c not in ("_season", "own_kickoff")]
        return joined.select(
            *[F.coalesce("own_kickoff", "_competition_date").alias("date") if c == "date" else F.col(c)
              for c in MATCHES_COLUMNS],
            *extra,
        )
