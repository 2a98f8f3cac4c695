"""Run one job from the command line and write its result.

    spark-submit --py-files pitchside.zip pitchside/__main__.py team_stats s3://feeds s3://out/team_stats
    python -m pitchside league_standings /data/feeds /data/out/standings --format csv

The session comes from the environment (``spark-submit`` settings or a local
default); the job reads its tables from the input folder.
"""

import argparse

from pyspark.sql import SparkSession

from pitchside import jobs


def available_jobs() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job") and not name.startswith("_"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pitchside", description="Run a pitchside job and write its result.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("folder", help="folder holding match_feed.parquet and the other feed tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"pitchside-{args.job}").getOrCreate()
    result = getattr(jobs, f"{args.job}_job")(spark, args.folder)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main()
