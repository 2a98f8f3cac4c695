"""Locations a job may write to, taken from the session."""

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), made active for ``checkpoint()``.

    On a cluster it must be set to a folder shared by all executors. In local
    mode, where driver and executors share one machine, a fresh temporary
    folder is used when none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchside-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's checkpoint location.

    Jobs write intermediate and output tables there so lineage can be cut and
    reruns survive executor loss. With ``spark.checkpoint.dir`` set, the folder
    is the same in every session, so streams and ingests go on where they
    stopped; otherwise it belongs to this session.
    """
    session_folder = checkpoint_dir(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or session_folder
    return "/".join([base.rstrip("/"), "pitchside", *parts])


@contextmanager
def stored_for_now(spark: SparkSession, df: DataFrame, name: str, *by: str) -> Iterator[DataFrame]:
    """``df`` as a Parquet table, partitioned ``by`` columns, in a new shared folder that is removed when the block ends."""
    folder = shared_dir(spark, name, uuid.uuid4().hex)
    try:
        df.write.partitionBy(*by).parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)  # no rows leave no file to tell the columns
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def input_tag(folder: str) -> str:
    """Short stable tag of an input folder, to keep outputs of different inputs apart."""
    return hashlib.sha1(folder.encode()).hexdigest()[:12]


def ship_code_with_tasks() -> None:
    """Send this package's Python functions to executors inside the tasks.

    Only the pandas-based steps (name normalisation, Elo, model fits) run
    Python on executors. Pickling the package by value lets them run where the
    package is not installed; clusters that install it (for example with
    ``--py-files``) do not need this.
    """
    from pyspark import cloudpickle

    import pitchside

    cloudpickle.register_pickle_by_value(pitchside)
