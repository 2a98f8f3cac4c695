"""Session settings suited to running the jobs at scale.

The jobs never change session settings themselves; pass these to
``SparkSession.builder.config`` (or ``spark-submit --conf``) when starting a
session for a given input volume.
"""

import math

MB = 1 << 20


def session_settings(input_bytes: int, target_partition_bytes: int = 160 * MB) -> dict[str, str]:
    """Settings for reading about ``input_bytes`` of feed tables.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    of the largest shuffle (the full-row copy count, about the input size);
    adaptive execution coalesces smaller ones, splits skewed join partitions
    and turns small joins into broadcasts at runtime. Streaming state lives in
    RocksDB so large key sets stay off the JVM heap.
    """
    partitions = max(200, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * MB),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
