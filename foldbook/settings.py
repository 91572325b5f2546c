"""Session settings for partition sizing and broadcast thresholds."""

from __future__ import annotations

from pyspark.sql import SparkSession

MIN_BLOCK_ROWS = "spark.foldbook.minBlockRows"
MAX_BROADCAST_BYTES = "spark.foldbook.maxBroadcastBytes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def min_block_rows(spark: SparkSession) -> int:
    """Return the minimum rows per block when splitting a group, sized to fit comfortably in one task."""
    return int(spark.conf.get(MIN_BLOCK_ROWS, str(2**18)))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(2**27)))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones.

    In local mode, an unset value falls back to the default parallelism (normally the number of cores).
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured_partitions = initial_partitions or spark.conf.get(
        SHUFFLE_PARTITIONS, None
    )
    if configured_partitions is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(configured_partitions or spark.conf.get(SHUFFLE_PARTITIONS))


def target_rows_per_task(spark: SparkSession, row_count: int) -> int:
    """Return the target number of rows per task for a table; a key with more rows than this is a hot key."""
    return max(min_block_rows(spark), row_count // shuffle_partitions(spark))
