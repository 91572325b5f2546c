"""Caching and checkpointing of intermediate DataFrames, resilient to executor loss."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from foldbook import settings

_log = logging.getLogger(__name__)

# Below this many rows per task, scheduling overhead exceeds processing time.
_MIN_TASK_ROWS = 25_000

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where no checkpoint folder is set, a local session gets a temporary one. A cluster is refused,
    since its executors would each write to a disk of their own.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not settings.is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            checkpoint_dir = f"file://{tempfile.mkdtemp(prefix='foldbook-')}"
            _log.info(
                "spark.checkpoint.dir is not set, so this local session uses %s",
                checkpoint_dir,
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/foldbook/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to the checkpoint directory and reading back."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. An already cached DataFrame stays cached."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an under-partitioned DataFrame to use idle cores before an iterative computation.

    Use only for sum-based computations: trees and other estimators that sample are sensitive to partitioning.
    A DataFrame with at least one partition per core is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if num_cores <= 1 or num_cores <= (num_partitions := rows.rdd.getNumPartitions()):
        return rows
    target_partitions = min(num_cores, rows.count() // _MIN_TASK_ROWS)
    return (
        rows.repartition(target_partitions)
        if target_partitions > num_partitions
        else rows
    )
