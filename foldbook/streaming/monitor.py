"""Base classes for streaming monitors."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldbook import settings
from foldbook.sources.store import KeyedTable

# Monitors accept arbitrarily late data, so state never expires and must be stored off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects chained stateful operators because a watermark could drop late rows. Monitors use no watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
_query_start_lock = threading.Lock()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys while a starting query copies the session config."""
    with _query_start_lock:
        defaults = {
            **_STATE_DEFAULTS,
            settings.SHUFFLE_PARTITIONS: settings.shuffle_partitions(spark),
        }
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class Monitor:
    """Applies each micro-batch of a stream to tables under ``folder``, exactly once.

    The streaming checkpoint, in the same directory, determines the rows in each batch, and every table writes
    a batch as a load named after the batch ID. A restarted monitor therefore replays at most its last
    batch, and retries only the writes that were not committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformations, possibly stateful, that run before ``apply``."""
        return stream_df

    def apply(self, batch_df: DataFrame, load: str) -> None:
        """Update the tables with one micro-batch of the prepared stream."""
        raise NotImplementedError

    def read(self) -> DataFrame:
        """Return the current result."""
        raise NotImplementedError

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="1 minute"``. Defaults to ``availableNow``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch {batch_id}")
            )
        )
        with _state_defaults(self.spark):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


class AggregateMonitor(Monitor):
    """Keeps aggregates in Spark's state store and upserts the rows changed by each micro-batch."""

    table: KeyedTable

    def apply(self, batch_df: DataFrame, load: str) -> None:
        if not self.table.upsert(batch_df, load):
            # The batch is already stored, but Spark commits its state only if it is computed, so force a no-op write.
            batch_df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        return self.table.read()
