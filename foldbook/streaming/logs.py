"""Incrementally maintained views of the streaming tracking logs.

The tables are versioned by ``seq``, so a late or duplicate row never overwrites a newer one.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldbook.concurrency import run_concurrently
from foldbook.operators import curves, runs, searches
from foldbook.operators.metric_log import LOG_ORDER, SERIES_KEYS
from foldbook.operators.relational import latest_per_key
from foldbook.sources.store import KeyedTable, LogTable
from foldbook.sources.tables import SCHEMAS
from foldbook.streaming.monitor import AggregateMonitor, Monitor


class LatestMetrics(Monitor):
    """Tracks the latest value for each run and metric key."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "run_id string, metric_key string, metric_value double, step bigint, seq bigint"
        self.values = KeyedTable(
            spark, f"{folder}/latest_values", schema, SERIES_KEYS, version=LOG_ORDER
        )

    def apply(self, batch_df: DataFrame, load: str) -> None:
        self.values.upsert(
            latest_per_key(
                batch_df.select(*self.values.schema.names), SERIES_KEYS, LOG_ORDER
            ),
            load,
        )

    def read(self) -> DataFrame:
        column_renames = {
            "metric_value": "latest_value",
            "step": "latest_step",
            "seq": "last_seq",
        }
        return self.values.read().withColumnsRenamed(column_renames)


class RunStates(Monitor):
    """Tracks the current state of each run."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "run_id string, seq bigint, project string, run_role string, search_id bigint, fold int, "
            "candidate int, status string"
        )
        self.states = KeyedTable(
            spark, f"{folder}/run_states", schema, ["run_id"], version="seq"
        )

    def apply(self, batch_df: DataFrame, load: str) -> None:
        self.states.upsert(
            runs.run_states(batch_df, *self.states.schema.names[2:]), load
        )

    def read(self) -> DataFrame:
        return self.states.read()


class SearchProgress(AggregateMonitor):
    """Tracks the progress of each search in a static table of searches.

    The state store holds each run's latest event and every search it has belonged to. ``table`` keys the runs by
    search, so a batch looks up only the affected searches. A run's status is null in searches it no longer belongs to.
    """

    _STATE = ("run_role", "fold", "candidate", "status")

    def __init__(self, spark: SparkSession, folder: str, search_table: DataFrame):
        super().__init__(spark, folder)
        self.search_table = search_table
        runs_schema = "search_id bigint, run_id string, run_role string, fold int, candidate int, status string"
        self.table = KeyedTable(
            spark, f"{folder}/search_runs", runs_schema, ["search_id", "run_id"]
        )
        progress_schema = (
            "search_id bigint, planned_trials bigint, running_runs bigint, failed_runs bigint, "
            "finished_runs bigint, done_trials bigint, has_refit boolean"
        )
        self.progress = KeyedTable(
            spark, f"{folder}/search_progress", progress_schema, ["search_id"]
        )

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Seed the progress table with any missing searches, including those without runs, then start the query."""
        new_searches_df = self.search_table.join(
            self.progress.read(), "search_id", "left_anti"
        )
        self.progress.upsert(searches.progress(new_searches_df, self.table.read()))
        return super().start(stream_df, **trigger)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        runs_df = stream_df.groupBy("run_id").agg(
            F.max_by(F.struct("search_id", *self._STATE), "seq").alias("last"),
            F.collect_set("search_id").alias("searches"),
        )
        state_exprs = [
            f"IF(last.search_id = search_id, last.{name}, NULL) AS {name}"
            for name in self._STATE
        ]
        return runs_df.withColumn("search_id", F.explode("searches")).selectExpr(
            "search_id", "run_id", *state_exprs
        )

    def apply(self, batch_df: DataFrame, load: str) -> None:
        super().apply(batch_df, load)
        changed_ids_df = self.table.read_load(load).select("search_id").distinct()
        changed_searches_df = self.search_table.join(
            changed_ids_df, "search_id", "left_semi"
        )
        self.progress.upsert(
            searches.progress(
                changed_searches_df, self.table.read(matching=changed_ids_df)
            ),
            load,
        )

    def read(self) -> DataFrame:
        return self.progress.read()


class LearningCurves(Monitor):
    """Tracks boosting learning curves, deduplicated to one row per point since each round repeats the history."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "run_id string, dataset string, metric string, step bigint, value double, seq bigint"
        self.points = KeyedTable(
            spark,
            f"{folder}/curve_points",
            schema,
            [*curves.CURVE, "step"],
            version="seq",
        )
        self.quarantine = LogTable(
            spark, f"{folder}/quarantine", f"{SCHEMAS['boosting_logs']}, reason string"
        )

    def apply(self, batch_df: DataFrame, load: str) -> None:
        # Store null-valued points too, so they overwrite values reported by an earlier attempt.
        parsed_df, malformed_df = curves.parse_once(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.points.upsert(curves.latest_points(parsed_df), load),
            lambda: self.quarantine.append(malformed_df, load),
        )

    def read(self) -> DataFrame:
        return self.points.read().filter("value IS NOT NULL").drop("seq")
