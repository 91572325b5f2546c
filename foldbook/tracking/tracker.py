"""Experiment tracking backed by a directory of Parquet tables."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldbook.concurrency import run_concurrently
from foldbook.operators import runs
from foldbook.operators.params import flatten_numbered_config
from foldbook.sources.store import KeyedTable, LogTable
from foldbook.sources.tables import SCHEMAS, STAGES_TYPE, create_local_df
from foldbook.sources.workspace import new_scratch_path
from foldbook.tracking.stages import serialize_param_value

_CONFIG_SCHEMA = "run_id string, config_key string, setting string, last_seq bigint"
_ARTIFACTS_SCHEMA = f"seq bigint, run_id string, artifact_name string, artifact_type string, saved_path string, stages {STAGES_TYPE}"


class _MonotonicClock:
    """Thread-safe clock returning epoch nanoseconds that strictly increase within a process."""

    def __init__(self) -> None:
        self._lock, self._last = threading.Lock(), 0

    def __call__(self) -> int:
        with self._lock:
            self._last = max(self._last + 1, time.time_ns())
            return self._last


next_seq = _MonotonicClock()


def with_log_metadata(df: DataFrame) -> DataFrame:
    """Add a new ``seq`` and the current ``logged_at`` timestamp, both shared by all rows."""
    seq = next_seq()
    return df.withColumns(
        {"seq": F.lit(seq), "logged_at": F.timestamp_micros(F.lit(seq // 1000))}
    )


@dataclass(frozen=True)
class RunAttributes:
    """User-supplied attributes for an automatically started run. Mirrors the ``Tracker.start_run`` arguments."""

    name: str | None = None
    project: str | None = None
    tags: Sequence[str] = ()
    notes: str | None = None
    config: Mapping[str, Any] = field(default_factory=dict)


class Tracker:
    """Stores runs and their logged data as Parquet tables under ``root``.

    The log tables include the columns of the corresponding input tables, so every report in
    ``foldbook.operators`` works on them. Write methods accept rows for any number of runs at once.
    Passing a ``load_id`` makes a write idempotent. ``root`` defaults to a new directory under
    ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root = root or new_scratch_path(spark, "tracker")
        self.searches = LogTable(
            spark,
            f"{root}/searches",
            f"{SCHEMAS['searches']}, estimator string, evaluator string, split string",
        )
        self.run_events = LogTable(
            spark,
            f"{root}/run_events",
            f"{SCHEMAS['run_events']}, attempt int, name string",
        )
        self.metric_log = LogTable(
            spark,
            f"{root}/metric_log",
            f"{SCHEMAS['metric_log']}, project string, kind string",
        )
        self.param_dumps = LogTable(
            spark, f"{root}/param_dumps", SCHEMAS["param_dumps"]
        )
        self.config = KeyedTable(
            spark,
            f"{root}/config",
            _CONFIG_SCHEMA,
            ["run_id", "config_key"],
            version="last_seq",
        )
        self.artifacts = LogTable(spark, f"{root}/artifacts", _ARTIFACTS_SCHEMA)

    def runs(self) -> DataFrame:
        """Return the current state of every run."""
        return runs.run_states(
            self.run_events.read(), *runs.STATE_COLUMNS, "attempt", "name"
        ).drop("seq")

    def log_runs(
        self, states: DataFrame, status: str, load_id: str | None = None
    ) -> None:
        """Start, end or update runs. Each row holds a run's full state; missing columns are written as null."""
        self.run_events.append(
            with_log_metadata(states.withColumn("status", F.lit(status))), load_id
        )

    def log_metrics(
        self, metrics: DataFrame, load_id: str | None = None, *, once: bool = False
    ) -> None:
        """Append ``(run_id, metric_key, metric_value[, step])``; ``once`` skips points already logged."""
        self.metric_log.append(
            with_log_metadata(metrics),
            load_id,
            new_by=["run_id", "metric_key", "step"] if once else (),
        )

    def log_params(
        self, dumps: DataFrame, load_id: str | None = None, *, once: bool = False
    ) -> None:
        """Append ``(run_id, kind, stages)`` rows, one per run and kind, and upsert them into the config table.

        ``once`` skips appending dumps whose ``(run_id, kind)`` already exists.
        """
        dumps = with_log_metadata(dumps)
        run_concurrently(
            self.spark,
            lambda: self.param_dumps.append(
                dumps, load_id, new_by=["run_id", "kind"] if once else ()
            ),
            lambda: self.config.upsert(flatten_numbered_config(dumps), load_id),
        )

    def update_configs(self, configs_by_run: Mapping[str, Mapping[str, Any]]) -> None:
        """Upsert config entries by run ID, leaving other keys unchanged."""
        seq = next_seq()
        rows = [
            {
                "run_id": run_id,
                "config_key": key,
                "setting": serialize_param_value(value),
                "last_seq": seq,
            }
            for run_id, run_config in configs_by_run.items()
            for key, value in run_config.items()
        ]
        if rows:
            self.config.upsert(create_local_df(self.spark, rows, _CONFIG_SCHEMA))

    def quarantine(
        self, source: str, rejected_df: DataFrame, load_id: str | None = None
    ) -> None:
        """Append rejected rows, with their ``reason``, to the quarantine table for ``source``."""
        self.quarantine_table(source, rejected_df).append(rejected_df, load_id)

    def quarantine_table(self, source: str, like: DataFrame | None = None) -> LogTable:
        """Return the quarantine table for ``source``, using the schema of ``like`` if given, else the stored schema."""
        path = f"{self.root}/quarantine/{source}"
        return (
            LogTable.existing(self.spark, path)
            if like is None
            else LogTable(self.spark, path, like.schema)
        )

    def keep(self, name: str, df: DataFrame, load_id: str) -> DataFrame:
        """Write a job's result as one load of the ``results/<name>`` table and read that load back."""
        table = LogTable(self.spark, f"{self.root}/results/{name}", df.schema)
        table.append(df, load_id)
        return table.read_load(load_id)

    def compact(self) -> None:
        """Compact each table into a single load. Recommended after hundreds of small writes."""
        tables = (
            self.searches,
            self.run_events,
            self.metric_log,
            self.param_dumps,
            self.config,
            self.artifacts,
        )
        run_concurrently(self.spark, *[table.compact for table in tables])

    def start_run(
        self,
        run_id: str | None = None,
        *,
        name: str | None = None,
        project: str | None = None,
        tags: Sequence[str] = (),
        notes: str | None = None,
        config: Mapping[str, Any] | None = None,
    ) -> Run:
        """Start a single run. As a context manager, it is marked finished on exit, or failed on an exception."""
        state = {
            "name": name,
            "project": project,
            "run_role": runs.SINGLE,
            "tags": list(tags),
            "notes": notes,
        }
        run = Run(self, run_id or uuid.uuid4().hex[:12], state)
        run.set_status(runs.RUNNING)
        if config:
            run.update_config(config)
        return run

    def attach_run(self, run_id: str) -> Run:
        """Return a handle for logging to an existing run."""
        state = self.runs().filter(F.col("run_id") == run_id).first()
        if state is None:
            raise KeyError(f"no run {run_id!r} in {self.root}")
        return Run(self, run_id, state.asDict())

    def reopen_run(self, run_id: str) -> Run:
        """Mark an existing run as running again and return its handle. Previously logged data is preserved."""
        run = self.attach_run(run_id)
        run.set_status(runs.RUNNING)
        return run


@dataclass(frozen=True)
class Run:
    """A handle for logging to one run."""

    tracker: Tracker
    run_id: str
    state: Mapping[str, Any]

    def log(self, values: Mapping[str, float], step: int | None = None) -> None:
        """Log metric values by key, optionally at a given step."""
        self.log_points([(key, step, value) for key, value in values.items()])

    def log_points(self, points: Sequence[tuple[str, int | None, float]]) -> None:
        """Log ``(key, step, value)`` triples in one write."""
        rows = [
            {"metric_key": key, "step": step, "metric_value": value}
            for key, step, value in points
        ]
        self.tracker.log_metrics(self._rows(rows, self.tracker.metric_log.schema))

    def log_stages(self, kind: str, stages: Sequence[Mapping[str, Any]]) -> None:
        """Log the serialized stages of a model or evaluator."""
        self.tracker.log_params(
            self._rows(
                [{"kind": kind, "stages": stages}], self.tracker.param_dumps.schema
            )
        )

    def update_config(self, config: Mapping[str, Any]) -> None:
        """Upsert config entries, leaving other keys unchanged."""
        self.tracker.update_configs({self.run_id: config})

    def set_status(self, status: str) -> None:
        """Mark the run as running, finished or failed."""
        self.tracker.log_runs(
            self._rows([self.state], self.tracker.run_events.schema), status
        )

    def finish(self) -> None:
        """Mark the run as finished."""
        self.set_status(runs.FINISHED)

    def metrics(self) -> DataFrame:
        """Return all metrics logged by this run."""
        return self.tracker.metric_log.read().filter(F.col("run_id") == self.run_id)

    def _rows(
        self, rows: Sequence[Mapping[str, Any]], schema: str | StructType
    ) -> DataFrame:
        return create_local_df(
            self.tracker.spark, [{**row, "run_id": self.run_id} for row in rows], schema
        )

    def __enter__(self) -> Run:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self.set_status(runs.FAILED if exc_type else runs.FINISHED)
