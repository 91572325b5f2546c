"""Ingest external logs into a tracker.

Each load is identified by a ``load_id`` and is safe to retry after an interruption. Loads may overlap or
arrive out of order: rows are deduplicated by ``seq``, and a lower ``seq`` never overwrites a higher one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.concurrency import run_concurrently
from foldbook.operators import curves, params, runs
from foldbook.operators.relational import join_skew_aware, latest_per_key
from foldbook.sources.store import KeyedTable, LogTable
from foldbook.sources.workspace import materialize
from foldbook.tracking.tracker import Tracker

_REGISTRY_SCHEMA = (
    "run_id string, project string, run_role string, search_id bigint, fold int, candidate int, "
    "tags array<string>, notes string, status string, last_seq bigint, started_at timestamp, event_count bigint"
)
_ROW_ID = ["run_id", "seq"]

STORED, UNKNOWN_RUN = "stored", "unknown_run"
BEST_RUN_NOTE = "Winner of the search: the candidate with the best mean over folds, for a fit on all rows."


def run_registry(tracker: Tracker) -> KeyedTable:
    """Return the registry table, where ``merge_run_events`` maintains the latest state of each run."""
    return KeyedTable(
        tracker.spark, f"{tracker.root}/run_registry", _REGISTRY_SCHEMA, ["run_id"]
    )


def merge_run_events(tracker: Tracker, events: DataFrame, load_id: str) -> None:
    """Append new events, then recompute and upsert registry rows for only the runs in this load."""
    tracker.run_events.append(events.distinct(), load_id, new_by=_ROW_ID)
    records = runs.run_records(tracker.run_events.read())
    if tracker.run_events.load_count() > 1:
        records = records.join(
            events.select("run_id").distinct(), "run_id", "left_semi"
        )
    run_registry(tracker).upsert(records, load_id)


def append_metric_log(
    tracker: Tracker, metric_log: DataFrame, events: DataFrame, load_id: str
) -> DataFrame:
    """Deduplicate metrics and append them with their run's project, quarantining rows from unknown runs.

    Returns one summary row per input run, with its outcome and its delivered and written row counts.
    """
    states = runs.run_states(events, "project").select(
        "run_id", "project", F.lit(True).alias("is_known")
    )
    counts = metric_log.groupBy("run_id").agg(
        F.count("*").alias("count"), F.count_distinct("metric_key").alias("key_count")
    )
    input_runs = materialize(counts.join(states, "run_id", "left"), "delivered-runs")

    def get_run_metrics(runs_df: DataFrame) -> DataFrame:
        return join_skew_aware(
            metric_log, runs_df, "run_id", sizes=input_runs, spread_by=["seq"]
        ).distinct()

    valid_df = get_run_metrics(
        input_runs.filter("is_known").select("run_id", "project")
    )
    unmatched_df = get_run_metrics(
        input_runs.filter("is_known IS NULL").select("run_id")
    )
    unmatched_df = unmatched_df.select(
        *metric_log.columns, F.lit(UNKNOWN_RUN).alias("reason")
    )
    quarantine = tracker.quarantine_table("metric_log", like=unmatched_df)
    run_concurrently(
        tracker.spark,
        lambda: tracker.metric_log.append(valid_df, load_id, new_by=_ROW_ID),
        lambda: quarantine.append(unmatched_df, load_id, new_by=_ROW_ID),
    )

    def count_by_run(df: DataFrame, count_col: str, *extra_aggs: str) -> DataFrame:
        return df.groupBy("run_id").agg(
            F.count("*").alias(count_col), *map(F.expr, extra_aggs)
        )

    stored_counts = count_by_run(
        tracker.metric_log.read(), "stored_rows", "max_by(project, seq) AS project"
    )
    return (
        input_runs.drop("project")
        .join(stored_counts, "run_id", "left")
        .join(count_by_run(quarantine.read(), "quarantined_rows"), "run_id", "left")
        .selectExpr(
            "run_id",
            f"IF(stored_rows IS NULL, '{UNKNOWN_RUN}', '{STORED}') AS outcome",
            "project",
            "count AS delivered_rows",
            "coalesce(stored_rows, quarantined_rows) AS written_rows",
            "key_count",
        )
    )


def upsert_config(tracker: Tracker, param_dumps: DataFrame, load_id: str) -> None:
    """Flatten parameter dumps and upsert them into the config table."""
    tracker.config.upsert(params.flatten_run_config(param_dumps), load_id)


def register_models(tracker: Tracker, param_dumps: DataFrame, load_id: str) -> None:
    """Register the saved models referenced by parameter dumps as artifacts, without reading the model files."""
    tracker.artifacts.append(
        params.model_artifacts(param_dumps), load_id, new_by=_ROW_ID
    )


def _training_progress(tracker: Tracker, logs: DataFrame, load_id: str) -> DataFrame:
    """Aggregate each run's progress across loads, since its last iteration and end event may arrive separately."""
    load_progress = curves.training_runs(logs)
    table = LogTable(tracker.spark, f"{tracker.root}/trainings", load_progress.schema)
    table.append(load_progress, load_id)
    if table.load_count() == 1:
        return table.read()
    return (
        table.read()
        .groupBy("run_id")
        .agg(*[F.max(name).alias(name) for name in load_progress.columns[1:]])
    )


def ingest_boosting(tracker: Tracker, logs: DataFrame, load_id: str) -> DataFrame:
    """Ingest boosting logs as metric rows and return the latest value of each metric point.

    Unknown runs are created as single runs, so merge any existing events for them first.
    A run is marked finished only after its rows are written.
    """
    key_cols = ["run_id", "kind", "metric_key", "step"]
    progress, (parsed_df, invalid_df) = run_concurrently(
        tracker.spark,
        lambda: _training_progress(tracker, logs, load_id),
        lambda: curves.parse_once(logs),
    )
    metrics = curves.build_metric_rows(logs, parsed_df, progress)
    initial_states = progress.select(
        "run_id", "opening.*", F.lit(runs.SINGLE).alias("run_role")
    )
    new_runs = initial_states.join(tracker.runs(), "run_id", "left_anti")
    run_concurrently(
        tracker.spark,
        lambda: tracker.metric_log.append(
            metrics, load_id, new_by=[*key_cols, "seq", "metric_value"]
        ),
        lambda: tracker.quarantine_table("boosting_logs", like=invalid_df).append(
            invalid_df, load_id, new_by=_ROW_ID
        ),
        lambda: tracker.log_runs(new_runs, runs.RUNNING, f"{load_id} opened"),
    )
    running = tracker.runs().filter(F.col("status") == runs.RUNNING)
    tracker.log_runs(
        running.join(progress.filter("has_ended"), "run_id", "left_semi"),
        runs.FINISHED,
        f"{load_id} ended",
    )

    stored_metrics = (
        tracker.metric_log.read()
        .filter("kind IS NOT NULL")
        .select(*key_cols, "seq", "metric_value")
    )
    if tracker.metric_log.load_count() > 1:
        # A late-arriving row can increase a run's boosting round count without increasing seq, so break ties by value.
        stored_metrics = latest_per_key(
            stored_metrics, key_cols, ["seq", "metric_value"]
        )
    return stored_metrics.drop("seq")


def open_best_runs(tracker: Tracker, best_candidates: DataFrame) -> None:
    """Start a run tagged "best" for the ``best_candidate`` of each search that does not already have one."""
    already_tagged = (
        tracker.run_events.read()
        .filter(runs.is_tagged_best())
        .select("search_id")
        .distinct()
    )
    states = (
        best_candidates.filter("best_candidate IS NOT NULL")
        .join(already_tagged, "search_id", "left_anti")
        .select(
            F.format_string("%d-best", "search_id").alias("run_id"),
            "project",
            F.lit(runs.REFIT).alias("run_role"),
            "search_id",
            F.col("best_candidate").alias("candidate"),
            F.lit([runs.BEST_TAG]).alias("tags"),
            F.lit(BEST_RUN_NOTE).alias("notes"),
        )
    )
    tracker.log_runs(states, runs.RUNNING)
