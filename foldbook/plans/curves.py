"""Jobs that ingest and analyze boosted-tree training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldbook.operators import curves, runs
from foldbook.plans.inputs import load_name
from foldbook.sources.tables import read_table, read_tables
from foldbook.tracking.ingest import ingest_boosting
from foldbook.tracking.tracker import Tracker


def ingest_boosting_logs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest per-round evaluations, model attributes and round counts as metric rows, deduplicated by step."""
    logs = read_table(spark, data_dir, "boosting_logs")
    return ingest_boosting(
        Tracker(spark, store_dir), logs, load_name(spark, data_dir, "boosting_logs")
    )


def curve_best_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best round of each held-out learning curve with its final round and the training curve."""
    return curves.best_rounds(
        curves.curve_points(read_table(spark, data_dir, "boosting_logs"))
    )


def curve_early_stopping(
    spark: SparkSession, data_dir: str, *, patience: int = 3
) -> DataFrame:
    """Simulate early stopping on each validation curve, reporting the stopping round and rounds saved."""
    points = curves.curve_points(
        read_table(spark, data_dir, "boosting_logs"), curves.VALIDATION_SET
    )
    return curves.early_stopping(points, patience).drop("dataset")


def curve_fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each candidate's learning curves across folds, to help choose the number of rounds."""
    logs, events = read_tables(spark, data_dir, "boosting_logs", "run_events")
    return curves.average_over_folds(
        curves.curve_points(logs), runs.latest_finished_trials(events)
    )
