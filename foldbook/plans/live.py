"""Streaming jobs that run a monitor over all available input data and return its stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldbook.concurrency import run_concurrently
from foldbook.operators import curves
from foldbook.sources.replay import stream_table
from foldbook.sources.tables import read_table
from foldbook.sources.workspace import new_scratch_path
from foldbook.streaming import logs, predictions
from foldbook.streaming.monitor import Monitor


def _run_monitor(
    monitor_class: type[Monitor],
    table: str,
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    *arguments,
) -> DataFrame:
    monitor_dir = f"{store_dir or new_scratch_path(spark, 'live')}/monitors/{monitor_class.__name__}"
    return monitor_class(spark, monitor_dir, *arguments).catch_up(
        stream_table(spark, data_dir, table, monitor_dir)
    )


def stream_regression_daily(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute daily error metrics for each regression run, handling late and duplicate predictions."""
    return _run_monitor(
        predictions.DailyErrors, "regression_preds", spark, data_dir, store_dir
    )


def stream_multiclass_running(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute running per-class metrics and accuracy for each multiclass run."""
    return _run_monitor(
        predictions.RunningClassMetrics, "multiclass_preds", spark, data_dir, store_dir
    )


def stream_binary_auc(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the running ROC AUC of each binary run without storing individual predictions."""
    return _run_monitor(
        predictions.RunningRocArea, "binary_preds", spark, data_dir, store_dir
    )


def stream_ranking_sliding(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute precision@10 and recall@10 for each ranking run over a seven-day sliding window."""
    return _run_monitor(
        predictions.SlidingRankingQuality, "ranking_preds", spark, data_dir, store_dir
    )


def stream_run_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest value per run and metric key, joined with the run's state.

    The two streams write to separate tables that are joined at read time, so either can lag arbitrarily.
    """
    metrics_df, states_df = run_concurrently(
        spark,
        lambda: _run_monitor(
            logs.LatestMetrics, "metric_log", spark, data_dir, store_dir
        ),
        lambda: _run_monitor(logs.RunStates, "run_events", spark, data_dir, store_dir),
    )
    return metrics_df.join(
        states_df.select("run_id", "project", "status"), "run_id", "left"
    )


def stream_learning_curves(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream boosting logs, store the deduplicated curve points and summarise the stored learning curves."""
    return curves.summarize_curves(
        _run_monitor(logs.LearningCurves, "boosting_logs", spark, data_dir, store_dir)
    )


def stream_search_progress(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track the progress of each search as its runs start, finish or fail."""
    searches_df = read_table(spark, data_dir, "searches")
    return _run_monitor(
        logs.SearchProgress, "run_events", spark, data_dir, store_dir, searches_df
    )
