"""Jobs that ingest and query the logs of tracked runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldbook.operators import metric_log, params, runs
from foldbook.plans.inputs import in_first_load, load_name
from foldbook.sources.tables import read_table, read_tables
from foldbook.tracking import ingest
from foldbook.tracking.tracker import Tracker

# Default metric key for each evaluator family, keyed by output column name.
HEADLINE_METRICS = {
    "rmse": "eval/rmse",
    "area_under_roc": "eval/areaUnderROC",
    "f1": "eval/f1",
    "f1_measure": "eval/f1Measure",
    "mean_average_precision": "eval/meanAveragePrecision",
}


def run_registry_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge run events into the run registry in two incremental loads, keeping one current row per run."""
    tracker = Tracker(spark, store_dir)
    events_df = read_table(spark, data_dir, "run_events")
    load_id = load_name(spark, data_dir, "run_events")
    is_first_load = in_first_load("logged_at")
    ingest.merge_run_events(
        tracker, events_df.filter(is_first_load), f"{load_id} first"
    )
    ingest.merge_run_events(
        tracker, events_df.filter(~is_first_load), f"{load_id} second"
    )
    return ingest.run_registry(tracker).read()


def metric_log_append(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append logged metrics to the stored table under each run's project, quarantining rows from unknown runs."""
    metrics_df, events_df = read_tables(spark, data_dir, "metric_log", "run_events")
    load_id = load_name(spark, data_dir, "metric_log", "run_events")
    return ingest.append_metric_log(
        Tracker(spark, store_dir), metrics_df, events_df, load_id
    )


def run_config_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten model and evaluator parameters and upsert them into each run's stored config."""
    tracker = Tracker(spark, store_dir)
    dumps_df = read_table(spark, data_dir, "param_dumps")
    ingest.upsert_config(tracker, dumps_df, load_name(spark, data_dir, "param_dumps"))
    return tracker.config.read()


def register_saved_models(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Register previously saved models as artifacts of their runs."""
    tracker = Tracker(spark, store_dir)
    dumps_df = read_table(spark, data_dir, "param_dumps")
    ingest.register_models(tracker, dumps_df, load_name(spark, data_dir, "param_dumps"))
    return params.summarize_artifacts(tracker.artifacts.read())


def model_stage_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-stage parameters of each run's latest model, distinguishing stages of the same class."""
    return params.stage_params(read_table(spark, data_dir, "param_dumps"))


def metric_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged metric key into prefix, metric and class, with its optimisation direction and usage counts."""
    return metric_log.key_catalog(read_table(spark, data_dir, "metric_log"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest, minimum and maximum value per run and metric key."""
    return metric_log.run_summary(read_table(spark, data_dir, "metric_log"))


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each metric logged with steps, including its running minimum and maximum."""
    return metric_log.history(read_table(spark, data_dir, "metric_log"))


def weakest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class with the lowest logged F1 score for each run."""
    return metric_log.weakest_labels(read_table(spark, data_dir, "metric_log"))


def run_leaderboard(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the top-ranked finished runs per project for each evaluator family's default metric."""
    events_df, metrics_df = read_tables(spark, data_dir, "run_events", "metric_log")
    return runs.leaderboard(
        events_df, metrics_df, list(HEADLINE_METRICS.values()), places=places
    )


def run_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per run with its state, model class and headline metrics."""
    events_df, dumps_df, metrics_df = read_tables(
        spark, data_dir, "run_events", "param_dumps", "metric_log"
    )
    return runs.comparison_table(events_df, dumps_df, metrics_df, HEADLINE_METRICS)


def project_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts by status and total run duration per project and day."""
    return runs.project_activity(read_table(spark, data_dir, "run_events"))


def run_lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs that were left open, reopened or logged incompletely, since their results may be unreliable."""
    return runs.lifecycle_issues(read_table(spark, data_dir, "run_events"))
