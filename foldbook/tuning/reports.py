"""Reports for a single search, built from tracker tables that scale with run count rather than dataset size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldbook.functions.metric_keys import (
    ROW_COUNT,
    TRAIN_PREFIX,
    as_loss,
    is_larger_better,
    parse_metric_key,
)
from foldbook.operators import runs
from foldbook.operators.params import param_entries
from foldbook.operators.relational import latest_per_key
from foldbook.tuning.search import TrackedSearch

SCORE_COLUMNS = ("metric_value", "avg_metric", "std_metric", "is_best", "train_metric")

_RUN_COLUMNS = ("run_role", "candidate", "fold", "attempt", "tags")


def _finished_run_states(search: TrackedSearch) -> DataFrame:
    return runs.finished_runs(search.events(), *_RUN_COLUMNS).drop("seq")


def finished_runs(search: TrackedSearch) -> DataFrame:
    """Return the search's finished runs with their selection metric and evaluated ``row_count``."""
    evaluation = search.spec.evaluation
    prefix = F.when(F.col("run_role") == runs.TRIAL, evaluation.prefix).otherwise(
        TRAIN_PREFIX
    )
    runs_df = _finished_run_states(search).withColumn(
        "own_key", F.concat(prefix, F.lit(evaluation.selection_metric))
    )

    def get_latest_value(key: Column | str) -> Column:
        return F.max_by(
            "metric_value", F.when(F.col("metric_key") == key, F.col("seq"))
        )

    return (
        runs_df.join(search.logged_metrics(), "run_id", "left")
        .groupBy("run_id", *_RUN_COLUMNS, F.col("own_key").alias("metric_key"))
        .agg(
            F.zeroifnull(get_latest_value(ROW_COUNT)).cast("long").alias("row_count"),
            F.coalesce(get_latest_value(F.col("own_key")), F.lit(float("nan"))).alias(
                "metric_value"
            ),
        )
    )


def run_arguments(search: TrackedSearch, *config_keys: str) -> DataFrame:
    """Return each finished run's ``project``, ``run_name``, ``notes`` and requested config values as strings."""
    runs_df = runs.finished_runs(
        search.events(), "project", F.col("name").alias("run_name"), "notes"
    ).drop("seq")
    for key in config_keys:
        config_df = search.tracker.config.read().filter(F.col("config_key") == key)
        config_value = F.parse_json("setting").cast("string").alias(key)
        runs_df = runs_df.join(
            config_df.select("run_id", config_value), "run_id", "left"
        )
    return runs_df


def trial_summary(search: TrackedSearch) -> DataFrame:
    """Return each trial with its candidate's mean and standard deviation across folds.

    Trials of the best candidate also include the refit's training metric.
    """
    candidate_window = "OVER (PARTITION BY candidate)"
    trial_value = f"IF(run_role = '{runs.TRIAL}', metric_value, NULL)"
    summary = finished_runs(search).selectExpr(
        "*",
        f"avg({trial_value}) {candidate_window} AS avg_metric",
        f"stddev_pop({trial_value}) {candidate_window} AS std_metric",
        f"max(run_role = '{runs.REFIT}') {candidate_window} AS is_best",
        f"max(IF(run_role = '{runs.REFIT}', metric_value, NULL)) {candidate_window} AS train_metric",
    )
    return summary.filter(F.col("run_role") == runs.TRIAL)


def candidate_survival(search: TrackedSearch) -> DataFrame:
    """Return each trial with its candidate's running mean (``mean_so_far``).

    ``survives`` indicates whether the candidate advanced to a later run.
    """
    fold_order_window = "OVER (PARTITION BY candidate ORDER BY fold NULLS LAST)"
    survival_df = finished_runs(search).selectExpr(
        "*",
        f"avg(metric_value) {fold_order_window} AS mean_so_far",
        f"lead(run_id) {fold_order_window} IS NOT NULL AS survives",
    )
    return survival_df.filter(F.col("run_role") == runs.TRIAL)


def train_validation_gaps(search: TrackedSearch) -> DataFrame:
    """Return the training and validation means across folds for each candidate and metric.

    Requires ``log_train_metrics``. ``gap`` is how much better the models perform on their training data.
    """
    key_parts = parse_metric_key(F.col("metric_key"))
    split_prefixes = {
        "train_metric": TRAIN_PREFIX,
        "validation_metric": search.spec.evaluation.prefix,
    }
    means = [
        F.avg(F.when(F.col("key_prefix") == prefix, F.col("metric_value"))).alias(
            col_name
        )
        for col_name, prefix in split_prefixes.items()
    ]
    metrics = (
        search.logged_metrics()
        .withColumns(key_parts)
        .filter(F.col("key_prefix").isin(*split_prefixes.values()))
    )
    return (
        metrics.join(
            _finished_run_states(search).filter(F.col("run_role") == runs.TRIAL),
            "run_id",
        )
        .groupBy("candidate", "metric_name", "label")
        .agg(*means)
        .withColumn(
            "gap",
            as_loss(
                F.expr("validation_metric - train_metric"),
                is_larger_better(F.col("metric_name")),
            ),
        )
    )


def logged_series(search: TrackedSearch, metric_key: str) -> DataFrame:
    """Return each run's learning curve as a ``values`` array ordered by step."""
    points = search.logged_metrics().filter(F.col("metric_key") == metric_key)
    ordered_values = F.expr(
        "sort_array(collect_list(struct(step, metric_value))).metric_value"
    )
    return points.groupBy("run_id").agg(ordered_values.alias("values"))


def saved_model_params(search: TrackedSearch) -> DataFrame:
    """Return one row per parameter of each finished run's latest saved model."""
    artifacts = search.tracker.artifacts.read().join(
        _finished_run_states(search), "run_id"
    )
    return param_entries(
        latest_per_key(
            artifacts.select("run_id", "candidate", "fold", "seq", "stages"), ["run_id"]
        )
    )
