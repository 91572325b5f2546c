"""Jobs that plan, finalise and analyse hyperparameter searches from their logged run data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldbook.operators import diagnostics, runs, searches
from foldbook.operators.metrics import binary, regression
from foldbook.operators.relational import join_lookup
from foldbook.plans.inputs import load_name
from foldbook.sources.tables import read_table, read_tables
from foldbook.sources.workspace import materialize
from foldbook.tracking.ingest import open_best_runs
from foldbook.tracking.tracker import Tracker

LOGGED_SEARCHES = ("searches", "run_events", "metric_log")


def param_grid_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each search's parameter grid into numbered candidates."""
    return searches.expand_grids(read_table(spark, data_dir, "searches"))


def search_run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs each search requires and which of them are still pending."""
    return searches.run_plan(*read_tables(spark, data_dir, "searches", "run_events"))


def cv_metric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's selection metric by fold and candidate."""
    matrix_df = searches.metric_matrix(*read_tables(spark, data_dir, *LOGGED_SEARCHES))
    return matrix_df.select(
        *runs.CELL_KEYS, "run_id", "metric_name", "metric_value", "run_count"
    )


def cv_candidate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's mean and standard deviation across folds for every metric its trials logged."""
    return searches.candidate_statistics(
        *read_tables(spark, data_dir, "run_events", "metric_log")
    )


def cv_select_best(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Select each search's best candidate from its tracked trials and start a run tagged ``best`` for it."""
    tracker = Tracker(spark, store_dir)
    best_df = searches.best_candidates(*read_tables(spark, data_dir, *LOGGED_SEARCHES))
    stored_df = tracker.keep(
        "search_winners", best_df, load_name(spark, data_dir, *LOGGED_SEARCHES)
    )
    open_best_runs(tracker, stored_df)
    return stored_df.drop("project")


def search_close_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates within cross-validation noise of each search's best, as a cheaper one may suffice."""
    return searches.near_best_candidates(
        *read_tables(spark, data_dir, *LOGGED_SEARCHES)
    )


def search_param_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marginal effect of each hyperparameter value on the search's selection metric."""
    return searches.param_effects(*read_tables(spark, data_dir, *LOGGED_SEARCHES))


def search_overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search's best cross-validation score with its refitted model's training score."""
    return searches.overfit_gaps(*read_tables(spark, data_dir, *LOGGED_SEARCHES))


def search_winner_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidate for each logged metric and whether it is also best by the selection metric."""
    return searches.best_candidates_by_metric(
        *read_tables(spark, data_dir, *LOGGED_SEARCHES)
    )


def search_config_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters whose values differ across the trials of each search."""
    return searches.config_differences(
        *read_tables(spark, data_dir, "run_events", "param_dumps")
    )


def best_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model for each search's best run, including searches with no model to deploy."""
    return searches.best_saved_models(
        *read_tables(spark, data_dir, "searches", "run_events", "param_dumps")
    )


def select_best_from_predictions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute per-fold RMSE from trial predictions and rank each regression search's candidates to find the best."""
    tables = ("regression_preds", "run_events", "searches")
    predictions_df, events_df, searches_df = read_tables(spark, data_dir, *tables)
    trials_df = regression.aggregate_errors(predictions_df, ["run_id"]).join(
        runs.latest_finished_trials(events_df), "run_id"
    )
    fold_metrics_df = (
        join_lookup(
            trials_df, searches_df.select("search_id", "num_folds"), "search_id"
        )
        .filter("fold BETWEEN 0 AND num_folds - 1")
        .select(
            *runs.CELL_KEYS,
            "run_id",
            "num_folds",
            F.lit("rmse").alias("metric_name"),
            F.expr("rmse AS metric_value"),
        )
    )
    stored_df = Tracker(spark, store_dir).keep(
        "fold_values", fold_metrics_df, load_name(spark, data_dir, *tables)
    )
    return searches.rank_candidates(stored_df).withColumnsRenamed(
        {"avg_metric": "avg_rmse", "std_metric": "std_rmse"}
    )


def binary_pooled_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's pooled out-of-fold ROC AUC and its mean ROC AUC across folds."""
    predictions_df, events_df = read_tables(
        spark, data_dir, "binary_preds", "run_events"
    )
    trials_df = materialize(runs.latest_finished_trials(events_df), "trials")
    scores_df = join_lookup(
        predictions_df.select("run_id", "label", "score", "weight"), trials_df, "run_id"
    )
    auc_df = binary.pooled_and_mean_auc(scores_df, ["search_id", "candidate"], "fold")
    return auc_df.withColumnsRenamed(
        {"part_count": "fold_count", "mean_auc": "mean_fold_auc"}
    )


def candidate_paired_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidates of each multiclass search on paired examples using McNemar's statistic."""
    predictions_df, events_df = read_tables(
        spark, data_dir, "multiclass_preds", "run_events"
    )
    return diagnostics.paired_comparison(
        predictions_df, materialize(runs.latest_finished_trials(events_df), "trials")
    )
