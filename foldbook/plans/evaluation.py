"""Jobs that evaluate the prediction tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldbook.concurrency import run_concurrently
from foldbook.functions.dates import utc_date
from foldbook.operators import diagnostics
from foldbook.operators.evaluation import FAMILIES, Evaluation
from foldbook.operators.metrics import (
    binary,
    multiclass,
    multilabel,
    ranking,
    regression,
)
from foldbook.plans.inputs import in_first_load, load_name
from foldbook.sources.tables import read_table
from foldbook.sources.workspace import new_scratch_path
from foldbook.tracking.evaluator import log_evaluation
from foldbook.tracking.incremental import RunningMultilabelMetrics
from foldbook.tracking.tracker import Tracker

RUN = ["run_id"]


def _read_predictions(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    return read_table(spark, data_dir, f"{family}_preds")


def _evaluation(family: str, **options) -> Evaluation:
    """Build the ``Evaluation`` for a family, using sample weights if the family supports them."""
    return Evaluation(
        family,
        weight_col="weight" if "weight_col" in FAMILIES[family].columns else None,
        **options,
    )


def _union_family_results(
    spark: SparkSession, families: Sequence[str], result_of: Callable[[str], DataFrame]
) -> DataFrame:
    """Compute the families' results concurrently and union them, adding an ``eval_family`` column."""
    results = run_concurrently(
        spark, *[partial(result_of, family) for family in families]
    )
    family_dfs = [
        df.select(F.lit(family).alias("eval_family"), "*")
        for family, df in zip(families, results)
    ]
    return reduce(DataFrame.union, family_dfs)


def _evaluate_and_log(
    spark: SparkSession,
    data_dir: str,
    family: str,
    store_dir: str | None,
    load: str | None,
    **options,
) -> DataFrame:
    """Compute metrics and log them idempotently per ``load``, which defaults to a name based on the data files."""
    table = f"{family}_preds"
    result = log_evaluation(
        Tracker(spark, store_dir),
        _evaluation(family, **options),
        read_table(spark, data_dir, table),
        source=table,
        load=load or load_name(spark, data_dir, table),
    )
    return result.metrics


def evaluate_regression(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    through_origin: bool = False,
    load: str | None = None,
) -> DataFrame:
    """Log rmse, mse, r2, mae and var for each regression run, along with the evaluator config."""
    return _evaluate_and_log(
        spark, data_dir, "regression", store_dir, load, through_origin=through_origin
    )


def evaluate_binary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    load: str | None = None,
) -> DataFrame:
    """Log the exact areas under the ROC and precision-recall curves for each binary run."""
    return _evaluate_and_log(spark, data_dir, "binary", store_dir, load)


def evaluate_multiclass(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    beta: float = 1.0,
    load: str | None = None,
) -> DataFrame:
    """Log nine overall and five per-class metrics for each multiclass run."""
    return _evaluate_and_log(spark, data_dir, "multiclass", store_dir, load, beta=beta)


def evaluate_multilabel(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    load: str | None = None,
) -> DataFrame:
    """Log nine overall and three per-class metrics for each multilabel run."""
    return _evaluate_and_log(spark, data_dir, "multilabel", store_dir, load)


def evaluate_ranking(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    k: int = 10,
    load: str | None = None,
) -> DataFrame:
    """Log the five ranking metrics and the cutoff ``k`` for each run."""
    return _evaluate_and_log(spark, data_dir, "ranking", store_dir, load, k=k)


def evaluate_any_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default metric and its optimization direction for each run in all five prediction tables."""
    return _union_family_results(
        spark,
        list(FAMILIES),
        lambda family: _evaluation(family).score(
            _read_predictions(spark, data_dir, family), RUN
        ),
    )


def prediction_validation_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count each run's valid, invalid and duplicate rows by validation result, and quarantine invalid rows."""
    tracker = Tracker(spark, store_dir)

    def validate_family(family: str) -> DataFrame:
        table = f"{family}_preds"
        evaluation = _evaluation(family)
        predictions = read_table(spark, data_dir, table)
        tracker.quarantine(
            table, evaluation.rejected(predictions), load_name(spark, data_dir, table)
        )
        return diagnostics.verdict_counts(evaluation.with_verdict(predictions), RUN)

    return _union_family_results(spark, list(FAMILIES), validate_family)


def label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ground-truth classes and their support for each multiclass and multilabel run."""
    return _union_family_results(
        spark,
        ["multiclass", "multilabel"],
        lambda family: diagnostics.label_domain(
            _read_predictions(spark, data_dir, family), RUN
        ),
    )


def regression_through_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regression run's unweighted R squared, both centered and through the origin."""
    return regression.r_squared_metrics(
        _read_predictions(spark, data_dir, "regression"), RUN
    )


def regression_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regression run's errors per segment and compare them with its overall errors."""
    return regression.errors_by_slice(
        _read_predictions(spark, data_dir, "regression"), RUN, "segment"
    )


def regression_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail quantiles of each regression run's absolute error, which mean errors hide."""
    return regression.error_quantiles(
        _read_predictions(spark, data_dir, "regression"), RUN
    )


def binary_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each binary run."""
    return binary.curve_points(_read_predictions(spark, data_dir, "binary"), RUN)


def binary_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes F1 for each binary run."""
    return binary.best_threshold(_read_predictions(spark, data_dir, "binary"), RUN)


def binary_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and PR AUC for each binary run and segment."""
    return binary.areas(
        _read_predictions(spark, data_dir, "binary"), [*RUN, "segment"]
    ).selectExpr(
        *RUN,
        "segment",
        "row_count",
        "positive_weight / (positive_weight + negative_weight) AS positive_share",
        "area_under_roc",
        "area_under_pr",
    )


def binary_areas_binned(
    spark: SparkSession, data_dir: str, *, bins: int = 1000
) -> DataFrame:
    """Approximate each binary run's ROC AUC and PR AUC from about ``bins`` bins aggregated before the shuffle."""
    curve = binary.binned_curve(_read_predictions(spark, data_dir, "binary"), RUN, bins)
    return binary.areas_under_curve(curve, RUN).selectExpr(
        *RUN, "row_count", "point_count AS bin_count", "area_under_roc", "area_under_pr"
    )


def multiclass_given_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: Sequence[float] = (0, 2, 5),
    beta: float = 2.0,
) -> DataFrame:
    """Compute precision, recall and F-measure for ``labels``, plus weighted F-measure, prefixed with ``holdout/``."""
    evaluation = _evaluation("multiclass", labels=labels, beta=beta, prefix="holdout/")
    metric_names = (
        "precisionByLabel",
        "recallByLabel",
        "fMeasureByLabel",
        "weightedFMeasure",
    )
    metrics = evaluation.metrics(
        _read_predictions(spark, data_dir, "multiclass"), RUN, only=metric_names
    )
    return metrics.select(*RUN, "metric_key", "metric_value")


def multiclass_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each multiclass run."""
    return multiclass.confusion_matrix(
        _read_predictions(spark, data_dir, "multiclass"), RUN
    )


def multiclass_one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each multiclass run and class."""
    auc_df = multiclass.one_vs_rest_areas(
        _read_predictions(spark, data_dir, "multiclass"), RUN
    )
    return auc_df.select(
        *RUN, "class_index", "positive_weight", "negative_weight", "area_under_roc"
    )


def multiclass_calibration(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compare each multiclass run's accuracy with its predicted probabilities, per confidence bin."""
    return multiclass.calibration(
        _read_predictions(spark, data_dir, "multiclass"), RUN, bins
    )


def multiclass_top_k_accuracy(
    spark: SparkSession, data_dir: str, *, cutoffs: Sequence[int] = (1, 3, 5)
) -> DataFrame:
    """Compute each multiclass run's top-k accuracy at the given cutoffs."""
    return multiclass.top_k_accuracy(
        _read_predictions(spark, data_dir, "multiclass"), RUN, cutoffs
    )


def multiclass_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each multiclass run's daily metrics with its history, to detect degradation in deployed models."""
    predictions = _read_predictions(spark, data_dir, "multiclass").withColumn(
        "scored_on", utc_date("scored_at")
    )
    return multiclass.trend(predictions, RUN, "scored_on")


def accuracy_bootstrap_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each multiclass run's accuracy."""
    predictions = _read_predictions(spark, data_dir, "multiclass")
    return diagnostics.accuracy_interval(
        predictions, RUN, resamples=resamples, confidence=confidence, seed=seed
    )


def multilabel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each multilabel run and segment."""
    return multilabel.per_class_metrics(
        _read_predictions(spark, data_dir, "multilabel"), [*RUN, "segment"]
    )


def evaluate_incremental_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update multilabel metrics incrementally over two loads of predictions, delivering the second twice."""
    predictions = _read_predictions(spark, data_dir, "multilabel")
    metrics = RunningMultilabelMetrics(
        spark, store_dir or new_scratch_path(spark, "incremental")
    )
    is_first_load = in_first_load("scored_at")
    for load, condition in (
        ("first", is_first_load),
        ("second", ~is_first_load),
        ("second", ~is_first_load),
    ):
        metrics.add(predictions.filter(condition), load)
    return metrics.read()


def ranking_by_cutoff(
    spark: SparkSession, data_dir: str, *, cutoffs: Sequence[int] = (1, 3, 5, 10, 20)
) -> DataFrame:
    """Compute each ranking run's metrics at the given cutoffs, to help choose how many items to show."""
    return ranking.metrics_by_cutoff(
        _read_predictions(spark, data_dir, "ranking"), RUN, cutoffs
    )
