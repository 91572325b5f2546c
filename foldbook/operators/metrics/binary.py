"""ROC and precision-recall curves for binary classifiers, exact for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldbook.operators.metrics.common import (
    first_invalid_reason,
    unpivot_metrics,
    filter_valid_weighted,
)
from foldbook.operators.metrics.score_summary import downsample_partitions
from foldbook.operators.ordered import SUM, add_running_aggregates
from foldbook.sources.workspace import materialize

# Metric names supported by Spark ML's binary evaluator, with the default first.
METRICS = ("areaUnderROC", "areaUnderPR")

_MASSES = ("positive", "negative", "row_count")


def verdict() -> Column:
    """Return a column holding 'valid' or the reason a row cannot be evaluated."""
    return first_invalid_reason(
        "score", lists=False, weighted=True, bad_label=F.expr("label NOT IN (0, 1)")
    )


def score_histogram(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the ``positive`` and ``negative`` weights and ``row_count`` per group and distinct ``score``."""
    return (
        filter_valid_weighted(predictions, verdict())
        .groupBy(*by, "score")
        .agg(
            F.expr("sum(IF(label = 1, weight, 0)) AS positive"),
            F.expr("sum(IF(label = 1, 0, weight)) AS negative"),
            F.expr("count(*) AS row_count"),
        )
    )


def score_summaries(predictions: DataFrame, by: Sequence[str], size: int) -> DataFrame:
    """Approximate ``score_histogram`` without a shuffle, using up to about ``size`` rows per group and partition."""
    points = filter_valid_weighted(predictions, verdict()).selectExpr(
        *by,
        "score",
        "IF(label = 1, weight, 0) AS positive",
        "IF(label = 1, 0, weight) AS negative",
        "1L AS row_count",
    )
    return downsample_partitions(points, by, size)


def curve_from_histogram(
    histogram: DataFrame, by: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    """Add cumulative sums by descending score: exclusive (``_before``), inclusive (``_so_far``) and ``_total``."""
    return add_running_aggregates(
        histogram, by, -F.col("score"), dict.fromkeys(_MASSES, SUM), source=source
    )


def _build_curve(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    return curve_from_histogram(
        score_histogram(predictions, by), by, source=predictions
    )


def areas_under_curve(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the areas under the ROC and precision-recall curves using the trapezoidal rule.

    The initial precision is that of the first point. Both areas are 0 if there are no positives and 1 if
    there are no negatives.
    """
    precision = "positive_so_far / (positive_so_far + negative_so_far)"
    previous_precision = (
        f"coalesce(positive_before / (positive_before + negative_before), {precision})"
    )
    totals = curve.groupBy(*by).agg(
        F.expr("max(row_count_so_far) AS row_count"),
        F.expr("count(*) AS point_count"),
        F.expr("max(positive_so_far) AS positive_weight"),
        F.expr("max(negative_so_far) AS negative_weight"),
        F.expr("sum(negative * (positive_so_far - positive / 2)) AS roc"),
        F.expr(f"sum(positive * ({previous_precision} + {precision}) / 2) AS pr"),
    )
    single_class_cases = (
        "WHEN positive_weight = 0 THEN 0D WHEN negative_weight = 0 THEN 1D"
    )
    area_columns = {
        "area_under_roc": F.expr(
            f"CASE {single_class_cases} ELSE roc / positive_weight / negative_weight END"
        ),
        "area_under_pr": F.expr(
            f"CASE {single_class_cases} ELSE pr / positive_weight END"
        ),
    }
    return totals.filter("point_count > 0").withColumns(area_columns).drop("roc", "pr")


def areas(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``area_under_roc`` and ``area_under_pr`` per group, with the underlying counts and weights."""
    return areas_under_curve(_build_curve(predictions, by), by)


def metrics(
    predictions: DataFrame, by: Sequence[str] = (), names: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the requested AUC metrics from curves with one point per distinct score."""
    spark_names = {"area_under_roc": "areaUnderROC", "area_under_pr": "areaUnderPR"}
    return unpivot_metrics(
        areas(predictions, by).withColumnsRenamed(spark_names), by, names
    )


def curve_points(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one ROC and precision-recall point per distinct score; a rate is null if its class is absent."""
    return _build_curve(predictions, by).selectExpr(
        *by,
        "score AS threshold",
        "positive_so_far AS tp_weight",
        "negative_so_far AS fp_weight",
        "try_divide(positive_so_far, positive_total) AS true_positive_rate",
        "try_divide(negative_so_far, negative_total) AS false_positive_rate",
        "positive_so_far / (positive_so_far + negative_so_far) AS point_precision",
    )


def best_threshold(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the threshold that maximizes F1 for each group with at least one positive row.

    F1 is compared at twelve decimal places to ignore floating-point error. Ties are broken by the highest
    threshold.
    """
    f1 = "2 * positive_so_far / (positive_so_far + negative_so_far + positive_total)"
    point = (
        f"struct(score AS threshold, {f1} AS f1,"
        " positive_so_far / (positive_so_far + negative_so_far) AS point_precision,"
        " positive_so_far / positive_total AS point_recall)"
    )
    return (
        _build_curve(predictions, by)
        .filter("positive_total > 0")
        .groupBy(*by)
        .agg(F.expr(f"max_by({point}, struct(rint(1e12 * {f1}), score)) AS best"))
        .select(*by, "best.*")
    )


def binned_curve(
    predictions: DataFrame, by: Sequence[str], bins: int = 1000
) -> DataFrame:
    """Downsample each group's curve to about ``bins`` points for storage or plotting; shorter curves are unchanged.

    Bin boundaries are evenly spaced along the ROC curve, so a rare class gets as many bins as a common
    one. A score that crosses a boundary gets its own bin, and scores between two boundaries are merged.
    Each partition is first reduced to a summary with twice as many bins, so the exact curve is never
    built or shuffled.
    """

    def build_boundary_index(suffix: str) -> str:
        rates = (
            f"coalesce(try_divide({label}_{suffix}, {label}_total), 0)"
            for label in ("positive", "negative")
        )
        return f"floor({bins / 4} * ({' + '.join(rates)}))"

    summaries = materialize(
        score_summaries(predictions, by, 2 * bins), "score-summaries"
    )
    sum_exprs = [F.sum(col_name).alias(col_name) for col_name in _MASSES]
    histogram = summaries.groupBy(*by, "score").agg(
        *sum_exprs, F.lit(1).alias("scores")
    )
    running_sums = dict.fromkeys((*_MASSES, "scores"), SUM)
    curve = add_running_aggregates(
        histogram, by, -F.col("score"), running_sums, source=summaries
    )
    merged_bin = f"2 * {build_boundary_index('before')} + int({build_boundary_index('so_far')} > {build_boundary_index('before')})"
    agg_exprs = [F.min("score").alias("score")]
    for col_name in _MASSES:
        agg_exprs += [
            F.expr(f"sum({col_name}) AS {col_name}"),
            F.expr(f"max_by({col_name}_before, score) AS {col_name}_before"),
            F.expr(f"max({col_name}_so_far) AS {col_name}_so_far"),
        ]
    bin_number = F.expr(
        f"IF(scores_total <= {bins}, scores_so_far, {merged_bin}) AS bin"
    )
    return curve.groupBy(*by, bin_number).agg(*agg_exprs)


def pooled_and_mean_auc(
    predictions: DataFrame, by: Sequence[str], subgroup_col: str
) -> DataFrame:
    """Return each group's pooled ROC AUC and the unweighted mean AUC of its subgroups.

    ``subgroup_col`` must not contain nulls. Each row contributes to its subgroup's curve and, under a null
    subgroup, to the pooled curve, so a single job computes both levels.
    """
    exploded = predictions.withColumn(
        subgroup_col, F.expr(f"explode(array({subgroup_col}, NULL))")
    )
    return (
        areas(exploded, [*by, subgroup_col])
        .groupBy(*by)
        .agg(
            F.expr(f"count({subgroup_col}) AS part_count"),
            F.expr("max(row_count) AS row_count"),
            F.expr(
                f"max(IF({subgroup_col} IS NULL, area_under_roc, NULL)) AS pooled_auc"
            ),
            F.expr(
                f"avg(IF({subgroup_col} IS NULL, NULL, area_under_roc)) AS mean_auc"
            ),
        )
    )
