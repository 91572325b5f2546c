"""Regression metrics, computed in a single aggregation over the predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldbook.functions.numbers import ieee_divide
from foldbook.operators.metrics.common import (
    first_invalid_reason,
    unpivot_metrics,
    ignore_weights,
    filter_valid_weighted,
)

# Metric names from Spark ML's regression evaluator, with the default first.
METRICS = ("rmse", "mse", "r2", "mae", "var")

QUANTILES = {"p50_error": 0.5, "p90_error": 0.9, "p99_error": 0.99}


def verdict() -> Column:
    """Return each row's validation status: ``VALID`` or the reason it cannot be evaluated."""
    return first_invalid_reason("prediction", lists=False, weighted=True)


def _sum_squared_deviations_sql(value: str) -> str:
    """Build SQL for the weighted sum of squared deviations from the weighted mean.

    Subtracting sums of squares causes catastrophic cancellation when values are large and close together,
    and centring them first takes a second pass. Spark's covariances are numerically stable in one pass, so
    they are used to compute the sum about the unweighted mean, which is then shifted to the weighted mean.
    """
    shift = f"(count(*) * covar_pop(weight, {value}))"
    ss_about_unweighted_mean = (
        f"count(*) * covar_pop(weight * {value}, {value}) - avg({value}) * {shift}"
    )
    sum_of_squares = (
        f"greatest({ss_about_unweighted_mean} - {shift} * {shift} / sum(weight), 0D)"
    )
    return f"IF(min({value}) = max({value}), 0D, {sum_of_squares})"


def aggregate_errors(
    predictions: DataFrame, by: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Compute ``row_count``, ``weight_sum``, ``mse``, ``mae``, ``rmse`` and any ``extra_aggs`` per group."""
    aggregates = (
        "count(*) AS row_count",
        "sum(weight) AS weight_sum",
        "sum(weight * (label - prediction) * (label - prediction)) / sum(weight) AS mse",
        "sum(weight * abs(label - prediction)) / sum(weight) AS mae",
        *extra_aggs,
    )
    totals = (
        filter_valid_weighted(predictions, verdict())
        .groupBy(*by)
        .agg(*map(F.expr, aggregates))
    )
    return totals.filter("row_count > 0").withColumn("rmse", F.sqrt("mse"))


def metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    names: Sequence[str] = METRICS,
    *,
    through_origin: bool = False,
) -> DataFrame:
    """Compute regression metrics. ``through_origin`` measures R squared against 0 instead of the mean."""
    totals = aggregate_errors(
        predictions,
        by,
        f"{_sum_squared_deviations_sql('label')} AS label_spread",
        f"{_sum_squared_deviations_sql('prediction')} AS prediction_spread",
        "sum(weight * (prediction - label)) / sum(weight) AS bias",
        "sum(weight * weight) AS squared_weights",
        "sum(weight * label * label) AS squared_labels",
    )
    # Spark ML scales an unbiased weighted variance by W - 1, which only cancels when all weights are 1.
    ss_about_mean = "try_divide(label_spread * (weight_sum - 1), weight_sum - squared_weights / weight_sum)"
    ss_total = F.expr(
        "squared_labels" if through_origin else f"coalesce({ss_about_mean}, 0D)"
    )
    derived_metrics = {
        "r2": 1 - ieee_divide(F.expr("mse * weight_sum"), ss_total),
        "var": F.expr("prediction_spread / weight_sum + bias * bias"),
    }
    return unpivot_metrics(totals.withColumns(derived_metrics), by, names)


def errors_by_slice(
    predictions: DataFrame, by: Sequence[str], slice_col: str
) -> DataFrame:
    """Aggregate errors per group and slice, adding ``rmse_ratio``: the slice RMSE divided by the group RMSE."""
    group_window = Window.partitionBy(*by)
    group_rmse = F.sqrt(
        F.sum(F.expr("mse * weight_sum")).over(group_window)
        / F.sum("weight_sum").over(group_window)
    )
    return aggregate_errors(predictions, [*by, slice_col]).withColumn(
        "rmse_ratio", F.try_divide("rmse", group_rmse)
    )


def r_squared_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute unweighted R squared about the mean and through the origin; each is null where undefined."""
    totals = aggregate_errors(
        ignore_weights(predictions),
        by,
        "IF(min(label) = max(label), 0D, var_pop(label)) AS label_variance",
        "avg(label * label) AS mean_square",
    )
    return totals.selectExpr(
        *by,
        "row_count",
        "mse",
        "1 - try_divide(mse, label_variance) AS r2",
        "1 - try_divide(mse, mean_square) AS r2_through_origin",
    )


def error_quantiles(
    predictions: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute the mean, maximum and approximate quantiles of the unweighted absolute error.

    Quantiles come from a mergeable sketch with a relative rank error of at most ``1 / accuracy``, so no
    group has to be sorted or collected.
    """
    abs_error = F.expr("abs(label - prediction)")
    totals = (
        filter_valid_weighted(ignore_weights(predictions), verdict())
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            F.avg(abs_error).alias("mae"),
            F.max(abs_error).alias("max_error"),
            F.percentile_approx(abs_error, list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )
    )
    return totals.withColumns(
        {name: F.get("estimates", i) for i, name in enumerate(quantiles)}
    ).drop("estimates")
