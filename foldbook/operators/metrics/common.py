"""Shared helpers for the metric families: row validation and result formatting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldbook.functions.numbers import all_finite, ieee_divide, is_finite

VALID = "valid"


def first_invalid_reason(
    prediction_col: str, *, lists: bool, weighted: bool = False, **extra_checks: Column
) -> Column:
    """Return a row's first validation failure, or ``VALID``; ``extra_checks`` adds family-specific failures."""
    finite_check = all_finite if lists else is_finite
    status = (
        F.when(F.isnull("label"), "missing_label")
        .when(F.isnull(prediction_col), "missing_prediction")
        .when(~(finite_check("label") & finite_check(prediction_col)), "not_finite")
    )
    for reason, condition in extra_checks.items():
        status = status.when(condition, reason)
    if weighted:
        status = status.when(
            F.expr("NOT (weight > 0 AND weight < double('inf'))"), "bad_weight"
        )
    return status.otherwise(VALID)


def filter_valid_weighted(predictions: DataFrame, status: Column) -> DataFrame:
    """Filter to valid rows and default null weights to 1."""
    return predictions.filter(status == VALID).withColumn(
        "weight", F.expr("coalesce(weight, 1D)")
    )


def ignore_weights(predictions: DataFrame) -> DataFrame:
    """Set every row's weight to 1."""
    return predictions.withColumn("weight", F.lit(1.0))


def unpivot_metrics(
    totals: DataFrame, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into one row per group and metric."""
    stack_args = ", ".join(
        f"'{name}', double(NULL), double(`{name}`)" for name in names
    )
    return totals.selectExpr(
        *by, f"stack({len(names)}, {stack_args}) AS (metric, label, value)"
    )


def class_metric_rows(
    totals: DataFrame,
    by: Sequence[str],
    names: Sequence[str],
    *,
    is_class: str,
    per_class: Mapping[str, str],
    overall: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Compute the named per-class and overall metrics from one row per group and ``label``.

    All formulas are SQL expressions. An overall metric is ``sum(numerator) / sum(denominator)``, where
    an all-null denominator defaults to 1. This lets a single aggregation produce both kinds, whereas
    a union would scan the predictions twice. Only rows that satisfy ``is_class`` get per-class metrics.
    """
    terms = {
        name: f"label, {formula}, NULL, {is_class}"
        for name, formula in per_class.items()
    }
    terms |= {
        name: f"NULL, {numerator}, {denominator}, true"
        for name, (numerator, denominator) in overall.items()
    }
    struct_type = "struct<metric: string, label: double, above: double, below: double, applies: boolean>"
    metric_structs = ", ".join(
        f"CAST(('{name}', {terms[name]}) AS {struct_type})" for name in names
    )
    return (
        totals.select(*by, F.expr(f"inline(array({metric_structs}))"))
        .filter("applies")
        .groupBy(*by, "metric", "label")
        .agg(
            ieee_divide(
                F.expr("coalesce(sum(above), 0)"), F.expr("coalesce(sum(below), 1)")
            ).alias("value")
        )
    )
