"""Multilabel metrics, derived from additive overall and per-class totals computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldbook.functions.metric_keys import ROW_COUNT
from foldbook.functions.numbers import distinct_count, intersection_size
from foldbook.operators.metrics.common import (
    VALID,
    class_metric_rows,
    first_invalid_reason,
)

# Metric names from Spark ML's multilabel evaluator, with the default first.
METRICS = (
    "f1Measure",
    "subsetAccuracy",
    "accuracy",
    "hammingLoss",
    "precision",
    "recall",
    "precisionByLabel",
    "recallByLabel",
    "f1MeasureByLabel",
    "microPrecision",
    "microRecall",
    "microF1Measure",
)

# Per-row scores. As in Spark ML, an undefined score is NaN and propagates to the mean.
_ROW_SCORES = {
    "subsetAccuracy": "double(label = prediction)",
    "accuracy": "coalesce(try_divide(shared, truths + guesses - shared), double('nan'))",
    "precision": "coalesce(try_divide(shared, guesses), 0)",
    "recall": "coalesce(try_divide(shared, truths), double('nan'))",
    "f1Measure": "coalesce(try_divide(2 * shared, truths + guesses), double('nan'))",
}

# SQL expressions evaluated on the per-class rows of multilabel_counts.
_PER_CLASS = {
    "precisionByLabel": "coalesce(try_divide(correct_count, predicted_count), 0)",
    "recallByLabel": "try_divide(correct_count, true_count)",
    "f1MeasureByLabel": "try_divide(2 * correct_count, true_count + predicted_count)",
}
_IS_CLASS = "label IS NOT NULL AND true_count > 0"


def _has_duplicates(values: str) -> Column:
    return (F.array_size(values) > 1) & (distinct_count(values) < F.array_size(values))


def verdict() -> Column:
    """Return each row's validation status: ``VALID`` or the reason it cannot be evaluated."""
    return first_invalid_reason(
        "prediction",
        lists=True,
        repeated_element=_has_duplicates("label") | _has_duplicates("prediction"),
    )


def multilabel_counts(
    predictions: DataFrame, by: Sequence[str], *, per_class: bool = True
) -> DataFrame:
    """Count the true, predicted and correctly predicted occurrences of each ``label`` per group.

    The row with a null label holds the totals across all classes, the group's ``row_count`` and the
    sums of the per-row scores. If ``per_class`` is false, only that row is returned.
    """
    row_scores = (
        predictions.filter(verdict() == VALID)
        .select(
            *by,
            "label",
            "prediction",
            intersection_size("label", "prediction").alias("shared"),
        )
        .selectExpr(
            "*", "array_size(label) AS truths", "array_size(prediction) AS guesses"
        )
        .selectExpr("*", *[f"{score} AS {name}" for name, score in _ROW_SCORES.items()])
    )
    # Array layout: a null for the totals row, then the true classes, then the predicted classes.
    classes_sql = (
        "concat(array(NULL), label, prediction)" if per_class else "array(double(NULL))"
    )
    exploded = row_scores.selectExpr(
        "*", f"posexplode({classes_sql}) AS (place, member)"
    )
    is_correct = "place <= truths AND array_contains(prediction, member)"
    return exploded.groupBy(*by, F.col("member").alias("label")).agg(
        F.expr("sum(IF(place = 0, truths, int(place <= truths))) AS true_count"),
        F.expr("sum(IF(place = 0, guesses, int(place > truths))) AS predicted_count"),
        F.expr(f"sum(IF(place = 0, shared, int({is_correct}))) AS correct_count"),
        F.expr("count_if(place = 0) AS row_count"),
        *[
            F.expr(f"sum(IF(place = 0, {name}, 0)) AS {name}_sum")
            for name in _ROW_SCORES
        ],
    )


def metrics(
    predictions: DataFrame, by: Sequence[str] = (), names: Sequence[str] = METRICS
) -> DataFrame:
    """Compute overall and per-class metrics, using the values in each group's label arrays as its classes."""

    def from_totals_row(term: str) -> str:
        return f"IF(label IS NULL, {term}, 0)"

    ratios = {
        **{name: (f"{name}_sum", "row_count") for name in _ROW_SCORES},
        "microPrecision": (
            from_totals_row("correct_count"),
            from_totals_row("predicted_count"),
        ),
        "microRecall": (
            from_totals_row("correct_count"),
            from_totals_row("true_count"),
        ),
        "microF1Measure": (
            from_totals_row("2 * correct_count"),
            from_totals_row("true_count + predicted_count"),
        ),
        "hammingLoss": (
            from_totals_row(
                "(true_count + predicted_count - 2 * correct_count) / row_count"
            ),
            f"int({_IS_CLASS})",
        ),
        ROW_COUNT: ("row_count", "NULL"),
    }
    totals = multilabel_counts(
        predictions,
        by,
        per_class=any(name in _PER_CLASS or name == "hammingLoss" for name in names),
    )
    return class_metric_rows(
        totals, by, names, is_class=_IS_CLASS, per_class=_PER_CLASS, overall=ratios
    )


def per_class_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 for each class that appears as a true label in its group."""
    return (
        multilabel_counts(predictions, by)
        .filter(_IS_CLASS)
        .selectExpr(
            *by,
            "label",
            "true_count AS true_rows",
            "predicted_count AS predicted_rows",
            "correct_count AS correct_rows",
            f"{_PER_CLASS['precisionByLabel']} AS label_precision",
            f"{_PER_CLASS['recallByLabel']} AS label_recall",
            f"{_PER_CLASS['f1MeasureByLabel']} AS label_f1",
        )
    )


def micro_averaged_metrics(
    totals: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``multilabel_counts`` into any ``extra_aggs``, then micro-averaged metrics (null if undefined)."""
    true_count, predicted_count, correct_count = (
        f"sum(IF(label IS NULL, {prefix}_count, 0))"
        for prefix in ("true", "predicted", "correct")
    )
    row_class_pairs = f"double(sum(row_count)) * count_if({_IS_CLASS})"
    return totals.groupBy(*by).agg(
        *extra_aggs,
        F.expr("sum(row_count) AS row_count"),
        F.expr(f"try_divide({correct_count}, {predicted_count}) AS micro_precision"),
        F.expr(f"try_divide({correct_count}, {true_count}) AS micro_recall"),
        F.expr(
            f"try_divide(2 * {correct_count}, {true_count} + {predicted_count}) AS micro_f1"
        ),
        F.expr(
            f"try_divide({true_count} + {predicted_count} - 2 * {correct_count}, {row_class_pairs}) AS hamming_loss"
        ),
    )
