"""Multiclass metrics, derived by aggregating predictions into a confusion matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldbook.functions.metric_keys import ROW_COUNT
from foldbook.functions.numbers import all_finite, is_finite
from foldbook.operators.metrics import binary
from foldbook.operators.metrics.common import (
    class_metric_rows,
    first_invalid_reason,
    filter_valid_weighted,
)

# Metric names from Spark ML's multiclass evaluator, with the default first.
METRICS = (
    "f1",
    "accuracy",
    "weightedPrecision",
    "weightedRecall",
    "weightedTruePositiveRate",
    "weightedFalsePositiveRate",
    "weightedFMeasure",
    "truePositiveRateByLabel",
    "falsePositiveRateByLabel",
    "precisionByLabel",
    "recallByLabel",
    "fMeasureByLabel",
    "logLoss",
    "hammingLoss",
)

# SQL expressions evaluated on each row of class_totals.
_PRECISION = "coalesce(try_divide(correct_weight, correct_weight + mistaken_weight), 0)"
_RECALL = "try_divide(correct_weight, true_weight)"


def _f_measure_sql(beta: float = 1.0) -> str:
    denominator = f"{beta**2!r}D * true_weight + correct_weight + mistaken_weight"
    return f"coalesce(try_divide({1 + beta**2!r}D * correct_weight, {denominator}), 0)"


def verdict() -> Column:
    """Return each row's validation status: ``VALID`` or the reason it cannot be evaluated."""
    return first_invalid_reason("prediction", lists=False, weighted=True)


def _aggregate_confusion_cells(
    predictions: DataFrame, by: Sequence[str], *extra_aggs: str
) -> DataFrame:
    aggregates = ("count(*) AS row_count", "sum(weight) AS weight_sum", *extra_aggs)
    return (
        filter_valid_weighted(predictions, verdict())
        .groupBy(*by, "label", "prediction")
        .agg(*map(F.expr, aggregates))
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's non-empty confusion matrix cells, with row- and column-normalized weights."""
    shares = {
        f"{axis}_share": F.col("weight_sum")
        / F.sum("weight_sum").over(Window.partitionBy(*by, axis))
        for axis in ("label", "prediction")
    }
    return _aggregate_confusion_cells(predictions, by).withColumns(shares)


def class_totals(
    predictions: DataFrame, by: Sequence[str], row_loss: Column | None = None
) -> DataFrame:
    """Compute additive totals for every class that appears as a label or prediction in a group.

    ``mistaken_weight`` is the class's false positive weight. ``loss_sum`` and ``loss_weight``
    cover the class's rows where ``row_loss`` is not null.
    """
    with_loss = predictions.withColumn(
        "loss", F.lit(None).cast("double") if row_loss is None else row_loss
    )
    cells = _aggregate_confusion_cells(
        with_loss,
        by,
        "sum(weight * loss) AS loss_sum",
        "sum(IF(loss IS NULL, NULL, weight)) AS loss_weight",
    )
    return (
        cells.withColumn("as_truth", F.expr("explode(array(true, false))"))
        .withColumn("is_correct", F.expr("label = prediction"))
        .groupBy(*by, F.expr("IF(as_truth, label, prediction) AS label"))
        .agg(
            F.expr("sum(IF(as_truth, row_count, 0)) AS row_count"),
            F.expr("sum(IF(as_truth, weight_sum, 0)) AS true_weight"),
            F.expr("sum(IF(as_truth AND is_correct, weight_sum, 0)) AS correct_weight"),
            F.expr("sum(IF(as_truth OR is_correct, 0, weight_sum)) AS mistaken_weight"),
            F.expr("sum(IF(as_truth, loss_sum, NULL)) AS loss_sum"),
            F.expr("sum(IF(as_truth, loss_weight, NULL)) AS loss_weight"),
        )
    )


def _class_probability(class_col: str) -> Column:
    """Look up the probability of the class in ``class_col``, or null if it is not a valid array index."""
    return F.expr(
        f"get(probability, IF({class_col} = rint({class_col}), try_cast({class_col} AS int), NULL))"
    )


def _log_loss(eps: float) -> Column:
    """Return the per-row log loss, or null if the label has no finite probability."""
    label_prob = _class_probability("label")
    return F.when(
        is_finite(label_prob),
        -F.log(F.greatest(F.least(label_prob, F.lit(1 - eps)), F.lit(eps))),
    )


def metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    names: Sequence[str] = METRICS,
    *,
    beta: float = 1.0,
    eps: float = 1e-15,
) -> DataFrame:
    """Compute overall and per-class metrics, using each group's distinct labels as its classes.

    ``beta`` weights recall in every F-measure except ``f1``. ``logLoss`` requires a ``probability``
    column, whose values are clipped to ``[eps, 1 - eps]``, and is omitted if that column is missing.
    """
    has_probability = "probability" in predictions.columns
    totals = class_totals(predictions, by, _log_loss(eps) if has_probability else None)
    other_weight = F.sum("true_weight").over(Window.partitionBy(*by)) - F.col(
        "true_weight"
    )
    false_positive_rate = (
        "coalesce(try_divide(mistaken_weight, other_weight), double('nan'))"
    )

    def weight_by_support(metric_sql: str) -> tuple[str, str]:
        return f"{metric_sql} * true_weight", "true_weight"

    overall = {
        "f1": weight_by_support(_f_measure_sql()),
        "accuracy": ("correct_weight", "true_weight"),
        "weightedPrecision": weight_by_support(_PRECISION),
        "weightedRecall": ("correct_weight", "true_weight"),
        "weightedTruePositiveRate": ("correct_weight", "true_weight"),
        "weightedFalsePositiveRate": weight_by_support(false_positive_rate),
        "weightedFMeasure": weight_by_support(_f_measure_sql(beta)),
        "hammingLoss": ("mistaken_weight", "true_weight"),
        "logLoss": ("loss_sum", "coalesce(loss_weight, 0)"),
        ROW_COUNT: ("row_count", "NULL"),
    }
    per_class = {
        "truePositiveRateByLabel": _RECALL,
        "falsePositiveRateByLabel": false_positive_rate,
        "precisionByLabel": _PRECISION,
        "recallByLabel": _RECALL,
        "fMeasureByLabel": _f_measure_sql(beta),
    }
    return class_metric_rows(
        totals.withColumn("other_weight", other_weight),
        by,
        [name for name in names if has_probability or name != "logLoss"],
        is_class="true_weight > 0",
        per_class=per_class,
        overall=overall,
    )


def class_report(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 per true class, plus group accuracy, from ``class_totals`` output."""
    group_window = Window.partitionBy(*by)
    return totals.filter("true_weight > 0").select(
        *by,
        "label",
        "true_weight",
        F.expr(f"{_PRECISION} AS label_precision"),
        F.expr(f"{_RECALL} AS label_recall"),
        F.expr(f"{_f_measure_sql()} AS label_f1"),
        (
            F.sum("correct_weight").over(group_window)
            / F.sum("true_weight").over(group_window)
        ).alias("accuracy"),
    )


def trend(predictions: DataFrame, by: Sequence[str], period_col: str) -> DataFrame:
    """Compute accuracy and F1 per period, plus the group's cumulative accuracy over all prior periods."""
    period_totals = (
        class_totals(predictions, [*by, period_col])
        .groupBy(*by, period_col)
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("count_if(true_weight > 0) AS class_count"),
            F.expr("sum(correct_weight) AS correct_weight"),
            F.expr("sum(true_weight) AS true_weight"),
            F.expr(f"sum({_f_measure_sql()} * true_weight) / sum(true_weight) AS f1"),
        )
    )
    prior_window = (
        Window.partitionBy(*by)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return period_totals.select(
        *by,
        period_col,
        "row_count",
        "class_count",
        F.expr("correct_weight / true_weight AS accuracy"),
        "f1",
        (
            F.sum("correct_weight").over(prior_window)
            / F.sum("true_weight").over(prior_window)
        ).alias("earlier_accuracy"),
    )


def calibration(predictions: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Compare accuracy with confidence (the predicted class's probability) in equal-width bins from 0 to 1.

    ``calibration_error`` is the group's expected calibration error: the mean absolute difference
    between the two, weighted by bin weight.
    """
    binned = (
        filter_valid_weighted(predictions, verdict())
        .withColumn("confidence", _class_probability("prediction"))
        .filter("confidence BETWEEN 0 AND 1")
        .groupBy(*by, F.expr(f"least(int(confidence * {bins}), {bins - 1}) AS bin"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(weight) AS weight_sum"),
            F.expr("sum(weight * confidence) / sum(weight) AS confidence"),
            F.expr("sum(IF(label = prediction, weight, 0)) / sum(weight) AS accuracy"),
        )
    )
    group_window = Window.partitionBy(*by)
    weighted_error = F.expr("weight_sum * abs(accuracy - confidence)")
    return binned.withColumn(
        "calibration_error",
        F.sum(weighted_error).over(group_window)
        / F.sum("weight_sum").over(group_window),
    )


def top_k_accuracy(
    predictions: DataFrame, by: Sequence[str], cutoffs: Sequence[int]
) -> DataFrame:
    """Compute weighted top-k accuracy for each group and cutoff ``k``.

    Only rows with a finite ``probability`` array are included. A label tied with other classes gets its
    expected credit under random tie-breaking, and a label that does not index the array counts as a miss.
    """
    ranked = (
        filter_valid_weighted(predictions, verdict())
        .filter(all_finite("probability"))
        .withColumn("chance", _class_probability("label"))
        .withColumn(
            "likelier",
            F.expr("array_position(sort_array(probability, false), chance) - 1"),
        )
        .withColumn(
            "tied",
            F.expr(
                "array_size(probability) - array_size(array_remove(probability, chance))"
            ),
        )
    )

    def build_accuracy_struct(k: int) -> Column:
        credit = f"coalesce(least(greatest({k} - likelier, 0), tied) / tied, 0)"
        return F.expr(
            f"struct({k} AS k, count(*) AS row_count, sum(weight * {credit}) / sum(weight) AS accuracy)"
        )

    return (
        ranked.groupBy(*by)
        .agg(F.array(*map(build_accuracy_struct, cutoffs)).alias("results"))
        .select(*by, F.inline("results"))
    )


def one_vs_rest_areas(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute one-vs-rest AUC metrics for each ``class_index``, using its probability as the score."""
    binarized = (
        predictions.filter(is_finite("label"))
        .select(
            *by,
            "label",
            "weight",
            F.posexplode("probability").alias("class_index", "score"),
        )
        .withColumn("label", F.expr("double(label = class_index)"))
    )
    return binary.areas(binarized, [*by, "class_index"])
