"""Queries over the metric log. If a key is logged more than once, the highest ``seq`` takes precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.functions.metric_keys import (
    EVAL_PREFIX,
    LOWER_IS_BETTER,
    parse_metric_key,
)
from foldbook.functions.numbers import is_finite
from foldbook.operators.ordered import LAST, MAX, MIN, add_running_aggregates
from foldbook.operators.relational import latest_per_key

SERIES_KEYS = ("run_id", "metric_key")
# Points logged in the same call share a seq, so step breaks ties.
LOG_ORDER = ("seq", "step")

# Per-class F1 metric names for multiclass and multilabel evaluations, respectively.
_CLASS_F1_METRICS = ("fMeasureByLabel", "f1MeasureByLabel")


def _deduplicate_log(metric_log: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicate log entries. Points logged in the same call share a ``seq`` but differ in ``step``."""
    return metric_log.select(*SERIES_KEYS, "seq", "step", *columns).distinct()


def latest_values(metric_log: DataFrame) -> DataFrame:
    """Return the latest ``metric_value`` and its ``seq`` for each run and key."""
    return latest_per_key(
        metric_log.select(*SERIES_KEYS, *LOG_ORDER, "metric_value"),
        SERIES_KEYS,
        LOG_ORDER,
    ).drop("step")


def run_summary(metric_log: DataFrame) -> DataFrame:
    """Return the latest value and step, finite minimum and maximum, and value count for each run and key."""
    finite_value = F.when(is_finite("metric_value"), F.col("metric_value"))
    latest_entry = F.max(F.struct(*LOG_ORDER, "metric_value"))
    series = _deduplicate_log(metric_log, "metric_value").groupBy(*SERIES_KEYS)
    return series.agg(
        latest_entry["metric_value"].alias("latest_value"),
        latest_entry["step"].alias("latest_step"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.count("*").alias("value_count"),
    )


def key_catalog(metric_log: DataFrame) -> DataFrame:
    """List each metric key with its parsed components, whether lower is better, and its run and value counts."""
    usage = (
        _deduplicate_log(metric_log)
        .groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("value_count"))
        .groupBy("metric_key")
        .agg(F.count("*").alias("run_count"), F.sum("value_count").alias("value_count"))
    )
    parts = parse_metric_key(F.col("metric_key"))
    return usage.select(
        "metric_key",
        *[part.alias(name) for name, part in parts.items()],
        parts["metric_name"].isin(*LOWER_IS_BETTER).alias("lower_better"),
        "run_count",
        "value_count",
    )


def history(metric_log: DataFrame) -> DataFrame:
    """Return the finite points of each series logged with steps, with the previous value and running min and max."""
    step_log = metric_log.filter("step IS NOT NULL").select(
        *SERIES_KEYS, "step", "seq", "metric_value"
    )
    points = (
        latest_per_key(step_log, [*SERIES_KEYS, "step"])
        .filter(is_finite("metric_value"))
        .selectExpr(
            "*", "metric_value AS min", "metric_value AS max", "metric_value AS last"
        )
    )
    running_stats = add_running_aggregates(
        points,
        SERIES_KEYS,
        F.col("step"),
        {"min": MIN, "max": MAX, "last": LAST},
        source=step_log,
    )
    return running_stats.selectExpr(
        *SERIES_KEYS,
        "step",
        "metric_value",
        "last_before AS previous_value",
        "min_so_far",
        "max_so_far",
    )


def weakest_labels(metric_log: DataFrame, prefix: str = EVAL_PREFIX) -> DataFrame:
    """Return each run's macro F1 and the class with the lowest logged F1, breaking ties by the lowest label."""
    key = F.col("metric_key")
    parts = parse_metric_key(key)
    is_multiclass_f1, is_multilabel_f1 = (
        key.startswith(f"{prefix}{metric}:") for metric in _CLASS_F1_METRICS
    )
    scores = (
        latest_values(metric_log.filter(is_multiclass_f1 | is_multilabel_f1))
        .filter(
            is_finite("metric_value")
            & (parts["key_prefix"] == prefix)
            & parts["label"].isNotNull()
        )
        .withColumn("label", parts["label"])
    )
    return scores.groupBy("run_id").agg(
        F.expr("count(*) AS label_count"),
        F.expr("min(struct(metric_value, label)).label AS worst_label"),
        F.expr("min(metric_value) AS worst_f1"),
        # Clamp to the minimum: floating-point rounding could put the mean of equal values just below it.
        F.expr("greatest(avg(metric_value), min(metric_value)) AS macro_f1"),
    )
