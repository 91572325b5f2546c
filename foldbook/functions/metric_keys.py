"""Build and parse metric keys (``<prefix><metric>[:<class>]``) and determine each metric's optimization direction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVAL_PREFIX = "eval/"
TRAIN_PREFIX = "train/"
TEST_PREFIX = "test/"

# Evaluation metadata rather than results; logged without a prefix.
CUTOFF = "k"
ROW_COUNT = "row_count"

# Spark ML evaluator metrics for which lower is better.
LOWER_IS_BETTER = (
    "rmse",
    "mse",
    "mae",
    "logLoss",
    "hammingLoss",
    "weightedFalsePositiveRate",
    "falsePositiveRateByLabel",
)

# Match by prefix because a search may optimize a variant, such as 'falsePositiveRateByLabel:1.0'.
LOWER_IS_BETTER_PATTERN = (
    r"\A(rmse|mse|mae|logLoss|hammingLoss|weightedFalse|falsePositive)"
)

CLASS_LABEL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def format_class_label(label: Column) -> Column:
    """Format a class label like a Python float ('2.0', '12000000.0', '1e+16') rather than a JVM double ('1.2E7')."""
    label_str = label.cast("string")
    fixed_point = F.regexp_replace(
        label_str.cast("decimal(38,21)").cast("string"), r"(\.[0-9]+?)0*\z", "$1"
    )
    mantissa = F.regexp_replace(F.substring_index(label_str, "E", 1), r"\.0\z", "")
    exponent = F.substring_index(label_str, "E", -1).cast("int")
    return (
        F.when(~label_str.contains("E"), label_str)
        .when(exponent.between(-4, 15), fixed_point)
        .otherwise(F.concat(mantissa, F.format_string("e%+03d", exponent)))
    )


def metric_key(prefix: str, metric: Column, label: Column) -> Column:
    """Build the key a metric is logged under. ``label`` is null except for per-class metrics."""
    prefixed_key = F.concat_ws(
        ":", F.concat(F.lit(prefix), metric), format_class_label(label)
    )
    return F.when(metric.isin(CUTOFF, ROW_COUNT), metric).otherwise(prefixed_key)


def parse_metric_key(key: Column) -> dict[str, Column]:
    """Split a logged key into ``key_prefix`` (through the last slash), ``metric_name`` and a numeric ``label``."""
    unprefixed_key = F.substring_index(key, "/", -1)
    name = F.substring_index(unprefixed_key, ":", 1)
    label = F.substr(unprefixed_key, F.length(name) + 2)
    return {
        "key_prefix": F.left(key, F.length(key) - F.length(unprefixed_key)),
        "metric_name": name,
        "label": F.when(label.rlike(CLASS_LABEL_PATTERN), label.cast("double")),
    }


def is_larger_better(metric_name: Column) -> Column:
    """Return whether a search should maximize this metric."""
    return ~metric_name.rlike(LOWER_IS_BETTER_PATTERN)


def as_loss(value: Column, larger_better: Column) -> Column:
    """Negate larger-is-better values so that lower is always better."""
    return F.when(larger_better, -value).otherwise(value)
