"""Constants and helpers for the input tables, shared across jobs."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldbook.functions.numbers import is_finite
from foldbook.sources.files import fingerprint
from foldbook.sources.tables import read_table, table_path

FEATURES = ["x1", "x2", "x3", "x4", "x5", "x6"]
NUM_FOLDS = 3
TAGS = [0.0, 1.0, 2.0, 3.0]
SECOND_LOAD_START = "2025-04-02T00:00:00Z"


def load_name(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Build an idempotency key from the input tables' fingerprints, so unchanged inputs are stored only once."""
    return " ".join(fingerprint(spark, table_path(data_dir, table)) for table in tables)


def in_first_load(timestamp_col: str) -> Column:
    """Return whether a row belongs to the first of the two incremental loads used by the merge jobs."""
    return F.col(timestamp_col) < F.to_timestamp(F.lit(SECOND_LOAD_START))


def has_finite_features() -> Column:
    """Return whether all features of a training row are finite."""
    return reduce(and_, map(is_finite, FEATURES))


def has_valid_target(target_col: str) -> Column:
    """Return whether a training row has a valid target value. The result is never null."""
    validation_rules = {
        "y_value": "abs(y_value) < double('inf')",
        "y_flag": "y_flag IN (0, 1)",
        "y_class": "y_class IN (0, 1, 2, 3, 4)",
        "y_tags": f"array_size(y_tags) = {' + '.join(f'int(array_contains(y_tags, {tag}D))' for tag in TAGS)}",
    }
    return F.expr(validation_rules[target_col]).eqNullSafe(True)


def read_labelled_rows(
    spark: SparkSession, data_dir: str, target_col: str
) -> DataFrame:
    """Read the training rows that have finite features and a valid target."""
    return read_table(spark, data_dir, "training_rows").filter(
        has_finite_features() & has_valid_target(target_col)
    )
