"""Column expressions for fold assignment.

Assignment is a deterministic function of the row key. It does not depend on row order or partitioning,
and a task retried after an executor failure produces the same folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

VALIDATION_SIDE, TRAINING_SIDE = 0, 1


def seeded_uniform(key_cols: Sequence[str], seed: int) -> Column:
    """Hash the key columns to a uniform value in [0, 1). Different seeds give independent values."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), *key_cols), 11
    ) / float(2**53)


def assign_fold(uniform_value: Column, num_folds: int) -> Column:
    """Map a uniform value in [0, 1) to a zero-based fold index."""
    return F.floor(uniform_value * num_folds).cast("int")


def assign_split(uniform_value: Column, train_ratio: float) -> Column:
    """Return ``TRAINING_SIDE`` if the uniform value is below ``train_ratio``, otherwise ``VALIDATION_SIDE``."""
    return F.when(uniform_value < train_ratio, TRAINING_SIDE).otherwise(VALIDATION_SIDE)


def assign_group_fold(group_key: Column, num_folds: int) -> Column:
    """Assign all rows in a group to the same fold, using MD5 so other systems can reproduce the assignment."""
    hash_prefix = F.substring(F.md5(group_key.cast("string")), 1, 8)
    return (F.conv(hash_prefix, 16, 10).cast("long") % num_folds).cast("int")


def invalid_fold_reason(fold: Column, num_folds: int) -> Column:
    """Return the reason a row's fold is invalid, or null if it is valid."""
    return F.when(fold.isNull(), "missing_fold").when(
        ~fold.isin(*range(num_folds)), "fold_out_of_range"
    )
