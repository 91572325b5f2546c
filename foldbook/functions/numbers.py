"""Floating-point helpers that behave the same with ANSI mode on or off."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. Never returns null."""
    return (F.abs(value) < math.inf).eqNullSafe(True)


def all_finite(values: Column | str) -> Column:
    """Return true for an array, possibly empty, with no null, NaN or infinite elements. Never returns null.

    ``array_contains`` returns null when there is no match and the array contains a null, so the NaN check
    also rules out nulls. Unlike ``forall``, these functions support code generation.
    """
    no_null_or_nan = F.array_contains(values, math.nan).eqNullSafe(False)
    return (
        no_null_or_nan
        & ~F.array_contains(values, math.inf)
        & ~F.array_contains(values, -math.inf)
    )


def distinct_count(values: str) -> Column:
    """Count the distinct numbers in an array column.

    Spark's array set functions distinguish -0 from 0, so zeros are counted with ``array_contains``, which does not.
    """
    return F.expr(
        f"array_size(array_distinct(array_remove({values}, 0))) + int(array_contains({values}, 0))"
    )


def intersection_size(left_col: str, right_col: str) -> Column:
    """Count the distinct numbers common to two array columns. Zeros are handled as in ``distinct_count``."""
    both_contain_zero = (
        f"array_contains({left_col}, 0) AND array_contains({right_col}, 0)"
    )
    return F.expr(
        f"array_size(array_intersect(array_remove({left_col}, 0), {right_col})) + int({both_contain_zero})"
    )


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning NaN for 0/0 and signed infinity for x/0 instead of null or an error."""
    return F.when(denominator == 0, numerator * math.inf).otherwise(
        numerator / denominator
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast would also accept '3d' and 'NaN'."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))
