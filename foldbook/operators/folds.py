"""Checks to run on a fold column before using it for cross-validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldbook.functions.folds import invalid_fold_reason
from foldbook.functions.numbers import is_finite


def filter_valid_fold_rows(
    df: DataFrame, num_folds: int, fold_col: str = "fold"
) -> DataFrame:
    """Return the rows whose fold is an integer from 0 to ``num_folds - 1``."""
    return df.filter(F.col(fold_col).isin(*range(num_folds)))


def filter_invalid_fold_rows(
    df: DataFrame, num_folds: int, fold_col: str = "fold"
) -> DataFrame:
    """Return the rows with an invalid fold, each with a ``reason``."""
    return df.withColumn(
        "reason", invalid_fold_reason(F.col(fold_col), num_folds)
    ).filter("reason IS NOT NULL")


def _fold_count_exprs(num_folds: int, fold_col: str) -> list[Column]:
    """Build one count per fold plus a total, so empty folds are reported without joining to a list of folds."""
    fold = F.col(fold_col)
    return [
        F.array(
            *[F.count_if(fold == fold_index) for fold_index in range(num_folds)]
        ).alias("per_fold"),
        F.count_if(fold.isin(*range(num_folds))).alias("in_folds"),
    ]


def _explode_split_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.selectExpr("*", "posexplode(per_fold) AS (fold, validation_rows)")
        .withColumn("train_rows", F.expr("in_folds - validation_rows"))
        .withColumn("on_both_sides", F.expr("validation_rows > 0 AND train_rows > 0"))
    )


def fold_sizes(df: DataFrame, num_folds: int, fold_col: str = "fold") -> DataFrame:
    """Return training and validation row counts per fold, including empty folds, and the total of rejected rows."""
    counts = df.agg(
        *_fold_count_exprs(num_folds, fold_col), F.count("*").alias("all_rows")
    )
    return _explode_split_counts(counts).selectExpr(
        "fold",
        "validation_rows",
        "train_rows",
        "all_rows - in_folds AS rejected_rows",
        "on_both_sides AS is_usable",
    )


def label_coverage(
    df: DataFrame, label_col: str, num_folds: int, fold_col: str = "fold"
) -> DataFrame:
    """Return training and validation row counts per fold and class, and the class's share of the validation set."""
    labelled = filter_valid_fold_rows(df, num_folds, fold_col).filter(
        is_finite(label_col)
    )
    counts = labelled.groupBy(F.col(label_col).alias("label")).agg(
        *_fold_count_exprs(num_folds, fold_col)
    )
    fold_row_count = F.sum("validation_rows").over(Window.partitionBy("fold"))
    return _explode_split_counts(counts).select(
        "fold",
        "label",
        "validation_rows",
        "train_rows",
        F.try_divide("validation_rows", fold_row_count).alias("validation_share"),
        F.col("on_both_sides").alias("is_covered"),
    )
