"""Jobs that assign and validate cross-validation folds for the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldbook.functions.folds import assign_fold, assign_group_fold, seeded_uniform
from foldbook.operators import folds
from foldbook.plans.inputs import NUM_FOLDS, load_name
from foldbook.sources.tables import read_table
from foldbook.tracking.tracker import Tracker


def _fold_load_name(spark: SparkSession, data_dir: str, num_folds: int) -> str:
    return f"{load_name(spark, data_dir, 'training_rows')} in {num_folds} folds"


def fold_column_check(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Count training and validation rows per user-supplied fold, and quarantine rows with an invalid fold."""
    training_df = read_table(spark, data_dir, "training_rows")
    invalid_df = folds.filter_invalid_fold_rows(training_df, num_folds)
    Tracker(spark, store_dir).quarantine(
        "training_rows", invalid_df, _fold_load_name(spark, data_dir, num_folds)
    )
    return folds.fold_sizes(training_df, num_folds)


def fold_label_coverage(
    spark: SparkSession, data_dir: str, *, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return each class's share per fold and whether it appears in both the training and validation splits."""
    return folds.label_coverage(
        read_table(spark, data_dir, "training_rows"), "y_class", num_folds
    )


def fold_assign_seeded(
    spark: SparkSession,
    data_dir: str,
    *,
    num_folds: int = NUM_FOLDS,
    seeds: Sequence[int] = (1, 2),
) -> DataFrame:
    """Assign every training row a reproducible pseudorandom fold for each seed."""
    assignments = [
        F.struct(
            F.lit(seed).alias("seed"),
            "row_id",
            assign_fold(seeded_uniform(["row_id"], seed), num_folds).alias("fold"),
        )
        for seed in seeds
    ]
    return read_table(spark, data_dir, "training_rows").select(
        F.inline(F.array(*assignments))
    )


def fold_assign_by_account(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Store the training rows with folds grouped by account to prevent train/validation leakage."""
    fold = assign_group_fold(F.coalesce("account_id", "row_id"), num_folds)
    assigned_df = read_table(spark, data_dir, "training_rows").withColumn("fold", fold)
    stored_df = Tracker(spark, store_dir).keep(
        "rows_by_account", assigned_df, _fold_load_name(spark, data_dir, num_folds)
    )
    return stored_df.select("row_id", "account_id", "fold")
