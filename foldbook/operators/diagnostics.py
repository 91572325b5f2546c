"""Evaluation diagnostics: data profiling, confidence intervals and significance tests."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from foldbook.functions.numbers import is_finite
from foldbook.operators.relational import join_lookup, latest_per_key


def verdict_counts(validated: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows and duplicate ``pred_id`` values per group and verdict.

    IDs are packed into 64-bit bitmaps before the shuffle, so adjacent IDs are shuffled as a single row.
    """
    bitmaps = validated.groupBy(*by, "verdict", F.shiftright("pred_id", 6)).agg(
        F.expr("count(*) AS row_count"),
        F.expr("bit_or(shiftleft(1L, int(pred_id & 63))) AS ids"),
    )
    return bitmaps.groupBy(*by, "verdict").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(row_count - bit_count(ids)) AS repeated_rows"),
    )


def label_domain(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each class's row count and share of labelled rows per group; ``label`` may be a scalar or an array."""
    if isinstance(predictions.schema["label"].dataType, ArrayType):
        classes = F.array_distinct(
            F.transform(F.filter("label", is_finite), lambda label: label + 0)
        )
    else:
        classes = F.when(is_finite("label"), F.array("label"))
    counts = (
        predictions.select(*by, F.posexplode(classes).alias("place", "label"))
        .groupBy(*by, "label")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(place = 0) AS first_in_row"),
        )
    )
    labelled_row_count = F.sum("first_in_row").over(Window.partitionBy(*by))
    return counts.select(
        *by,
        "label",
        "row_count",
        (F.col("row_count") / labelled_row_count).alias("row_share"),
    )


def _with_correctness(predictions: DataFrame) -> DataFrame:
    valid_predictions = predictions.where(is_finite("label") & is_finite("prediction"))
    return valid_predictions.withColumn("is_right", F.expr("label = prediction"))


def accuracy_interval(
    predictions: DataFrame,
    by: Sequence[str],
    *,
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute unweighted accuracy with a percentile bootstrap confidence interval.

    A Poisson bootstrap samples each row Poisson(1) times. Sums of Poisson draws are also Poisson, so
    each resample's correct and incorrect counts can be drawn directly from the two observed counts.
    This gives the same distribution without rescanning the rows.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @F.pandas_udf("array<double>")
    def compute_bounds(
        correct_counts: pd.Series, row_counts: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        def bootstrap_group(correct: int, total: int, group_seed: int) -> np.ndarray:
            draws = np.random.default_rng(group_seed).poisson(
                [correct, total - correct], (resamples, 2)
            )
            draws = draws[draws.any(axis=1)]
            return np.quantile(
                draws[:, 0] / draws.sum(axis=1) if len(draws) else correct / total,
                quantiles,
            )

        return pd.Series(
            list(map(bootstrap_group, correct_counts, row_counts, seeds)), dtype=object
        )

    counts = (
        _with_correctness(predictions)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS row_count"), F.expr("count_if(is_right) AS right_rows")
        )
    )
    group_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by), 1)
    return (
        counts.where("row_count > 0")
        .withColumn("bounds", compute_bounds("right_rows", "row_count", group_seed))
        .selectExpr(
            *by,
            "row_count",
            "right_rows / row_count AS accuracy",
            "bounds[0] AS lower_bound",
            "bounds[1] AS upper_bound",
        )
    )


def paired_comparison(predictions: DataFrame, trials: DataFrame) -> DataFrame:
    """Compute McNemar's contingency table and statistic for each pair of candidates in a search.

    Only examples scored by both candidates are counted. ``trials`` maps each ``run_id`` to its
    ``search_id``, ``candidate`` and ``fold``. To avoid a self-join of the predictions, each run's outcomes
    are packed into 64-bit bitmaps indexed by example, and candidates are compared with a few bit counts
    per word. The list collected for each word has at most one entry per candidate in the search.
    """
    outcomes = _with_correctness(predictions).select(
        "run_id", "example_id", "pred_id", "is_right"
    )
    bit_mask = "shiftleft(1L, int(example_id & 63))"
    bitmaps = (
        latest_per_key(outcomes, ["run_id", "example_id"], ["pred_id"])
        .groupBy("run_id", F.shiftright("example_id", 6).alias("word"))
        .agg(
            F.expr(f"bit_or(IF(is_right, {bit_mask}, 0L)) AS hits"),
            F.expr(f"bit_or(IF(is_right, 0L, {bit_mask})) AS misses"),
        )
    )
    candidate_pairs = (
        join_lookup(
            bitmaps, trials.select("run_id", "search_id", "candidate", "fold"), "run_id"
        )
        .groupBy("search_id", "fold", "word")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(candidate, hits, misses))) AS entries"
            )
        )
        .selectExpr("search_id", "entries", "posexplode(entries) AS (place, a)")
        .selectExpr(
            "search_id",
            "a",
            "explode(slice(entries, place + 2, array_size(entries))) AS b",
        )
    )
    contingency_table = candidate_pairs.groupBy(
        "search_id",
        F.expr("a.candidate AS candidate_a"),
        F.expr("b.candidate AS candidate_b"),
    ).agg(
        F.expr("sum(bit_count(a.hits & b.hits)) AS both_right"),
        F.expr("sum(bit_count(a.hits & b.misses)) AS only_a_right"),
        F.expr("sum(bit_count(a.misses & b.hits)) AS only_b_right"),
        F.expr("sum(bit_count(a.misses & b.misses)) AS both_wrong"),
    )
    return contingency_table.where(
        "both_right + only_a_right + only_b_right + both_wrong > 0"
    ).withColumn(
        "chi_square",
        F.expr(
            "try_divide(pow(only_a_right - only_b_right, 2), only_a_right + only_b_right)"
        ),
    )
