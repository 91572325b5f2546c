"""Gradient boosting one tree at a time, to support early stopping and resuming from an existing model.

Spark ML cannot add a tree to a fitted model, so this module fits one regression tree per round, using the same
residuals as Spark ML's own boosting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.sources.workspace import materialize

_TREE_PARAMS = (
    "featureSubsetStrategy",
    "maxBins",
    "maxDepth",
    "minInfoGain",
    "minInstancesPerNode",
    "minWeightFractionPerNode",
    "subsamplingRate",
)
# The negative gradient of each of Spark ML's losses. A classifier's target is -1 or 1.
_RESIDUALS = {
    "logistic": "4 * target / (1 + exp(2 * target * margin))",
    "squared": "2 * (target - margin)",
    "absolute": "IF(target < margin, -1D, 1D)",
}
_LOG_LOSS = "greatest(-2 * target * margin, 0) + log1p(exp(-2 * abs(margin)))"
_CLASSIFIER_ERRORS = (f"sum(weight * ({_LOG_LOSS})) / sum(weight) AS logloss",)
_REGRESSOR_ERRORS = (
    "sqrt(sum(weight * (target - margin) * (target - margin)) / sum(weight)) AS rmse",
    "sum(weight * abs(target - margin)) / sum(weight) AS mae",
)
_TRAINING_PART = -1
_ROUNDS_PER_CHECKPOINT = 8


class BoostingRound(NamedTuple):
    """A new tree, its weight, and the current ensemble's error metrics on each evaluation dataset."""

    tree: DecisionTreeRegressionModel
    weight: float
    errors: list[dict[str, float]]


def boost(
    estimator: GBTRegressor | GBTClassifier,
    train_df: DataFrame,
    eval_dfs: Sequence[DataFrame],
    initial_trees: Sequence[tuple[DecisionTreeRegressionModel, float]] = (),
) -> Iterator[BoostingRound]:
    """Lazily fit and yield the estimator's boosting rounds. Close the iterator to unpersist its cached data.

    Training resumes from the (tree, weight) pairs in ``initial_trees``, which are applied but not refitted. Each
    row stores its running margin, so each tree scores a row only once.
    """
    parts = [
        _prepare_inputs(estimator, df, part)
        for part, df in enumerate([train_df, *eval_dfs], _TRAINING_PART)
    ]
    metric_exprs = (
        _CLASSIFIER_ERRORS
        if isinstance(estimator, GBTClassifier)
        else _REGRESSOR_ERRORS
    )
    tree_params = {name: estimator.getOrDefault(name) for name in _TREE_PARAMS}
    base_learner = RandomForestRegressor(
        numTrees=1, bootstrap=False, weightCol="weight", **tree_params
    )
    df = reduce(DataFrame.union, parts)
    for tree, weight in initial_trees:
        df = _update_margins(df, tree, weight)
    df = previous_df = df.persist()
    try:
        for step in range(
            len(initial_trees), len(initial_trees) + estimator.getMaxIter()
        ):
            residual, weight = (
                (_RESIDUALS[estimator.getLossType()], estimator.getStepSize())
                if step
                else ("target", 1)
            )
            residuals_df = df.filter(F.col("part") == _TRAINING_PART).withColumn(
                "label", F.expr(residual)
            )
            [tree] = (
                base_learner.setSeed(estimator.getSeed() + step).fit(residuals_df).trees
            )

            updated_df = _update_margins(df, tree, weight)
            if (step + 1) % _ROUNDS_PER_CHECKPOINT == 0:
                updated_df = materialize(updated_df, "margins")
            previous_df, df = df, updated_df.persist()
            errors = dict(
                df.groupBy("part").agg(F.struct(*map(F.expr, metric_exprs))).collect()
            )
            previous_df.unpersist()
            if len(errors) < len(parts):
                raise ValueError("a dataset to measure on has no rows")
            yield BoostingRound(
                tree,
                float(weight),
                [errors[part].asDict() for part in range(len(eval_dfs))],
            )
    finally:
        df.unpersist()
        previous_df.unpersist()


def _update_margins(
    df: DataFrame, tree: DecisionTreeRegressionModel, weight: float
) -> DataFrame:
    scored_df = tree.transform(
        df, {tree.featuresCol: "features", tree.predictionCol: "prediction"}
    )
    return scored_df.withColumn(
        "margin", F.col("margin") + weight * F.col("prediction")
    ).drop("prediction")


def _prepare_inputs(
    estimator: GBTRegressor | GBTClassifier, df: DataFrame, part: int
) -> DataFrame:
    target = F.col(estimator.getLabelCol()).cast("double")
    if isinstance(estimator, GBTClassifier):
        target = F.when(target.isin(0, 1), 2 * target - 1).otherwise(
            F.raise_error("labels must be 0 or 1")
        )
    weight = (
        F.col(estimator.getWeightCol()) if estimator.isSet("weightCol") else F.lit(1)
    )
    return df.select(
        F.lit(part).alias("part"),
        F.col(estimator.getFeaturesCol()).alias("features"),
        target.alias("target"),
        weight.cast("double").alias("weight"),
        F.lit(0.0).alias("margin"),
    )
