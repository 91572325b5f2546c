"""Learning curves, tracked training and early stopping for Spark ML's gradient-boosted trees."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from contextlib import closing
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame

from foldbook.concurrency import run_concurrently
from foldbook.models.stepwise import boost
from foldbook.operators.curves import ROUND_COUNT_KEY
from foldbook.operators.params import MODEL
from foldbook.sources.workspace import get_checkpoint_dir
from foldbook.tracking.stages import describe_stages, flatten_stages
from foldbook.tracking.tracker import Run

BoostedModel = GBTRegressionModel | GBTClassificationModel
Boosted = BoostedModel | GBTRegressor | GBTClassifier
Curves = dict[str, list[float]]

# Matches one term of the weighted sum in an ensemble's final stage, capturing the tree's weight and column.
_WEIGHTED_TREE_PATTERN = re.compile(r"([-+.e0-9]+)D \* (_tree[0-9]+)")


class BoostedRun(NamedTuple):
    """A trained ``model``, its ``curves`` by dataset and metric, and its ``best_step`` if early stopping is enabled."""

    model: Transformer
    curves: dict[str, Curves]
    best_step: int | None


def fit_trees(estimator: GBTRegressor | GBTClassifier, rows: DataFrame) -> BoostedModel:
    """Fit the estimator with a checkpoint directory set, which Spark ML needs to truncate lineage in long fits."""
    get_checkpoint_dir(rows.sparkSession)
    return estimator.fit(rows)


def learning_curves(model: BoostedModel | PipelineModel, rows: DataFrame) -> Curves:
    """Evaluate a boosted model on ``rows`` after each round, returning ``logloss``, or ``rmse`` and ``mae``.

    The model may be the last stage of a pipeline. Each metric is computed for all rounds in a single pass.
    """
    *preprocessing_stages, gbt = flatten_stages(model)
    rows = PipelineModel(preprocessing_stages).transform(rows)
    if isinstance(gbt, GBTClassificationModel):
        # Spark ML reports the deviance, which is twice the log loss.
        return {
            "logloss": [deviance / 2 for deviance in gbt.evaluateEachIteration(rows)]
        }
    eval_tasks = [
        partial(gbt.evaluateEachIteration, rows, loss)
        for loss in ("squared", "absolute")
    ]
    mse_curve, mae_curve = run_concurrently(rows.sparkSession, *eval_tasks)
    return {"rmse": [math.sqrt(mse) for mse in mse_curve], "mae": list(mae_curve)}


def _build_tree_stages(
    gbt: Boosted, trees: Sequence[Transformer], weights: Sequence[float]
) -> tuple[list[Transformer], list[str]]:
    """Return the trees as stages that each add a prediction column, and SQL for their contributions to the margin."""
    stages = [
        tree.setFeaturesCol(gbt.getFeaturesCol()).setPredictionCol(f"_tree{step}")
        for step, tree in enumerate(trees)
    ]
    return stages, [
        f"{weight!r}D * {tree.getPredictionCol()}"
        for tree, weight in zip(stages, weights)
    ]


def _outputs(gbt: Boosted, margin: str) -> list[str]:
    if isinstance(gbt, (GBTRegressor, GBTRegressionModel)):
        return [f"{margin} AS `{gbt.getPredictionCol()}`"]
    return [
        f"array(-{margin}, {margin}) AS `{gbt.getRawPredictionCol()}`",
        f"array(1 / (1 + exp(2 * {margin})), 1 / (1 + exp(-2 * {margin}))) AS `{gbt.getProbabilityCol()}`",
        f"double({margin} > 0) AS `{gbt.getPredictionCol()}`",
    ]


def _build_ensemble(
    gbt: Boosted, trees: Sequence[Transformer], weights: Sequence[float]
) -> PipelineModel:
    stages, terms = _build_tree_stages(gbt, trees, weights)
    tree_columns = ", ".join(tree.getPredictionCol() for tree in stages)
    output_exprs = ", ".join(_outputs(gbt, f"({' + '.join(terms)})"))
    sum_stage = SQLTransformer(
        statement=f"SELECT * EXCEPT ({tree_columns}), {output_exprs} FROM __THIS__"
    )
    return PipelineModel([*stages, sum_stage])


def _get_trees_and_weights(
    model: BoostedModel | PipelineModel,
) -> tuple[list[Transformer], list[float]]:
    """Return the trees and weights of a Spark ML GBT model or a pipeline created by ``_build_ensemble``."""
    if not isinstance(model, PipelineModel):
        return model.trees, model.treeWeights
    *trees, sum_stage = model.stages
    weights = {
        column: float(weight)
        for weight, column in _WEIGHTED_TREE_PATTERN.findall(sum_stage.getStatement())
    }
    return trees, [weights[tree.getPredictionCol()] for tree in trees]


def truncate_ensemble(model: BoostedModel, num_rounds: int) -> PipelineModel:
    """Return a persistable model with only the first ``num_rounds`` trees. It outputs arrays instead of vectors."""
    return _build_ensemble(model, model.trees[:num_rounds], model.treeWeights)


def staged_predictions(model: BoostedModel, rows: DataFrame) -> DataFrame:
    """Return the ensemble's predictions for each input row after each ``step``. Each tree scores a row only once."""
    trees, terms = _build_tree_stages(model, model.trees, model.treeWeights)
    margins = ", ".join(" + ".join(terms[: step + 1]) for step in range(len(terms)))
    staged_df = (
        PipelineModel(trees)
        .transform(rows)
        .selectExpr("*", f"posexplode(array({margins})) AS (_step, _margin)")
    )
    input_cols = [f"`{name}`" for name in rows.columns]
    return staged_df.selectExpr(
        *input_cols, "bigint(_step) AS step", *_outputs(model, "_margin")
    )


def find_early_stopping_round(losses: Sequence[float], patience: int) -> int | None:
    """Return the round count at which the best loss first goes ``patience`` rounds without improving, or None."""
    best_step = 0
    for step, loss in enumerate(losses):
        if loss < losses[best_step]:
            best_step = step
        if step - best_step >= patience:
            return step + 1
    return None


def train_tracked(
    run: Run,
    estimator: GBTRegressor | GBTClassifier,
    train_df: DataFrame,
    eval_sets: Mapping[str, DataFrame],
    *,
    patience: int | None = None,
) -> BoostedRun:
    """Train within an active run, logging ``<dataset>/<metric>`` per round, model attributes and the round count.

    Spark ML fits all rounds at once, and the curves are logged afterwards. Setting ``patience`` enables early
    stopping; see ``train_by_rounds``.
    """
    if patience is not None:
        return train_by_rounds(run, estimator, train_df, eval_sets, patience=patience)
    model = fit_trees(estimator, train_df)
    eval_tasks = [
        partial(learning_curves, model, eval_df) for eval_df in eval_sets.values()
    ]
    curves = dict(zip(eval_sets, run_concurrently(train_df.sparkSession, *eval_tasks)))
    points = [
        (f"{dataset}/{metric}", step, value)
        for dataset, metrics in curves.items()
        for metric, values in metrics.items()
        for step, value in enumerate(values)
    ]
    model_stats = {
        "num_features": model.numFeatures,
        "total_num_nodes": model.totalNumNodes,
    }
    points += [
        (name, None, value)
        for name, value in {ROUND_COUNT_KEY: model.getNumTrees, **model_stats}.items()
    ]
    run_concurrently(
        run.tracker.spark,
        lambda: run.log_points(points),
        lambda: run.log_stages(MODEL, describe_stages(model)),
    )
    return BoostedRun(model, curves, None)


def train_by_rounds(
    run: Run,
    estimator: GBTRegressor | GBTClassifier,
    train_df: DataFrame,
    eval_sets: Mapping[str, DataFrame],
    *,
    patience: int | None = None,
    start: BoostedModel | PipelineModel | None = None,
) -> BoostedRun:
    """Train like ``train_tracked``, but fit one tree at a time and log metrics as each round completes.

    Pass a model from either function as ``start`` to warm-start: the estimator's rounds are appended to its trees, and
    steps and the round count continue from there. With ``patience``, training stops once the first metric on the last
    of ``eval_sets`` has not improved for that many rounds, and the model is truncated at the best new step.
    """
    trees, weights = _get_trees_and_weights(start) if start else ([], [])
    initial_trees = list(zip(trees, weights))
    curves = {dataset: {} for dataset in eval_sets}
    with closing(
        boost(estimator, train_df, list(eval_sets.values()), initial_trees)
    ) as rounds:
        for step, (tree, weight, eval_results) in enumerate(rounds, len(initial_trees)):
            trees.append(tree)
            weights.append(weight)
            round_metrics = [
                (dataset, *item)
                for dataset, metrics in zip(eval_sets, eval_results)
                for item in metrics.items()
            ]
            run.log(
                {
                    f"{dataset}/{metric}": value
                    for dataset, metric, value in round_metrics
                },
                step,
            )
            for dataset, metric, value in round_metrics:
                curves[dataset].setdefault(metric, []).append(value)
            if patience is not None and find_early_stopping_round(
                _get_monitored_curve(curves), patience
            ):
                break
    attributes = {ROUND_COUNT_KEY: len(trees), "num_features": trees[0].numFeatures}
    best_step = None
    if patience is None:
        attributes["total_num_nodes"] = sum(tree.numNodes for tree in trees)
    else:
        best_loss = min(_get_monitored_curve(curves))
        best_step = len(initial_trees) + _get_monitored_curve(curves).index(best_loss)
        attributes.update(best_step=best_step, best_loss=best_loss)
        trees = trees[: best_step + 1]
    run_concurrently(
        run.tracker.spark,
        lambda: run.log(attributes),
        lambda: run.log_stages(MODEL, describe_stages(estimator)),
    )
    return BoostedRun(_build_ensemble(estimator, trees, weights), curves, best_step)


def _get_monitored_curve(curves: Mapping[str, Curves]) -> list[float]:
    *_, last_dataset_curves = curves.values()
    return next(iter(last_dataset_curves.values()))
