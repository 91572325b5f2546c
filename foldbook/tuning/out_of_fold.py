"""Out-of-fold predictions and nested cross-validation for evaluating a search as a whole."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.functions.metric_keys import ROW_COUNT
from foldbook.operators.folds import filter_valid_fold_rows
from foldbook.tuning.search import SearchSpec
from foldbook.tuning.strategies import sort_candidates_by_metric
from foldbook.tuning.trainer import (
    SCORING,
    FitRequest,
    ScoringRequest,
    Trainer,
    create_trainer,
)


def _trainer(spec: SearchSpec, df: DataFrame) -> Trainer:
    valid_df = filter_valid_fold_rows(df, spec.num_folds, spec.fold_col)
    return create_trainer(
        spec.estimator, spec.candidates, valid_df, spec.fold_col, spec.parallelism
    )


def _predict(trainer: Trainer, requests: Sequence[tuple[FitRequest, int]]) -> DataFrame:
    """Return predictions for each ``(fit, fold)`` pair, fitting each distinct model only once."""
    fits = list(dict.fromkeys(fit for fit, _ in requests))
    models = dict(zip(fits, trainer.fit(fits)))
    return trainer.predict(
        [ScoringRequest(models[fit], frozenset({fold})) for fit, fold in requests]
    )


def out_of_fold_predictions(spec: SearchSpec, df: DataFrame) -> DataFrame:
    """Score each row once per ``candidate``, using that candidate's model trained on the other folds."""
    folds = frozenset(range(spec.num_folds))
    trials = list(itertools.product(range(len(spec.candidates)), folds))
    predictions = _predict(
        _trainer(spec, df),
        [(FitRequest(candidate, folds - {fold}), fold) for candidate, fold in trials],
    )
    candidates = F.lit([candidate for candidate, _ in trials])
    return predictions.withColumn("candidate", F.get(candidates, SCORING)).drop(SCORING)


def nested_cross_validate(spec: SearchSpec, df: DataFrame) -> DataFrame:
    """Estimate generalization by evaluating each inner search's best candidate on its held-out outer fold.

    Returns one row per ``outer_fold`` with the ``best_candidate``, its mean ``inner_metric`` across the inner
    folds, and the ``outer_metric`` and ``validation_rows`` for the model refitted on all inner folds.
    """
    if spec.num_folds < 3:
        raise ValueError("nested cross-validation needs at least three folds")
    trainer = _trainer(spec, df)
    evaluation = spec.evaluation
    folds = frozenset(range(spec.num_folds))
    candidates = range(len(spec.candidates))

    trials = [
        (candidate, *pair)
        for candidate in candidates
        for pair in itertools.permutations(folds, 2)
    ]
    requests = [
        (FitRequest(candidate, folds - {outer, inner}), inner)
        for candidate, outer, inner in trials
    ]
    scores_df = evaluation.score(
        _predict(trainer, requests), [SCORING], from_model=True
    )
    scores = {trials[row[SCORING]]: row.metric_value for row in scores_df.collect()}

    best_candidates, inner_means = [], []
    for outer in sorted(folds):
        means = {
            candidate: float(
                np.mean(
                    [
                        scores.get((candidate, outer, inner), math.nan)
                        for inner in folds - {outer}
                    ]
                )
            )
            for candidate in candidates
        }
        best_candidates.append(
            sort_candidates_by_metric(means, evaluation.larger_better)[0]
        )
        inner_means.append(means[best_candidates[-1]])

    predictions = _predict(
        trainer,
        [
            (FitRequest(best, folds - {outer}), outer)
            for outer, best in enumerate(best_candidates)
        ],
    )
    metrics = evaluation.metrics(
        predictions, [SCORING], count_rows=True, from_model=True
    )
    metric_aggs = {
        key: F.max(F.when(F.col("metric_key") == key, F.col("metric_value")))
        for key in (evaluation.metric_key, ROW_COUNT)
    }
    return metrics.groupBy(F.col(SCORING).alias("outer_fold")).agg(
        F.get(F.lit(best_candidates), SCORING).alias("best_candidate"),
        F.get(F.lit(inner_means), SCORING).alias("inner_metric"),
        metric_aggs[evaluation.metric_key].alias("outer_metric"),
        metric_aggs[ROW_COUNT].cast("long").alias("validation_rows"),
    )
