"""Fit and apply multiple models, each on its own subset of a DataFrame's folds."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Predictor, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import MetaAlgorithmReadWrite
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.concurrency import run_concurrently
from foldbook.sources.workspace import cached, get_checkpoint_dir
from foldbook.tracking.stages import flatten_stages

ParamMap = dict[Param, Any]

SCORING = "scoring"


class FitRequest(NamedTuple):
    """A request to fit a candidate on the given folds."""

    candidate: int
    folds: frozenset[int]


class ScoringRequest(NamedTuple):
    """A request to score the given folds with a model, with optional ``params`` overrides."""

    model: Transformer
    folds: frozenset[int]
    params: Mapping[Param, Any] | None = None


def group_indices_by_folds(
    requests: Iterable[FitRequest | ScoringRequest],
) -> dict[frozenset[int], list[int]]:
    """Group request indices by the set of folds they read."""
    indices = defaultdict(list)
    for index, request in enumerate(requests):
        indices[request.folds].append(index)
    return indices


class Trainer:
    """Default trainer for any Spark ML estimator, running up to ``parallelism`` fits concurrently.

    Leading pipeline stages with no tuned parameters are fitted and applied once per fold set, and
    all candidates reuse the output. An estimator that can share more computation exposes its own
    subclass as ``trainer_class``; see ``create_trainer``.

    ``rows`` is scanned several times per fold, so it should be a table or a cheap transformation of one.
    """

    def __init__(
        self,
        estimator: Estimator,
        candidates: Sequence[ParamMap],
        rows: DataFrame,
        fold_col: str = "fold",
        parallelism: int = 1,
    ):
        self.estimator = estimator
        self.candidates = candidates
        self.rows = rows
        self.fold_col = fold_col
        self.parallelism = parallelism

    @classmethod
    def can_tune(cls, param_names: set[str]) -> bool:
        """Return whether this trainer supports tuning the given parameters."""
        return True

    def rows_of(self, folds: Iterable[int]) -> DataFrame:
        """Return the rows in the given folds."""
        return self.rows.filter(F.col(self.fold_col).isin(*sorted(folds)))

    def fit(self, requests: Sequence[FitRequest]) -> list[Transformer]:
        """Return one fitted model per request, in order. Only the fold sets being processed are cached."""
        spark = self.rows.sparkSession
        groups = group_indices_by_folds(requests)
        # Spark ML truncates the lineage of long fits only if the session has a checkpoint directory.
        get_checkpoint_dir(spark)
        tasks = [
            partial(
                self._fit_on,
                folds,
                [self.candidates[requests[index].candidate] for index in indices],
            )
            for folds, indices in groups.items()
        ]
        fitted = run_concurrently(
            spark,
            *tasks,
            limit=max(1, self.parallelism // max(map(len, groups.values()))),
        )
        models = dict(zip(itertools.chain(*groups.values()), itertools.chain(*fitted)))
        return [models[index] for index in range(len(requests))]

    def predict(self, scorings: Sequence[ScoringRequest]) -> DataFrame:
        """Return the union of all requests' predictions, with the request index in the ``SCORING`` column."""
        tasks = [
            partial(
                apply_all,
                self.rows_of(folds),
                {index: scorings[index] for index in indices},
            )
            for folds, indices in group_indices_by_folds(scorings).items()
        ]
        return reduce(
            DataFrame.unionByName,
            run_concurrently(self.rows.sparkSession, *tasks, limit=self.parallelism),
        )

    def _fit_on(
        self, folds: frozenset[int], candidates: Sequence[ParamMap]
    ) -> list[Transformer]:
        train_df = self.rows_of(folds)
        shared_stages, tuned_stages = _split_pipeline(self.estimator, self.candidates)
        if not shared_stages:
            return self._fit_each(self.estimator, candidates, train_df)
        preprocessor = Pipeline(stages=shared_stages).copy().fit(train_df)
        single_estimator = len(tuned_stages) == 1 and isinstance(
            tuned_stages[0], Estimator
        )
        tuned_estimator = (
            tuned_stages[0] if single_estimator else Pipeline(stages=tuned_stages)
        )
        models = self._fit_each(
            tuned_estimator, candidates, preprocessor.transform(train_df)
        )
        return [
            PipelineModel(preprocessor.stages + ([m] if single_estimator else m.stages))
            for m in models
        ]

    def _fit_each(
        self, estimator: Estimator, candidates: Sequence[ParamMap], rows: DataFrame
    ) -> list[Transformer]:
        if hasattr(estimator, "trainer_class"):
            # Estimators with a custom trainer cache their input in their own format.
            cache_context = nullcontext(rows)
        else:
            cache_context = cached(_select_input_columns(estimator, candidates, rows))
        with cache_context as input_df:
            fit_next = partial(next, estimator.fitMultiple(input_df, candidates))
            models = dict(
                run_concurrently(
                    rows.sparkSession,
                    *[fit_next] * len(candidates),
                    limit=self.parallelism,
                )
            )
        return [models[index] for index in range(len(candidates))]


def create_trainer(
    estimator: Estimator,
    candidates: Sequence[ParamMap],
    rows: DataFrame,
    fold_col: str = "fold",
    parallelism: int = 1,
) -> Trainer:
    """Create the estimator's custom trainer if it has one that supports these candidates, else a ``Trainer``."""
    trainer_class = getattr(estimator, "trainer_class", Trainer)
    if not trainer_class.can_tune(
        {param.name for candidate in candidates for param in candidate}
    ):
        trainer_class = Trainer
    return trainer_class(estimator, candidates, rows, fold_col, parallelism)


def _split_pipeline(
    estimator: Estimator, candidates: Sequence[ParamMap]
) -> tuple[list[Params], list[Params]]:
    """Split a pipeline into the stages before the first tuned stage and the remaining stages."""
    tuned_uids = {param.parent for candidate in candidates for param in candidate}
    if isinstance(estimator, Pipeline) and estimator.uid not in tuned_uids:
        stages = estimator.getStages()
        for index, stage in enumerate(stages):
            if tuned_uids & {
                nested.uid
                for nested in MetaAlgorithmReadWrite.getAllNestedStages(stage)
            }:
                return stages[:index], stages[index:]
    return [], [estimator]


def _select_input_columns(
    estimator: Estimator, candidates: Sequence[ParamMap], rows: DataFrame
) -> DataFrame:
    """Prune ``rows`` to the columns a predictor's params reference. Skip other estimators, which may read any."""
    if not isinstance(estimator, Predictor):
        return rows
    param_values = [
        value
        for candidate in candidates
        for value in estimator.extractParamMap(candidate).values()
    ]
    flat_values = itertools.chain(
        *[value if isinstance(value, list) else [value] for value in param_values]
    )
    return rows.drop(
        *set(rows.columns) - {value for value in flat_values if isinstance(value, str)}
    )


def _is_row_wise_predictor(model: Transformer) -> bool:
    return isinstance(model, HasFeaturesCol) and isinstance(model, HasPredictionCol)


def apply_all(rows: DataFrame, scorings: Mapping[int, ScoringRequest]) -> DataFrame:
    """Score ``rows`` with multiple models, using a single scan if they differ only in their final predictor."""
    stages = {
        index: flatten_stages(request.model) for index, request in scorings.items()
    }
    *shared, last = next(iter(stages.values()))
    compatible = len(stages) > 1 and all(
        s[:-1] == shared and type(s[-1]) is type(last) for s in stages.values()
    )
    if (
        compatible
        and _is_row_wise_predictor(last)
        and not any(request.params for request in scorings.values())
    ):
        predictors = {index: model_stages[-1] for index, model_stages in stages.items()}
        return _predict_in_single_pass(
            PipelineModel(shared).transform(rows), predictors
        )
    scored_dfs = [
        model.transform(rows, params).withColumn(SCORING, F.lit(index))
        for index, (model, _, params) in scorings.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scored_dfs)


def _predict_in_single_pass(
    rows: DataFrame, predictors: Mapping[int, Transformer]
) -> DataFrame:
    """Add each predictor's outputs as a struct column, then explode the structs into one row per predictor."""
    struct_cols = [f"_outputs{index}" for index in predictors]
    for name, (index, predictor) in zip(struct_cols, predictors.items()):
        scored_df = predictor.transform(rows).withColumn(SCORING, F.lit(index))
        output_cols = [
            column for column in scored_df.columns if column not in rows.columns
        ]
        rows = scored_df.withColumn(
            name, F.struct(*[f"`{column}`" for column in output_cols])
        ).drop(*output_cols)
    return rows.select("*", F.inline(F.array(*struct_cols))).drop(*struct_cols)
