"""Replacements for Spark ML's ``CrossValidator`` and ``TrainValidationSplit`` that track every fit."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.tuning import (
    CrossValidator,
    CrossValidatorModel,
    TrainValidationSplit,
    TrainValidationSplitModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldbook.functions.folds import (
    VALIDATION_SIDE,
    assign_fold,
    seeded_uniform,
    assign_split,
)
from foldbook.functions.metric_keys import EVAL_PREFIX
from foldbook.operators.evaluation import (
    Evaluation,
    ForeignEvaluation,
    resolve_evaluation,
)
from foldbook.sources.workspace import materialize
from foldbook.tracking.evaluator import TrackedEvaluator
from foldbook.tracking.ingest import BEST_RUN_NOTE
from foldbook.tracking.tracker import RunAttributes, Tracker
from foldbook.tuning.search import SearchSpec, TrackedSearch, Trial
from foldbook.tuning.strategies import SearchResult, cross_validate, hold_out

_FOLD_COL = "foldbook_fold"


@dataclass(frozen=True)
class Tracking:
    """Run tracking configuration for a validator.

    Attributes:
        project, tags, notes: applied to every run.
        candidate_tags: additional run tags for specific candidates, keyed by grid index.
        candidate_runs: run name, project, tags, notes and config for specific candidates, keyed by grid index.
        refit_tags, refit_notes: the best run's tags besides "best" (default: the best candidate's) and its notes.
        prefix: the prefix for validation metric keys.
        labels: the classes to log per-class metrics for; defaults to all observed classes.
        log_train_metrics: also evaluate each trial on its training data.
        row_keys: columns that identify a row. If set, the split is deterministic for a given seed. Otherwise,
            Spark ML's random split is used, and the data is first materialized to the shared directory.
        search_id: the ID of an interrupted search to resume. Requires ``row_keys`` unless the validator
            has a ``foldCol``, so that the resumed search uses the same split. Resuming with a different
            estimator, grid, evaluator, seed or split is rejected.
    """

    tracker: Tracker
    project: str | None = None
    tags: Sequence[str] = ()
    notes: str | None = None
    candidate_tags: Mapping[int, Sequence[str]] = field(default_factory=dict)
    candidate_runs: Mapping[int, RunAttributes] = field(default_factory=dict)
    refit_tags: Sequence[str] | None = None
    refit_notes: str = BEST_RUN_NOTE
    prefix: str = EVAL_PREFIX
    labels: Sequence[float] = ()
    log_train_metrics: bool = False
    row_keys: Sequence[str] = ()
    search_id: int | None = None


class _TrackedValidator:
    """Mixin that runs a tracked search configured from a Spark ML validator's params."""

    def __init__(self, tracking: Tracking, **spark_params: Any):
        super().__init__(**spark_params)
        self.tracking = tracking

    def _with_drawn_folds(
        self, dataset: DataFrame, fold_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.tracking.row_keys:
            return dataset.withColumn(
                _FOLD_COL,
                fold_fn(seeded_uniform(self.tracking.row_keys, self.getSeed())),
            )
        if self.tracking.search_id is not None:
            raise ValueError(
                "a search on a random split can only be carried on if row_keys are given"
            )
        # Materialize the folds because rand() depends on row order, which can change when a task is rerun.
        return materialize(
            dataset.withColumn(_FOLD_COL, fold_fn(F.rand(self.getSeed()))), "folds"
        )

    def _split(self) -> dict[str, Any]:
        """Return the settings that determine fold assignment."""
        params = {param.name: value for param, value in self.extractParamMap().items()}
        if params.get("foldCol"):
            return {"fold_col": params["foldCol"]}
        return {
            "seed": params["seed"],
            "row_keys": self.tracking.row_keys,
            "train_ratio": params.get("trainRatio"),
        }

    def _evaluation(self) -> Evaluation | ForeignEvaluation:
        evaluator = self.getEvaluator()
        if isinstance(evaluator, TrackedEvaluator):
            return resolve_evaluation(
                evaluator.evaluator, prefix=evaluator.prefix, labels=evaluator.labels
            )
        return resolve_evaluation(
            evaluator, prefix=self.tracking.prefix, labels=self.tracking.labels
        )

    def _search(
        self, df: DataFrame, num_folds: int, strategy: Callable[..., SearchResult]
    ) -> tuple[TrackedSearch, SearchResult]:
        tracking = self.tracking
        candidates = self.getEstimatorParamMaps()
        spec = SearchSpec(
            self.getEstimator(),
            candidates,
            self._evaluation(),
            num_folds=num_folds,
            fold_col=_FOLD_COL,
            parallelism=self.getParallelism(),
            project=tracking.project,
            tags=tracking.tags,
            notes=tracking.notes,
            candidate_tags=tracking.candidate_tags,
            candidate_runs=tracking.candidate_runs,
            refit_tags=tracking.refit_tags,
            refit_notes=tracking.refit_notes,
            split=self._split(),
            log_train_metrics=tracking.log_train_metrics,
        )
        search = TrackedSearch(spec, df, tracking.tracker, tracking.search_id)
        batch_size = max(len(candidates), self.getParallelism())
        return search, strategy(
            search, batch_size=batch_size, collect_sub_models=self.getCollectSubModels()
        )

    def _models_of_fold(self, result: SearchResult, fold: int) -> list:
        return [
            result.sub_models[Trial(fold, candidate)]
            for candidate in range(len(result.avg_metrics))
        ]

    def _finish(self, model, search: TrackedSearch, result: SearchResult):
        self._copyValues(model)
        if isinstance(self.getEvaluator(), TrackedEvaluator):
            # A TrackedEvaluator's run cannot be saved with the model, so use the wrapped evaluator.
            model.set(model.evaluator, self.getEvaluator().evaluator)
        model.search, model.best_run = search, result.best_run
        return model


class TrackedCrossValidator(_TrackedValidator, CrossValidator):
    """A ``CrossValidator`` that logs one run per fold and candidate, plus a refit run tagged "best".

    Takes ``tracking`` followed by the standard Spark keyword arguments. ``fit`` returns a standard
    ``CrossValidatorModel`` with the additional attributes ``best_run`` and ``search``. If given a
    ``TrackedEvaluator``, uses its wrapped evaluator, prefix and labels; each trial logs to its own run.
    """

    def _fit(self, dataset: DataFrame) -> CrossValidatorModel:
        num_folds = self.getNumFolds()
        if self.getFoldCol():
            df = dataset.withColumn(_FOLD_COL, F.col(self.getFoldCol()))
        else:
            df = self._with_drawn_folds(
                dataset, lambda rand_col: assign_fold(rand_col, num_folds)
            )
        search, result = self._search(df, num_folds, cross_validate)
        sub_models = result.sub_models and [
            self._models_of_fold(result, fold) for fold in range(num_folds)
        ]
        model = CrossValidatorModel(
            result.best_model, result.avg_metrics, sub_models, result.std_metrics
        )
        return self._finish(model, search, result)


class TrackedTrainValidationSplit(_TrackedValidator, TrainValidationSplit):
    """A ``TrainValidationSplit`` that tracks its fits in the same way as ``TrackedCrossValidator``."""

    def _fit(self, dataset: DataFrame) -> TrainValidationSplitModel:
        df = self._with_drawn_folds(
            dataset, lambda rand_col: assign_split(rand_col, self.getTrainRatio())
        )
        search, result = self._search(df, 2, hold_out)
        sub_models = result.sub_models and self._models_of_fold(result, VALIDATION_SIDE)
        model = TrainValidationSplitModel(
            result.best_model, result.avg_metrics, sub_models
        )
        return self._finish(model, search, result)
