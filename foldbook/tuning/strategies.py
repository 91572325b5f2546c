"""Hyperparameter search strategies: cross-validation, holdout validation and successive halving."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.functions.metric_keys import TEST_PREFIX
from foldbook.operators.relational import latest_per_key
from foldbook.tracking.artifacts import current_artifact, load_model, log_model
from foldbook.tracking.evaluator import log_evaluation
from foldbook.tracking.tracker import Run
from foldbook.tuning.search import TrackedSearch, Trial

_MEANS_KEY = "cv/avg_metric"
_DEVIATIONS_KEY = "cv/std_metric"


@dataclass(frozen=True)
class SearchResult:
    """The refitted best model, its run, and each candidate's metric mean and population standard deviation."""

    best_model: Transformer
    best_run: Run
    avg_metrics: list[float]
    std_metrics: list[float]
    sub_models: Mapping[Trial, Transformer] | None = None

    @property
    def best_candidate(self) -> int:
        """The index of the best candidate."""
        return self.best_run.state["candidate"]

    def transform(self, df: DataFrame) -> DataFrame:
        """Score ``df`` with the best model."""
        return self.best_model.transform(df)

    def save(self) -> None:
        """Log the model artifact and metric statistics to the best run, using the candidate index as the step."""
        series = {_MEANS_KEY: self.avg_metrics, _DEVIATIONS_KEY: self.std_metrics}
        self.best_run.log_points(
            [
                (key, *point)
                for key, values in series.items()
                for point in enumerate(values)
            ]
        )
        log_model(self.best_run, self.best_model)

    @classmethod
    def load(cls, best_run: Run) -> SearchResult:
        """Load the search result saved to ``best_run``."""
        points = latest_per_key(
            best_run.metrics().filter("step IS NOT NULL"), ["metric_key", "step"]
        ).collect()
        points.sort(key=lambda point: point.step)
        means, std_devs = (
            [point.metric_value for point in points if point.metric_key == key]
            for key in (_MEANS_KEY, _DEVIATIONS_KEY)
        )
        return cls(load_model(best_run), best_run, means, std_devs)


def sort_candidates_by_metric(
    means: Mapping[int, float], larger_better: bool
) -> list[int]:
    """Return candidate indices from best to worst, with ties broken by lowest index and NaNs last."""
    if all(map(math.isnan, means.values())):
        raise ValueError("the selection metric is NaN for every candidate")
    sign = -1 if larger_better else 1
    ranked = sorted(
        (sign * mean, candidate)
        for candidate, mean in means.items()
        if not math.isnan(mean)
    )
    return [candidate for _, candidate in ranked] + sorted(
        c for c, mean in means.items() if math.isnan(mean)
    )


def _scores_by_candidate(scores: Mapping[Trial, float]) -> dict[int, list[float]]:
    fold_scores: dict[int, list[float]] = {}
    for trial in sorted(scores):
        fold_scores.setdefault(trial.candidate, []).append(scores[trial])
    return fold_scores


def _rank_candidates(
    search: TrackedSearch, scores: Mapping[Trial, float], candidates: Sequence[int]
) -> list[int]:
    fold_scores = _scores_by_candidate(scores)
    means = {
        candidate: float(np.mean(fold_scores[candidate])) for candidate in candidates
    }
    return sort_candidates_by_metric(means, search.spec.evaluation.larger_better)


def _finalize_search(
    search: TrackedSearch,
    scores: Mapping[Trial, float],
    candidates: Sequence[int],
    sub_models: Mapping[Trial, Transformer] | None = None,
) -> SearchResult:
    fold_scores = _scores_by_candidate(scores).values()
    means, std_devs = (
        [float(statistic(values)) for values in fold_scores]
        for statistic in (np.mean, np.std)
    )
    return SearchResult(
        *search.refit(_rank_candidates(search, scores, candidates)[0]),
        means,
        std_devs,
        sub_models,
    )


def _run_exhaustive_search(
    search: TrackedSearch,
    folds: Sequence[int],
    batch_size: int | None,
    collect_sub_models: bool,
) -> SearchResult:
    candidates = range(len(search.spec.candidates))
    trials = [Trial(fold, candidate) for fold in folds for candidate in candidates]
    scores = {}
    for batch in itertools.batched(trials, batch_size or len(trials)):
        scores.update(search.run_trials(batch, keep_models=collect_sub_models))
    return _finalize_search(
        search,
        scores,
        candidates,
        search.trial_models(trials) if collect_sub_models else None,
    )


def cross_validate(
    search: TrackedSearch,
    *,
    batch_size: int | None = None,
    collect_sub_models: bool = False,
) -> SearchResult:
    """Evaluate every candidate on every fold and refit the one with the best mean metric.

    By default, trials run in a single batch to maximize shared computation. Set ``batch_size`` to
    persist results after that many trials, so that less progress is lost on interruption.
    """
    return _run_exhaustive_search(
        search, range(search.spec.num_folds), batch_size, collect_sub_models
    )


def hold_out(
    search: TrackedSearch,
    fold: int = 0,
    *,
    batch_size: int | None = None,
    collect_sub_models: bool = False,
) -> SearchResult:
    """Evaluate every candidate on a single validation ``fold`` and refit the best."""
    return _run_exhaustive_search(search, [fold], batch_size, collect_sub_models)


def successive_halving(search: TrackedSearch) -> SearchResult:
    """Evaluate folds sequentially, keeping the top half of the candidates by running mean after each fold."""
    remaining, scores = list(range(len(search.spec.candidates))), {}
    for fold in range(search.spec.num_folds):
        scores.update(
            search.run_trials(
                [Trial(fold, candidate) for candidate in sorted(remaining)]
            )
        )
        remaining = _rank_candidates(search, scores, remaining)[
            : math.ceil(len(remaining) / 2)
        ]
    return _finalize_search(search, scores, remaining)


def log_and_test_best_model(
    search: TrackedSearch, result: SearchResult, test_df: DataFrame
) -> Run:
    """Reopen the best run, save the best model as its artifact, and log the saved model's test set metrics.

    Metrics are logged under ``test/``. A retry after an interruption logs only what the run is missing.
    """
    evaluation = replace(search.spec.evaluation, prefix=TEST_PREFIX)
    with search.tracker.reopen_run(result.best_run.run_id) as run:
        if current_artifact(run).isEmpty():
            log_model(run, result.best_model)
        scored_df = (
            load_model(run).transform(test_df).withColumn("run_id", F.lit(run.run_id))
        )
        log_evaluation(
            search.tracker,
            evaluation,
            scored_df,
            source=f"test-{search.search_id}",
            load=run.run_id,
        )
    return run
