"""Tracked hyperparameter search: one run per fold and candidate, followed by a refit of the best candidate."""

from __future__ import annotations

import dataclasses
import datetime
import itertools
import logging
import math
import secrets
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.concurrency import run_concurrently
from foldbook.functions.metric_keys import TRAIN_PREFIX
from foldbook.operators import folds, runs
from foldbook.operators.curves import VALIDATION_SET
from foldbook.operators.evaluation import Evaluation, ForeignEvaluation
from foldbook.operators.params import EVALUATOR, MODEL
from foldbook.sources.tables import create_local_df
from foldbook.tracking.artifacts import load_model, log_models
from foldbook.tracking.evaluator import evaluator_stages
from foldbook.tracking.ingest import BEST_RUN_NOTE
from foldbook.tracking.stages import (
    describe_explicit_params,
    describe_stages,
    serialize_param_value,
)
from foldbook.tracking.tracker import Run, RunAttributes, Tracker
from foldbook.tuning.trainer import (
    SCORING,
    FitRequest,
    ParamMap,
    ScoringRequest,
    create_trainer,
)

_log = logging.getLogger(__name__)

_METRIC_POINTS_SCHEMA = (
    "run_id string, metric_key string, step bigint, metric_value double"
)


class Trial(NamedTuple):
    """A candidate evaluated on one held-out fold after training on the others."""

    fold: int
    candidate: int


@dataclasses.dataclass(frozen=True)
class SearchSpec:
    """Configuration for a hyperparameter search and its evaluation.

    Attributes:
        candidates: parameter maps, as built by ``ParamGridBuilder``.
        fold_col: fold index column. Rows without a fold from 0 to ``num_folds - 1`` are quarantined.
        parallelism: maximum number of concurrent fits.
        project, tags, notes: applied to every run in the search.
        candidate_tags: additional run tags, keyed by candidate index.
        candidate_runs: run attribute overrides, keyed by candidate index. Tags are appended, not replaced.
        refit_tags, refit_notes: tags and notes for the refit run, which inherits its other attributes from the
            best candidate. Tags default to that candidate's, and "best" is always appended.
        split: settings used to generate the folds, such as the seed. Must match when resuming a search.
        train_scoring: parameter overrides used when evaluating a model on its training data.
        log_train_metrics: whether to also evaluate each trial on its training folds, logged under ``train/``.
        learning_curves: returns ``{metric: values by step}`` for a model and DataFrame. Logged with each trial.
    """

    estimator: Estimator
    candidates: Sequence[ParamMap]
    evaluation: Evaluation | ForeignEvaluation
    num_folds: int = 3
    fold_col: str = "fold"
    parallelism: int = 1
    project: str | None = None
    tags: Sequence[str] = ()
    notes: str | None = None
    candidate_tags: Mapping[int, Sequence[str]] = dataclasses.field(
        default_factory=dict
    )
    candidate_runs: Mapping[int, RunAttributes] = dataclasses.field(
        default_factory=dict
    )
    refit_tags: Sequence[str] | None = None
    refit_notes: str = BEST_RUN_NOTE
    split: Mapping[str, Any] = dataclasses.field(default_factory=dict)
    train_scoring: ParamMap | None = None
    log_train_metrics: bool = False
    learning_curves: (
        Callable[[Transformer, DataFrame], Mapping[str, Sequence[float]]] | None
    ) = None

    def __post_init__(self) -> None:
        if self.num_folds < 2 or not self.candidates:
            raise ValueError("a search needs at least two folds and one candidate")

    def definition(self) -> dict[str, Any]:
        """Return the column values for the ``searches`` table. All must match when resuming a search."""
        report_options = [
            self.evaluation.prefix,
            getattr(self.evaluation, "labels", ()),
            self.log_train_metrics,
        ]
        return {
            "eval_family": self.evaluation.family,
            "metric_name": self.evaluation.selection_metric,
            "num_folds": self.num_folds,
            "grid": _infer_param_grid(self.candidates),
            "estimator": serialize_param_value(
                [
                    describe_explicit_params(self.estimator),
                    _infer_param_grid([self.train_scoring or {}]),
                ]
            ),
            "evaluator": serialize_param_value(
                [*evaluator_stages(self.evaluation), report_options]
            ),
            "split": serialize_param_value({"fold_col": self.fold_col, **self.split}),
        }


class TrackedSearch:
    """Runs and logs batches of trials selected by ``foldbook.tuning.strategies``.

    Each batch is fitted together, and its predictions are evaluated in one grouped job. A run is marked
    finished only after its config and metrics are written. Passing the ``search_id`` of an earlier
    attempt resumes the search from the tracker's tables, skipping finished trials.
    """

    def __init__(
        self,
        spec: SearchSpec,
        df: DataFrame,
        tracker: Tracker,
        search_id: int | None = None,
    ):
        self.spec = spec
        self.tracker = tracker
        self._spark = tracker.spark
        self.search_id = secrets.randbits(53) if search_id is None else search_id
        self._all_folds = frozenset(range(spec.num_folds))
        self._finished, self._attempt = self._recall()
        self._was_interrupted = self._attempt > 1
        self._models: dict[FitRequest, Transformer] = {}
        valid_df = folds.filter_valid_fold_rows(df, spec.num_folds, spec.fold_col)
        rejected_df = folds.filter_invalid_fold_rows(df, spec.num_folds, spec.fold_col)
        self._quarantine = tracker.quarantine_table(
            f"search-{self.search_id}", like=rejected_df
        )
        self.fold_rows, self._trainer, _ = run_concurrently(
            self._spark,
            lambda: self._check_folds(df, rejected_df),
            lambda: create_trainer(
                spec.estimator,
                spec.candidates,
                valid_df,
                spec.fold_col,
                spec.parallelism,
            ),
            self._register,
        )

    def run_trials(
        self, trials: Sequence[Trial], *, keep_models: bool = False
    ) -> dict[Trial, float]:
        """Run pending trials and return each trial's selection metric, or NaN if it is undefined for that fold."""
        pending = [
            trial
            for trial in trials
            if self._trial_run(trial).run_id not in self._finished
        ]
        _log.info(
            "search %d: %d of %d trials remain to be fitted",
            self.search_id,
            len(pending),
            len(trials),
        )
        if pending:
            fits = [self._fit_of(trial) for trial in pending]
            models = self._execute([self._trial_run(trial) for trial in pending], fits)
            if keep_models:
                self._models.update(zip(fits, models))
        scores_df = self.logged_metrics().filter(
            F.col("metric_key") == self.spec.evaluation.metric_key
        )
        scores = dict(scores_df.select("run_id", "metric_value").collect())
        return {
            trial: scores.get(self._trial_run(trial).run_id, math.nan)
            for trial in trials
        }

    def trial_models(self, trials: Sequence[Trial]) -> dict[Trial, Transformer]:
        """Return each trial's model, refitting any that are not cached, including those from earlier attempts."""
        missing = [fit for fit in map(self._fit_of, trials) if fit not in self._models]
        if missing:
            self._models.update(zip(missing, self._trainer.fit(missing)))
        return {trial: self._models[self._fit_of(trial)] for trial in trials}

    def refit(self, candidate: int) -> tuple[Transformer, Run]:
        """Refit a candidate on all folds and log its training metrics to the run tagged "best"."""
        state = self._state_of(candidate)
        tags = state["tags"] if self.spec.refit_tags is None else self.spec.refit_tags
        state.update(tags=[*tags, runs.BEST_TAG], notes=self.spec.refit_notes)
        run = self._run("best", runs.REFIT, state)
        fits = [FitRequest(candidate, self._all_folds)]
        [model] = (
            self._trainer.fit(fits)
            if run.run_id in self._finished
            else self._execute([run], fits)
        )
        return model, run

    def save_models(self, models: Mapping[Trial, Transformer]) -> None:
        """Save each trial's model as an artifact of its run."""
        log_models(
            self.tracker,
            {self._trial_run(trial).run_id: model for trial, model in models.items()},
        )

    def load_model(self, trial: Trial) -> Transformer:
        """Load a trial's model saved by ``save_models``."""
        return load_model(self._trial_run(trial))

    def events(self) -> DataFrame:
        """Return the run events for this search."""
        return self.tracker.run_events.read().filter(
            F.col("search_id") == self.search_id
        )

    def logged_metrics(self) -> DataFrame:
        """Return the metrics logged by this search's runs, whose IDs are prefixed with the search ID."""
        return self.tracker.metric_log.read().filter(
            F.col("run_id").startswith(f"{self.search_id}-")
        )

    def rejected_rows(self) -> DataFrame:
        """Return the rows quarantined for having no valid fold, each with its ``reason``."""
        return self._quarantine.read()

    def _fit_of(self, trial: Trial) -> FitRequest:
        return FitRequest(trial.candidate, self._all_folds - {trial.fold})

    def _attributes(self, candidate: int) -> RunAttributes:
        return self.spec.candidate_runs.get(candidate, RunAttributes())

    def _state_of(self, candidate: int) -> dict[str, Any]:
        spec = self.spec
        overrides = self._attributes(candidate)
        return {
            "candidate": candidate,
            "name": overrides.name,
            "project": overrides.project or spec.project,
            "tags": [
                *spec.tags,
                *spec.candidate_tags.get(candidate, ()),
                *overrides.tags,
            ],
            "notes": overrides.notes or spec.notes,
        }

    def _trial_run(self, trial: Trial) -> Run:
        state = {**self._state_of(trial.candidate), "fold": trial.fold}
        return self._run(f"f{trial.fold}-c{trial.candidate}", runs.TRIAL, state)

    def _run(self, id_suffix: str, role: str, state: Mapping[str, Any]) -> Run:
        base_state = {"search_id": self.search_id, "attempt": self._attempt}
        return Run(
            self.tracker,
            f"{self.search_id}-{id_suffix}",
            {**base_state, "run_role": role, **state},
        )

    def _recall(self) -> tuple[set[str], int]:
        """Validate the spec against any stored definition and return finished run IDs and this attempt's number."""
        if not self.tracker.searches.has(str(self.search_id)):
            return set(), 1
        stored_definition = (
            self.tracker.searches.read_load(str(self.search_id))
            .first()
            .asDict(recursive=True)
        )
        changed_fields = [
            name
            for name, value in self.spec.definition().items()
            if stored_definition[name] != value
        ]
        if changed_fields:
            raise ValueError(
                f"search {self.search_id} was started with another {', '.join(changed_fields)}"
            )
        states = runs.run_states(self.events(), "status", "attempt").collect()
        finished_run_ids = {
            state.run_id for state in states if state.status == runs.FINISHED
        }
        return finished_run_ids, 1 + max(
            (state.attempt or 0 for state in states), default=0
        )

    def _register(self) -> None:
        row = {
            "search_id": self.search_id,
            "project": self.spec.project,
            "created_at": datetime.datetime.now(datetime.UTC),
            "tags": list(self.spec.tags),
            **self.spec.definition(),
        }
        searches = self.tracker.searches
        searches.append(
            create_local_df(self._spark, [row], searches.schema), str(self.search_id)
        )

    def _check_folds(self, df: DataFrame, rejected_df: DataFrame) -> list[int]:
        """Quarantine rows with no valid fold, then validate and return the fold sizes."""
        sizes = sorted(
            folds.fold_sizes(df, self.spec.num_folds, self.spec.fold_col).collect()
        )
        if sizes[0].rejected_rows:
            self._quarantine.append(rejected_df, "folds")
            _log.warning(
                "%d rows fit no fold; they are kept in %s",
                sizes[0].rejected_rows,
                self._quarantine.path,
            )
        unusable_folds = [size.fold for size in sizes if not size.is_usable]
        if unusable_folds:
            raise ValueError(
                f"folds {unusable_folds} have no training rows or no validation rows"
            )
        return [size.validation_rows for size in sizes]

    def _execute(
        self, batch: Sequence[Run], fits: Sequence[FitRequest]
    ) -> list[Transformer]:
        tracker = self.tracker
        states = [{**run.state, "run_id": run.run_id} for run in batch]
        set_status = partial(
            tracker.log_runs,
            create_local_df(self._spark, states, tracker.run_events.schema),
        )
        configs = {
            run.run_id: self._attributes(run.state["candidate"]).config for run in batch
        }
        # An interrupted search may have written a run's rows without marking it finished, so avoid duplicates.
        skip_existing = self._was_interrupted
        try:
            _, models = run_concurrently(
                self._spark,
                lambda: set_status(runs.RUNNING),
                lambda: self._trainer.fit(fits),
            )
            run_concurrently(
                self._spark,
                lambda: tracker.log_metrics(
                    self._measure(batch, fits, models), once=skip_existing
                ),
                lambda: tracker.log_params(
                    self._dumps(batch, models), once=skip_existing
                ),
                lambda: tracker.update_configs(configs),
            )
        except Exception:
            self._was_interrupted = True
            set_status(runs.FAILED)
            raise
        set_status(runs.FINISHED)
        self._finished.update(run.run_id for run in batch)
        return models

    def _dumps(self, batch: Sequence[Run], models: Sequence[Transformer]) -> DataFrame:
        dumps = [
            {"run_id": run.run_id, "kind": kind, "stages": stages}
            for run, model in zip(batch, models)
            for kind, stages in (
                (MODEL, describe_stages(model)),
                (EVALUATOR, evaluator_stages(self.spec.evaluation)),
            )
        ]
        return create_local_df(self._spark, dumps, self.tracker.param_dumps.schema)

    def _measure(
        self,
        batch: Sequence[Run],
        fits: Sequence[FitRequest],
        models: Sequence[Transformer],
    ) -> DataFrame:
        """Compute a batch's metrics, evaluating trials on their held-out fold and the refit on its training data."""
        spec = self.spec
        run_ids = [run.run_id for run in batch]

        def compute_metrics(
            prefix: str, requests: Sequence[ScoringRequest], count_rows: bool
        ) -> DataFrame:
            evaluation = dataclasses.replace(spec.evaluation, prefix=prefix)
            predictions = self._trainer.predict(requests)
            metrics = evaluation.metrics(
                predictions, [SCORING], count_rows=count_rows, from_model=True
            )
            run_id = F.get(F.lit(run_ids), SCORING)
            null_step = F.lit(None).cast("long")
            return metrics.select(
                run_id.alias("run_id"),
                "metric_key",
                null_step.alias("step"),
                "metric_value",
            )

        train_requests = [
            ScoringRequest(model, fit.folds, spec.train_scoring)
            for fit, model in zip(fits, models)
        ]
        if batch[0].state["run_role"] == runs.REFIT:
            return compute_metrics(TRAIN_PREFIX, train_requests, count_rows=True)
        validation_requests = [
            ScoringRequest(model, self._all_folds - fit.folds)
            for fit, model in zip(fits, models)
        ]
        points = compute_metrics(
            spec.evaluation.prefix, validation_requests, count_rows=True
        )
        if spec.log_train_metrics:
            points = points.union(
                compute_metrics(TRAIN_PREFIX, train_requests, count_rows=False)
            )
        if spec.learning_curves:
            points = points.union(self._curve_points(run_ids, validation_requests))
        return points

    def _curve_points(
        self, run_ids: Sequence[str], validation_requests: Sequence[ScoringRequest]
    ) -> DataFrame:
        tasks = [
            partial(
                self.spec.learning_curves,
                request.model,
                self._trainer.rows_of(request.folds),
            )
            for request in validation_requests
        ]
        points = [
            {
                "run_id": run_id,
                "metric_key": f"{VALIDATION_SET}/{metric}",
                "step": step,
                "metric_value": value,
            }
            for run_id, curves in zip(
                run_ids,
                run_concurrently(self._spark, *tasks, limit=self.spec.parallelism),
            )
            for metric, values in curves.items()
            for step, value in enumerate(values)
        ]
        return create_local_df(self._spark, points, _METRIC_POINTS_SCHEMA)


def _infer_param_grid(candidates: Sequence[ParamMap]) -> list[dict[str, Any]]:
    """Infer grid axes whose Cartesian product equals the candidates, falling back to one axis listing them all."""
    serialized = [
        [
            (f"{param.parent.split('_')[0]}.{param.name}", serialize_param_value(value))
            for param, value in candidate.items()
        ]
        for candidate in candidates
    ]
    axes = [list(dict.fromkeys(entries)) for entries in zip(*serialized)]
    is_product = (
        math.prod(map(len, axes)) == len(serialized)
        and list(map(list, itertools.product(*axes))) == serialized
    )
    if is_product and all(len({name for name, _ in axis}) == 1 for axis in axes):
        return [
            {"param": axis[0][0], "choices": [setting for _, setting in axis]}
            for axis in axes
        ]
    return [
        {
            "param": "candidate",
            "choices": [serialize_param_value(entries) for entries in serialized],
        }
    ]
