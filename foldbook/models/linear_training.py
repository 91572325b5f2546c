"""Trainers that fit all linear models in a hyperparameter search using shared passes over the data.

These models need only sums over rows. Each task computes partial sums for every fit at once, Spark
aggregates them, and only the totals are collected. Ridge regression takes a single pass, and classifiers
take one per Newton step. The size of the totals is quadratic in the number of weights, so these trainers
suit models with up to a few hundred weights.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.models.newton import NewtonFit, solve
from foldbook.sources.tables import create_local_df
from foldbook.sources.workspace import cached, ensure_parallelism
from foldbook.tuning.trainer import SCORING, FitRequest, ScoringRequest, Trainer

MAX_PASSES = 100
MAX_WEIGHTS = 1024

# Maps a batch's folds, features and targets (one matrix column per input row) to (key, sums) pairs.
BatchSums = Callable[
    [np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]
]
# Maps weights, features (with a leading row of ones) and labels to the summed loss, gradient and Hessian.
LossSums = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]
]


def _sum_over_rows(design_df: DataFrame, sum_batch: BatchSums) -> dict[int, np.ndarray]:
    """Sum the vectors from ``sum_batch`` by key. Each task emits one row per element for Spark to aggregate."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            features, targets = (
                batch[name]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(batch.num_rows, -1)
                .T.copy()
                for name in ("features", "targets")
            )
            for key, vector in sum_batch(batch["fold"].to_numpy(), features, targets):
                sums[key] = sums.get(key, 0) + vector
        for key, vector in sums.items():
            yield pa.record_batch(
                {
                    "key": np.full(len(vector), key),
                    "cell": np.arange(len(vector)),
                    "sum": vector,
                }
            )

    partial_sums_df = design_df.mapInArrow(
        sum_partition, "key bigint, cell bigint, sum double"
    )
    aggregated = (
        partial_sums_df.groupBy("key", "cell")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    keys = aggregated["key"].to_numpy()
    totals = aggregated["sum"].to_numpy()
    if not np.isfinite(totals).all():
        raise ValueError("training rows must hold finite features and labels")
    return {int(key): totals[keys == key] for key in np.unique(keys)}


class LinearTrainer(Trainer):
    """Base trainer for the estimators in ``foldbook.models.linear``."""

    @classmethod
    def can_tune(cls, param_names: set[str]) -> bool:
        """Return whether only regularisation params are tuned. Fits must read the same columns to share passes."""
        return param_names <= {"regParam", "elasticNetParam"}

    def predict(self, requests: Sequence[ScoringRequest]) -> DataFrame:
        """Score all requests in one scan by joining each row to the weights of the models that score its fold."""
        records = [
            {
                self.fold_col: fold,
                SCORING: index,
                "_weights": request.model.getWeights(),
            }
            for index, request in enumerate(requests)
            for fold in request.folds
        ]
        schema = f"`{self.fold_col}` int, {SCORING} int, _weights array<array<double>>"
        # Safe to broadcast: one row per model and fold, regardless of the data size.
        weights_df = F.broadcast(
            create_local_df(self.rows.sparkSession, records, schema)
        )
        return (
            requests[0]
            .model.with_outputs(self.rows.join(weights_df, self.fold_col), "_weights")
            .drop("_weights")
        )

    @cached_property
    def _design(self) -> DataFrame:
        return self.rows.select(
            F.col(self.fold_col).alias("fold"),
            self.estimator.feature_list().alias("features"),
            F.array(
                *[target.cast("double") for target in self.estimator.targets()]
            ).alias("targets"),
        )

    @cached_property
    def _origin(self) -> tuple[np.ndarray, np.ndarray]:
        """An arbitrary row's features and targets. Centring on them preserves precision when values are far from 0."""
        row = self._design.first()
        if row is None:
            raise ValueError("there are no training rows")
        return np.array(row.features, dtype=float), np.array(row.targets, dtype=float)

    def _check_size(self, weight_count: int) -> None:
        if weight_count > MAX_WEIGHTS:
            raise ValueError(
                f"{weight_count} weights are more than {MAX_WEIGHTS}; use one of Spark ML's estimators"
            )

    def _model(
        self, request: FitRequest, weights: np.ndarray, **fitted_params
    ) -> Model:
        """Build a model from ``weights`` (one row per margin), adjusting the intercepts to undo feature centring."""
        intercepts = weights[:, 0] - weights[:, 1:] @ self._origin[0]
        model_weights = np.column_stack([intercepts, weights[:, 1:]]).tolist()
        return self.estimator.model_with(
            self.candidates[request.candidate], weights=model_weights, **fitted_params
        )

    def _setting(self, request: FitRequest, name: str) -> float:
        return self.estimator.extractParamMap(self.candidates[request.candidate])[
            self.estimator.getParam(name)
        ]


class RidgeTrainer(LinearTrainer):
    """Solves the normal equations from per-fold Gram matrices."""

    def fit(self, requests: Sequence[FitRequest]) -> list[Model]:
        """Fit one model per request, using a single shared pass over the data."""
        return [
            self._model(request, self._weights(request)[None]) for request in requests
        ]

    @cached_property
    def _moments(self) -> dict[int, np.ndarray]:
        """Per-fold Gram matrices of ``[1, centred features, centred label]``. Each fit sums those of its folds."""
        origin = np.concatenate([[0], *self._origin]).tolist()
        self._check_size(len(origin) - 1)
        value_cols = [f"value{i}" for i in range(len(origin))]
        centred_exprs = [
            f"coalesce(row[{i}], double('nan')) - {origin[i]!r}D"
            for i in range(len(origin))
        ]
        sums_df = (
            self._design.selectExpr(
                "fold", "concat(array(1D), features, targets) AS row"
            )
            .selectExpr(
                "fold",
                *[f"{expr} AS {name}" for expr, name in zip(centred_exprs, value_cols)],
            )
            .select("*", F.posexplode(F.array(*value_cols)).alias("place", "factor"))
            .groupBy("fold", "place")
            .agg(F.array(*[F.expr(f"sum(factor * {name})") for name in value_cols]))
        )
        moments: dict[int, np.ndarray] = {}
        for fold, i, products in sums_df.collect():
            if not np.isfinite(products).all():
                raise ValueError("training rows must hold finite features and labels")
            moments.setdefault(fold, np.empty((len(origin), len(origin))))[i] = products
        return moments

    def _weights(self, request: FitRequest) -> np.ndarray:
        nonempty_folds = sorted(request.folds & self._moments.keys())
        if not nonempty_folds:
            raise ValueError(f"folds {sorted(request.folds)} hold no training rows")
        gram = sum(self._moments[fold] for fold in nonempty_folds)
        means = gram[0, 1:] / gram[0, 0]
        covariance = gram[1:, 1:] / gram[0, 0] - np.outer(means, means)
        coefficients = np.zeros(len(means) - 1)
        if covariance[-1, -1] > 0:
            ridge = (
                self._setting(request, "regParam")
                / math.sqrt(covariance[-1, -1])
                * np.eye(len(coefficients))
            )
            coefficients = solve(covariance[:-1, :-1] + ridge, covariance[:-1, -1])
        [label_origin] = self._origin[1]
        return np.array(
            [label_origin + means[-1] - coefficients @ means[:-1], *coefficients]
        )


class _FitProblem(NamedTuple):
    """The optimisation problem for one target of a fit request."""

    fit: FitRequest
    target: int


class _NewtonTrainer(LinearTrainer):
    """Trains with Newton's method. Each pass over the data updates every fit and target that has not converged."""

    def _start(self) -> np.ndarray:
        """Return the initial weights for a target, one row per margin."""
        raise NotImplementedError

    def _loss_sums(self) -> LossSums:
        """Return the loss function as a closure that executors can run without this package installed."""
        raise NotImplementedError

    def fit(self, requests: Sequence[FitRequest]) -> list[Model]:
        """Return one fitted model per request, in request order."""
        targets = range(len(self.estimator.targets()))
        problems = [
            _FitProblem(request, target) for request in requests for target in targets
        ]
        solvers = {problem: self._solver(problem) for problem in problems}
        with cached(ensure_parallelism(self._design)) as design_df:
            for _ in range(MAX_PASSES):
                active_solvers = {
                    problem: solver
                    for problem, solver in solvers.items()
                    if not solver.converged
                }
                if not active_solvers:
                    break
                self._advance(design_df, active_solvers)
            else:
                raise ArithmeticError(
                    f"{type(self.estimator).__name__} did not converge in {MAX_PASSES} passes"
                )
        self._solutions.update(
            {
                (req.candidate, target): solver.weights
                for (req, target), solver in solvers.items()
            }
        )
        shape = self._start().shape
        return [
            self._model(
                request,
                np.vstack(
                    [
                        solvers[request, target].weights.reshape(shape)
                        for target in targets
                    ]
                ),
            )
            for request in requests
        ]

    @cached_property
    def _solutions(self) -> dict[tuple[int, int], np.ndarray]:
        """The latest weights per candidate and target, used to warm-start fits on other folds."""
        return {}

    def _solver(self, problem: _FitProblem) -> NewtonFit:
        initial_weights = self._start()
        l1_ratio = self._setting(problem.fit, "elasticNetParam")
        self._check_size(initial_weights.size)
        penalty = np.full(initial_weights.shape, self._setting(problem.fit, "regParam"))
        penalty[:, 0] = 0
        initial_weights = self._solutions.get(
            (problem.fit.candidate, problem.target), initial_weights.ravel()
        )
        return NewtonFit(
            initial_weights,
            l2=(1 - l1_ratio) * penalty.ravel(),
            l1=l1_ratio * penalty.ravel(),
        )

    def _advance(
        self, design_df: DataFrame, solvers: dict[_FitProblem, NewtonFit]
    ) -> None:
        origin = self._origin[0][:, None]
        loss_fn = self._loss_sums()
        problems_by_folds = defaultdict(list)
        for key, (problem, solver) in enumerate(solvers.items()):
            problems_by_folds[tuple(problem.fit.folds)].append(
                (key, problem.target, solver.weights)
            )

        def sum_batch(
            folds: np.ndarray, features: np.ndarray, targets: np.ndarray
        ) -> Iterator:
            design = np.vstack([np.ones(len(folds)), features - origin])
            for train_folds, problems in problems_by_folds.items():
                inputs, labels = (
                    values.compress(np.isin(folds, train_folds), axis=1)
                    for values in (design, targets)
                )
                for key, target, weights in problems:
                    loss, gradient, hessian = loss_fn(weights, inputs, labels[target])
                    yield key, np.concatenate(
                        [[inputs.shape[1], loss], gradient.ravel(), hessian.ravel()]
                    )

        totals = _sum_over_rows(design_df, sum_batch)
        for key, (problem, solver) in enumerate(solvers.items()):
            (row_count, loss), gradient, hessian = np.split(
                totals[key], [2, 2 + len(solver.weights)]
            )
            if row_count == 0:
                raise ValueError(
                    f"folds {sorted(problem.fit.folds)} hold no training rows"
                )
            solver.advance(
                loss / row_count,
                gradient / row_count,
                hessian.reshape(len(gradient), -1) / row_count,
            )


class LogisticTrainer(_NewtonTrainer):
    """Minimises binary log loss (labels 0 and 1) independently for each target."""

    def _start(self) -> np.ndarray:
        return np.zeros((1, 1 + len(self._origin[0])))

    def _loss_sums(self) -> LossSums:
        def compute_loss_sums(
            weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
        ):
            margin = weights @ inputs
            odds = np.exp(-np.abs(margin))
            probs = np.where(margin > 0, 1, odds) / (1 + odds)
            loss = np.log1p(odds).sum() + np.maximum(margin, 0).sum() - labels @ margin
            return (
                loss,
                inputs @ (probs - labels),
                (inputs * (odds / (1 + odds) ** 2)) @ inputs.T,
            )

        return compute_loss_sums


class SoftmaxTrainer(_NewtonTrainer):
    """Minimises multinomial log loss over the classes present in the data."""

    def predict(self, requests: Sequence[ScoringRequest]) -> DataFrame:
        """Fall back to ``Trainer.predict``, since softmax models use a UDF rather than column expressions."""
        return Trainer.predict(self, requests)

    @cached_property
    def _class_sizes(self) -> dict[float, int]:
        class_counts = (
            self._design.groupBy(F.get("targets", 0)).count().take(MAX_WEIGHTS + 1)
        )
        self._check_size(len(class_counts))
        return dict(sorted(class_counts))

    def _start(self) -> np.ndarray:
        initial_weights = np.zeros((len(self._class_sizes), 1 + len(self._origin[0])))
        log_counts = np.log(list(self._class_sizes.values()))
        initial_weights[:, 0] = log_counts - log_counts.mean()
        return initial_weights

    def _loss_sums(self) -> LossSums:
        classes = np.array(list(self._class_sizes))[:, None]

        def compute_loss_sums(
            weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
        ):
            margins = weights.reshape(len(classes), -1) @ inputs
            one_hot = classes == labels
            margins -= margins.max(axis=0)
            exp_margins = np.exp(margins)
            probs = exp_margins / exp_margins.sum(axis=0)
            weighted_inputs = (probs[:, None] * inputs).reshape(len(weights), -1)
            hessian = -(weighted_inputs @ weighted_inputs.T)
            for offset in range(0, len(weights), len(inputs)):
                class_block = slice(offset, offset + len(inputs))
                hessian[class_block, class_block] += (
                    weighted_inputs[class_block] @ inputs.T
                )
            return (
                np.log(exp_margins.sum(axis=0)).sum() - margins[one_hot].sum(),
                (probs - one_hot) @ inputs.T,
                hessian,
            )

        return compute_loss_sums

    def _model(
        self, request: FitRequest, weights: np.ndarray, **fitted_params
    ) -> Model:
        return super()._model(
            request, weights, classes=list(self._class_sizes), **fitted_params
        )
