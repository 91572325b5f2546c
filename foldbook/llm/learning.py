"""Numerical utilities shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.llm.arrays import to_numpy_rows
from foldbook.llm.frames import map_values


class SparseFeatures(NamedTuple):
    """A sparse feature vector, stored as indices (``slots``) and ``values``."""

    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of_counts(cls, indices: np.ndarray, counts: np.ndarray) -> SparseFeatures:
        """Build a unit vector from the square roots of relative frequencies, so frequent features do not dominate."""
        return cls(
            indices.astype(np.int32),
            np.sqrt(counts / max(counts.sum(), 1), dtype=np.float32),
        )


def collect_features(
    sample: DataFrame, featurize: Callable[[str], SparseFeatures]
) -> tuple[list[SparseFeatures], np.ndarray, np.ndarray]:
    """Collect the features, labels and weights of a ``bounded_sample`` to the driver. Texts stay on the executors."""
    features = map_values(
        lambda text: tuple(featurize(text)),
        "slots array<int>, values array<float>",
        F.col("text"),
    )
    features_df = sample.select("draw", "label", "weight", features.alias("features"))
    table = (
        features_df.select("draw", "label", "weight", "features.*")
        .toArrow()
        .sort_by("draw")
    )
    vectors = list(
        map(
            SparseFeatures,
            to_numpy_rows(table["slots"]),
            to_numpy_rows(table["values"]),
        )
    )
    return vectors, table["label"].to_numpy(), table["weight"].to_numpy()


def sigmoid(logits):
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: Sequence[float],
    penalty: float = 1.0,
) -> np.ndarray:
    """Fit a logistic regression on a few dense features and return its coefficients.

    Coefficients are L2-regularized towards ``prior``, and equal ``prior`` if the input is empty.
    """

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return sample_weights @ (
            np.logaddexp(0, logits) - targets * logits
        ) + penalty / 2 * sum((coefficients - prior) ** 2)

    estimate = np.array(prior, float)
    while True:
        probs = sigmoid(features @ estimate)
        gradient = features.T @ (sample_weights * (probs - targets)) + penalty * (
            estimate - prior
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(estimate))
        step = np.linalg.solve(hessian, gradient)
        while loss(estimate - step) > loss(estimate):
            step /= 2
        estimate -= step
        if np.abs(step).max() < 1e-6:
            return estimate


def minimise_with_adam(
    parameters: list[np.ndarray],
    gradients: Iterator[list[np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update ``parameters`` in place with Adam, decaying the learning rate linearly to 0.

    Each step consumes one item from ``gradients``.
    """
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, first_moment, second_moment, gradient in zip(
            parameters, first_moments, second_moments, next(gradients), strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
