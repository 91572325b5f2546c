"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link on hashed text features.

A single weight vector gives each text a latent score, and P(grade >= g) = sigmoid(score - threshold of g). The
thresholds are ordered by construction, so the tail probabilities never cross and all grades train the same weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.llm.arrays import sorted_distinct
from foldbook.llm.frames import map_values, clean_text_column, with_struct_fields
from foldbook.llm.learning import (
    SparseFeatures,
    collect_features,
    minimise_with_adam,
    sigmoid,
)
from foldbook.llm.sampling import bounded_sample

_NUM_FEATURES = 2**16
_TRAINING_STEPS = 400
_BATCH_SIZE = 128
_LEARNING_RATE = 0.2


def hashed_text(text: str) -> SparseFeatures:
    """Extract three equal-norm feature blocks from the full text: hashed words, byte counts and structural tokens."""
    data = text.encode()
    word_hashes = np.fromiter(map(zlib.crc32, data.lower().split()), np.int64)
    lines = [line for line in data.split(b"\n") if line.strip()]
    bigrams = word_hashes[:-1] << 31 ^ word_hashes[1:]
    structure_tokens = [
        b"words %d" % len(word_hashes).bit_length(),
        b"distinct pairs %d"
        % (10 * (len(sorted_distinct(bigrams)) + 1) // (len(bigrams) + 1)),
        b"distinct lines %d" % (10 * (len(set(lines)) + 1) // (len(lines) + 1)),
    ]
    byte_counts = np.bincount(np.frombuffer(data, np.uint8))
    blocks = [
        SparseFeatures.of_counts(
            *np.unique(word_hashes % _NUM_FEATURES, return_counts=True)
        ),
        SparseFeatures.of_counts(
            np.flatnonzero(byte_counts), byte_counts[byte_counts > 0]
        ),
        SparseFeatures.of_counts(
            np.array([zlib.crc32(token) % _NUM_FEATURES for token in structure_tokens]),
            np.ones(len(structure_tokens)),
        ),
    ]
    return SparseFeatures(*map(np.concatenate, zip(*blocks)))


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: sorted observed ``grades``, increasing thresholds for all but the lowest, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tail_probabilities(self, text: str) -> np.ndarray:
        """Return the text's P(grade >= g) for each grade g."""
        indices, values = hashed_text(text)
        return np.concatenate(
            [[1.0], sigmoid(self.weights[indices] @ values - self.thresholds)]
        )[: len(self.grades)]

    def rate(self, text: str, min_grade: float) -> tuple[float | None, float]:
        """Return the expected grade and the probability of a grade of at least ``min_grade``."""
        probs = -np.diff(self.tail_probabilities(text), append=0.0)
        expected_grade = float(probs @ self.grades) if len(self.grades) else None
        return expected_grade, min(float(probs[self.grades >= min_grade].sum()), 1.0)


def fit_ordinal_model(
    docs: DataFrame,
    *,
    max_rows: int = 9_000,
    penalty: float = 0.01,
    text_col: str = "text",
    grade_col: str = "grade",
) -> OrdinalModel:
    """Fit on a sample of at most ``max_rows`` distinct rated texts, reweighted to the original grade distribution.

    Grades are integers, and higher is better. Rows with a null grade are ignored. A text rated twice with different
    grades counts for both. ``penalty`` is the ridge (L2) penalty on the weights, relative to the summed log loss.
    """
    labelled_df = docs.select(
        clean_text_column(text_col).alias("text"),
        F.col(grade_col).cast("long").alias("label"),
    )
    features, labels, sample_weights = collect_features(
        bounded_sample(labelled_df, max_rows), hashed_text
    )
    grades, levels = np.unique(labels, return_inverse=True)
    weights = np.zeros(_NUM_FEATURES)
    threshold_params = np.zeros(max(len(grades) - 1, 0))
    if len(grades) > 1:
        gradients = _iter_gradients(
            features,
            levels,
            sample_weights,
            weights,
            threshold_params,
            penalty / len(features),
        )
        minimise_with_adam(
            [weights, threshold_params], gradients, _TRAINING_STEPS, _LEARNING_RATE
        )
    return OrdinalModel(grades, _compute_thresholds(threshold_params), weights)


def score_quality(
    docs: DataFrame,
    model: OrdinalModel,
    *,
    min_grade: int,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (grade >= ``min_grade``) and ``kept`` (``min_probability`` is met).

    Texts are not truncated, and null is treated as empty. A model trained on a single grade always predicts it. A
    model trained on no grades returns a null grade and a probability of 0. There is no shuffle, so duplicate rows get
    identical results and empty input produces empty output. Existing output columns are overwritten.
    """

    def score_text(text: str) -> tuple[float | None, float, bool]:
        expected_grade, tail_probability = model.rate(text, min_grade)
        return expected_grade, tail_probability, tail_probability >= min_probability

    schema = "expected_grade double, tail_probability double, kept boolean"
    return with_struct_fields(
        docs, map_values(score_text, schema, clean_text_column(text_col))
    )


def _compute_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then the log of each gap) to increasing thresholds."""
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def _iter_gradients(
    features: Sequence[SparseFeatures],
    levels: np.ndarray,
    sample_weights: np.ndarray,
    weights: np.ndarray,
    threshold_params: np.ndarray,
    penalty: float,
) -> Iterator[list[np.ndarray]]:
    """Yield mean log loss gradients for random mini-batches, at the current weights and threshold parameters."""
    rng = np.random.default_rng(0)
    while True:
        batch = rng.choice(
            len(features), min(_BATCH_SIZE, len(features)), replace=False
        )
        feature_indices, values = map(
            np.concatenate, zip(*[features[i] for i in batch])
        )
        row_indices = np.repeat(
            np.arange(len(batch)), [len(features[i].slots) for i in batch]
        )
        scores = np.bincount(row_indices, weights[feature_indices] * values)

        batch_levels = levels[batch]
        batch_weights = sample_weights[batch] / len(batch)
        bounds = np.concatenate(
            [[-np.inf], _compute_thresholds(threshold_params), [np.inf]]
        )
        p_at_least = sigmoid(scores - bounds[batch_levels])
        p_above = sigmoid(scores - bounds[batch_levels + 1])
        # The gradients follow from the log of P(level) = p_at_least * (1 - p_above) * (1 - exp(-gap)).
        grad_gap = 1 / np.expm1(bounds[batch_levels + 1] - bounds[batch_levels])
        grad_lower = batch_weights * (1 - p_at_least + grad_gap)
        grad_upper = batch_weights * (-p_above - grad_gap)

        grad_bounds = np.bincount(batch_levels, grad_lower, len(bounds)) + np.bincount(
            batch_levels + 1, grad_upper, len(bounds)
        )
        grad_threshold_params = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.concatenate(
            [[1.0], np.exp(threshold_params[1:])]
        )
        grad_weights = np.bincount(
            feature_indices,
            -(grad_lower + grad_upper)[row_indices] * values,
            len(weights),
        )
        yield [grad_weights + penalty * weights, grad_threshold_params]
