"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear SVMs on hashed byte n-grams. An SVM trained only on French and Spanish can devote
all its weights to the features that distinguish those two languages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.llm.frames import map_values, clean_text_column, with_struct_fields
from foldbook.llm.learning import (
    SparseFeatures,
    collect_features,
    fit_logistic,
    sigmoid,
)
from foldbook.llm.sampling import bounded_sample

UNDETERMINED = "und"

# Language families, with the ISO 639-1 codes of their members.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_HASH_BITS = 14
_MAX_NGRAM_LENGTH = 4
# Odd 32-bit multiplier for Fibonacci hashing: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLANK_NON_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

_SVM_COST = 1.0
_SVM_EPOCHS = 20
_SVM_TOLERANCE = 0.05


def byte_grams(text: str) -> SparseFeatures:
    """Extract hashed byte 2- to 4-grams from the full lowercased text, treating ASCII non-letters as spaces."""
    text_bytes = np.frombuffer(
        f" {text.lower()} ".encode().translate(_BLANK_NON_LETTERS), np.uint8
    )
    ngrams = text_bytes.astype(np.uint32)
    counts = np.zeros(2**_HASH_BITS, np.int64)
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | text_bytes[offset:]
        counts += np.bincount(
            ngrams * _HASH_MULTIPLIER >> (32 - _HASH_BITS), minlength=len(counts)
        )
    indices = np.flatnonzero(counts > 0)
    return SparseFeatures.of_counts(indices, counts[indices])


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One binary SVM per pair of ``classes``. Each column of ``weights`` gives the log odds of a pair's first class."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, vectors: Sequence[SparseFeatures], labels: Sequence[str]
    ) -> OneVsOneClassifier:
        """Train each pairwise SVM on the examples of its two classes."""
        classes = tuple(sorted(set(labels)))
        class_pairs = list(combinations(classes, 2))
        weights = np.zeros((2**_HASH_BITS, len(class_pairs)), np.float32)
        for pair_idx, pair in enumerate(class_pairs):
            row_indices = [idx for idx, label in enumerate(labels) if label in pair]
            targets = np.array(
                [1.0 if labels[idx] == pair[0] else -1.0 for idx in row_indices]
            )
            weights[:, pair_idx] = _fit_binary_svm(
                [vectors[idx] for idx in row_indices], targets
            )
        return cls(classes, weights)

    def winner(self, features: SparseFeatures) -> tuple[str, float]:
        """Return the class with the highest minimum pairwise log odds, and its probability by pairwise coupling."""
        log_odds_against = np.zeros((len(self.classes), len(self.classes)))
        class_pairs = combinations(range(len(self.classes)), 2)
        for (i, j), logit in zip(
            class_pairs, features.values @ self.weights[features.slots]
        ):
            log_odds_against[i, j], log_odds_against[j, i] = -logit, logit
        best_idx = log_odds_against.max(axis=1).argmin()
        return self.classes[best_idx], float(
            1 / np.exp(log_odds_against[best_idx]).sum()
        )


def _fit_binary_svm(
    vectors: Sequence[SparseFeatures], targets: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent, and calibrate its margins to log odds."""
    weights = np.zeros(2**_HASH_BITS)
    duals = np.zeros(len(vectors))
    vectors = [
        (indices.astype(np.intp), values.astype(float)) for indices, values in vectors
    ]
    diagonal_term = 1 / (2 * _SVM_COST)
    rng = np.random.default_rng(0)
    for _ in range(_SVM_EPOCHS):
        previous_duals = duals.copy()
        for idx in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[idx]
            gradient = (
                targets[idx] * (weights[indices] @ values)
                - 1
                + diagonal_term * duals[idx]
            )
            delta = max(-gradient / (1 + diagonal_term), -duals[idx])
            if delta:
                duals[idx] += delta
                weights[indices] += delta * targets[idx] * values
        if np.abs(duals - previous_duals).max() < _SVM_TOLERANCE:
            break
    margins = np.array([[weights[indices] @ values] for indices, values in vectors])
    return (
        weights
        * fit_logistic(margins, targets > 0, np.ones(len(vectors)), prior=[1.0])[0]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, str, float]:
        """Return the predicted family, the predicted language and their joint probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, UNDETERMINED, 0.0
        features = byte_grams(text)
        family, family_prob = self.families.winner(features)
        language, language_prob = self.languages[family].winner(features)
        return family, language, family_prob * language_prob


def fit_language_model(
    docs: DataFrame,
    *,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_rows: int = 2_400,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train on a sample of at most ``max_rows`` distinct labelled texts, balanced across languages.

    Rows with a null label or a text without letters are ignored. A language not in ``families`` is its own family.
    """
    sample = bounded_sample(
        docs.select(
            clean_text_column(text_col).alias("text"), F.col(label_col).alias("label")
        ),
        max_rows,
    )
    vectors, labels, _ = collect_features(
        sample.filter(F.col("text").rlike(r"\p{L}")), byte_grams
    )
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    family_labels = np.array([family_by_language.get(label, label) for label in labels])
    classifiers_by_family = {}
    for family in sorted(set(family_labels.tolist())):
        row_indices = np.flatnonzero(family_labels == family)
        classifiers_by_family[family] = OneVsOneClassifier.fit(
            [vectors[idx] for idx in row_indices], labels[row_indices]
        )
    return LanguageModel(
        OneVsOneClassifier.fit(vectors, family_labels.tolist()), classifiers_by_family
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``family_pred``, ``lang_pred`` and a ``score`` between 0 and 1, based only on each row's full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken by name in ascending order. No shuffle is needed: duplicate rows get identical results, and empty
    input produces empty output. Output columns overwrite input columns with the same name.
    """
    schema = "family_pred string, lang_pred string, score double"
    return with_struct_fields(
        docs, map_values(model.predict, schema, clean_text_column(text_col))
    )
