"""Training a secret scanner on labelled findings and tuning its thresholds for a target recall."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foldbook.llm.char_cnn import LEFT, RIGHT, CharCnn, Snippet
from foldbook.llm.frames import map_slices, clean_text_column
from foldbook.llm.learning import fit_logistic, sigmoid
from foldbook.llm.sampling import bounded_sample
from foldbook.llm.secret_scan import CANDIDATE_KINDS, SecretScanner, as_ascii

_HOLDOUT_MODULUS = 4
# Logit histogram settings: bins per unit, and the absolute value at which logits are clipped.
_BINS_PER_LOGIT, _LARGEST_LOGIT = 20, 30.0


def fit_scanner(
    findings: DataFrame, *, min_recall: float = 0.98, max_rows: int = 12_000
) -> SecretScanner:
    """Fit a scanner on ``findings`` with columns ``kind``, ``before``, ``candidate``, ``after`` and ``is_secret``.

    A quarter of the candidates is held out, and the network is trained on at most ``max_rows`` distinct rows from the
    rest. The full holdout set is then used for calibration and to set each kind's threshold: 0.5, or lower if needed
    to reach ``min_recall``. Null texts are treated as empty, and rows with a null label are ignored.
    The training data must contain both classes.
    """
    labelled_df = findings.filter("is_secret IS NOT NULL").select(
        "kind",
        F.right(clean_text_column("before"), F.lit(LEFT)).alias("before"),
        clean_text_column("candidate").alias("candidate"),
        F.left(clean_text_column("after"), F.lit(RIGHT)).alias("after"),
        F.col("is_secret").cast("boolean").alias("label"),
    )
    # Hold out all contexts of a secret together, so recall is measured on unseen secrets. Negatives are not grouped:
    # placeholders appear in the same contexts as secrets, so the network must train on them to tell the two apart.
    split_hash = F.when(F.col("label"), F.xxhash64("candidate")).otherwise(
        F.xxhash64("before", "candidate", "after")
    )
    is_holdout = F.pmod(split_hash, F.lit(_HOLDOUT_MODULUS)) == 0
    train_sample = (
        bounded_sample(labelled_df.filter(~is_holdout).drop("kind"), max_rows)
        .toArrow()
        .sort_by("draw")
    )
    train_labels = train_sample["label"].to_pylist()
    if len(set(train_labels)) < 2:
        raise ValueError(
            "a scanner needs findings that are secrets and findings that are not"
        )
    network = CharCnn().fit(_to_snippets(train_sample), train_labels)

    bins = _collect_logit_bins(labelled_df.filter(is_holdout), network)
    inputs = np.reshape(
        [(row.logit + 0.5 / _BINS_PER_LOGIT, 1.0) for row in bins], (-1, 2)
    )
    bin_labels = np.array([row.label for row in bins])
    bin_counts = np.array([row.size for row in bins])
    slope, intercept = fit_logistic(inputs, bin_labels, bin_counts, prior=[1.0, 0.0])
    thresholds = {}
    for kind in CANDIDATE_KINDS:
        positive_bins = [
            (sigmoid(slope * row.logit + intercept), row.size)
            for row in bins
            if row.kind == kind and row.label
        ]
        thresholds[kind] = min(0.5, threshold_for_recall(positive_bins, min_recall))
    return SecretScanner(network, slope, intercept, thresholds)


def threshold_for_recall(
    positive_bins: Sequence[tuple[float, int]], min_recall: float
) -> float:
    """Return the highest threshold that achieves ``min_recall``, given (probability, count) pairs for the positives."""
    remaining = min_recall * sum(count for _, count in positive_bins)
    for probability, count in sorted(positive_bins, reverse=True):
        remaining -= count
        if remaining <= 0:
            return float(probability)
    return 1.0


def _to_snippets(rows: pa.Table | pa.StructArray) -> list[Snippet]:
    return [
        Snippet(*(as_ascii(row[field]) for field in ("before", "candidate", "after")))
        for row in rows.to_pylist()
    ]


def _collect_logit_bins(df: DataFrame, network: CharCnn) -> list[Row]:
    """Collect a logit histogram by ``kind`` and ``label``. ``logit`` is a bin's lower edge and ``size`` its count."""
    snippet = F.struct("before", "candidate", "after")
    scored_df = df.withColumn(
        "raw",
        map_slices(
            lambda batch: network.logits(_to_snippets(batch)), "double", snippet
        ),
    )
    clipped = F.greatest(F.least("raw", F.lit(_LARGEST_LOGIT)), F.lit(-_LARGEST_LOGIT))
    kind = (
        F.when(F.col("kind").isin(*CANDIDATE_KINDS), F.col("kind"))
        .otherwise("")
        .alias("kind")
    )
    lower_edge = (F.floor(clipped * _BINS_PER_LOGIT) / _BINS_PER_LOGIT).alias("logit")
    return sorted(
        scored_df.groupBy(kind, "label", lower_edge)
        .agg(F.count("*").alias("size"))
        .collect()
    )
