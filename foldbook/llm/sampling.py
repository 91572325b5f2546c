"""Deterministic, size-bounded stratified sampling of labelled rows for training classifiers."""

from __future__ import annotations

from collections import Counter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldbook.sources.workspace import materialize

# Oversample slightly at first, so that sampling variance and duplicates rarely leave a label below its quota.
_OVERSAMPLING_FACTOR = 1.2
_HASH_RANGE = 2**62


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, with an equal quota for each non-null ``label``.

    Rows are selected by content hash, so the sample is independent of row order and partitioning, and duplicates
    count once. Adds ``draw``, a deterministic pseudo-random sort key, and ``weight``, which restores label proportions.
    """
    labelled_df = df.filter("label IS NOT NULL").withColumn(
        "draw", F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE))
    )
    counts = dict(labelled_df.groupBy("label").count().take(max_rows + 1))
    if len(counts) > max_rows:
        raise ValueError(
            f"there are more labels than the {max_rows} rows that may be sampled"
        )
    if not counts:
        return labelled_df.withColumn("weight", F.lit(1.0))

    quota = max_rows // len(counts)
    cutoffs = {
        label: int(_HASH_RANGE * min(1, _OVERSAMPLING_FACTOR * quota / count))
        for label, count in counts.items()
    }
    sampled_df = materialize(
        labelled_df.filter(F.col("draw") < _lookup_by_label(cutoffs)).distinct(),
        "sample",
    )
    sampled_counts = Counter()
    for row_hash, label in sorted(sampled_df.select("draw", "label").collect()):
        sampled_counts[label] += 1
        if sampled_counts[label] == quota + 1:
            cutoffs[label] = row_hash
    mean_cutoff = sum(count * cutoffs[label] for label, count in counts.items()) / sum(
        counts.values()
    )
    weights = {label: mean_cutoff / cutoff for label, cutoff in cutoffs.items()}
    return sampled_df.filter(F.col("draw") < _lookup_by_label(cutoffs)).withColumn(
        "weight", _lookup_by_label(weights)
    )


def _lookup_by_label(mapping: dict[Any, Any]) -> Column:
    return F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair])[
        F.col("label")
    ]
