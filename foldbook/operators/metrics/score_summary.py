"""A mergeable summary of weighted binary scores, bounded in size regardless of their count or range.

A summary is a histogram: ``score``, ``positive`` and ``negative`` weight, and ``row_count``. Histograms are merged by
concatenating and downsampling them. As in a t-digest, downsampling merges adjacent low-weight scores. It keeps the
most resolution at the highest scores, which affect precision the most. Totals stay exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pandas.api.typing import SeriesGroupBy
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUM_COLUMNS = ["positive", "negative", "row_count"]
_ROWS_PER_CHUNK = 2**20
_ROWS_PER_FRAME = 2**13

# Points are buffered and downsampled as arrays of these dtypes: 36 bytes per row, regardless of the size of the key
# that ``group`` encodes. The arrays are replaced one at a time to avoid holding a second copy of all of them.
_ARRAY_TYPES = {
    "group": np.int32,
    "score": float,
    "positive": float,
    "negative": float,
    "row_count": np.int64,
}


def downsample_points(
    points: pd.DataFrame, by: Sequence[str], size: int
) -> pd.DataFrame:
    """Downsample each group to at most ``size`` + 1 points. Groups with up to ``size`` distinct scores keep them all.

    Scores at which the cumulative weight crosses a threshold are preserved. Scores between two thresholds
    are merged into their weighted mean.
    """
    if points.empty:
        return points[[*by, "score", *SUM_COLUMNS]]
    return pd.concat(_downsample_batches([points], by, size), ignore_index=True)


def downsample_partitions(points: DataFrame, by: Sequence[str], size: int) -> DataFrame:
    """Downsample a histogram within each partition, so a later shuffle moves a bounded summary per task and group.

    Each task processes about a million rows at a time, so memory use does not grow with its input.
    """
    columns = points.columns

    def downsample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for first_batch in batches:
            for pdf in _downsample_batches(
                _take_chunk(chain([first_batch], batches)), by, size
            ):
                yield pdf[columns]

    return points.mapInPandas(downsample_partition, points.schema)


def roc_auc(summary: pd.DataFrame) -> float:
    """Compute one group's ROC AUC. Return 0 if it has no positives and 1 if it has only positives."""
    positive, negative = (
        summary.groupby("score")[["positive", "negative"]].sum().to_numpy().T
    )
    if not (positive.any() and negative.any()):
        return float(positive.any())
    return float(
        positive
        / positive.sum()
        @ ((negative.cumsum() - negative / 2) / negative.sum())
    )


def _take_chunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield batches until ``_ROWS_PER_CHUNK`` is reached, leaving the rest of ``batches`` unconsumed."""
    row_count = 0
    for batch in batches:
        yield batch
        row_count += len(batch)
        if row_count >= _ROWS_PER_CHUNK:
            return


def _downsample_batches(
    batches: Iterable[pd.DataFrame], by: Sequence[str], size: int
) -> Iterator[pd.DataFrame]:
    """Downsample all ``batches`` together and yield the result in frames of up to ``_ROWS_PER_FRAME`` rows."""
    keys, points = _as_arrays(batches, by)
    _sort_points(points)
    _merge(points, _change_mask(points["group"]) | _change_mask(points["score"]))
    is_bin_start = _bin_start_mask(points, size)
    if not is_bin_start.all():
        means = _mean_scores(points, np.flatnonzero(is_bin_start))
        _merge(points, is_bin_start)
        points["score"] = means
    for start in range(0, len(points["group"]), _ROWS_PER_FRAME):
        columns = {
            name: values[start : start + _ROWS_PER_FRAME].copy()
            for name, values in points.items()
        }
        yield keys.take(columns.pop("group")).reset_index(drop=True).assign(**columns)


def _as_arrays(
    batches: Iterable[pd.DataFrame], by: Sequence[str]
) -> tuple[pd.DataFrame, dict[str, np.ndarray]]:
    """Return the distinct group keys and the points as arrays, where ``group`` is a row position in the keys."""
    key_to_id = {}
    keys = []
    buffers = {name: bytearray() for name in _ARRAY_TYPES}
    for batch in batches:
        local_ids = (
            batch.groupby(list(by) or np.zeros(len(batch)), dropna=False, sort=False)
            .ngroup()
            .to_numpy()
        )
        distinct_keys = batch[list(by)].take(np.unique(local_ids, return_index=True)[1])
        seen_count = len(key_to_id)
        # NaN never compares equal, so normalize missing keys to None for the lookup.
        lookup_keys = np.where(distinct_keys.isna(), None, distinct_keys.astype(object))
        group_ids = np.array(
            [
                key_to_id.setdefault(tuple(key), len(key_to_id))
                for key in lookup_keys.tolist()
            ]
        )
        if len(key_to_id) > seen_count:
            keys.append(distinct_keys[group_ids >= seen_count])
        for name, dtype in _ARRAY_TYPES.items():
            buffers[name] += np.asarray(
                group_ids[local_ids] if name == "group" else batch[name], dtype
            ).tobytes()
    points = {
        name: np.frombuffer(buffers[name], dtype)
        for name, dtype in _ARRAY_TYPES.items()
    }
    return pd.concat(keys) if keys else pd.DataFrame(), points


def _sort_points(points: dict[str, np.ndarray]) -> None:
    """Sort ``points`` in place by group, then by descending score."""
    order = np.lexsort((-points["score"], points["group"]))
    for name in points:
        points[name] = points[name][order]


def _change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and every value that differs from the previous one."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return changes


def _merge(points: dict[str, np.ndarray], is_segment_start: np.ndarray) -> None:
    """Collapse each segment of ``points`` into its first point in place, summing ``SUM_COLUMNS``."""
    starts = np.flatnonzero(is_segment_start)
    for name in points:
        points[name] = (
            _segment_sums(points[name], starts)
            if name in SUM_COLUMNS
            else points[name][starts]
        )


def _bin_start_mask(points: dict[str, np.ndarray], size: int) -> np.ndarray:
    """Return a mask marking the first point of each bin. Groups of up to ``size`` points get one bin per point."""
    is_bin_start = np.ones(len(points["group"]), bool)
    group_offsets = np.append(
        np.flatnonzero(_change_mask(points["group"])), len(is_bin_start)
    )
    for group_index in np.flatnonzero(np.diff(group_offsets) > size):
        start, end = group_offsets[group_index : group_index + 2]
        thresholds_crossed = np.floor(
            size
            / 4
            * sum(
                _sqrt_cumulative_fractions(points[name][start:end])
                for name in ("positive", "negative")
            )
        )
        is_crossing = _change_mask(thresholds_crossed)
        is_crossing[0] = thresholds_crossed[0] > 0
        is_bin_start[start + 1 : end] = is_crossing[1:] | is_crossing[:-1]
    return is_bin_start


def _sqrt_cumulative_fractions(weights: np.ndarray) -> np.ndarray:
    """Return the square root of each cumulative weight fraction, or zeros if the total is zero or not finite."""
    cumulative = _group_by_segment(weights, [len(weights)]).cumsum().to_numpy()
    fractions = (
        cumulative / cumulative[-1]
        if 0 < cumulative[-1] < np.inf
        else np.zeros(len(weights))
    )
    return np.sqrt(fractions, out=fractions)


def _mean_scores(points: dict[str, np.ndarray], starts: np.ndarray) -> np.ndarray:
    """Compute the weighted mean score of each bin. Single-point bins keep their exact score."""
    contributions = points["positive"] + points["negative"]
    contributions /= np.repeat(
        _segment_sums(contributions, starts), np.diff(starts, append=len(contributions))
    )
    contributions *= points["score"]
    return _segment_sums(contributions, starts)


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``values`` from each start to the next.

    Rounding errors only accumulate over three or more terms, so only those segments use compensated summation.
    """
    sums = np.add.reduceat(values, starts)
    lengths = np.diff(starts, append=len(values))
    if (is_long := lengths > 2).any():
        sums[is_long] = _group_by_segment(
            values[np.repeat(is_long, lengths)], lengths[is_long]
        ).sum()
    return sums


def _group_by_segment(values: np.ndarray, lengths: Sequence[int]) -> SeriesGroupBy:
    """Group ``values`` into consecutive segments, to use the compensated summation of pandas' groupby."""
    codes = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    return pd.Series(values, copy=False).groupby(
        pd.Categorical.from_codes(codes, range(len(lengths))), observed=False
    )
