"""NumPy helpers for ragged arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, end). A range with end <= start is empty."""
    lengths = np.maximum(ends - starts, 0)
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_numpy_rows(list_array: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow column of numeric lists to one NumPy array per row. Null lists become empty arrays."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    values = pc.list_flatten(list_array).to_numpy(zero_copy_only=False)
    return np.split(values, np.cumsum(lengths))[:-1]
