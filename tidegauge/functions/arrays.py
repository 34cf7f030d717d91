"""Vectorized conversion of list columns between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def flatten_values(list_array: pa.Array) -> np.ndarray:
    """Flatten a (nested) list column to a 1-D array, preserving order. Null elements become NaN."""
    while pa.types.is_list(list_array.type):
        list_array = list_array.flatten()
    return list_array.to_numpy(zero_copy_only=False)


def list_lengths(list_array: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return list_array.value_lengths().fill_null(0).to_numpy()


def to_list_array(values: np.ndarray) -> pa.Array:
    """Convert to an Arrow column with rows along axis 0 and one list level per further axis. NaN becomes null."""
    column = pa.array(values.ravel(), from_pandas=True)
    for width in reversed(values.shape[1:]):
        column = split_by_lengths(column, np.full(len(column) // width, width))
    return column


def to_struct_array(arrays: NamedTuple) -> pa.Array:
    """Convert a named tuple of arrays to a struct column with one field per array."""
    return pa.StructArray.from_arrays(
        [to_list_array(array) for array in arrays], arrays._fields
    )


def split_by_lengths(items: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split ``items`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def iter_list_positions(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over concatenated lists in lockstep, so that a recurrence can be vectorized across them.

    Step ``i`` yields the indices of the lists that have an ``i``-th item and the flat offsets of those items.
    """
    starts = np.cumsum(lengths) - lengths
    list_indices = np.arange(len(lengths))
    for step in range(lengths.max(initial=0)):
        list_indices = list_indices[lengths[list_indices] > step]
        yield list_indices, starts[list_indices] + step


def densify_histories(day_lags: pa.Array, values: pa.Array, n_days: int) -> np.ndarray:
    """Expand sparse histories to a dense (rows, days, series) array, oldest day first, with NaN for gaps.

    ``day_lags`` counts days back from the last day. ``values`` holds all series for each lag in turn.
    """
    row_indices = np.repeat(np.arange(len(day_lags)), list_lengths(day_lags))
    observations = flatten_values(values).reshape(len(row_indices), -1)
    dense = np.full((len(day_lags), n_days, observations.shape[1]), np.nan)
    dense[row_indices, n_days - 1 - flatten_values(day_lags)] = observations
    return dense


def chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``chunk_size`` items that cover ``length`` items."""
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))
