"""Helpers for handling Arrow list columns as flat NumPy arrays, so kernels avoid per-row loops."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def values(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a single array."""
    return pc.list_flatten(lists).to_numpy()


def to_matrix(lists: ArrowColumn) -> np.ndarray:
    """Convert one or more equal-length lists to the rows of a matrix."""
    return values(lists).reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments (the exclusive prefix sum of ``sizes``)."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` over all segments."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def batches(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split entries into contiguous slices that each cost at most ``budget``, excluding their last entry."""
    batch_starts = np.flatnonzero(np.diff(start_offsets(costs) // budget, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*batch_starts, len(costs)]))


def find_indices(
    queries: Sequence[np.ndarray], keys: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the index of each query in ``keys``, or -1 if not found. Supports composite keys, one array per column."""
    if len(keys) == 1:
        return (
            pc.index_in(pa.array(queries[0]), pa.array(keys[0]))
            .fill_null(-1)
            .to_numpy()
        )
    codes = np.int64(0)
    for column_pair in zip(keys, queries):
        encoded = pa.array(np.concatenate(column_pair)).dictionary_encode()
        codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
    return find_indices([codes[len(keys[0]) :]], [codes[: len(keys[0])]])


def find_indices_sorted(queries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Like :func:`find_indices`, but uses binary search on a single column of ``keys`` sorted in ascending order."""
    positions = keys.searchsorted(queries)
    return np.where(keys.take(positions, mode="clip") == queries, positions, -1)
