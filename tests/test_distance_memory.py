"""Tests for task memory usage when computing the edit distance between two long histories."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tastetrail.functions.edit_distance import compute_pair_distances


def test_edit_distance_uses_linear_memory_for_long_runs():
    sequences = pa.array(
        [[1] * 13_500 + [2] * 1500, [2] * 750 + [1] * 13_500 + [3] * 750]
    )
    tracemalloc.start()
    try:
        distances = compute_pair_distances(
            sequences, np.array([0]), np.array([1]), "exact"
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert distances.tolist() == [2250]
    assert peak_bytes < 100 * sequences.nbytes
