"""Test that peak memory per task stays low when processing many rows."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tastetrail.functions import ragged
from tastetrail.functions.ridge import RidgeRows, solve_summaries
from tastetrail.operators import half_steps
from tastetrail.operators.factor_model import MEAN_START


def test_ridge_solve_does_not_materialize_all_normal_equations_at_once():
    rng = np.random.default_rng(0)
    n_rows = 50_000
    cells_per_row = 8
    rank = 12
    factor_indices = rng.integers(0, 100, n_rows * cells_per_row)
    ratings = rng.uniform(0.5, 5, n_rows * cells_per_row)
    rows = RidgeRows(
        np.full(n_rows, cells_per_row), factor_indices, ratings, np.ones(len(ratings))
    )
    fixed_factors = rng.random((100, rank))
    tracemalloc.start()
    try:
        solved_factors = rows.solve(fixed_factors, 0.1)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < rank * solved_factors.nbytes / 2
    np.testing.assert_allclose(
        solved_factors,
        solve_summaries(rows.summaries(fixed_factors, 0.1))[0],
        atol=1e-10,
    )


def test_solve_block_does_not_copy_entire_input(monkeypatch):
    rng, shape = np.random.default_rng(0), (2000, 200)
    cell_columns = {
        "partners": rng.integers(0, 100, shape),
        "ratings": rng.uniform(0.5, 5, shape),
        "weights": np.ones(shape),
    }
    user_columns = {
        "user_id": np.arange(2000),
        "whole": [True] * 2000,
        "audience": [[0]] * 2000,
    }
    table = pa.table(
        {
            **user_columns,
            **{
                name: ragged.from_matrix(values)
                for name, values in cell_columns.items()
            },
        }
    )
    chunked_table = pa.Table.from_batches(table.to_batches(300))
    item_factors = rng.random((100, MEAN_START.rank))
    factors_table = pa.table(
        {"item_id": np.arange(100), "features": ragged.from_matrix(item_factors)}
    )
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []

    def record_memory_and_solve(summaries):
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        return solve_summaries(summaries)

    monkeypatch.setattr(half_steps, "solve_summaries", record_memory_and_solve)
    result = half_steps._solve_block(
        chunked_table, factors_table, ["user_id"], ["item_id"], MEAN_START
    )
    assert max(allocated_bytes) < chunked_table.nbytes / 2
    ridge_rows = RidgeRows(
        np.full(*shape), *(values.ravel() for values in cell_columns.values())
    )
    np.testing.assert_allclose(
        ragged.to_matrix(result["features"]),
        ridge_rows.solve(item_factors, 0.1),
        atol=1e-10,
    )
