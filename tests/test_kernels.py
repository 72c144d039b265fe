"""Tests for the executor-side NumPy kernels against reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastetrail.functions import edit_distance, ragged, run_distance
from tastetrail.functions.ridge import RidgeRows, solve_summaries
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.faults import spy_on

ITEMS = st.sampled_from([0, 1, 2, -1, 2**40, 2**40 + 2**32])
# Lengths around the 64-bit word size expose carry propagation bugs.
SEQUENCES = st.sampled_from([0, 1, 2, 7, 63, 64, 65, 129]).flatmap(
    lambda n: st.lists(ITEMS, min_size=n, max_size=n)
)


def compute_distances(pairs, variant):
    sequences = pa.array(
        [items for pair in pairs for items in pair], pa.list_(pa.int64())
    )
    left = 2 * np.arange(len(pairs))
    return edit_distance.compute_pair_distances(
        sequences, left, left + 1, variant
    ).tolist()


def test_edit_distance_column_returns_known_values(spark):
    cases = [
        ([1, 2, 3], [1, 2, 3], 0, 0),
        ([1, 2, 3], [1, 3], 1, 1),
        ([1, 2], [2, 1], 2, 2),
        ([1, 2, 3], [], 3, 3),
        ([], [], 0, 0),
        ([1, 23], [12, 3], 2, 2),
        ([44], [300], 1, 1),
        ([1, 2, 3, 4, 5], [3, 4, 5, 6, 7], 4, 5),
        ([3, 4, 5, 6, 7], [1, 2, 3, 4, 5], 4, 4),
        (None, [1], None, None),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], "a array<long>, b array<int>"
    )
    distance_cols = {
        variant: edit_distance.edit_distance("a", "b", variant)
        for variant in ("exact", "single_pass")
    }
    assert_rows_equal(pairs_df.withColumns(distance_cols), cases)


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), max_size=5))
def test_distances_match_brute_force(pairs):
    exact = compute_distances(pairs, "exact")
    single_pass = compute_distances(pairs, "single_pass")
    assert exact == [brute_force.edit_distance(*pair) for pair in pairs]
    assert single_pass == [
        brute_force.edit_distance(*pair, single_pass=True) for pair in pairs
    ]
    assert all(
        approx_dist >= exact_dist for approx_dist, exact_dist in zip(single_pass, exact)
    )


@pytest.mark.parametrize("variant", ["exact", "single_pass"])
@pytest.mark.parametrize("n_items", [126, 127, 128, 254, 255, 256, 257])
def test_distances_at_8_bit_limits_and_across_batches(monkeypatch, variant, n_items):
    monkeypatch.setattr(edit_distance, "BATCH_ENTRIES", 300)
    items = list(range(n_items))
    pairs = [
        (items, items),
        (items, items[::-1]),
        (items[5:], items[:-9]),
        (items[-1:], items),
    ]
    assert compute_distances(pairs, variant) == [
        brute_force.edit_distance(*pair, variant != "exact") for pair in pairs
    ]


@pytest.mark.parametrize("variant", ["exact", "single_pass"])
@pytest.mark.parametrize("room", [300, 10**6])
def test_skipping_unmatched_segments_preserves_distances(monkeypatch, variant, room):
    monkeypatch.setattr(edit_distance, "VERY_LONG", 5)
    monkeypatch.setattr(edit_distance, "MAX_COPIED_ENTRIES", room)
    rng = np.random.default_rng(4)
    sequences = [
        rng.integers(60, size=n).tolist()
        for n in (0, 1, 2, 3, 4, 6, 9, 30, 80, 150) * 3
    ]
    left, right = np.divmod(np.arange(len(sequences) ** 2), len(sequences))
    actual = edit_distance.compute_pair_distances(
        pa.array(sequences), left, right, variant
    )
    expected = [
        brute_force.edit_distance(a, b, variant != "exact")
        for a in sequences
        for b in sequences
    ]
    assert actual.tolist() == expected


@pytest.mark.parametrize("rank", [1, 3, 12])
def test_ridge_rows_treat_weights_as_repeated_observations(rank):
    rng = np.random.default_rng(rank)
    sizes = np.array([1, 2, 9, 11, 12, 13, 17, 1, 300])
    fixed_factors = rng.normal(size=(50, rank))
    col_indices = rng.integers(50, size=sizes.sum())
    ratings = rng.uniform(0.5, 5, sizes.sum())
    weights = rng.integers(1, 4, sizes.sum())
    cells = zip(np.repeat(np.arange(len(sizes)), sizes), col_indices, ratings)
    observations = [cell for cell, weight in zip(cells, weights) for _ in range(weight)]
    expected = np.array(
        list(brute_force.solve_factors(observations, fixed_factors, 0.3).values())
    )

    ridge_rows = RidgeRows(sizes, col_indices, ratings, weights.astype(float))
    vectors, sq_error, penalty = solve_summaries(
        ridge_rows.summaries(fixed_factors, 0.3)
    )
    assert ridge_rows.solve(fixed_factors, 0.3) == pytest.approx(
        expected
    ) and vectors == pytest.approx(expected)
    assert sq_error.sum() == pytest.approx(
        sum(
            (r - expected[row] @ fixed_factors[col]) ** 2
            for row, col, r in observations
        )
    )
    assert penalty.sum() == pytest.approx(
        sum(
            0.3 * sum(expected[row] ** 2 + fixed_factors[col] ** 2)
            for row, col, _ in observations
        )
    )


def test_find_indices_supports_composite_keys():
    known_keys = [np.array([1, 1, 2**40]), np.array([5, 6, 5])]
    assert ragged.find_indices(
        [np.array([2**40, 1, 2**40]), np.array([5, 6, 6])], known_keys
    ).tolist() == [2, 1, -1]


def make_repetitive_sequences(rng, n_sequences, run_length_limit):
    """Generate sequences with runs of a few repeated movies, interleaved with single ratings of other movies."""
    sequences = []
    for _ in range(n_sequences):
        items = rng.choice(
            [0, 0, 0, 0, 1, *rng.integers(2, 12, 3)], rng.integers(1, 12)
        )
        sequences.append(
            np.repeat(
                items,
                np.where(items < 2, rng.integers(1, run_length_limit, len(items)), 1),
            ).tolist()
        )
    return sequences


def test_run_length_distances_match_dp_table_distances(monkeypatch):
    sequences = pa.array(make_repetitive_sequences(np.random.default_rng(0), 90, 7))
    left, right = np.triu_indices(len(sequences))
    expected = edit_distance.compute_pair_distances(sequences, left, right, "exact")
    monkeypatch.setattr(edit_distance, "REPETITIVE_LENGTH", 1)
    monkeypatch.setattr(edit_distance, "REPETITIVE_RUN", 1)
    for cells_per_step in (1e-4, 4):
        monkeypatch.setattr(run_distance, "_CELLS_PER_STEP", cells_per_step)
        assert (
            edit_distance.compute_pair_distances(sequences, left, right, "exact")
            == expected
        ).all()


def test_repetitive_sequences_skip_dp_table():
    sequences = [
        [0] * (900 + 50 * user) + [user, 99] + [0] * 3000 + [-user]
        for user in range(1, 9)
    ]
    left, right = np.triu_indices(len(sequences), 1)
    with spy_on(edit_distance, "_levenshtein") as spy:
        actual = edit_distance.compute_pair_distances(
            pa.array(sequences), left, right, "exact"
        )
    assert (actual == 50 * (right - left) + 2).all() and not spy.called
