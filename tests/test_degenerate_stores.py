"""Tests that jobs handle a store that is empty or has no training rows."""

import pytest

from tastetrail.jobs import all_jobs
from tests.compare import assert_rows_equal
from tests.made_up_store import write_store

EMPTY_ERROR_METRICS = (0, 0, None, None)
GRID = [
    (rank, reg, 0, None, (rank, reg) == (4, 1), None)
    for rank in (4, 12)
    for reg in (0.01, 0.1, 1.0)
]
MEASURES = ("user_ratings", "item_ratings", "gap_seconds")


@pytest.fixture(scope="module")
def empty_store(tmp_path_factory):
    return write_store(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize(
    "name, expected",
    [
        ("fallback_predictions", [(1, 4, None, None)]),
        ("als_wr_predictions", [(1, 4, 4.0, False, 0.0, 16.0)]),
        ("solve_item_factors", [(4, component, 0.0) for component in range(12)]),
        ("split_coverage", [("both_new", 1, 1, 1, 0)]),
        ("user_taste_clusters", [(1, 1, 1, 0.0)]),
    ],
)
def test_store_with_single_held_out_rating(spark, tmp_path, name, expected):
    assert_rows_equal(
        all_jobs()[name](spark, write_store(tmp_path, {"ratings": [(1, 4, 4.0, 9)]})),
        expected,
    )
