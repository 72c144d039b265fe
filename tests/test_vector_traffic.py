"""Test the shuffle volume of factor vectors and ratings during matrix factorization."""

from unittest.mock import patch

import pytest

from tastetrail.operators import homes
from tastetrail.operators.factor_model import MEAN_START, AlsParams
from tastetrail.operators.half_steps import OTHER_SIDE, BlockedCells, HalfStep
from tastetrail.workspace import materialize

# Small enough to trigger locality-aware block assignment, and large enough for a community to fit in one block.
BLOCK_CELLS = 40_000


@pytest.fixture(scope="module")
def circles(spark):
    """Return ratings for 60 communities of 20 users, where each user rates about 30% of the community's 40 movies."""
    candidates_df = spark.range(1200).selectExpr(
        "id AS user_id", "explode(sequence(0, 39)) AS movie"
    )
    rated_df = candidates_df.filter("pmod(xxhash64(user_id, movie), 10) < 3")
    columns = (
        "user_id",
        "user_id div 20 * 40 + movie AS item_id",
        "double(1 + user_id * movie % 5) AS rating",
    )
    return materialize(rated_df.selectExpr(*columns))


def test_longer_training_shuffles_fewer_vectors_per_iteration(circles):
    def count_shuffled_vectors(iterations):
        blocked_df = BlockedCells(
            circles, AlsParams(iterations=iterations), block_cells=BLOCK_CELLS
        ).placed
        counts_df = blocked_df.selectExpr(
            "count(DISTINCT user_id, item_block)", "count(DISTINCT item_id, user_block)"
        )
        return sum(counts_df.first())

    assert count_shuffled_vectors(50) < 0.9 * count_shuffled_vectors(5)


@pytest.mark.parametrize("side", list(OTHER_SIDE))
def test_single_half_step_assigns_blocks_for_solved_side_only(circles, side):
    id_col = f"{OTHER_SIDE[side]}_id"
    fixed_factors_df = (
        circles.select(id_col)
        .distinct()
        .selectExpr(id_col, f"array(1D, {id_col} % 7 / 7) AS features")
    )

    def solve_half_step(blocked_cells):
        step = HalfStep(blocked_cells, side)
        factor_rows = (
            step.solve(step.address(fixed_factors_df))
            .select(f"{side}_id", "features")
            .collect()
        )
        return [weight for _, features in sorted(factor_rows) for weight in features]

    with patch.object(homes, "_majority", wraps=homes._majority) as majority_spy:
        one_sided_cells = BlockedCells(
            circles, MEAN_START, block_cells=BLOCK_CELLS, only=side
        )
    assert majority_spy.call_count == 1
    assert solve_half_step(one_sided_cells) == pytest.approx(
        solve_half_step(BlockedCells(circles, MEAN_START)), abs=1e-10
    )
