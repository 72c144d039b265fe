"""ALS half-step: solve the factors of one side (users or items) while holding the other side fixed.

Rating cells are partitioned into blocks once per side. Each half-step then needs one shuffle: every
fixed vector is sent to the blocks that contain one of its cells (the ``audience`` column), and each block
solves its own users or items. Hot users and items are salted across several blocks, each of which
computes partial sums of the normal equations; only those sums are merged.

For large matrices, blocks are assigned by locality partition (``<side>_home``), so each vector is sent to fewer blocks.
"""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions import ragged
from tastetrail.functions.hashing import hash_bucket
from tastetrail.functions.ridge import RidgeRows, solve_summaries
from tastetrail.operators.factor_model import AlsParams
from tastetrail.operators.homes import (
    HOME_CELLS,
    HOME_COLUMNS,
    with_locality_partitions,
)
from tastetrail.operators.skew import find_hot_keys, skew_safe_lookup_join
from tastetrail.workspace import (
    compute_block_count,
    repartition_by_block,
    materialize,
    materialize_as_parquet,
)

Side = Literal["user", "item"]
OTHER_SIDE: dict[Side, Side] = {"user": "item", "item": "user"}

# Upper bound on the average number of cells per block. A user or item with over a quarter of this is salted.
BLOCK_CELLS = 2_000_000
# With at least this many iterations, a second label propagation round saves more vectors than it shuffles cells.
LONG_RUN_ITERATIONS = 10
# Number of cells whose equations a task holds in memory at once.
_BATCH_CELLS = 1 << 16
_SOLUTION = "features array<double>, support double, sq_error double, penalty double"


class BlockedCells:
    """Rating cells with their user and item block assignments. The ``by`` columns distinguish multiple models.

    Existing locality partition columns are reused, so several fits can share that work. If ``only`` names a single side
    to solve, the other side needs neither locality partitions nor blocks.
    """

    def __init__(
        self,
        cells: DataFrame,
        params: AlsParams,
        by: Sequence[str] = (),
        block_cells: int = BLOCK_CELLS,
        only: Side | None = None,
    ):
        self.params, self.by = params, tuple(by)
        weight = params.cell_weight().alias("weight")
        locality_cols = [name for name in HOME_COLUMNS if name in cells.columns]
        self._cells = cells.select(
            *by, "user_id", "item_id", "rating", weight, *locality_cols
        )
        self._cells = (
            materialize_as_parquet(self._cells)
            if locality_cols
            else materialize(self._cells)
        )
        self._n_cells = self._cells.count()
        self.n_blocks = compute_block_count(
            cells.sparkSession, self._n_cells, block_cells
        )
        self.spread_sides: set[Side] = set()
        hot_key_threshold = max(block_cells // 4, 1)
        sides = [only] if only else list(OTHER_SIDE)
        if not locality_cols and self._n_cells > hot_key_threshold:
            update_order = sides * (
                2 if not only and params.iterations >= LONG_RUN_ITERATIONS else 1
            )
            self._cells = with_locality_partitions(
                self._cells,
                by,
                min(HOME_CELLS, max(hot_key_threshold // 10, 1)),
                update_order,
            )
        self.placed = (
            self._cells.selectExpr("*", f"int(NULL) AS {OTHER_SIDE[only]}_block")
            if only
            else self._cells
        )
        for side in sides:
            self._place(side, hot_key_threshold)

    def _place(self, side: Side, hot_key_threshold: int) -> None:
        keys = [*self.by, f"{side}_id"]
        n_salts = F.lit(1)
        if (
            self._n_cells > hot_key_threshold
            and (hot_keys := find_hot_keys(self._cells, keys, hot_key_threshold))
            is not None
        ):
            self.spread_sides.add(side)
            self.placed, n_salts = skew_safe_lookup_join(
                self.placed, hot_keys, keys, "left"
            ), F.coalesce("n_shares", n_salts)
        partition_cols = (
            [f"{side}_home"] if f"{side}_home" in self._cells.columns else keys
        )
        block = hash_bucket(self.n_blocks, *partition_cols) + hash_bucket(
            n_salts, f"{OTHER_SIDE[side]}_id", *keys
        )
        self.placed = self.placed.withColumns(
            {f"{side}_block": block % self.n_blocks, f"{side}_whole": n_salts == 1}
        )
        self.placed = self.placed.drop("n_shares")


class HalfStep:
    """Solver for the factors of ``side``. Use it as a context manager to keep its blocks cached between calls."""

    def __init__(self, blocked_cells: BlockedCells, side: Side):
        self._blocked, self._side = blocked_cells, side
        other_side = OTHER_SIDE[side]
        self._keys = [*blocked_cells.by, f"{side}_id"]
        self._fixed_keys = [*blocked_cells.by, f"{other_side}_id"]
        cells = blocked_cells.placed.withColumnsRenamed(
            {f"{side}_block": "block", f"{side}_whole": "whole"}
        )
        self._rows = (
            repartition_by_block(cells, blocked_cells.n_blocks)
            .groupBy("block", *self._keys, "whole")
            .agg(
                F.expr(
                    f"sort_array(collect_list(struct({other_side}_id, rating, weight, {other_side}_block))) AS cells"
                )
            )
            .selectExpr(
                "* EXCEPT (cells)",
                f"array_distinct(cells.{other_side}_block) AS audience",
                f"cells.{other_side}_id AS partners",
                "cells.rating AS ratings",
                "cells.weight AS weights",
            )
        )
        self._every_block = f"sequence(0, {blocked_cells.n_blocks - 1})"
        self._key_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in cells.select(*self._keys).dtypes
        )

    def __enter__(self) -> "HalfStep":
        self._rows.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._rows.unpersist()

    def means(self) -> DataFrame:
        """Return this side's ids with their ``mean_rating`` and destination blocks (``audience``), computed from the blocks."""
        sums = self._rows.selectExpr(
            *self._keys,
            "aggregate(ratings, 0D, (total, rating) -> total + rating) AS total",
            "size(ratings) AS n_cells",
            "if(whole, audience, NULL) AS audience",
        )
        if self._side in self._blocked.spread_sides:
            sums = sums.groupBy(*self._keys).agg(
                F.sum("total").alias("total"),
                F.sum("n_cells").alias("n_cells"),
                F.first("audience").alias("audience"),
            )
        dest_blocks_expr = f"coalesce(audience, {self._every_block}) AS audience"
        return sums.selectExpr(
            *self._keys, "total / n_cells AS mean_rating", dest_blocks_expr
        )

    def address(self, fixed_factors: DataFrame) -> DataFrame:
        """Add destination blocks (``audience``) to the other side's factors. Half-step results already include them."""
        dest_blocks = F.collect_set(f"{self._side}_block").alias("audience")
        routing_table = self._blocked.placed.groupBy(*self._fixed_keys).agg(dest_blocks)
        return fixed_factors.select(*self._fixed_keys, "features").join(
            routing_table, self._fixed_keys
        )

    def solve(self, fixed_factors: DataFrame) -> DataFrame:
        """Return this side's ids with ``features``, ``audience``, ``support``, ``sq_error`` and ``penalty``."""
        blocked_cells = self._blocked
        routed_factors = repartition_by_block(
            fixed_factors.selectExpr(
                "explode(audience) AS block", *self._fixed_keys, "features"
            ),
            blocked_cells.n_blocks,
        )
        keys = self._keys
        fixed_keys = self._fixed_keys
        params = blocked_cells.params
        solved = (
            self._rows.groupBy("block")
            .cogroup(routed_factors.groupBy("block"))
            .applyInArrow(
                lambda rows, vectors: _solve_block(
                    rows, vectors, keys, fixed_keys, params
                ),
                f"{self._key_schema}, audience array<int>, summary array<double>, {_SOLUTION}",
            )
        )
        if self._side not in blocked_cells.spread_sides:
            return solved.drop("summary")
        solved = materialize(solved)
        return (
            solved.filter("summary IS NULL")
            .drop("summary")
            .unionByName(self._solve_spread(solved))
        )

    def _solve_spread(self, block_results: DataFrame) -> DataFrame:
        """Merge the partial sums of each salted id and solve it. The resulting vector is routed to every block."""
        keys = self._keys

        @F.arrow_udf(_SOLUTION)
        def solve_udf(summaries: pa.Array) -> pa.Array:
            return pa.record_batch(
                _solve_from_summaries(ragged.to_matrix(summaries))
            ).to_struct_array()

        return (
            block_results.selectExpr(*keys, "posexplode(summary) AS (pos, term)")
            .groupBy(*keys, "pos")
            .agg(F.sum("term").alias("term"))
            .groupBy(*keys)
            .agg(F.expr("sort_array(collect_list(struct(pos, term))).term AS summary"))
            .withColumn("solution", solve_udf("summary"))
            .selectExpr(*keys, f"{self._every_block} AS audience", "solution.*")
        )


def _solve_block(
    rows: pa.Table,
    fixed_factors: pa.Table,
    keys: list[str],
    fixed_keys: list[str],
    params: AlsParams,
) -> pa.Table:
    """Solve one block. Salted rows, which hold only some of their id's cells, also return partial sums in ``summary``."""
    sizes = ragged.list_lengths(rows["partners"])
    factor_indices = ragged.find_indices(
        [
            *(np.repeat(rows[key].to_numpy(), sizes) for key in keys[:-1]),
            ragged.values(rows["partners"]),
        ],
        [fixed_factors[key].to_numpy() for key in fixed_keys],
    )
    if (factor_indices < 0).any():
        raise ValueError(f"a cell's {fixed_keys[-1]} has no fixed vector")
    vectors = ragged.to_matrix(fixed_factors["features"])
    offsets = np.append(0, np.cumsum(sizes))
    is_unsalted = rows["whole"].to_numpy()
    results = []
    for batch in ragged.batches(sizes + params.rank, _BATCH_CELLS):
        cell_slice = slice(offsets[batch.start], offsets[batch.stop])
        reg = rows["reg"][batch].to_numpy() if "reg" in keys else params.reg
        # Each batch copies its input vectors, so pass only the ones it references.
        encoded = pa.array(factor_indices[cell_slice]).dictionary_encode()
        ratings = ragged.values(rows["ratings"][batch])
        weights = ragged.values(rows["weights"][batch])
        equations = RidgeRows(
            sizes[batch], encoded.indices.to_numpy(), ratings, weights
        )
        summaries = equations.summaries(vectors[encoded.dictionary.to_numpy()], reg)
        partial_sums = ragged.from_matrix(summaries).take(
            pa.array(np.arange(len(summaries)), mask=is_unsalted[batch])
        )
        passthrough_cols = {name: rows[name][batch] for name in (*keys, "audience")}
        results.append(
            pa.table(
                {
                    **passthrough_cols,
                    "summary": partial_sums,
                    **_solve_from_summaries(summaries),
                }
            )
        )
    return pa.concat_tables(results)


def _solve_from_summaries(summaries: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
    vectors, sq_error, penalty = solve_summaries(summaries)
    return {
        "features": ragged.from_matrix(vectors),
        "support": summaries[:, 0],
        "sq_error": sq_error,
        "penalty": penalty,
    }
