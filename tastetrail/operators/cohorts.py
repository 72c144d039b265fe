"""Build cohorts: the users whose ratings are used to train a *target* user's own model.

A *member* table has one ``(target_id, user_id)`` row for each user in each target's cohort. Its packed form has
``(user_id, targets)`` rows instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions import sparse_rows
from tastetrail.functions.edit_distance import Variant
from tastetrail.functions.hashing import hash_bucket
from tastetrail.operators.ordering import add_position_within_key
from tastetrail.operators.packs import pack_rows
from tastetrail.operators.sequences import build_user_sequences
from tastetrail.operators.similarity import (
    to_directed_edges,
    find_neighbor_pairs,
    similarity_join,
)
from tastetrail.operators.skew import (
    many_to_many_skew_join,
    skew_safe_lookup_join,
    route_to_blocks,
)
from tastetrail.operators.splits import TrainTestSplit
from tastetrail.workspace import (
    repartition_by_block,
    materialize,
    materialize_as_parquet,
    get_compute_heavy_partitions,
)

# Upper bound on the average number of matrix cells per block. Larger matrices are not built within a single task.
BLOCK_CELLS = 500_000


def build_cohort_members(
    train: DataFrame, min_similarity: float = 0.0, variant: Variant = "exact"
) -> DataFrame:
    """Build and materialise the member table, where each cohort consists of a user and their neighbours."""
    sequences = materialize(build_user_sequences(train))
    if min_similarity == 0 and variant == "exact":
        return materialize(
            with_self_membership(
                to_directed_edges(find_neighbor_pairs(sequences)), sequences
            )
        )
    edges = similarity_join(sequences, min_similarity, variant)
    return materialize(edges.selectExpr("target_id", "neighbor_id AS user_id"))


def with_self_membership(neighbors: DataFrame, users: DataFrame) -> DataFrame:
    """Build a member table from ``(target_id, neighbor_id)`` edges plus a self-edge for each of the distinct ``users``."""
    self_edges = users.selectExpr("user_id AS target_id", "user_id")
    return neighbors.selectExpr("target_id", "neighbor_id AS user_id").unionByName(
        self_edges
    )


def pack_members(members: DataFrame) -> DataFrame:
    """Pack each user's ``targets`` into arrays and materialise the result for joins on ``user_id``."""
    return pack_rows(members, "user_id", "targets", ["target_id"])


def unpack_members(members: DataFrame) -> DataFrame:
    """Explode a member table to one row per member if it is packed, preserving other columns."""
    if "targets" not in members.columns:
        return members
    return members.selectExpr(
        "explode(targets.target_id) AS target_id", "* EXCEPT (targets)"
    )


def join_cohort_ratings(members: DataFrame, train: DataFrame) -> DataFrame:
    """Join each member row to all ``train`` rows of its user, fully expanding every cohort.

    Packed members produce packed ``(targets, rows)`` output, which :mod:`tastetrail.sources.tiles` expands.
    """
    if "targets" not in members.columns:
        return many_to_many_skew_join(members, train, "user_id")
    packed_ratings = pack_rows(train, "user_id", "rows", train.columns)
    return many_to_many_skew_join(
        members, packed_ratings, "user_id", piece_rows=1
    ).select("targets", "rows")


def build_matrix_columns(members: DataFrame) -> DataFrame:
    """Return ``(target_id, index, user_id)``, indexing the users of each target's matrix from 0 in id order."""
    return add_position_within_key(members, "target_id", ["user_id"]).selectExpr(
        "target_id", "pos - 1 AS index", "user_id"
    )


def build_matrix_rows(
    matrix_columns: DataFrame, train_cells: DataFrame, test_cells: DataFrame
) -> DataFrame:
    """Build each target's matrix from its cohort's train cells and its own test cells, with one sparse row per item.

    ``row_index`` numbers the items from 0 in id order. Each row stores its train cells in ``col_indices`` and
    ``train_ratings``. ``test_rating`` is the value for ``target_column``, or 0 if there is no test cell.

    Overlapping matrices tend to be assigned to the same block, so each user's cells are shuffled once per block and
    expanded only in the output. Matrices too large for a block are built cell by cell. All inputs should be materialised.
    """
    held_out = test_cells.selectExpr("user_id AS target_id", "item_id", "rating")
    matrix_sizes = (
        skew_safe_lookup_join(
            matrix_columns, train_cells.groupBy("user_id").count(), "user_id", "left"
        )
        .groupBy("target_id")
        .agg(
            F.expr("sum(count) AS n_train"),
            F.expr("min(xxhash64(user_id)) AS anchor"),
            F.expr("bool_or(user_id = target_id) AS has_column"),
        )
        .filter("has_column")
        .join(held_out.groupBy("target_id").count(), "target_id", "left")
        .selectExpr(
            "target_id",
            "anchor",
            "greatest(nvl(n_train, 0) + nvl(count, 0), 1) AS size",
        )
    )
    block_assignments, n_blocks, oversized_targets = route_to_blocks(
        matrix_sizes, "target_id", BLOCK_CELLS
    )
    rows = _build_rows_by_block(
        *(
            skew_safe_lookup_join(df, block_assignments, "target_id")
            for df in (matrix_columns, held_out)
        ),
        train_cells,
        n_blocks,
    )
    if oversized_targets is None:
        return rows
    return rows.unionByName(
        _build_rows_by_cell(
            skew_safe_lookup_join(
                matrix_columns, oversized_targets, "target_id", "left_semi"
            ),
            train_cells,
            test_cells,
        )
    )


def _build_rows_by_block(
    matrix_columns: DataFrame,
    held_out: DataFrame,
    train_cells: DataFrame,
    n_blocks: int,
) -> DataFrame:
    """Build the rows of the matrices whose ``matrix_columns`` and ``held_out`` cells have been assigned a ``block``."""
    user_memberships = (
        matrix_columns.repartition(
            get_compute_heavy_partitions(matrix_columns.sparkSession),
            "block",
            "user_id",
        )
        .groupBy("block", "user_id")
        .agg(F.expr("collect_list(struct(target_id, index)) AS uses"))
        .selectExpr(
            "block", "user_id", "uses.target_id AS targets", "uses.index AS indices"
        )
    )
    # Filter first: users whose cells exceed the block size are in none of these matrices and must not be collected.
    user_ratings = (
        skew_safe_lookup_join(
            train_cells,
            matrix_columns.select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
        .groupBy("user_id")
        .agg(F.expr("collect_list(struct(item_id, rating)) AS cells"))
        .selectExpr("user_id", "cells.item_id AS items", "cells.rating AS ratings")
    )
    return (
        repartition_by_block(
            skew_safe_lookup_join(user_memberships, user_ratings, "user_id", "left"),
            n_blocks,
        )
        .groupBy("block")
        .cogroup(repartition_by_block(held_out, n_blocks).groupBy("block"))
        .applyInArrow(sparse_rows.transpose_block, sparse_rows.SCHEMA)
    )


def _build_rows_by_cell(
    matrix_columns: DataFrame, train_cells: DataFrame, test_cells: DataFrame
) -> DataFrame:
    train_entries = many_to_many_skew_join(
        matrix_columns, train_cells, "user_id"
    ).selectExpr("target_id", "item_id", "struct(index, rating) AS cell")
    target_columns = matrix_columns.filter("user_id = target_id").selectExpr(
        "target_id", "index AS target_column"
    )
    held_out = test_cells.selectExpr(
        "user_id AS target_id", "item_id", "rating AS test_rating"
    )
    rows = (
        train_entries.unionByName(
            skew_safe_lookup_join(held_out, target_columns, "target_id", "left_semi"),
            allowMissingColumns=True,
        )
        .groupBy("target_id", "item_id")
        .agg(
            F.expr("sort_array(collect_list(cell)) AS cells"),
            F.expr("coalesce(max(test_rating), 0) AS test_rating"),
        )
        .selectExpr(
            "* EXCEPT (cells)",
            "cells.index AS col_indices",
            "cells.rating AS train_ratings",
        )
    )
    return skew_safe_lookup_join(
        add_position_within_key(materialize_as_parquet(rows), "target_id", ["item_id"]),
        target_columns,
        "target_id",
    ).selectExpr(
        "target_id",
        "item_id",
        "pos - 1 AS row_index",
        "col_indices",
        "train_ratings",
        "target_column",
        "test_rating",
    )


def get_target_holdout(split: TrainTestSplit) -> DataFrame:
    """Return the test rows of users who also have train rows. Per-target models can only be evaluated on these users."""
    return skew_safe_lookup_join(
        split.test, split.train.select("user_id").distinct(), "user_id", "left_semi"
    )


def to_target_requests(df: DataFrame) -> DataFrame:
    """Set ``target_id`` to ``user_id`` so that each row is scored by its own user's model."""
    return df.withColumn("target_id", F.col("user_id"))
