"""Sparse rating matrix operations. A *cell* is one matrix entry: a user's mean rating of an item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.operators.ordering import build_dense_index
from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.operators.splits import TEST, TRAIN
from tastetrail.workspace import materialize

STACK_SIDES_EXPR = "stack(2, 'user', user_id, 'item', item_id) AS (side, id)"


def aggregate_rating_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings to ``(user_id, item_id, rating, n_ratings)``. Duplicates are combined map-side before the shuffle."""
    return ratings.groupBy("user_id", "item_id").agg(
        F.avg("rating").alias("rating"), F.count("*").alias("n_ratings")
    )


def with_matrix_indices(cells: DataFrame) -> DataFrame:
    """Add ``row_index`` (item) and ``col_index`` (user) as contiguous zero-based indices in id order."""
    cells = materialize(cells)
    with_row_index = skew_safe_lookup_join(
        cells, build_dense_index(cells, "item_id", "row_index"), "item_id"
    )
    return skew_safe_lookup_join(
        with_row_index, build_dense_index(cells, "user_id", "col_index"), "user_id"
    )


def align_matrices(split_ratings: DataFrame) -> DataFrame:
    """Align train and test ratings on the same cells, filling missing ratings with 0 and adding a 0/1 mask per split."""
    means = [
        F.expr(
            f"coalesce(avg(rating) FILTER (WHERE split = '{split}'), 0) AS {split}_rating"
        )
        for split in (TRAIN, TEST)
    ]
    masks = [f"int({split}_rating > 0) AS {split}_mask" for split in (TRAIN, TEST)]
    return (
        split_ratings.groupBy("item_id", "user_id").agg(*means).selectExpr("*", *masks)
    )


def support_and_means(aligned_cells: DataFrame) -> DataFrame:
    """Return each user's and item's train cell count, ``support`` (that count, at least 1) and mean train rating (0 if none)."""
    return (
        aligned_cells.selectExpr(STACK_SIDES_EXPR, "train_rating", "train_mask")
        .groupBy("side", "id")
        .agg(F.sum("train_mask").alias("n_cells"), F.sum("train_rating").alias("total"))
        .withColumn("support", F.greatest("n_cells", F.lit(1)))
        .selectExpr(
            "side", "id", "n_cells", "support", "total / support AS mean_rating"
        )
    )
