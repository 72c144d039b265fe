"""Tests for the recommenders that use no factor model, against brute-force all-pairs references."""

import math
import re

import pyarrow.parquet as pq

from tastetrail.operators import item_neighbors
from tests.brute_force import edit_distance, group_by_key, mean
from tests.compare import assert_rows_equal, collect_rows
from tests.faults import get_shuffle_write_bytes


def cosine_similarity(left, right):
    norms = math.hypot(*left.values()), math.hypot(*right.values())
    return (
        sum(x * right.get(key, 0) for key, x in left.items()) / math.prod(norms)
        if min(norms) >= 1e-6
        else 0
    )


def compute_weighted_predictions(split, vectors, similarity_threshold):
    """Yield ``(user, item, rating, neighbour count, prediction)`` for each test cell."""
    ratings_by_user = group_by_key(
        (user, (item, rating)) for (user, item), rating in split.cells.items()
    )
    for (user, item), rating in split.test_cells.items():
        neighbors = [
            (w, r)
            for rated_item, r in ratings_by_user.get(user, [])
            if (w := cosine_similarity(vectors[item], vectors[rated_item]))
            > similarity_threshold
        ]
        yield user, item, rating, len(neighbors), (
            sum(w * r for w, r in neighbors) / sum(w for w, _ in neighbors)
            if neighbors
            else None
        )


def test_pairs_are_shuffled_only_for_items_exceeding_block_limit(spark, monkeypatch):
    ratings_df = spark.range(8000).selectExpr(
        "id % 40 AS user_id", "id div 40 AS item_id", "3 + sin(id * id) AS rating"
    )
    ratings_df = ratings_df.filter("item_id > 3 * user_id")
    requests_df = ratings_df.filter("(user_id + item_id) % 4 = 0")
    train_df = ratings_df.filter("(user_id + item_id) % 4 > 0")
    bytes_before = get_shuffle_write_bytes(spark)
    blocked_predictions = collect_rows(
        item_neighbors.predict_item_based(requests_df, train_df)
    )
    bytes_after_blocked = get_shuffle_write_bytes(spark)
    monkeypatch.setattr(item_neighbors, "BLOCK_PAIRS", 1000)
    assert_rows_equal(
        item_neighbors.predict_item_based(requests_df, train_df), blocked_predictions
    )
    assert (
        bytes_after_blocked - bytes_before
        < (get_shuffle_write_bytes(spark) - bytes_after_blocked) / 2
    )
