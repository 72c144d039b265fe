"""Tests for detecting hot keys: the few users and movies with very many ratings."""

from tastetrail.operators import skew
from tastetrail.operators.factor_model import MEAN_START
from tastetrail.operators.half_steps import BlockedCells
from tastetrail.workspace import materialize
from tests.faults import get_shuffle_write_bytes


def test_hot_ids_are_detected_without_shuffling_other_ids(spark):
    ids_df = spark.range(0, 100_000, 1, 4).selectExpr(
        "xxhash64(id) AS user_id", "if(id < 6000, -1, hash(id)) AS item_id"
    )
    cells_df = materialize(
        ids_df.selectExpr(
            "*",
            "3D AS rating",
            "hash(user_id) AS user_home",
            "hash(item_id) AS item_home",
        )
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert BlockedCells(cells_df, MEAN_START, block_cells=20_000).spread_sides == {
        "item"
    }
    assert get_shuffle_write_bytes(spark) - bytes_before < cells_df.count()


def test_keys_are_hot_only_above_threshold(spark):
    df = materialize(
        spark.range(1, 202).selectExpr("id AS key", "explode(sequence(1, id)) AS copy")
    )
    assert dict(skew.find_hot_keys(df, ["key"], 100).collect()) == {
        **dict.fromkeys(range(101, 201), 2),
        201: 3,
    }
    assert skew.find_hot_keys(df, ["key"], 201) is None
