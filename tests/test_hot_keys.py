"""Tests that a hot key is spread across tasks and does not change results."""

import random

import pytest
from pyspark.sql import functions as F

from tastetrail.operators import ordering, sequences, skew, splits
from tastetrail.sources.store import SCHEMAS
from tests.brute_force import Rating, Split
from tests.compare import assert_rows_equal


@pytest.fixture(autouse=True)
def cluster_like(configure):
    """Make small tables behave like large ones: disable broadcasts and coalescing, and lower the skew threshold."""
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )


def make_skewed_df(spark, n_rows, id_col="id"):
    return spark.range(n_rows, numPartitions=16).selectExpr(
        f"id AS {id_col}", "if(id % 2 = 0, -1, id) AS key"
    )


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_lookup_join_with_aggregate_splits_hot_key(spark):
    df = make_skewed_df(spark, 100_000).withColumn("payload", F.xxhash64("id"))
    joined_df = skew.skew_safe_lookup_join(df, df.groupBy("key").count(), "key").filter(
        "payload != count"
    )
    assert largest_partition_fraction(joined_df) < 0.1


@pytest.mark.parametrize(
    "n_rows, width, is_sent",
    [(0, 1, True), (100, 1, True), (101, 1, False), (40, 2**20, False)],
)
def test_broadcast_respects_row_and_byte_limits(
    spark, configure, monkeypatch, capsys, n_rows, width, is_sent
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    lookup_df = spark.range(n_rows).selectExpr(
        "id AS key", f"repeat('x', {width}) AS name"
    )
    make_skewed_df(spark, 100).join(
        skew.broadcast_if_small(lookup_df), "key", "left"
    ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_sent


def test_many_to_many_join_spreads_key_skewed_on_both_sides(spark):
    left_df = make_skewed_df(spark, 400, "asker")
    right_df = make_skewed_df(spark, 300)
    joined_df = skew.many_to_many_skew_join(left_df, right_df, "key", piece_rows=16)
    assert largest_partition_fraction(joined_df) < 0.2
    assert_rows_equal(joined_df, left_df.join(right_df, "key").collect())


def test_unmatched_hot_key_is_excluded_from_tiles(spark):
    _, right_df, tile_key = skew.cut_into_tiles(
        make_skewed_df(spark, 400).filter("key > 0"),
        make_skewed_df(spark, 300),
        "key",
        piece_rows=16,
    )
    assert [row["count"] for row in right_df.groupBy(tile_key).count().collect()] == [
        1
    ] * 150


def test_top_k_per_key_applies_partial_limit_before_shuffle(spark, capsys):
    skew.top_k_per_key(make_skewed_df(spark, 100), ["key"], ["id"], 3).explain()
    assert "Partial" in capsys.readouterr().out


def test_row_index_spreads_duplicate_rows_across_partitions(spark):
    indexed_df = ordering.add_row_index(
        make_skewed_df(spark, 4000).drop("id"), ["key"], "number"
    )
    assert largest_partition_fraction(indexed_df) < 0.15
    assert_rows_equal(
        indexed_df, zip([-1] * 2000 + list(range(1, 4000, 2)), range(4000))
    )


@pytest.mark.parametrize("run_rows", [1, 4])
def test_previous_value_crosses_chunk_boundaries(spark, run_rows):
    df = spark.range(30).selectExpr("id", "id div 7 AS key", "10 * id AS value")
    expected = [(n, n // 7, 10 * n, 10 * (n - 1) if n % 7 else None) for n in range(30)]
    assert_rows_equal(
        ordering.add_previous_value(df, "id", "key", "value", run_rows), expected
    )


@pytest.fixture(scope="module")
def ratings():
    """Ratings in which half of the rows are duplicates of a single rating."""
    rng = random.Random(5)
    rows = [
        Rating(
            rng.randrange(20),
            rng.randrange(9),
            rng.randrange(1, 6) * 1.0,
            rng.randrange(9),
        )
        for _ in range(501)
    ]
    return rng.sample(rows + [Rating(3, 3, 3.0, 7)] * 500, 1001)


@pytest.mark.parametrize(
    "split, expected",
    [(splits.exact_split, Split.exact), (splits.temporal_split, Split.temporal)],
)
def test_splits_divide_duplicate_rows_between_train_and_test(
    spark, ratings, split, expected
):
    train_df, test_df = splits.split_by_label(
        split(spark.createDataFrame(ratings, SCHEMAS["ratings"]).repartition(7))
    )
    assert_rows_equal(train_df, expected(ratings).train)
    assert_rows_equal(test_df, expected(ratings).test)


def test_event_positions_for_hot_user(spark, ratings):
    positions_df = sequences.add_event_positions(
        spark.createDataFrame(ratings, SCHEMAS["ratings"])
    ).filter("user_id = 3")
    user_events = sorted(
        (row.ts, row.item, row.rating) for row in ratings if row.user == 3
    )
    assert_rows_equal(
        positions_df.select("pos", "ts", "item_id", "rating"),
        [(pos, *row) for pos, row in enumerate(user_events, 1)],
    )
