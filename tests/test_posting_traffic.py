"""Tests for how often the neighbour search shuffles postings (one row per user and movie)."""

from itertools import combinations

from pyspark.sql import functions as F

from tastetrail.operators.similarity import (
    generate_candidate_pairs,
    build_item_postings,
)
from tastetrail.operators.skew import self_join_postings
from tastetrail.workspace import materialize


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
        .splitlines()
    )


def make_sequences(spark, n_users):
    columns = "id AS user_id", "array(7L, 100 + id, 7L) AS items", "3L AS n_items"
    return materialize(spark.range(n_users).selectExpr(*columns))


def test_tiled_self_join_emits_each_user_pair_once(spark):
    postings_df = spark.range(30).selectExpr(
        "id AS user_id", "7 AS item_id", "30 AS n_users"
    )
    pairs_df = self_join_postings(
        materialize(postings_df), "item_id", F.lit(True), tile_users=8
    ).select("a.user_id", "b.user_id")
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == list(
        combinations(range(30), 2)
    )


def test_both_sides_of_self_join_share_one_shuffle(spark):
    plan = get_final_plan(
        generate_candidate_pairs(make_sequences(spark, 30), tile_users=8)
    )
    assert (
        len(
            [
                line
                for line in plan
                if "Exchange hashpartitioning(" in line and "_row" in line
            ]
        )
        == 1
    )


def test_users_sharing_many_rare_items_are_joined_in_one_partition(spark):
    sequences_df = spark.range(20).selectExpr(
        "id AS user_id", "sequence(id div 2, 299, 10) AS items", "30L AS n_items"
    )
    pairs_df = self_join_postings(
        build_item_postings(materialize(sequences_df)), "item_id", F.lit(True)
    )
    pair_partitions = pairs_df.select(
        "a.user_id", "b.user_id", F.spark_partition_id()
    ).collect()
    assert (len(pair_partitions), len(set(pair_partitions))) == (300, 10)


def test_postings_are_aggregated_without_user_item_shuffle(spark):
    postings_df = build_item_postings(make_sequences(spark, 3))
    assert not [
        line
        for line in get_final_plan(postings_df)
        if "hashpartitioning(user_id" in line and "item_id" in line
    ]
    actual_df = postings_df.filter("user_id = 1").select(
        "item_id", "first", "last", "copies", "n_users", "reach"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (7, 0, 2, 2, 3, 2),
        (101, 1, 1, 1, 1, 3),
    ]
