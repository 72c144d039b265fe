"""Tests for pairs that are accepted as neighbours without computing their edit distance."""

from itertools import product

from tastetrail.operators.similarity import (
    generate_candidate_pairs,
    find_neighbor_pairs,
)
from tastetrail.workspace import materialize
from tests.compare import assert_rows_equal, collect_rows


def create_sequences_df(spark, histories):
    rows = [(user, list(items), len(items)) for user, items in enumerate(histories)]
    return materialize(
        spark.createDataFrame(
            rows, "user_id bigint, items array<bigint>, n_items bigint"
        )
    )


def test_repetitive_and_short_sequences_sharing_item_are_proven_neighbors(spark):
    sequences_df = create_sequences_df(
        spark, [[7] * 50 + [8, 9] + [7] * 50, [1, 2, 7, 3, 4]]
    )
    assert_rows_equal(
        generate_candidate_pairs(sequences_df).select("proven"), [(True,)]
    )


def test_neighbor_pairs_match_levenshtein_for_all_short_sequences(spark):
    sequences_df = create_sequences_df(
        spark, [items for n in range(1, 6) for items in product(range(3), repeat=n)]
    )
    strings_df = sequences_df.selectExpr(
        "user_id", "array_join(items, '') AS text"
    ).coalesce(2)
    pairs_df = (
        strings_df.toDF("user_a", "a")
        .crossJoin(strings_df.toDF("user_b", "b"))
        .filter("user_a < user_b")
    )
    expected_df = pairs_df.filter(
        "levenshtein(a, b) < greatest(length(a), length(b))"
    ).select("user_a", "user_b")
    assert sorted(collect_rows(find_neighbor_pairs(sequences_df))) == sorted(
        collect_rows(expected_df)
    )
