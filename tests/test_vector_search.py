"""Test pruned top-k search against brute force, using small tiers and clusters to exercise pruning."""

import numpy as np
import pytest

from tastetrail.operators import vector_search
from tastetrail.operators.factor_model import AlsParams, FactorModel
from tastetrail.workspace import materialize
from tests.brute_force import Model, group_by_key, mean
from tests.compare import assert_rows_equal, collect_rows

RANK, K = 4, 5


def create_vectors_df(spark, id_col, vectors):
    rows = [(vector_id, vector.tolist()) for vector_id, vector in vectors.items()]
    return materialize(
        spark.createDataFrame(rows, f"{id_col} long, features array<double>")
    )


@pytest.fixture(scope="module")
def vectors():
    """Return random factors, including duplicate items, a zero item, a zero user and an all-negative user."""
    rng = np.random.default_rng(2)
    users = rng.normal(1, 0.5, (60, RANK))
    items = rng.normal(0.5, 0.5, (400, RANK))
    items[:30:2], items[41], users[0], users[1] = 1.1, 0, 0, -1
    return Model(dict(enumerate(users)), dict(enumerate(items)))


@pytest.fixture(scope="module")
def search(spark, vectors):
    model = FactorModel(
        create_vectors_df(spark, "user_id", vectors.users),
        create_vectors_df(spark, "item_id", vectors.items),
        AlsParams(RANK),
    )

    def run_search(rated_pairs, **options):
        rated_df = materialize(
            spark.createDataFrame(sorted(rated_pairs), "user_id long, item_id long")
        )
        expected = [
            (user, position, *recommendation)
            for user in vectors.users
            for position, recommendation in enumerate(
                vectors.ranking(user, rated_pairs, K), 1
            )
        ]
        return (
            collect_rows(
                vector_search.recommend_top_unrated(
                    model, rated_df, K, first_tier=16, **options
                )
            ),
            expected,
        )

    return run_search


def test_exact_search_handles_ties_and_users_with_few_unrated_items(
    monkeypatch, search
):
    monkeypatch.setattr(vector_search, "PIECE_VECTORS", 25)
    rated_pairs = {
        (user, item) for user in range(60) for item in range(user % 7, 400, 7)
    }
    assert_rows_equal(
        *search(
            rated_pairs
            | {(2, item) for item in range(400)}
            | {(3, item) for item in range(3, 400)}
        )
    )


def test_approximate_search_meets_min_recall(search):
    actual, expected = search({(user, user) for user in range(60)}, min_recall=0.7)
    kth_scores = {user: score for user, position, _, score in expected if position == K}
    assert len(actual) == len(expected)
    assert (
        0.7
        <= mean(score >= kth_scores[user] - 1e-6 for user, _, _, score in actual)
        < 1
    )


@pytest.mark.parametrize("cluster_items", [3, 20])
def test_find_similar_items_returns_k_neighbors_with_high_recall(
    spark, vectors, cluster_items
):
    unit_vectors = np.array(
        [vector / (np.linalg.norm(vector) or 1) for vector in vectors.items.values()]
    )
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    actual = collect_rows(
        vector_search.find_similar_items(
            create_vectors_df(spark, "item_id", vectors.items),
            RANK,
            K,
            1,
            cluster_items,
        )
    )
    assert_rows_equal(
        actual,
        [
            (item, neighbor, float(cosines[item, neighbor]))
            for item, neighbor in {row[:2] for row in actual}
        ],
    )
    assert [
        len(neighbors) for neighbors in group_by_key(row[:2] for row in actual).values()
    ] == [K] * len(unit_vectors)
    assert (
        mean(cosine >= np.sort(cosines[item])[-K] - 1e-6 for item, _, cosine in actual)
        > 0.95
    )


def test_probe_count_increases_until_min_recall_is_met(spark):
    """With random 24-dimensional vectors, the nearest neighbors are spread across many clusters."""
    unit_vectors = np.random.default_rng(0).normal(size=(600, 24))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    kth_cosines = np.sort(unit_vectors @ unit_vectors.T)[:, -K - 1]
    items_df = create_vectors_df(spark, "item_id", dict(enumerate(unit_vectors)))
    actual = collect_rows(
        vector_search.find_similar_items(
            items_df, 24, K, cluster_items=10, min_recall=0.98
        )
    )
    assert (
        0.96
        < mean(cosine >= kth_cosines[item] - 1e-6 for item, _, cosine in actual)
        < 1
    )
