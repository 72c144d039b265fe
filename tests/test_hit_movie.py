"""Tests that jobs stay correct and prune irrelevant pairs when every user has rated the same movie."""

import random
from fractions import Fraction

import pytest

from tastetrail.operators import similarity
from tastetrail.plans.inputs import load_train_sequences
from tests.brute_force import BruteForceReference, digest, mean
from tests.compare import assert_rows_equal, collect_rows
from tests.faults import spy_on
from tests.made_up_store import write_store

POPULAR_ITEM_ID = 7


@pytest.fixture(scope="module")
def hit_store(tmp_path_factory):
    """Synthetic communities of 20 users, five of whom rate in the same order. All rate the popular item first or last."""
    rng, ratings = random.Random(3), []
    users = [
        user for user in range(500) if digest(0, user, POPULAR_ITEM_ID) < "b3333333"
    ][:240]
    for index, user in enumerate(users):
        community_items = range(100 * (index // 20 + 1), 100 * (index // 20 + 2))
        items = [
            item for item in community_items if digest(0, user, item) < "b3333333"
        ][:16]
        if index % 20 >= 5:
            rng.shuffle(items)
        items.insert(16 * (index // 20 % 2), POPULAR_ITEM_ID)
        items.append(
            next(
                item for item in community_items if digest(0, user, item) >= "b3333333"
            )
        )
        ratings += [
            (user, item, rng.randint(1, 5), ts) for ts, item in enumerate(items)
        ]
    return write_store(tmp_path_factory.mktemp("hit"), {"ratings": ratings})


@pytest.fixture(scope="module")
def split(hit_store):
    return BruteForceReference(hit_store).hashed


@pytest.fixture(scope="module")
def sequences(spark, hit_store):
    return load_train_sequences(spark, hit_store)


def run_and_count_distances(query_fn):
    """Return the rows of ``query_fn()`` and the number of distances it computes."""
    with spy_on(similarity, "pair_distances") as spy:
        return collect_rows(query_fn()), sum(
            call.args[0].count() for call in spy.call_args_list
        )


def exact_jaccard_similarities(split, pairs_df):
    cohort_pairs = [
        [set(split.neighbors[user]) for user in pair]
        for pair in pairs_df.collect()
        if pair[0] != pair[1]
    ]
    return [len(left & right) / len(left | right) for left, right in cohort_pairs]


def test_nearest_neighbors_prune_most_pairs_sharing_popular_item(sequences, split):
    actual, n_distances = run_and_count_distances(
        lambda: similarity.find_nearest_neighbors(sequences, 3).drop("similarity")
    )
    expected = []
    for user, neighbors in split.neighbors.items():
        nearest = sorted(
            (Fraction(*split.edges[user, neighbor]), neighbor)
            for neighbor in neighbors
            if neighbor != user
        )
        expected += [
            (user, neighbor, rank) for rank, (_, neighbor) in enumerate(nearest[:3], 1)
        ]
    assert_rows_equal(actual, expected)
    assert n_distances < similarity.generate_candidate_pairs(sequences).count() / 3


def test_overlapping_pairs_compute_distances_only_for_candidates(sequences, split):
    actual, n_distances = run_and_count_distances(
        lambda: similarity.find_overlapping_pairs(sequences)
    )
    assert len(actual) == 240 * 239 / 2 > 2 * n_distances
    assert_rows_equal(
        [row[1::-1] for row in actual if row[1] < row[0]],
        [d for (a, b), d in split.edges.items() if a < b],
    )
