"""Test the pruned similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import product

import pytest

from tastetrail.operators import distances, similarity
from tastetrail.workspace import materialize
from tests.brute_force import edit_distance
from tests.compare import assert_rows_equal, collect_rows
from tests.faults import spy_on


def create_sequences_df(spark, sequences):
    rows = [(user, items, len(items)) for user, items in sequences.items()]
    return materialize(
        spark.createDataFrame(rows, "user_id long, items array<long>, n_items long")
    )


def compute_expected_edges(sequences, threshold=Fraction(0), single_pass=False):
    scored_pairs = (
        (a, b, edit_distance(left, right, single_pass), max(len(left), len(right)))
        for (a, left), (b, right) in product(sequences.items(), repeat=2)
    )
    return [
        (a, b, d, n, 1 - d / n)
        for a, b, d, n in scored_pairs
        if Fraction(n - d, n) > threshold
    ]


@pytest.fixture(scope="module")
def sequences():
    """Return all short sequences over three items, plus random ones with popular, repeated and rare items."""
    rng = random.Random(3)
    short_seqs = [
        list(items) for n in range(1, 5) for items in product([1, 2, 2**33], repeat=n)
    ]
    random_seqs = [
        [int(rng.paretovariate(0.5)) for _ in range(rng.choice([3, 6, 10, 20, 70]))]
        for _ in range(60)
    ]
    return dict(enumerate(short_seqs + random_seqs, -5))


@pytest.mark.parametrize("variant", ["exact", "single_pass"])
@pytest.mark.parametrize(
    "threshold", [Fraction(0), Fraction(1, 20), Fraction(1, 3), Fraction(1, 2)]
)
def test_similarity_join_matches_brute_force(spark, sequences, threshold, variant):
    edges_df = similarity.similarity_join(
        create_sequences_df(spark, sequences), float(threshold), variant
    )
    assert_rows_equal(
        edges_df, compute_expected_edges(sequences, threshold, variant != "exact")
    )


def test_join_handles_long_sequences_across_tasks_and_arrow_batches(
    spark, configure, monkeypatch, sequences
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(distances, "ENTRIES_PER_SHARE", 8)
    assert_rows_equal(
        similarity.similarity_join(create_sequences_df(spark, sequences)),
        compute_expected_edges(sequences),
    )


def test_find_neighbor_pairs_matches_brute_force(spark, sequences):
    expected = [
        edge[:2] for edge in compute_expected_edges(sequences) if edge[0] < edge[1]
    ]
    assert_rows_equal(
        similarity.find_neighbor_pairs(create_sequences_df(spark, sequences)), expected
    )


def test_target_users_are_matched_against_all_users(spark, sequences):
    target_ids = range(0, 200, 9)
    targets_df = spark.range(target_ids.start, target_ids.stop, target_ids.step).toDF(
        "user_id"
    )
    edges_df = similarity.similarity_join(
        create_sequences_df(spark, sequences), targets=targets_df
    )
    assert_rows_equal(
        edges_df,
        [edge for edge in compute_expected_edges(sequences) if edge[0] in target_ids],
    )


@pytest.mark.parametrize("n_involved", [None, 40])
def test_tiling_does_not_change_candidate_pairs(spark, sequences, n_involved):
    df = create_sequences_df(spark, sequences)
    users_df = n_involved and spark.range(n_involved).toDF("user_id")
    expected = collect_rows(similarity.generate_candidate_pairs(df, involving=users_df))
    assert_rows_equal(
        similarity.generate_candidate_pairs(df, involving=users_df, tile_users=7),
        expected,
    )


def test_item_rated_by_all_users_yields_no_false_positive_candidates(spark):
    sequences = {
        user: [0 if pos == user % 10 else 100 * user + pos for pos in range(10)]
        for user in range(1, 101)
    }
    df = create_sequences_df(spark, sequences)
    expected = [
        (*edge[:2], 10, True)
        for edge in compute_expected_edges(sequences)
        if edge[0] < edge[1]
    ]
    assert_rows_equal(similarity.generate_candidate_pairs(df), expected)
    assert similarity.generate_candidate_pairs(df, 0.1).isEmpty()


@pytest.mark.parametrize("threshold", [-0.1, 1])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="min_similarity"):
        similarity.exceeds_similarity_threshold(threshold)


def make_repeat_rating_sequences():
    """Return synthetic sequences for four users who rate one movie hundreds of times and two who do not."""
    repeat_raters = {
        n: [
            *range(100 * n, 100 * n + 2 * n),
            *[7] * 260,
            *range(-100 * n, -102 * n + 10),
        ]
        for n in range(1, 5)
    }
    return {**repeat_raters, 8: [100, 7, 7, 200], 9: list(range(300))}


@pytest.mark.parametrize("variant", ["exact", "single_pass"])
def test_run_length_encoding_preserves_distances(spark, monkeypatch, variant):
    monkeypatch.setattr(distances, "ENTRIES_PER_SHARE", 100)
    df = create_sequences_df(spark, make_repeat_rating_sequences())
    assert distances._run_length_encode(df).filter("size(items) < 20").count() == 5
    expected = compute_expected_edges(
        make_repeat_rating_sequences(), single_pass=variant != "exact"
    )
    assert_rows_equal(similarity.similarity_join(df, variant=variant), expected)


def test_repeat_raters_of_same_item_are_paired_without_computing_distances(spark):
    repeat_raters = {
        user: items
        for user, items in make_repeat_rating_sequences().items()
        if user < 5
    }
    with spy_on(similarity, "pair_distances") as distances_spy:
        pairs_df = similarity.find_neighbor_pairs(
            create_sequences_df(spark, repeat_raters)
        )
    assert_rows_equal(
        pairs_df,
        [
            edge[:2]
            for edge in compute_expected_edges(repeat_raters)
            if edge[0] < edge[1]
        ],
    )
    assert distances_spy.call_args.args[0].isEmpty()
