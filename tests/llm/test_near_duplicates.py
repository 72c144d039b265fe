"""Tests for ProbMinHash against its definition and for near-duplicate clustering against an all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import accumulate, combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastetrail.llm import near_duplicates
from tastetrail.llm.near_duplicates import (
    NearDuplicateParams,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tastetrail.llm.probminhash import (
    Shingles,
    pack_bands,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
    weighted_shingles,
)
from tastetrail.llm.rare_shingles import split_buckets
from tastetrail.llm.texts import GOLDEN_GAMMA, splitmix64
from tests.brute_force import group_by_key
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_dataframe,
    connected_component_labels,
    make_prose,
    make_words,
)


def plain_weights(text, width=5):
    words = text.lower().split()
    counts = Counter(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(x, y):
    pair_counts = Counter(
        (x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys()
    ).items()
    return sum(
        n / sum(m * max(u / a, v / b) for (u, v), m in pair_counts)
        for (a, b), n in pair_counts
        if a and b
    )


def reference_prefix_filter(texts):
    """Return the indices of texts that share a shingle with enough remaining weight in both to reach similarity 0.8."""
    bags = weighted_shingles(pa.array(texts), 5).split()
    counts = Counter(key for bag in bags for key in bag.keys.view(np.int64))
    remaining_weights = []
    for bag in bags:
        normalized_weights = dict(
            zip(bag.keys.view(np.int64), bag.weights / bag.weights.sum())
        )
        keys_by_frequency = sorted(
            normalized_weights, key=lambda key: (-counts[key], key)
        )
        remaining_weights.append(
            dict(
                zip(
                    keys_by_frequency,
                    accumulate(map(normalized_weights.get, keys_by_frequency)),
                )
            )
        )
    pairs = permutations(enumerate(remaining_weights), 2)
    return {
        n
        for (n, x), (_, y) in pairs
        if any(1 / (1 / x[key] + 1 / y[key] - 1) > 0.799999 for key in x.keys() & y)
    }


def apply_random_edits(words, n_edits, seed):
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [
        f"edit{seed}" if position in positions else word
        for position, word in enumerate(words)
    ]


@settings(deadline=None)
@given(st.text("aAb \n", max_size=40), st.text("aAb \n", max_size=40))
def test_probability_jaccard_matches_reference(left, right):
    actual = probability_jaccard(*weighted_shingles(pa.array([left, right]), 2).split())
    assert actual == pytest.approx(
        reference_similarity(plain_weights(left, 2), plain_weights(right, 2))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("abcde"), min_size=1, max_size=20).map(" ".join),
        min_size=2,
        max_size=30,
    )
)
def test_similarity_never_exceeds_upper_bound(texts):
    shingles = weighted_shingles(pa.array(texts), 2)
    exact = [
        [probability_jaccard(left, right) for right in shingles.split()]
        for left in shingles.split()
    ]
    assert (np.triu(exact, 1) <= similarity_upper_bounds(shingles)).all()


def test_upper_bound_is_tight_for_templated_pages():
    shingles = weighted_shingles(
        pa.array(
            [" ".join(make_words(0, 90) + make_words(n, 15)) for n in range(1, 40)]
        ),
        5,
    )
    assert similarity_upper_bounds(shingles)[0, 1] == pytest.approx(
        probability_jaccard(*shingles.split()[:2]), abs=0.02
    )


def test_signatures_estimate_weighted_rather_than_unweighted_similarity():
    keys = np.tile(np.arange(40, dtype=np.uint64), 2)
    weights = np.array([1.0] * 60 + [9.0] * 20)
    shingles = Shingles(keys, weights, np.array([40, 40]))
    left, right = compute_signatures(shingles, 8192, seed=1)
    assert np.mean(left == right) == pytest.approx(
        probability_jaccard(*shingles.split()), abs=0.02
    )
    assert probability_jaccard(*shingles.split()) == pytest.approx(0.6)


def test_early_stopping_does_not_change_signatures():
    shingles = weighted_shingles(
        pa.array([make_prose(1, 300), "one", "a b " * 9 + make_prose(2, 9)]), 5
    )
    for signature, bag in zip(
        compute_signatures(shingles, 16, seed=0), shingles.split(), strict=True
    ):
        bits = splitmix64(
            splitmix64(bag.keys)
            + np.arange(400, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        times = np.cumsum(-np.log(((bits >> 32) + 0.5) / 2**32) / bag.weights, axis=0)
        slots = (bits >> 28) % 16
        assert list(signature) == [
            bits[slots == slot][times[slots == slot].argmin()] % 2**24
            for slot in range(16)
        ]


def test_bands_differing_in_one_position_get_distinct_buckets():
    signatures = np.full((1000, 14), 0xABCDEF, np.uint32)
    signatures[:, 3] = random.Random(0).sample(range(2**24), len(signatures))
    bands = pack_bands(signatures, 7)
    assert [len(np.unique(bands[:, band], axis=0)) for band in range(2)] == [1000, 1]
    assert pack_bands(signatures[:0], 7).shape == (0, 2, 9)


@pytest.mark.parametrize("stripe_texts, stray_stripes", [(512, 8), (4, 1000), (4, 2)])
def test_clusters_match_all_pairs_comparison(spark, stripe_texts, stray_stripes):
    chain = [make_words(1, 150)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 2, step))
    dense_cluster = [
        apply_random_edits(make_words(2, 150), 1 + n % 4, n) for n in range(60)
    ]
    shared_prefix_docs = [
        make_words(3, 60) + make_words(100 + n, 2 + n) for n in range(30)
    ]
    unrelated = [make_words(n, 50) for n in range(200, 230)]
    texts = [
        " ".join(words)
        for words in [*chain, *dense_cluster, *shared_prefix_docs, *unrelated]
    ]
    texts += [texts[20]] * 60 + [texts[-1].upper().replace(" ", "\n ")]
    random.Random(0).shuffle(texts)

    weights = list(map(plain_weights, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_similarity(weights[a], weights[b]) > 0.79999
    ]
    cluster_ids = connected_component_labels(range(len(texts)), edges)
    sizes = Counter(cluster_ids.values())
    params = NearDuplicateParams(stripe_texts=stripe_texts, stray_stripes=stray_stripes)
    clusters_df = cluster_near_duplicates(
        make_dataframe(spark, "documents", enumerate(texts)), params
    )
    assert_rows_equal(
        clusters_df,
        [
            (n, cluster_id, sizes[cluster_id], n == cluster_id)
            for n, cluster_id in cluster_ids.items()
        ],
    )


def test_splitting_buckets_preserves_similar_pairs(spark):
    template = make_words(0, 100)
    texts = [template + make_words(n, n % 30) * (1 + n % 3) for n in range(1, 50)]
    texts += [apply_random_edits(template, 1 + n % 3, n) for n in range(20)]
    # The last two texts are exactly at the threshold: they share 40 of 50 shingles.
    texts = [
        " ".join(words) for words in [*texts, make_words(99, 44), make_words(99, 54)]
    ]
    nodes_df = spark.createDataFrame(enumerate(texts), "node long, text string")
    members_df = nodes_df.selectExpr(
        "0L AS pool", "node", "node AS label", "node = 0 AS leads"
    )
    buckets = group_by_key(
        (row.pool, row) for row in split_buckets(members_df, nodes_df, 5, 0.8).collect()
    ).values()

    candidate_pairs = {
        pair
        for bucket in buckets
        for pair in combinations(sorted(row.node for row in bucket), 2)
    }
    weights = list(map(plain_weights, texts))
    pairs = list(combinations(range(len(texts)), 2))
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if reference_similarity(weights[a], weights[b]) > 0.8 - 1e-9
    }
    assert pairs[-1] in similar_pairs and similar_pairs <= candidate_pairs
    assert (
        {node for pair in candidate_pairs for node in pair}
        == reference_prefix_filter(texts)
        < set(range(len(texts)))
    )
    assert all(sum(row.leads for row in bucket) == 1 for bucket in buckets)


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    original_verify = near_duplicates._verify
    row_counts = []

    def verify_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    # Any two pages have a similarity of 0.74.
    pages = [
        " ".join(
            make_words(0, 90) + [f"page{n}word{position}" for position in range(15)]
        )
        for n in range(600)
    ]
    docs_df = make_dataframe(
        spark, "documents", enumerate([*pages, pages[7] + " again"])
    )
    clusters_df = cluster_near_duplicates(docs_df, NearDuplicateParams(stripe_texts=8))
    assert_rows_equal(
        clusters_df.filter("class_size > 1"), [(7, 7, 2, True), (600, 7, 2, False)]
    )
    assert sum(row_counts[1:]) < len(pages)


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark, either_join):
    long_doc_words = make_words(9, 150_000)
    retained_rows = [
        (1, None),
        (3, "  "),
        (4, "two words"),
        (6, make_prose(1)),
        (6, make_prose(2)),
    ]
    retained_rows += [(7, " ".join(long_doc_words)), (None, make_prose(3))]
    duplicate_rows = [
        (2, ""),
        (5, "Two  Words"),
        (6, make_prose(1)),
        (None, make_prose(1)),
        (8, " ".join(apply_random_edits(long_doc_words, 500, 0))),
    ]
    docs_df = make_dataframe(spark, "documents", retained_rows + duplicate_rows)
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [tuple(row) for row in docs_df.collect()[: len(retained_rows)]],
    )


def test_handles_empty_input(spark):
    assert (
        cluster_near_duplicates(make_dataframe(spark, "documents", [])).collect() == []
    )
