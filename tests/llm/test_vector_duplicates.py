"""Tests for embedding near-duplicate detection against an all-pairs comparison."""

import logging
import re

import numpy as np

from tastetrail.llm import vector_duplicates
from tastetrail.llm.neighbor_descent import DescentParams
from tastetrail.llm.vector_duplicates import find_duplicate_vectors
from tests.compare import assert_rows_equal
from tests.faults import spy_on
from tests.llm.corpus import make_dataframe, connected_component_labels

NAN, INF = float("nan"), float("inf")


def brute_force_duplicates(vectors, labels):
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    cluster_ids = connected_component_labels(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), cluster_id, n == cluster_id)
        for n, cluster_id in cluster_ids.items()
    ]


def test_handles_pairs_chains_dense_clusters_and_edge_case_rows(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 16))
    angles = np.arange(12)[:, None] * 0.15
    groups = [
        base,
        3 * base[:40] + rng.normal(0, 0.3, (40, 16)),
        np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1],
        # Neighbor lists must double in size for the first cluster below. The second overflows them, and not all of
        # its pairs meet the similarity threshold.
        base[50] + rng.normal(0, 0.03, (20, 16)),
        base[52] + rng.normal(0, 0.12, (150, 16)),
        np.repeat(base[[50, 52]], 100, axis=0),
    ]
    vectors = np.vstack(groups).astype("f4")
    labels = np.where(np.arange(len(vectors)) < 300, np.arange(len(vectors)) % 2, 0)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None] + [1.0] * 15,
        [NAN] * 16,
        [INF] * 16,
    ] * 2
    edge_cases = [(vector, 0) for vector in [*invalid_vectors, [1.0, 2.0]]] + [
        (rows[0][1], None)
    ] * 2
    edge_case_rows = [(-n, *row) for n, row in enumerate(edge_cases, 1)] + [
        (None, *rows[0][1:])
    ]

    result_df = find_duplicate_vectors(
        make_dataframe(spark, "embeddings", rows + rows[:5] + edge_case_rows),
        DescentParams(block_nodes=64),
    )
    assert_rows_equal(
        result_df,
        brute_force_duplicates(vectors, labels)
        + [(row[0], 0, row[0], True) for row in edge_case_rows],
    )


def test_quantization_does_not_affect_edges_near_threshold(spark):
    rng = np.random.default_rng(2)
    planes = np.linalg.qr(rng.normal(size=(200, 24, 2))).Q
    angles = np.arccos(0.98 + np.linspace(-2e-4, 2e-4, 200))[:, None]
    vectors = np.vstack(
        [
            planes[..., 0],
            np.cos(angles) * planes[..., 0] + np.sin(angles) * planes[..., 1],
        ]
    )
    vectors = (vectors * 10.0 ** rng.integers(-30, 30, (400, 1))).astype("f4")
    labels = np.arange(400) % 20
    result_df = find_duplicate_vectors(
        make_dataframe(
            spark, "embeddings", zip(range(400), vectors.tolist(), labels.tolist())
        )
    )
    assert_rows_equal(result_df, brute_force_duplicates(vectors, labels))
    assert result_df.filter("n_links = 1").count() == 200


def test_counts_edges_in_large_dense_cluster_without_all_pairs_comparison(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 16)).astype("f4")
    vectors[:300] = 1 + rng.normal(0, 0.03, (300, 16))
    vectors[300:305] = 1 + rng.normal(0, 0.19, (5, 16))
    with spy_on(vector_duplicates, "cut_into_tiles") as tiling_spy:
        result_df = find_duplicate_vectors(
            make_dataframe(
                spark, "embeddings", [(n, v, 0) for n, v in enumerate(vectors.tolist())]
            )
        )
    assert_rows_equal(result_df, brute_force_duplicates(vectors, np.zeros(900)))
    query_df, candidate_df, join_key, _ = tiling_spy.call_args.args
    assert 0 < query_df.join(candidate_df, join_key).count() <= 2 * 5 * 305


def test_single_edge_merges_two_dense_clusters(spark, either_join):
    # Only the two vectors between the clusters connect them; for the last label, those two are just too far apart.
    angles = np.concatenate(
        [
            np.repeat([0, 0.05, bridge_angle, 0.29], [200, 1, 1, 200])
            for bridge_angle in (0.24, 0.248, 0.252)
        ]
    )
    vectors = (
        np.cos(angles)[:, None] * np.eye(16)[0]
        + np.sin(angles)[:, None] * np.eye(16)[1]
    )
    vectors = (
        vectors + np.random.default_rng(4).normal(0, 2e-4, vectors.shape)
    ).astype("f4")
    labels = np.repeat(np.arange(3), 402)
    embeddings_df = make_dataframe(
        spark, "embeddings", zip(range(len(labels)), vectors.tolist(), labels.tolist())
    )
    expected = brute_force_duplicates(vectors, labels)
    assert sum(is_representative for *_, is_representative in expected) == 4
    assert_rows_equal(
        find_duplicate_vectors(embeddings_df, DescentParams(block_nodes=128)), expected
    )


def test_finds_edge_when_neighbor_lists_are_full_of_near_misses(spark):
    # Each endpoint of the edge (0, 1) is just below the similarity threshold with a dense cluster, whose members
    # appear closer than the other endpoint after quantization.
    vectors = np.random.default_rng(5).uniform(-0.1, 0.1, (82, 16)).astype("f4")
    centers = [
        [127, 0, 0, 0],
        [127, 25.6, 0, 0],
        [127, -25.4, 4.4, 1.4],
        [127, 53.9, 0, 0],
    ]
    vectors[:, :4] = np.repeat(centers, [1, 1, 40, 40], axis=0)
    expected = brute_force_duplicates(vectors, np.zeros(82))
    assert sorted(expected)[:2] == [(0, 1, 0, True), (1, 1, 0, False)]
    embeddings_df = make_dataframe(
        spark, "embeddings", [(n, v, 0) for n, v in enumerate(vectors.tolist())]
    )
    assert_rows_equal(find_duplicate_vectors(embeddings_df), expected)


def test_nn_descent_recovers_from_poor_initialization(spark, caplog):
    vectors = np.random.default_rng(1).normal(size=(500, 3)).astype("f4")
    params = DescentParams(
        first_projections=2,
        later_projections=0,
        leaf_nodes=500,
        hub_nodes=30,
        audit_nodes=100,
    )
    embeddings_df = make_dataframe(
        spark, "embeddings", [(n, v, 0) for n, v in enumerate(vectors.tolist())]
    )
    with caplog.at_level(logging.INFO, "tastetrail"):
        result_df = find_duplicate_vectors(embeddings_df, params)
    recalls = [
        float(recall) for recall in re.findall(r"audited recall (\S+)", caplog.text)
    ]
    assert recalls[0] < 0.3 and recalls[-1] >= params.recall
    assert_rows_equal(result_df, brute_force_duplicates(vectors, np.zeros(500)))


def test_dense_cluster_does_not_mask_low_recall_on_other_vectors(spark, caplog):
    rng = np.random.default_rng(1)
    vectors = np.vstack(
        [rng.normal(size=(500, 3)), 1 + rng.normal(0, 0.01, (700, 3))]
    ).astype("f4")
    labels = np.repeat([0, 1], [500, 700])
    params = DescentParams(
        first_projections=2,
        later_projections=0,
        leaf_nodes=500,
        hub_nodes=30,
        audit_nodes=100,
    )
    embeddings_df = make_dataframe(
        spark, "embeddings", zip(range(1200), vectors.tolist(), labels.tolist())
    )
    with caplog.at_level(logging.INFO, "tastetrail"):
        result_df = find_duplicate_vectors(embeddings_df, params)
    recalls = [
        float(recall) for recall in re.findall(r"audited recall (\S+)", caplog.text)
    ]
    assert recalls[0] < 0.3 and recalls[-1] >= params.recall
    assert_rows_equal(result_df, brute_force_duplicates(vectors, labels))


def test_handles_empty_input(spark):
    assert (
        find_duplicate_vectors(make_dataframe(spark, "embeddings", [])).collect() == []
    )
