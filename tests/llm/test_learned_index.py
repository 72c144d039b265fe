"""Tests for the learned index: partition balance, recall against brute force, exact ranking and invalid rows."""

import numpy as np
import pytest

from tastetrail.llm import queries, routing
from tastetrail.llm.learned_index import SearchParams, build_index
from tastetrail.llm.vectors import normalize_rows
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_dataframe, write_tables

NAN, INF = float("nan"), float("inf")


def make_clustered_vectors(n, n_clusters, cluster_std):
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=(n_clusters, 16))[np.arange(n) % n_clusters]
        + rng.normal(0, cluster_std, (n, 16))
    ).astype("f4")


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        top_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, 1)
        )


def test_partitions_are_balanced_have_low_edge_cut_and_match_the_router():
    points = normalize_rows(make_clustered_vectors(1200, 12, 0.3))
    neighbors = routing.build_neighbor_graph(points, 10)
    partitions = routing.partition_graph(neighbors, 6, np.random.default_rng(0))
    assert (
        np.bincount(partitions).tolist() == [200] * 6
        and np.mean(partitions[neighbors] == partitions[:, None]) > 0.9
    )
    predicted = routing.fit_router(points, 6, seed=0).logits(points).argmax(axis=1)
    assert np.mean(predicted == partitions) > 0.9


def test_few_probes_reach_target_recall_on_vectors_with_varying_norms(spark):
    vectors = (
        make_clustered_vectors(3000, 40, 0.6)
        * np.linspace(0.7, 1.4, 3000, dtype="f4")[:, None]
    )
    df = make_dataframe(spark, "embeddings", enumerate(vectors.tolist()))
    index = build_index(df, SearchParams(sample_rows=1000, audit_queries=100))
    query_df = df.filter("vec_id % 7 = 0")
    assert index.part_sizes.sum() == 3000 and len(index.part_sizes) == 27
    assert index.recall_by_probes(query_df, 10)[8] > 0.95
    actual = {
        (row.query_id, row.vec_id) for row in index.search(query_df, 10).collect()
    }
    exact = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(vectors, range(0, 3000, 7), 10)
    }
    assert len(actual) == len(exact) and 0.9 < len(actual & exact) / len(exact) < 1


def test_builds_hierarchical_router_when_sample_is_too_small_for_all_partitions(spark):
    vectors = make_clustered_vectors(3000, 40, 0.6)
    df = make_dataframe(spark, "embeddings", enumerate(vectors.tolist()))
    index = build_index(
        df, SearchParams(sample_rows=250, audit_queries=100), n_parts=40
    )
    assert (
        len(index.router.below) == len(index.router.fan_outs) < 8
        and 30 < len(index.part_sizes) <= 40
    )
    assert dict(index.rows.select("vec_id", "part").collect()) == dict(
        enumerate(index.router.part_of(vectors))
    )
    assert np.array_equal(
        index.router.ranked_parts(vectors)[:, 0], index.router.part_of(vectors)
    )
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(df.filter("vec_id % 7 = 0"), 10).collect()
    }
    exact = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(vectors, range(0, 3000, 7), 10)
    }
    assert len(actual) == len(exact) and len(actual & exact) / len(exact) > 0.9


def test_probing_all_partitions_is_exact_with_duplicate_vectors(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    vectors = make_clustered_vectors(300, 5, 1.0)
    vectors[::3] = vectors[0]
    df = make_dataframe(spark, "embeddings", enumerate(vectors.tolist()))
    actual = build_index(df, SearchParams(tile_rows=20), n_parts=4).search(
        df.filter("vec_id % 5 = 0"), 8, probes=4
    )
    assert_rows_equal(
        actual, brute_force_top_k(vectors, range(0, 300, 5), 8), tolerance=1e-13
    )


def test_search_probes_more_partitions_until_it_has_k_results(spark):
    df = make_dataframe(
        spark, "embeddings", enumerate(make_clustered_vectors(200, 5, 0.3).tolist())
    )
    assert build_index(df).search(df.filter("vec_id = 0"), 150, probes=1).count() == 150


def test_ignores_invalid_and_duplicate_rows(spark, tmp_path):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, NAN], [-INF, 1], [1, 1, 1]]
    rows = [
        (0, [1, 0]),
        (1, [-2, 1]),
        (2, [3, 3]),
        (2, [3, 3]),
        (3, [3, -1]),
        (None, [9, 9]),
    ]
    rows += [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    actual = queries.nearest_vectors(spark, write_tables(tmp_path, embeddings=rows))
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_rows_equal(actual, [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 1, -2.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, tmp_path, rows):
    assert (
        queries.nearest_vectors(
            spark, write_tables(tmp_path, embeddings=rows)
        ).collect()
        == []
    )
