"""Tests for connected components and community detection."""

from itertools import combinations, pairwise

from tastetrail.operators import graph
from tastetrail.operators.graph import (
    connected_components,
    label_components_by_min_node,
    modularity_communities,
    assign_group_ids,
)
from tests.compare import assert_rows_equal


def reference_connected_components(users, adjacency):
    """Return ``{user: sorted users in their component}``, following only edges between ``users``."""
    component_by_user = {}
    for user in users:
        if user not in component_by_user:
            component, frontier = set(), {user}
            while frontier:
                component |= frontier
                frontier = {
                    neighbor
                    for node in frontier
                    for neighbor in adjacency[node]
                    if neighbor in users
                } - component
            component_by_user.update(dict.fromkeys(component, sorted(component)))
    return component_by_user


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    edges_df = spark.createDataFrame(
        [*pairwise(range(300)), *((n, 400) for n in range(300, 400))],
        "user_a long, user_b long",
    )
    labels_df = connected_components(edges_df, spark.range(403).toDF("user_id"))
    chain = [(n, 0, 300) for n in range(300)]
    star = [(n, 300, 101) for n in range(300, 401)]
    expected = [*chain, *star, (401, 401, 1), (402, 402, 1)]
    assert_rows_equal(assign_group_ids(labels_df, "component"), expected)


def test_labels_components_when_graph_exceeds_single_task_limit(spark):
    edges = [
        *pairwise(range(100)),
        *((n, 200) for n in range(100, 200)),
        (301, 300),
        (301, 300),
        (302, 302),
    ]
    labels_df = label_components_by_min_node(
        spark.createDataFrame(edges, "node long, other long"), task_links=20
    )
    assert_rows_equal(
        labels_df,
        [(n, 0 if n < 100 else 100) for n in range(201)]
        + [(300, 300), (301, 300), (302, 302)],
    )


def test_iteration_stops_when_modularity_stops_improving(spark, monkeypatch):
    """The estimated-gain threshold is disabled, so only the measured modularity can stop the search."""
    monkeypatch.setattr(graph, "MIN_PROMISED_GAIN", -1)
    triangles = [
        (a, b, 1.0)
        for start in (0, 3)
        for a, b in combinations(range(start, start + 3), 2)
    ]
    edges_df = spark.createDataFrame(
        [*triangles, (2, 3, 0.1)], "user_a long, user_b long, w double"
    )
    labels_df = modularity_communities(edges_df, spark.range(6).toDF("user_id"), "w")
    assert_rows_equal(
        assign_group_ids(labels_df, "community"), [(n, n - n % 3, 3) for n in range(6)]
    )


def test_weakly_linked_cliques_become_communities(spark):
    cliques = [
        (a, b, 1.0)
        for start in range(0, 24, 6)
        for a, b in combinations(range(start, start + 6), 2)
    ]
    edges_df = spark.createDataFrame(
        cliques + [(5, 6, 0.5), (11, 12, 0.5), (17, 18, 0.5)],
        "user_a long, user_b long, w double",
    )
    labels_df = modularity_communities(edges_df, spark.range(25).toDF("user_id"), "w")
    assert_rows_equal(
        assign_group_ids(labels_df, "community"),
        [(n, n - n % 6, 6) for n in range(24)] + [(24, 24, 1)],
    )


def test_large_dense_groups_become_communities(spark):
    all_pairs_df = spark.range(1200**2).selectExpr(
        "id div 1200 AS user_a", "id % 1200 AS user_b", "1D AS w"
    )
    edges_df = all_pairs_df.filter(
        "user_a < user_b AND (user_a div 600 = user_b div 600 OR user_b = user_a + 600)"
    )
    labels_df = modularity_communities(edges_df, spark.range(1200).toDF("user_id"), "w")
    assert_rows_equal(
        assign_group_ids(labels_df, "community"),
        [(n, n - n % 600, 600) for n in range(1200)],
    )
