"""Find near-duplicate embeddings as connected components of same-label pairs at or above a cosine threshold.

Exact duplicates are first collapsed into one node, then ``neighbor_descent`` finds the edges between nodes. Its
neighbor lists are capped, so a dense cluster of near-duplicates is never materialized as all of its pairs. In a
*dense component*, one that contains a node with a saturated list, the edges are counted exactly instead. Its *core*
nodes, those within half the threshold angle of the centre, form a clique and need no comparison. Only pairs that
involve a non-core node are compared, in tiles that return counts.

A saturated list may also have dropped the only edge leaving a dense component. Before counting, each dense component
is therefore compared exactly with the rest of its group, pruned by angle to its centre, and merged with any
components it has an edge to.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.llm.neighbor_descent import (
    DescentParams,
    count_edges,
    build_neighbor_edges,
)
from tastetrail.llm.vectors import (
    to_double_matrix,
    cosine,
    normalize_rows,
    is_valid_vector,
)
from tastetrail.operators.graph import label_components_by_min_node
from tastetrail.operators.skew import (
    broadcast_if_small,
    cut_into_tiles,
    skew_safe_lookup_join,
)
from tastetrail.workspace import materialize_as_parquet

# Tolerance for floating-point error in angles, which are least precise near zero.
_ANGLE_SLACK = 1e-6


def find_duplicate_vectors(
    vectors: DataFrame, params: DescentParams = DescentParams()
) -> DataFrame:
    """Return ``n_links`` (edge count), ``component_id`` (the smallest connected id) and ``kept`` for each ``vec_id``.

    Vectors are compared by double-precision cosine similarity, and only if they have the same non-null ``label`` and
    the same dimension. A vector has no edges if it is null or zero, contains a null or non-finite element, or has a
    null id. Rows are deduplicated by id, keeping the valid vector with the greatest label, length and hash. Other
    columns are ignored, and empty input gives empty output.
    """
    keyed_vectors = vectors.select(
        F.col("vec_id").cast("bigint"), _content_key().alias("content"), "embedding"
    )
    ids = materialize_as_parquet(
        keyed_vectors.groupBy("vec_id").agg(F.max("content").alias("content"))
    )
    valid_ids = ids.filter("content IS NOT NULL")
    distinct_nodes = valid_ids.groupBy("content").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    distinct_nodes = materialize_as_parquet(distinct_nodes)
    embeddings = (
        keyed_vectors.select("content", "embedding")
        .filter("content IS NOT NULL")
        .dropDuplicates(["content"])
    )
    nodes = materialize_as_parquet(
        embeddings.join(_assign_groups(distinct_nodes), "content").drop("content")
    )

    links, saturated_nodes = build_neighbor_edges(nodes, params)
    components = _label_components(nodes, links, saturated_nodes, params)
    node_results = (
        distinct_nodes.join(components, "node", "left")
        .join(_count_linked_vectors(nodes, links, components, params), "node", "left")
        .selectExpr(
            "content",
            "copies - 1 + zeroifnull(n) AS n_links",
            "coalesce(label, node) AS component_id",
        )
    )
    valid_results = skew_safe_lookup_join(valid_ids, node_results, "content").drop(
        "content"
    )
    invalid_results = ids.filter("content IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_results.unionByName(invalid_results).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _content_key() -> Column:
    """Build the exact-deduplication key from the label, length and a 128-bit hash. It is null for invalid rows."""
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_valid_vector("embedding")
    )
    hashes = (
        F.xxhash64(F.lit(seed), "embedding").alias(f"hash_{seed}") for seed in range(2)
    )
    return F.when(
        is_valid, F.struct("label", F.size("embedding").alias("length"), *hashes)
    )


def _assign_groups(distinct_nodes: DataFrame) -> DataFrame:
    """Add ``group`` and ``group_size`` by label and vector length, dropping single-node groups."""
    nodes = distinct_nodes.select("*", "content.label", "content.length")
    groups = nodes.groupBy("label", "length").agg(
        F.min("node").alias("group"), F.count("*").alias("group_size")
    )
    return skew_safe_lookup_join(
        nodes, groups.filter("group_size > 1"), ["label", "length"]
    ).drop("label", "length")


def _label_components(
    nodes: DataFrame,
    links: DataFrame,
    saturated_nodes: DataFrame,
    params: DescentParams,
) -> DataFrame:
    """Materialize each ``node`` with its component ``label``; ``crowded`` is true in dense components, else null."""

    def compute_components(edges: DataFrame) -> DataFrame:
        components = label_components_by_min_node(edges)
        dense_labels = (
            saturated_nodes.join(components, "node")
            .selectExpr("label", "true AS crowded")
            .distinct()
        )
        return materialize_as_parquet(
            skew_safe_lookup_join(components, dense_labels, "label", "left")
        )

    # Add self-loops so that a saturated node with only below-threshold neighbors forms its own dense component.
    initial_components = compute_components(
        links.unionByName(saturated_nodes.selectExpr("node", "node AS other"))
    )
    if saturated_nodes.isEmpty():
        return initial_components
    bridges = _find_bridge_edges(nodes, initial_components, params)
    return (
        initial_components
        if bridges.isEmpty()
        else compute_components(
            initial_components.selectExpr("node", "label AS other").unionByName(bridges)
        )
    )


def _find_bridge_edges(
    nodes: DataFrame, components: DataFrame, params: DescentParams
) -> DataFrame:
    """Materialize ``(node, other)`` edges from each dense component's label to adjacent components or isolated nodes.

    Candidates are pruned by the triangle inequality: the angles from two adjacent nodes to any centre differ by at
    most the threshold angle.
    """
    max_edge_angle = math.acos(params.threshold) + _ANGLE_SLACK

    def find_candidates(component_tile: pa.Table, vector_tile: pa.Table) -> pa.Table:
        cosines = np.empty((len(component_tile), len(vector_tile)))
        if cosines.size:
            cosines = (
                normalize_rows(to_double_matrix(component_tile["centre"]))
                @ normalize_rows(to_double_matrix(vector_tile["embedding"])).T
            )
        search_radius = component_tile["radius"].to_numpy() + max_edge_angle
        component_idx, vector_idx = np.nonzero(
            cosines
            >= np.where(search_radius < math.pi, np.cos(search_radius), -np.inf)[
                :, None
            ]
        )
        angles = np.arccos(cosines[component_idx, vector_idx].clip(-1, 1))
        return pa.table(
            {
                "label": component_tile["label"].take(component_idx),
                "node": vector_tile["node"].take(vector_idx),
                "angle": angles,
            }
        )

    def verify_candidates(query_tile: pa.Table, member_tile: pa.Table) -> pa.Table:
        query_tile = query_tile[: len(query_tile) if len(member_tile) else 0]
        if len(query_tile):
            query_tile = query_tile.filter(
                count_edges(query_tile, member_tile, params.threshold) > 0
            )
        return pa.table({"node": query_tile["label"], "other": query_tile["other"]})

    members, centres = _compute_centre_angles(nodes, components)
    dense_components = (
        members.groupBy("group", "label")
        .agg(F.max("angle").alias("radius"))
        .join(centres, "label")
    )
    vectors = nodes.select("group", "node", "embedding")
    candidates = _compare_in_tiles(
        dense_components,
        vectors,
        "group",
        find_candidates,
        "label long, node long, angle double",
        params,
    )
    candidates = skew_safe_lookup_join(
        candidates, components.withColumnRenamed("label", "other"), "node", "left"
    )
    # Each pair of dense components needs to be compared only once.
    external_candidates = candidates.filter("crowded IS NULL OR other > label")
    external_candidates = materialize_as_parquet(
        external_candidates.selectExpr(
            "label", "node", "angle", "coalesce(other, node) AS other"
        )
    )
    if external_candidates.isEmpty():
        return external_candidates.select("node", "other")

    min_angles = external_candidates.groupBy("label").agg(
        F.min("angle").alias("nearest")
    )
    boundary_members = skew_safe_lookup_join(members, min_angles, "label").filter(
        F.col("angle") + max_edge_angle >= F.col("nearest")
    )
    queries = skew_safe_lookup_join(external_candidates, vectors.drop("group"), "node")
    return materialize_as_parquet(
        _compare_in_tiles(
            queries,
            boundary_members,
            "label",
            verify_candidates,
            "node long, other long",
            params,
        ).distinct()
    )


def _count_linked_vectors(
    nodes: DataFrame, links: DataFrame, components: DataFrame, params: DescentParams
) -> DataFrame:
    """Return ``(node, n)``, where ``n`` is the total number of vectors in the node's neighbors."""
    symmetric_edges = links.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    sparse_nodes = nodes.join(components.filter("crowded IS NULL"), "node").selectExpr(
        "node AS other", "copies AS n"
    )
    sparse_counts = skew_safe_lookup_join(
        symmetric_edges, sparse_nodes, "other"
    ).distinct()

    members, _ = _compute_centre_angles(nodes, components)
    in_core = F.col("angle") < math.acos(params.threshold) / 2 - _ANGLE_SLACK
    dense_counts = _count_dense_component_edges(
        members.withColumn("in_core", in_core).drop("group", "angle"), params
    )
    return (
        sparse_counts.drop("other")
        .unionByName(dense_counts)
        .groupBy("node")
        .agg(F.sum("n").alias("n"))
    )


def _compute_centre_angles(
    nodes: DataFrame, components: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize two tables: dense component members with their ``angle`` to the centre, and ``(label, centre)``."""
    dense_nodes = broadcast_if_small(components.filter("crowded").drop("crowded"))
    members = nodes.select("node", "group", "copies", "embedding").join(
        dense_nodes, "node"
    )
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    elements = members.withColumn("largest", max_abs).select(
        "label", "largest", F.posexplode("embedding")
    )
    totals = elements.groupBy("label", "pos").agg(F.expr("sum(col / largest) AS total"))
    centres = totals.groupBy("label").agg(
        F.expr("sort_array(collect_list(struct(pos, total))).total AS centre")
    )
    # Members may sum to zero. The angle bounds hold for any centre, so fall back to an all-ones vector.
    valid_centre = F.when(is_valid_vector("centre"), F.col("centre")).otherwise(
        F.expr("array_repeat(1D, size(centre))")
    )
    centres = materialize_as_parquet(centres.withColumn("centre", valid_centre))
    angle = F.acos(
        F.greatest(F.least(cosine("embedding", "centre"), F.lit(1)), F.lit(-1))
    )
    return (
        materialize_as_parquet(
            skew_safe_lookup_join(members, centres, "label")
            .withColumn("angle", angle)
            .drop("centre")
        ),
        centres,
    )


def _compare_in_tiles(
    queries: DataFrame,
    targets: DataFrame,
    key: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    params: DescentParams,
) -> DataFrame:
    """Compare the queries with all targets that share their ``key``, tile by tile. One side of a tile may be empty."""
    queries, targets, tile_key = cut_into_tiles(
        queries, targets, key, params.block_nodes
    )
    return (
        queries.groupBy(tile_key)
        .cogroup(targets.groupBy(tile_key))
        .applyInArrow(compare, schema)
    )


def _count_dense_component_edges(
    members: DataFrame, params: DescentParams
) -> DataFrame:
    """Return partial ``(node, n)`` counts that sum to each member's exact edge count."""

    def count_tile_edges(query_tile: pa.Table, target_tile: pa.Table) -> pa.Table:
        query_tile = query_tile[: len(query_tile) if len(target_tile) else 0]
        counts = (
            count_edges(query_tile, target_tile, params.threshold)
            if len(query_tile)
            else []
        )
        return pa.table({"node": query_tile["node"], "n": pa.array(counts, pa.int64())})

    # Compare non-core nodes with all members, and core nodes only with non-core nodes.
    queries = members.withColumn("by_core", F.col("in_core"))
    targets = members.withColumn(
        "by_core", F.expr("explode(if(in_core, array(false), array(false, true)))")
    )
    sides = (
        side.withColumn("match", F.struct("label", "by_core"))
        for side in (queries, targets)
    )
    tile_counts = _compare_in_tiles(
        *sides, "match", count_tile_edges, "node long, n long", params
    )
    core = members.filter("in_core").select("label", "node", "copies")
    core_totals = skew_safe_lookup_join(
        core, core.groupBy("label").agg(F.sum("copies").alias("total")), "label"
    )
    return tile_counts.unionByName(
        core_totals.selectExpr("node", "total - copies AS n")
    )
