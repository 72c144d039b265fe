"""Build a nearest-neighbour graph of vectors within groups using NN-descent (Dong, Charikar and Li 2011).

Each node keeps a short list of the nearest nodes found so far. In each iteration, every node is the *hub* of a local
join: its neighbours and reverse neighbours are compared with each other, since a neighbour's neighbour is likely
also a neighbour. Random projection leaves act as additional hubs; they initialize the lists and keep the search out
of local minima.

An *edge* connects a node to a neighbour at or above the similarity threshold. A list that holds only edges is
saturated and doubles in length. Hubs are hash-partitioned into blocks, and each vector is shuffled once to every
block that needs it, quantized to one byte per component. The descent lowers the threshold by the maximum
quantization error, and borderline edges are verified against the original vectors.
"""

import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions import ragged
from tastetrail.functions.hashing import hash_bucket
from tastetrail.llm import vectors as vx
from tastetrail.llm.texts import GOLDEN_GAMMA, splitmix64
from tastetrail.llm.vectors import (
    SCORING_ROWS,
    to_double_matrix,
    normalize_rows,
    positions_within_groups,
)
from tastetrail.operators.skew import broadcast_if_small, skew_safe_lookup_join
from tastetrail.workspace import materialize_as_parquet, get_compute_heavy_partitions

log = logging.getLogger(__name__)

# Number of local-join cosine similarities that a task holds in memory at once.
_JOIN_CELLS = 1 << 19


@dataclass(frozen=True)
class DescentParams:
    """Graph settings and convergence criteria for NN-descent.

    Lists start at ``neighbors`` entries and double up to ``max_neighbors``. A node whose list is saturated at that
    length is *high-degree* (logged as "crowded"). Convergence is measured on the true edges among the other nodes.
    The descent stops when an iteration adds at most a ``tolerance`` fraction of those edges and the mean recall of
    an audit sample reaches ``recall``. The sample is ``audit_nodes`` of those nodes, selected by a seeded hash and
    compared with all the rest in their groups. There is no other limit on the number of iterations.
    """

    threshold: float = 0.98
    neighbors: int = 8
    max_neighbors: int = 32
    recall: float = 0.99
    tolerance: float = 0.001
    audit_nodes: int = 2048
    first_projections: int = 6
    later_projections: int = 2
    leaf_nodes: int = 32
    hub_nodes: int = 128
    block_nodes: int = 2048
    seed: int = 0


def build_neighbor_edges(
    nodes: DataFrame, params: DescentParams
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized tables: the ``(node, other)`` edges in the neighbour lists, and each high-degree ``node``.

    ``nodes`` must be materialized and have a unique ``node``, a valid ``embedding``, its ``group`` and ``group_size``.
    The caller must find the edges of high-degree nodes: their lists may be incomplete or hold only near misses.
    """
    quantized = nodes.withColumn("coarse", vx.coarse("embedding")).withColumn(
        "fit", vx.cosine("coarse", "embedding")
    )
    quantized = materialize_as_parquet(
        quantized.selectExpr(
            "node", "group", "group_size", "coarse AS embedding", "fit"
        )
    )
    lower_bound, upper_bound = _cosine_uncertainty_bounds(
        params.threshold, quantized.agg(F.min("fit")).first()[0] or 1.0
    )
    neighbor_lists = None
    previous_lists = None
    edges = None
    n_high_degree = None
    for iteration in itertools.count():
        hub_members = _random_projection_leaves(quantized, iteration, params)
        hub_members = materialize_as_parquet(
            hub_members
            if neighbor_lists is None
            else hub_members.unionByName(
                _build_neighborhoods(neighbor_lists, previous_lists)
            )
        )
        proposals = _run_local_joins(hub_members, quantized, lower_bound, params)
        candidate_lists = (
            proposals
            if neighbor_lists is None
            else proposals.unionByName(neighbor_lists)
        )
        previous_lists = neighbor_lists
        neighbor_lists = materialize_as_parquet(
            vx.merge_lists(
                candidate_lists,
                lambda candidates: _select_neighbors(candidates, lower_bound, params),
            )
        )

        edge_lists = neighbor_lists.selectExpr(
            "node",
            f"filter(arrays_zip(neighbors, scores), x -> x.scores >= {lower_bound!r}D) AS links",
        )
        high_degree_nodes = edge_lists.filter(
            F.size("links") >= params.max_neighbors
        ).select("node")
        previous_edges = edges
        edges = _verify_edges(edge_lists, nodes, upper_bound, params)
        # The set of high-degree nodes only grows, so the ground truth stays valid until their count changes.
        if n_high_degree != (n_high_degree := high_degree_nodes.count()):
            ground_truth = _compute_audit_ground_truth(
                nodes.join(high_degree_nodes, "node", "left_anti"), params
            )
        n_edges, n_new, recall = _measure_progress(
            edges, previous_edges, high_degree_nodes, ground_truth
        )
        log.info(
            "iteration %d: %d crowded, %d other links, audited recall %.4f",
            iteration,
            n_high_degree,
            n_edges,
            recall,
        )
        if (
            iteration > 0
            and n_new <= params.tolerance * n_edges
            and recall >= params.recall
        ):
            return edges, materialize_as_parquet(high_degree_nodes)
        if iteration > 0 and hub_members.isEmpty():
            raise RuntimeError(
                f"the descent is stuck at a recall of {recall:.3f}; it needs later_projections"
            )


def count_edges(queries: pa.Table, rows: pa.Table, threshold: float) -> np.ndarray:
    """Count each query's edges to other nodes in ``rows`` by brute force, weighting each node by its ``copies``."""
    query_vectors, row_vectors = (
        normalize_rows(to_double_matrix(table["embedding"]))
        for table in (queries, rows)
    )
    query_ids = queries["node"].to_numpy()
    row_ids = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    counts = np.empty(len(queries), np.int64)
    for start in range(0, len(queries), SCORING_ROWS):
        batch = slice(start, start + SCORING_ROWS)
        counts[batch] = (
            (query_vectors[batch] @ row_vectors.T >= threshold)
            & (query_ids[batch, None] != row_ids)
        ) @ copies.astype(float)
    return counts


def _cosine_uncertainty_bounds(threshold: float, min_fit: float) -> tuple[float, float]:
    """Return the cosine range in which quantization error makes the threshold check inconclusive.

    ``min_fit`` is the lowest cosine similarity between any vector and its quantized form.
    """
    angle = math.acos(threshold)
    error = 2 * math.acos(min(min_fit, 1)) + 1e-6
    return math.cos(min(angle + error, math.pi)), (
        math.cos(angle - error) if angle > error else math.inf
    )


def _verify_edges(
    edge_lists: DataFrame, nodes: DataFrame, upper_bound: float, params: DescentParams
) -> DataFrame:
    """Return the edges that score at least ``upper_bound`` or are confirmed by the original vectors."""
    edges = edge_lists.selectExpr("node", "inline(links) AS (other, score)")
    borderline = edges.filter(F.col("score") < upper_bound)
    if borderline.isEmpty():
        return materialize_as_parquet(edges.drop("score"))
    endpoints = materialize_as_parquet(
        borderline.selectExpr("explode(array(node, other)) AS node").distinct()
    )
    original_vectors = nodes.join(broadcast_if_small(endpoints), "node")
    for endpoint in ("node", "other"):
        borderline = skew_safe_lookup_join(
            borderline,
            original_vectors.selectExpr(
                f"node AS {endpoint}", f"embedding AS of_{endpoint}"
            ),
            endpoint,
        )
    confirmed = borderline.filter(
        vx.cosine("of_node", "of_other") >= params.threshold
    ).select(edges.columns)
    return materialize_as_parquet(
        edges.filter(F.col("score") >= upper_bound).unionByName(confirmed).drop("score")
    )


def _compute_audit_ground_truth(nodes: DataFrame, params: DescentParams) -> DataFrame:
    """Sample the audit nodes and return the exact edge count ``n_true`` of those with edges among ``nodes``."""
    vectors = nodes.selectExpr("node", "group", "embedding", "1L AS copies")
    sample_ids = (
        nodes.select("node")
        .orderBy(F.xxhash64(F.lit(params.seed), "node"))
        .limit(params.audit_nodes)
    )
    sample = vectors.join(F.broadcast(sample_ids), "node").toArrow()

    def count_sample_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in np.intersect1d(batch["group"], sample["group"]):
                queries, rows = (
                    table.filter(pc.equal(table["group"], group))
                    for table in (sample, batch)
                )
                counts = count_edges(queries, rows, params.threshold)
                yield pa.record_batch(
                    {
                        "node": queries["node"].to_numpy()[counts > 0],
                        "n": counts[counts > 0],
                    }
                )

    partial_counts = vectors.mapInArrow(count_sample_edges, "node long, n long")
    return materialize_as_parquet(
        partial_counts.groupBy("node").agg(F.sum("n").alias("n_true"))
    )


def _measure_progress(
    edges: DataFrame,
    previous_edges: DataFrame | None,
    high_degree_nodes: DataFrame,
    ground_truth: DataFrame,
) -> tuple[int, int, float]:
    """Return the edge count, new edge count and mean audit recall, excluding edges that touch high-degree nodes."""
    all_edges = edges.selectExpr("*", "true AS is_current")
    if previous_edges is not None:
        all_edges = all_edges.unionByName(
            previous_edges.selectExpr("*", "false AS is_current")
        )
    for endpoint in ("other", "node"):
        all_edges = skew_safe_lookup_join(
            all_edges, high_degree_nodes.toDF(endpoint), endpoint, "left_anti"
        )
    edge_counts = all_edges.groupBy("node").agg(
        F.expr("count_if(is_current) AS n"), F.expr("count_if(NOT is_current) AS n_old")
    )
    joined = edge_counts.join(ground_truth, "node", "full").fillna(0, ["n", "n_old"])
    return joined.selectExpr(
        "zeroifnull(sum(n))", "zeroifnull(sum(n - n_old))", "nvl(avg(n / n_true), 1D)"
    ).first()


def _random_projection_leaves(
    nodes: DataFrame, iteration: int, params: DescentParams
) -> DataFrame:
    """Return ``(hub, node)`` rows. Per projection, a group's nodes on the same side of all random hyperplanes share a hub."""
    n_projections = params.later_projections if iteration else params.first_projections

    @F.arrow_udf("array<long>")
    def compute_leaf_codes(vectors: pa.Array, n_planes: pa.Array) -> pa.Array:
        lengths = ragged.list_lengths(vectors)
        n_planes = n_planes.to_numpy()
        codes = np.zeros((len(vectors), n_projections), np.int64)
        bits = np.arange(n_planes.max())
        for length in np.unique(lengths):
            matrix = normalize_rows(to_double_matrix(vectors.filter(lengths == length)))
            for projection in range(n_projections):
                planes = np.random.default_rng(
                    [params.seed, iteration, projection]
                ).normal(size=(len(bits), length))
                codes[lengths == length, projection] = (matrix @ planes.T > 0) @ (
                    1 << bits
                )
        return ragged.from_matrix(codes & (1 << n_planes[:, None]) - 1)

    n_planes = F.greatest(
        F.ceil(F.log2(F.col("group_size") / params.leaf_nodes)), F.lit(0)
    )
    leaf_codes = nodes.select(
        "node", "group", F.posexplode(compute_leaf_codes("embedding", n_planes))
    )
    return leaf_codes.select(
        F.xxhash64("group", "pos", "col", F.lit(iteration)).alias("hub"), "node"
    )


def _build_neighborhoods(
    neighbor_lists: DataFrame, previous_lists: DataFrame | None
) -> DataFrame:
    """Return ``(hub, node)`` rows in which each node is the hub of itself, its neighbours and its reverse neighbours.

    Hubs with no new members since ``previous_lists`` are skipped, as they would produce no new candidates.
    """
    edges = neighbor_lists.select("node", F.explode("neighbors").alias("other"))
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (hub, node)"
    )
    hub_members = symmetric_edges.unionByName(
        neighbor_lists.selectExpr("node AS hub", "node")
    )
    if previous_lists is None:
        return hub_members
    with_previous = neighbor_lists.join(
        previous_lists.selectExpr("node", "neighbors AS earlier"), "node", "left"
    )
    new_neighbors = with_previous.selectExpr(
        "node", "array_except(neighbors, nvl(earlier, array())) AS new"
    ).filter("size(new) > 0")
    return skew_safe_lookup_join(
        hub_members,
        new_neighbors.selectExpr("explode(array_append(new, node)) AS hub").distinct(),
        "hub",
        "left_semi",
    )


def _run_local_joins(
    hub_members: DataFrame, nodes: DataFrame, lower_bound: float, params: DescentParams
) -> DataFrame:
    """Compare each hub's members and return each node's best candidates per block. Oversized hubs are split by hash."""
    split_counts = hub_members.groupBy("hub").agg(
        F.ceil(F.count("*") / params.hub_nodes).alias("n_pieces")
    )
    with_split_counts = hub_members.join(
        broadcast_if_small(materialize_as_parquet(split_counts.filter("n_pieces > 1"))),
        "hub",
        "left",
    )
    salted_hub = F.xxhash64("hub", hash_bucket(F.col("n_pieces"), "hub", "node"))
    block = hash_bucket(F.ceil(F.col("group_size") / params.block_nodes), "hub")
    salted_members = with_split_counts.select(salted_hub.alias("hub"), "node").join(
        nodes.select("node", "group", "group_size"), "node"
    )
    # Each block has a bounded number of hubs, so the set stays bounded even for a node with many reverse neighbours.
    block_members = salted_members.groupBy("node", block.alias("block")).agg(
        F.collect_set("hub").alias("hubs")
    )
    with_embeddings = block_members.join(
        nodes.select("node", "group", "embedding"), "node"
    )

    def join_block(block: pa.Table) -> pa.Table:
        return _join_block(block, lower_bound, params)

    repartitioned = with_embeddings.repartition(
        get_compute_heavy_partitions(nodes.sparkSession), "group", "block"
    )
    return repartitioned.groupBy("group", "block").applyInArrow(
        join_block, vx.SCORED_LISTS_SCHEMA
    )


def _join_block(block: pa.Table, lower_bound: float, params: DescentParams) -> pa.Table:
    ids = block["node"].to_numpy()
    unit_vectors = normalize_rows(to_double_matrix(block["embedding"]))
    hubs = ragged.values(block["hubs"])
    order = np.argsort(hubs)
    members = np.repeat(np.arange(len(ids)), ragged.list_lengths(block["hubs"]))[order]
    _, starts, sizes = np.unique(hubs[order], return_index=True, return_counts=True)
    # Per node, a cosine at which its list is known to be full; candidates below it are pruned immediately.
    cutoffs = np.full(len(ids), -2.0)
    candidates = [vx.EMPTY_CANDIDATES]
    for size in np.unique(sizes[sizes > 1])[::-1]:
        same_size_hubs = members[starts[sizes == size, None] + np.arange(size)]
        for batch in ragged.batches(
            np.full(len(same_size_hubs), size * max(size, unit_vectors.shape[1])),
            _JOIN_CELLS,
        ):
            batch_members = same_size_hubs[batch]
            batch_vectors = unit_vectors[batch_members]
            cosines = batch_vectors @ batch_vectors.transpose(0, 2, 1)
            cosines[:, np.arange(size), np.arange(size)] = -np.inf
            if size > params.neighbors:
                kth_best = np.partition(cosines, -params.neighbors, axis=2)[
                    :, :, -params.neighbors
                ]
                np.maximum.at(cutoffs, batch_members, np.minimum(kth_best, lower_bound))
            hub, src, dst = np.nonzero(cosines >= cutoffs[batch_members][:, :, None])
            candidates.append(
                (
                    ids[batch_members[hub, src]],
                    ids[batch_members[hub, dst]],
                    cosines[hub, src, dst],
                )
            )
            if sum(len(chunk[0]) for chunk in candidates[1:]) > _JOIN_CELLS:
                candidates = [
                    _select_neighbors(
                        vx.concat_candidates(candidates), lower_bound, params
                    )
                ]
    return vx.to_scored_lists(
        _select_neighbors(vx.concat_candidates(candidates), lower_bound, params)
    )


def _select_neighbors(
    candidates: vx.Candidates, lower_bound: float, params: DescentParams
) -> vx.Candidates:
    """Select each node's neighbours, sorted by node. Saturated lists double until they have room beyond their edges.

    Edges are ranked by hash rather than by cosine. A high-degree node therefore keeps a random sample of its edges,
    which keeps a dense region connected even if it consists of tighter subclusters.
    """
    nodes, others, cosines = candidates
    pair_hashes = splitmix64(
        nodes.view(np.uint64) * GOLDEN_GAMMA + splitmix64(others.view(np.uint64))
    )
    unique_indices = np.unique(pair_hashes, return_index=True)[1]
    order = unique_indices[
        np.lexsort(
            [
                -np.minimum(cosines[unique_indices], params.threshold),
                nodes[unique_indices],
            ]
        )
    ]
    nodes = nodes[order]
    others = others[order]
    cosines = cosines[order]
    ranks = positions_within_groups(nodes)
    list_starts = np.arange(len(nodes)) - ranks
    n_edges = np.bincount(list_starts, cosines >= lower_bound)[list_starts]
    doublings = np.ceil(np.log2(np.maximum((n_edges + 1) / params.neighbors, 1)))
    is_selected = ranks < np.minimum(
        params.neighbors * 2**doublings, params.max_neighbors
    )
    return nodes[is_selected], others[is_selected], cosines[is_selected]
