"""Connected components and community detection on a graph of ``(user_a, user_b)`` edges."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.hashing import hash_bucket
from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.workspace import materialize, materialize_as_parquet

# Local moving stops once the total estimated modularity gain of all pending moves falls below this threshold.
MIN_PROMISED_GAIN = 0.005
# Converged when the actual gain of a level, or of ``PATIENCE`` consecutive sweeps, is below ``MIN_GAIN``.
MIN_GAIN, PATIENCE = 0.0005, 3
# Maximum number of edges processed in a single task (8 MB of ids).
TASK_LINKS = 1 << 19


def connected_components(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``label`` to the distinct ``users``, identifying the connected component of each user."""
    return _apply_merges(
        [
            label_components_by_min_node(
                pairs.selectExpr("user_a AS node", "user_b AS other")
            )
        ],
        users,
    )


def label_components_by_min_node(
    links: DataFrame, task_links: int = TASK_LINKS
) -> DataFrame:
    """Return ``(node, label)`` for the undirected ``(node, other)`` edges, labelling each component by its minimum node.

    Uses randomised contraction (Bögeholz, Brand and Todor 2020): every node merges into the minimum-hash node of its
    neighborhood, which shrinks the graph by a constant fraction per round regardless of topology. Once at most
    ``task_links`` edges remain, they are processed in a single task. This threshold affects cost, not the result.
    """
    links = materialize_as_parquet(links.select("node", "other"))
    merges = []
    while links.count() > task_links:
        symmetric_edges = links.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        merges.append(
            materialize_as_parquet(
                _min_hash_neighbor_labels(symmetric_edges, len(merges))
            )
        )
        contracted = _contract_edges(links, merges[-1]).filter("node != other")
        links = materialize_as_parquet(
            contracted.selectExpr(
                "least(node, other) node", "greatest(node, other) other"
            ).distinct()
        )
    labels = links.coalesce(1).mapInArrow(
        _label_local_components, "node bigint, label bigint"
    )
    if merges:
        labels = materialize_as_parquet(_compose_merges([*merges, labels]))
        min_nodes = labels.groupBy("label").agg(F.min("node").alias("least"))
        labels = skew_safe_lookup_join(labels, min_nodes, "label").selectExpr(
            "node", "least AS label"
        )
    return materialize_as_parquet(labels)


def modularity_communities(
    pairs: DataFrame, users: DataFrame, weight_col: str
) -> DataFrame:
    """Add ``label`` to the distinct ``users``, assigning them to connected communities with high modularity.

    Initial communities are formed along each user's stronger edges. Then, as in the Louvain method (Blondel et al.
    2008), nodes move to the adjacent community with the highest modularity gain, and the communities become the nodes
    of the next level. Sweeps and levels repeat while modularity improves. Finally, disconnected communities are split
    into their connected components.
    """
    links = _to_symmetric_edges(pairs, f"{weight_col} AS weight")
    merges = []
    total_weight = links.agg(F.sum("weight")).first()[0]
    for level in itertools.count() if total_weight else ():
        initial_nodes = (
            _init_communities(links)
            if level == 0
            else _compute_degrees(links).withColumn("label", F.col("node"))
        )
        labels, modularity_gain = _move_nodes(
            links, materialize_as_parquet(initial_nodes), total_weight
        )
        if level > 0 and modularity_gain < MIN_GAIN:
            break
        merges.append(labels)
        links = materialize_as_parquet(
            _contract_edges(links, labels)
            .groupBy("node", "other")
            .agg(F.expr("sum(weight) weight"))
        )
    labels = materialize(_apply_merges(merges, users.select("user_id")))
    for suffix in ("a", "b"):
        pairs = skew_safe_lookup_join(
            pairs,
            labels.selectExpr(f"user_id AS user_{suffix}", f"label AS label_{suffix}"),
            f"user_{suffix}",
        )
    return connected_components(
        materialize(pairs.filter("label_a = label_b").select("user_a", "user_b")), users
    )


def assign_group_ids(labelled_users: DataFrame, name: str) -> DataFrame:
    """Replace ``label`` with ``<name>_id`` (the group's minimum ``user_id``) and ``<name>_size``."""
    labelled_users = materialize(labelled_users)
    groups = labelled_users.groupBy("label").agg(
        F.min("user_id").alias(f"{name}_id"), F.count("*").alias(f"{name}_size")
    )
    return skew_safe_lookup_join(labelled_users, groups, "label").drop("label")


def _to_symmetric_edges(pairs: DataFrame, *columns: str) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, user_a, user_b, user_b, user_a) AS (node, other)", *columns
    )


def _contract_edges(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their labels."""
    for endpoint in ("node", "other"):
        labelled_edges = skew_safe_lookup_join(
            links, labels.selectExpr(f"node AS {endpoint}", "label"), endpoint
        )
        links = labelled_edges.drop(endpoint).withColumnRenamed("label", endpoint)
    return links


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the components of a bounded edge list in memory, alternating minimum-root hooking and pointer jumping."""
    edge_batches = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    nodes, endpoints = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edge_batches]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "label": nodes[parent]})


def _compose_merges(merges: list[DataFrame]) -> DataFrame:
    """Resolve the labels of the first mapping through all later ``merges``, in reverse order to keep the joins small."""
    labels = merges[-1]
    for mapping in reversed(merges[:-1]):
        joined = skew_safe_lookup_join(
            mapping,
            labels.selectExpr("node AS label", "label AS final"),
            "label",
            "left",
        )
        labels = joined.withColumn("label", F.coalesce("final", "label")).drop("final")
    return labels


def _apply_merges(merges: list[DataFrame], users: DataFrame) -> DataFrame:
    """Add each user's final ``label`` after applying all ``merges``."""
    return _compose_merges([users.selectExpr("*", "user_id AS label"), *merges])


def _min_hash_neighbor_labels(links: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, label)``, where the label is the minimum-hash id among the node and its neighbors."""
    candidates = links.selectExpr("node", "explode(array(node, other)) AS label")
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(label, xxhash64({seed}, label)) AS label")
    )


def _compute_degrees(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(
        F.sum("weight").alias("degree"), F.avg("weight").alias("mean_weight")
    )


def _init_communities(links: DataFrame) -> DataFrame:
    """Seed communities along strong edges. Local moving alone starts slowly in large dense groups, where each move gains little."""
    degrees = _compute_degrees(links)
    strong_edges = skew_safe_lookup_join(links, degrees, "node").selectExpr(
        "node", "if(weight > 0.999 * mean_weight, other, node) AS other"
    )
    return degrees.join(_min_hash_neighbor_labels(strong_edges, 0), "node")


def _move_nodes(
    links: DataFrame, nodes: DataFrame, total_weight: float
) -> tuple[DataFrame, float]:
    """Run local-moving sweeps until convergence and return ``(node, label)`` with the modularity gain."""
    # Best modularity so far after each sweep, up to a per-level constant.
    best_modularities: list[float] = []
    for sweep in itertools.count():
        moves = materialize_as_parquet(_find_best_moves(links, nodes, total_weight))
        modularity, estimated_gain = (
            x / total_weight
            for x in moves.selectExpr("sum(worth)", "2 * sum(gain)").first()
        )
        if not best_modularities or modularity > best_modularities[-1]:
            best_labels = moves.select("node", "label")
        best_modularities.append(max([modularity, *best_modularities[-1:]]))
        if estimated_gain < MIN_PROMISED_GAIN:
            return (
                moves.selectExpr("node", "best AS label"),
                modularity - best_modularities[0],
            )
        if (
            sweep >= PATIENCE
            and best_modularities[-1] - best_modularities[-1 - PATIENCE] < MIN_GAIN
        ):
            return best_labels, best_modularities[-1] - best_modularities[0]
        # Move only a subset of nodes per sweep; otherwise two nodes could swap communities indefinitely.
        may_move = hash_bucket(8, F.lit(sweep), "node") > 0
        nodes = moves.select(
            "node",
            "degree",
            F.coalesce(F.when(may_move, F.col("best")), "label").alias("label"),
        )


def _find_best_moves(
    links: DataFrame, nodes: DataFrame, total_weight: float
) -> DataFrame:
    """Return each node's current ``label``, its ``best`` community and the ``gain`` from moving there.

    ``worth`` is the node's edge weight to its current community minus the weight expected by chance.
    """
    neighbor_labels = skew_safe_lookup_join(
        links.filter("node != other"),
        nodes.selectExpr("node AS other", "label AS option"),
        "other",
    )
    candidates = (
        neighbor_labels.select("node", "option", "weight")
        .unionByName(nodes.selectExpr("node", "label AS option", "double(0) AS weight"))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = nodes.groupBy(F.col("label").alias("option")).agg(
        F.sum("degree").alias("volume"), F.expr("count(*) = 1 AS alone")
    )
    # Compare in single precision so that summation order does not affect tie-breaking.
    score_expr = f"float(weight - degree * (volume - if(option = label, degree, 0)) / {total_weight!r}D)"
    return (
        skew_safe_lookup_join(
            skew_safe_lookup_join(candidates, volumes, "option"), nodes, "node"
        )
        .withColumn("worth", F.expr(score_expr))
        .groupBy("node", "degree", "label")
        .agg(
            F.expr("max(struct(worth, option = label, option, alone)) AS there"),
            F.expr("max(struct(worth, alone)) FILTER (WHERE option = label) AS here"),
        )
        .selectExpr(
            "node",
            "degree",
            "label",
            # A singleton may join another singleton only if that has a smaller label (Lu, Halappanavar and Kalyanaraman 2015).
            "if(here.alone AND there.alone AND there.option > label, label, there.option) AS best",
            "here.worth",
            "there.worth - here.worth AS gain",
        )
    )
