"""Learn a partitioning of vector space from a bounded sample (Dong, Indyk, Razenshteyn and Wagner 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A softmax classifier
is then trained on the partition labels, so that it can assign any vector to a partition and rank partitions for a
query. A bounded sample supports only a limited number of partitions, so large ones are subdivided in the same way.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from tastetrail.functions import ragged
from tastetrail.llm.vectors import SCORING_ROWS, normalize_rows, positions_within_groups

GRAPH_DEGREE = 10
# Refinement stops when an iteration raises the fraction of intra-partition edges by less than this.
MIN_CUT_GAIN = 0.002
SMOOTHING_STEPS = 30
TRAINING_STEPS = 40
LEARNING_RATE = 0.5


@dataclass(frozen=True)
class Router:
    """Multinomial logistic regression that predicts the partition of an L2-normalized vector."""

    weights: np.ndarray
    intercepts: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of logits per vector, with one column per partition."""
        return normalize_rows(vectors) @ self.weights + self.intercepts


@dataclass(frozen=True)
class RouterTree:
    """Two-level router: ``top`` selects a *region*, and the region's router in ``below``, if any, subdivides it."""

    top: Router
    below: Mapping[int, Router]

    @property
    def fan_outs(self) -> np.ndarray:
        """The number of partitions in each region. Partition ids are assigned consecutively in region order."""
        counts = np.ones(len(self.top.intercepts), np.int64)
        counts[list(self.below)] = [
            len(router.intercepts) for router in self.below.values()
        ]
        return counts

    def part_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable partition of its most probable region."""
        regions = self.top.logits(vectors).argmax(axis=1)
        partition_ids = ragged.start_offsets(self.fan_outs)[regions]
        for region in self.below.keys() & set(regions.tolist()):
            in_region = regions == region
            partition_ids[in_region] += (
                self.below[region].logits(vectors[in_region]).argmax(axis=1)
            )
        return partition_ids

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions per vector by region probability times their odds against the region's best partition."""
        scores = np.repeat(self.top.logits(vectors), self.fan_outs, axis=1)
        offsets = ragged.start_offsets(self.fan_outs)
        for region, router in self.below.items():
            child_logits = router.logits(vectors)
            scores[
                :, offsets[region] : offsets[region] + child_logits.shape[1]
            ] += child_logits - child_logits.max(axis=1, keepdims=True)
        return np.argsort(-scores, axis=1, kind="stable")


def fit_router(sample: np.ndarray, n_partitions: int, seed: int) -> Router:
    """Partition the sample's k-NN graph and train a classifier on soft labels from each vector and its neighbours."""
    if n_partitions == 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    points = normalize_rows(sample).astype(np.float32)
    neighbors = build_neighbor_graph(points, min(GRAPH_DEGREE, len(points) - 1))
    partition_ids = partition_graph(
        neighbors, n_partitions, np.random.default_rng(seed)
    )
    targets = _count_votes(
        *_build_edges(neighbors), partition_ids, n_partitions
    ).astype(np.float32)
    return _train_classifier(points, targets / targets.sum(axis=1, keepdims=True))


def build_neighbor_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the row indices of each unit vector's ``degree`` nearest neighbours, excluding itself."""
    neighbors = np.empty((len(points), degree), np.intp)
    for start in range(0, len(points), SCORING_ROWS):
        scores = points[start : start + SCORING_ROWS] @ points.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        neighbors[start : start + SCORING_ROWS] = np.argpartition(
            scores, -degree, axis=1
        )[:, -degree:]
    return neighbors


def partition_graph(
    neighbors: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to balanced partitions using recursive spectral bisection followed by label propagation.

    No partition has more than ``ceil(len(neighbors) / n_partitions)`` nodes.
    """
    src, dst = _build_edges(neighbors)
    partition_ids = _bisect(src, dst, len(neighbors), n_partitions, rng)
    while True:
        votes = _count_votes(src, dst, partition_ids, n_partitions)
        reassigned = _assign_with_capacity(
            votes + rng.random(votes.shape) / 2,
            math.ceil(len(partition_ids) / n_partitions),
        )
        if (
            np.mean(reassigned[src] == reassigned[dst])
            < np.mean(partition_ids[src] == partition_ids[dst]) + MIN_CUT_GAIN
        ):
            return partition_ids
        partition_ids = reassigned


def _build_edges(neighbors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return source and destination arrays with every edge in both directions and a self-loop at each node."""
    nodes = np.arange(len(neighbors))
    src = np.repeat(nodes, neighbors.shape[1])
    dst = neighbors.ravel()
    return np.concatenate([src, dst, nodes]), np.concatenate([dst, src, nodes])


def _count_votes(
    src: np.ndarray, dst: np.ndarray, partition_ids: np.ndarray, n_partitions: int
) -> np.ndarray:
    return np.bincount(
        src * n_partitions + partition_ids[dst],
        minlength=len(partition_ids) * n_partitions,
    ).reshape(-1, n_partitions)


def _bisect(
    src: np.ndarray,
    dst: np.ndarray,
    n_nodes: int,
    n_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Recursively bisect the graph, splitting all groups of a level at once.

    Random values are repeatedly averaged over neighbours (power iteration) to approximate each group's sparsest cut.
    """
    balanced_ids = np.arange(n_nodes) * n_partitions // n_nodes
    partition_ids = np.zeros(n_nodes, np.intp)
    for level in range((n_partitions - 1).bit_length(), 0, -1):
        group = partition_ids >> level
        same_group = group[src] == group[dst]
        src = src[same_group]
        dst = dst[same_group]
        embedding = rng.standard_normal(n_nodes)
        degree = np.bincount(src)
        for _ in range(SMOOTHING_STEPS):
            embedding = np.bincount(src, embedding[dst]) / degree
        partition_ids[np.lexsort([embedding, group])] = balanced_ids
    return partition_ids


def _assign_with_capacity(votes: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each node to its highest-voted partition with spare capacity, prioritising higher votes."""
    partition_ids = np.full(len(votes), -1)
    free_slots = np.full(votes.shape[1], capacity)
    while len(unassigned := np.flatnonzero(partition_ids < 0)):
        preferred = np.where(free_slots > 0, votes[unassigned], -1).argmax(axis=1)
        order = np.lexsort([-votes[unassigned, preferred], preferred])
        accepted = order[
            positions_within_groups(preferred[order]) < free_slots[preferred[order]]
        ]
        partition_ids[unassigned[accepted]] = preferred[accepted]
        free_slots -= np.bincount(preferred[accepted], minlength=len(free_slots))
    return partition_ids


def _train_classifier(points: np.ndarray, targets: np.ndarray) -> Router:
    """Train a softmax classifier on centred and scaled points, minimising the cross-entropy with Adam."""
    centre = points.mean(axis=0)
    scale = max(float(np.linalg.norm(points - centre)) / math.sqrt(len(points)), 1e-3)
    inputs = np.column_stack(
        [(points - centre) / scale, np.full(len(points), 0.1, np.float32)]
    )
    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], targets.shape[1]), np.float32
    )
    for step in range(1, TRAINING_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = inputs.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            LEARNING_RATE
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
        )
    coefficients = weights[:-1].astype(np.float64) / scale
    return Router(coefficients, 0.1 * weights[-1] - centre @ coefficients)
