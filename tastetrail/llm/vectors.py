"""Shared utilities for the embedding operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions import ragged
from tastetrail.llm.texts import to_list_array

# Number of rows scored against a block at a time, which bounds the scores held in memory.
SCORING_ROWS = 256
SCORED_LISTS_SCHEMA = "node long, neighbors array<long>, scores array<double>"

# Scored pairs as three parallel arrays: nodes, neighbors and scores.
Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]
EMPTY_CANDIDATES: Candidates = (
    np.empty(0, np.int64),
    np.empty(0, np.int64),
    np.empty(0),
)


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null, non-zero and has only finite elements. The result is never null."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def to_double_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a float64 matrix."""
    return ragged.to_matrix(vectors).astype(np.float64)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow at any magnitude."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def coarse(vector: Column | str) -> Column:
    """Quantize a valid vector's direction to int8."""

    @F.arrow_udf("array<tinyint>")
    def quantize(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            np.rint(127 * _scale_by_max_abs(vectors)).astype(np.int8),
            ragged.list_lengths(vectors),
        )

    return quantize(vector)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute the double-precision cosine similarity of two valid, equal-length vectors."""

    @F.arrow_udf("double")
    def compute_cosine(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        x = _scale_by_max_abs(left_vectors)
        y = _scale_by_max_abs(right_vectors)
        offsets = ragged.start_offsets(ragged.list_lengths(left_vectors))
        dot_product, x_squared, y_squared = (
            np.add.reduceat(terms, offsets) for terms in (x * y, x * x, y * y)
        )
        return pa.array(dot_product / np.sqrt(x_squared * y_squared))

    return compute_cosine(left, right)


def positions_within_groups(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its group of equal keys. The keys must be sorted."""
    return np.arange(len(keys)) - keys.searchsorted(keys)


def concat_candidates(candidate_batches: list[Candidates]) -> Candidates:
    """Concatenate several batches of candidates into one."""
    return tuple(map(np.concatenate, zip(EMPTY_CANDIDATES, *candidate_batches)))


def to_scored_lists(candidates: Candidates) -> pa.Table:
    """Convert candidates sorted by node to a table with ``SCORED_LISTS_SCHEMA``."""
    nodes, neighbors, scores = candidates
    unique_nodes, sizes = np.unique(nodes, return_counts=True)
    return pa.table(
        {
            "node": unique_nodes,
            "neighbors": to_list_array(neighbors, sizes),
            "scores": to_list_array(scores, sizes),
        }
    )


def merge_lists(
    scored_lists: DataFrame, select_best: Callable[[Candidates], Candidates]
) -> DataFrame:
    """Merge each node's ``SCORED_LISTS_SCHEMA`` rows into one.

    ``select_best`` selects the candidates to keep and sorts them by node. Lists are streamed in node order, so a task
    holds only one batch in memory regardless of how many lists a node has.
    """

    def to_candidates(batch: pa.RecordBatch) -> Candidates:
        nodes = np.repeat(
            batch["node"].to_numpy(), ragged.list_lengths(batch["scores"])
        )
        return nodes, ragged.values(batch["neighbors"]), ragged.values(batch["scores"])

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover: list[pa.RecordBatch] = []
        for batch in batches:
            merged = to_scored_lists(
                select_best(
                    concat_candidates(
                        [to_candidates(part) for part in [*carryover, batch]]
                    )
                )
            )
            yield from merged[:-1].to_batches()
            carryover = merged[-1:].to_batches()
        yield from carryover

    return (
        scored_lists.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(merge_partition, SCORED_LISTS_SCHEMA)
    )


def _scale_by_max_abs(vectors: pa.Array) -> np.ndarray:
    """Flatten variable-length vectors, dividing each element by its vector's maximum absolute value."""
    values = ragged.values(vectors).astype(np.float64)
    lengths = ragged.list_lengths(vectors)
    return values / np.repeat(
        np.maximum.reduceat(np.abs(values), ragged.start_offsets(lengths)), lengths
    )
