"""Edit distances for a table of user pairs."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions import ragged
from tastetrail.functions.edit_distance import (
    REPETITIVE_LENGTH,
    REPETITIVE_RUN,
    Variant,
    validate_variant,
    compute_pair_distances,
)
from tastetrail.functions.hashing import hash_bucket
from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.workspace import get_compute_heavy_partitions

# Sequence entries per salt bucket, so that the pairs of a long sequence are spread across several tasks.
ENTRIES_PER_SHARE = 1024
# Number of sequence entries that a task decodes and compares at a time.
SLICE_ENTRIES = 1 << 21


def pair_distances(
    pairs: DataFrame, sequences: DataFrame, variant: Variant = "exact"
) -> DataFrame:
    """Add ``distance`` and ``reverse_distance`` to ``(long_id, short_id, length)`` rows; ``length`` is the longer length.

    Joining both sequences to every pair would duplicate a heavy rater's history for each of their many pairs.
    Instead, each pair row holds only the shorter sequence and is sorted after a shared copy of the longer one.
    Highly repetitive sequences are run-length encoded for the shuffle.

    Pairs are sorted by length because a batch takes as many steps as its longest pair.
    """
    validate_variant(variant)
    n_partitions = get_compute_heavy_partitions(pairs.sparkSession)
    n_salts_expr = f"int(least(ceil(length / {ENTRIES_PER_SHARE}), {n_partitions}))"
    pair_rows = skew_safe_lookup_join(
        pairs,
        _run_length_encode(sequences).withColumnRenamed("user_id", "short_id"),
        "short_id",
    ).select(
        *pairs.columns,
        "items",
        "repeats",
        hash_bucket(F.expr(n_salts_expr), "short_id").alias("share"),
    )
    long_sequence_rows = sequences.selectExpr(
        "user_id AS long_id", "int(n_items) AS length", "items"
    ).selectExpr("*", f"explode(sequence(0, {n_salts_expr} - 1)) AS share")
    pair_schema = ", ".join(f"{name} {dtype}" for name, dtype in pairs.dtypes)
    return (
        pair_rows.unionByName(long_sequence_rows, allowMissingColumns=True)
        .repartition(n_partitions, "long_id", "share")
        .sortWithinPartitions("length", "long_id", "short_id")
        .drop("share")
        .mapInArrow(
            partial(_compute_batch_distances, variant=variant),
            f"{pair_schema}, distance int, reverse_distance int",
        )
    )


def _run_length_encode(sequences: DataFrame) -> DataFrame:
    """Return ``(user_id, items, repeats)``, where ``repeats`` holds the run lengths, or null if left unencoded."""
    run_ends_expr = "filter(sequence(1, size(items)), i -> items[i - 1] IS DISTINCT FROM get(items, i))"
    with_run_ends = sequences.selectExpr(
        "user_id",
        "items",
        f"if(size(items) >= {REPETITIVE_LENGTH}, {run_ends_expr}, NULL) AS ends",
    )
    should_encode = f"ends IS NOT NULL AND {REPETITIVE_RUN} * size(ends) <= size(items)"
    return with_run_ends.selectExpr(
        "user_id",
        f"if({should_encode}, transform(ends, i -> items[i - 1]), items) AS items",
        f"if({should_encode}, transform(ends, (i, run) -> i - nvl(get(ends, run - 1), 0)), NULL) AS repeats",
    )


def _run_length_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand run-length encoded sequences, yielding batches with a bounded number of entries."""
    for batch in batches:
        n_runs = ragged.list_lengths(batch["items"])
        run_lengths = np.ones(n_runs.sum(), np.int32)
        run_offsets = np.append(0, np.cumsum(n_runs))
        run_lengths[np.repeat(ragged.list_lengths(batch["repeats"]) > 0, n_runs)] = (
            ragged.values(batch["repeats"])
        )
        items = ragged.values(batch["items"])
        offsets = np.append(0, np.cumsum(run_lengths))[run_offsets]
        for row_slice in ragged.batches(np.diff(offsets), SLICE_ENTRIES):
            run_slice = slice(run_offsets[row_slice.start], run_offsets[row_slice.stop])
            slice_offsets = offsets[row_slice.start : row_slice.stop + 1]
            decoded = pa.ListArray.from_arrays(
                (slice_offsets - slice_offsets[0]).astype(np.int32),
                np.repeat(items[run_slice], run_lengths[run_slice]),
            )
            yield batch[row_slice].drop_columns(["items", "repeats"]).append_column(
                "items", decoded
            )


def _compute_batch_distances(
    batches: Iterator[pa.RecordBatch], variant: Variant
) -> Iterator[pa.RecordBatch]:
    """Compute the edit distance between each pair row and the closest preceding row with a null ``short_id``."""
    carryover = []
    for batch in _run_length_decode(batches):
        table = pa.Table.from_batches([*carryover, batch])
        is_pair = table["short_id"].is_valid().to_numpy()
        last_long_index = np.maximum.accumulate(
            np.where(is_pair, 0, np.arange(len(table)))
        )
        carryover = table.slice(last_long_index[-1], 1).to_batches()

        long_indices = last_long_index[is_pair]
        short_indices = np.flatnonzero(is_pair)
        lengths = ragged.list_lengths(table["items"])
        distances = compute_pair_distances(
            table["items"], long_indices, short_indices, variant
        )
        reverse_distances = distances.copy()
        same_length = lengths[long_indices] == lengths[short_indices]
        if variant != "exact":
            reverse_distances[same_length] = compute_pair_distances(
                table["items"],
                short_indices[same_length],
                long_indices[same_length],
                variant,
            )
        with_distance = (
            table.drop_columns("items")
            .filter(is_pair)
            .append_column("distance", [distances])
        )
        yield from with_distance.append_column(
            "reverse_distance", [reverse_distances]
        ).to_batches()
