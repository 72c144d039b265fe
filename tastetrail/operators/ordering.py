"""Row numbering, running totals and lag without a global or per-user window.

A window sorts each of its partitions in a single task. These operators use range partitioning instead,
so a hot user or a heavily duplicated row is distributed over as many tasks as its size requires.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.workspace import materialize

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33
WINDOW_CHUNK_ROWS = 1 << 14


def add_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add ``index_col``, a contiguous zero-based row index in ascending ``order_by`` order."""
    # The source partition id breaks ties between duplicate rows and is stable across task retries.
    sorted_df = materialize(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, F.monotonically_increasing_id().alias("_id"))
    ).withColumn("_range", F.shiftright("_id", _ROW_BITS))
    # One row per partition, so both the collected counts and the broadcast are bounded.
    offsets, total = {}, 0
    for partition_id, count in sorted(sorted_df.groupBy("_range").count().collect()):
        offsets[partition_id], total = (
            total - (partition_id << _ROW_BITS),
            total + count,
        )
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.select(
        *df.columns, F.expr(f"_id + array({offsets_sql})[int(_range)]").alias(index_col)
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[str], **totals: str
) -> DataFrame:
    """For each ``name=column``, add ``name``: the sum of the column over all preceding rows in ascending ``order_by`` order."""
    partitioned = df.withColumn("_source", F.spark_partition_id()).repartitionByRange(
        *order_by, "_source"
    )
    with_range_id = materialize(
        partitioned.select(*df.columns, F.spark_partition_id().alias("_range"))
    )
    # Collects one row per partition, as in ``add_row_index``.
    sums = {
        partition_id: values
        for partition_id, *values in with_range_id.groupBy("_range")
        .sum(*totals.values())
        .collect()
    }
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total_cols = []
    for i, (name, column) in enumerate(totals.items()):
        partition_sums = (
            sums[partition_id][i] if partition_id in sums else 0
            for partition_id in range(max(sums, default=0))
        )
        offsets_sql = ", ".join(
            f"{offset}L" for offset in accumulate(partition_sums, initial=0)
        )
        total_cols.append(
            (
                F.expr(f"array({offsets_sql})[_range]")
                + F.zeroifnull(F.sum(column).over(preceding_window))
            ).alias(name)
        )
    # Hash partitioning would assign several ranges to some tasks and none to others.
    return with_range_id.repartitionById(max(sums, default=0) + 1, "_range").select(
        *df.columns, *total_cols
    )


def build_dense_index(df: DataFrame, column: str, index_col: str) -> DataFrame:
    """Return the distinct values of ``column`` with their zero-based index in ascending order."""
    return add_row_index(df.select(column).distinct(), [column], index_col)


def add_position_within_key(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``pos``, the one-based row number per key in ascending ``order_by`` order, and the key's row count ``n_rows``."""
    indexed_df = add_row_index(df, [key, *order_by], "_number")
    key_ranges = indexed_df.groupBy(key).agg(
        F.min("_number").alias("_first"), F.count("*").alias("n_rows")
    )
    return skew_safe_lookup_join(indexed_df, key_ranges, key).selectExpr(
        *df.columns, "_number - _first + 1 AS pos", "n_rows"
    )


def add_previous_value(
    indexed_df: DataFrame,
    index_col: str,
    key: str,
    column: str,
    chunk_rows: int = WINDOW_CHUNK_ROWS,
) -> DataFrame:
    """Add ``previous_<column>``, the value at the preceding row index if that row has the same key.

    Windows cover small chunks of consecutive indices. Each chunk's last row is copied into the next chunk so that
    ``lag`` works across chunk boundaries.
    """
    chunked_df = indexed_df.selectExpr(
        "*",
        f"explode(sequence({index_col} div {chunk_rows}, ({index_col} + 1) div {chunk_rows})) AS _run",
    )
    window = Window.partitionBy("_run").orderBy(index_col)
    previous = F.when(F.lag(key).over(window) == F.col(key), F.lag(column).over(window))
    return (
        chunked_df.withColumn(f"previous_{column}", previous)
        .filter(f"_run = {index_col} div {chunk_rows}")
        .drop("_run")
    )
