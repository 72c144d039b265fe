"""Pack rows that share a key into a struct of equal-length arrays, which is shuffled and joined as a single row."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from tastetrail.functions import ragged
from tastetrail.workspace import materialize, get_compute_heavy_partitions

# Maximum number of input rows per packed row.
PACK_ROWS = 1024


def pack_rows(
    df: DataFrame, key: str, output_col: str, columns: Sequence[str]
) -> DataFrame:
    """Pack each key's ``columns`` into one or more materialised ``(key, output_col)`` rows. Nulls are not allowed."""
    fields = [
        StructField(column, ArrayType(df.schema[column].dataType, False))
        for column in columns
    ]
    schema = StructType([df.schema[key], StructField(output_col, StructType(fields))])
    arrow_schema = to_arrow_schema(schema)
    max_rows = PACK_ROWS

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if any(column.null_count for column in batch.columns):
                raise ValueError("rows with nulls cannot be packed")
            keys = batch[key].to_numpy(zero_copy_only=False)
            group_sizes = np.diff(
                np.flatnonzero(keys[1:] != keys[:-1]) + 1, prepend=0, append=len(keys)
            )
            start_indices = np.flatnonzero(
                ragged.concat_ranges(np.zeros_like(group_sizes), group_sizes) % max_rows
                == 0
            )
            offsets = np.append(start_indices, len(keys)).astype(np.int32)
            list_arrays = pa.record_batch(
                {
                    column: pa.ListArray.from_arrays(offsets, batch[column])
                    for column in columns
                }
            )
            yield pa.record_batch(
                [batch[key].take(start_indices), list_arrays.to_struct_array()],
                schema=arrow_schema,
            )

    partitioned = df.select(*dict.fromkeys([key, *columns])).repartition(
        get_compute_heavy_partitions(df.sparkSession), key
    )
    return materialize(
        partitioned.sortWithinPartitions(key).mapInArrow(pack_batches, schema)
    )
