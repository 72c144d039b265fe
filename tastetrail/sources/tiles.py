"""Write the tiles of a many-to-many join as a flat Parquet table.

A *tile* is a pair of row blocks, each packed as a struct of arrays by :mod:`tastetrail.operators.packs`, and represents
their Cartesian product. Spark's writer encodes one value at a time, which costs many times more than the join itself.
Instead, each task expands its tiles into Arrow columns and writes them directly.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tastetrail.functions import ragged
from tastetrail.workspace import resolve_hadoop_path

# Number of rows that a task expands and writes per batch.
ROW_GROUP_SIZE = 1 << 19
# Plain-encoded values form long repeated byte sequences, so compression is faster than dictionary encoding.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "write_batch_size": 1 << 14,
    "data_page_size": 1 << 18,
}


def explode_tiles(tiles_df: DataFrame) -> DataFrame:
    """Expand tiles into flat rows, with the first block's columns followed by the second block's."""
    for block in tiles_df.schema:
        col_names = block.dataType.names
        zipped_rows = F.arrays_zip(*(F.col(block.name)[name] for name in col_names))
        tiles_df = tiles_df.select("*", F.inline(zipped_rows).alias(*col_names)).drop(
            block.name
        )
    return tiles_df


def write_files(tiles_df: DataFrame, folder: str) -> list[str] | None:
    """Write the expanded tiles to ``folder`` and return the file names, one per task.

    Any other files in the directory come from failed or duplicate task attempts. If Arrow cannot access the
    directory, no rows are written and None is returned.
    """
    if (arrow_location := _create_arrow_folder(tiles_df.sparkSession, folder)) is None:
        return None
    list_fields = (
        field for block in tiles_df.schema for field in to_arrow_type(block.dataType)
    )
    write_partition = partial(
        _write_file,
        *arrow_location,
        pa.schema(
            field.type.value_field.with_name(field.name) for field in list_fields
        ),
    )
    return [
        row.file
        for row in tiles_df.mapInArrow(write_partition, "file string").collect()
    ]


def _create_arrow_folder(
    spark: SparkSession, folder: str
) -> tuple[fs.FileSystem, str] | None:
    """Create a directory through Hadoop and return its Arrow file system and path, or None if Arrow cannot see it."""
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    uri = re.sub(
        r"^s3[an]:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )
    try:
        arrow_fs, arrow_path = fs.FileSystem.from_uri(uri)
        return (
            (arrow_fs, arrow_path)
            if arrow_fs.get_file_info(arrow_path).type == fs.FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


def _write_file(
    file_system: fs.FileSystem,
    folder: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_name = f"part-{uuid.uuid4().hex}.zstd.parquet"
    with pq.ParquetWriter(
        f"{folder}/{file_name}", schema, file_system, **_PARQUET_WRITE_OPTIONS
    ) as writer:
        for batch in batches:
            for columns in _iter_row_groups(*batch.columns):
                writer.write_batch(pa.record_batch(columns, schema=schema))
    yield pa.record_batch({"file": [file_name]})


def _iter_row_groups(
    first: pa.StructArray, second: pa.StructArray
) -> Iterator[list[pa.Array]]:
    """Yield the columns of each tile's Cartesian product in batches of bounded size."""
    n_first = ragged.list_lengths(first.field(0))
    n_second = ragged.list_lengths(second.field(0))
    offsets = np.repeat(ragged.start_offsets(n_second), n_first)
    sizes = np.repeat(n_second, n_first)
    left_cols, right_cols = (
        [list_array.flatten() for list_array in block.flatten()]
        for block in (first, second)
    )
    for chunk in ragged.batches(sizes, ROW_GROUP_SIZE):
        left_idx, right_idx = np.repeat(
            np.arange(chunk.start, chunk.stop), sizes[chunk]
        ), ragged.concat_ranges(offsets[chunk], sizes[chunk])
        yield [
            *(column.take(left_idx) for column in left_cols),
            *(column.take(right_idx) for column in right_cols),
        ]
