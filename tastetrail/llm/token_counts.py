"""Count the tokens of each document in flat token files, which have no index, only an end-of-document token.

Files are split into blocks that tasks scan independently, so one large file parallelises as well as many small ones.
A prefix scan over one summary row per block then gives each block the number of documents that ended before it and
the start offset of the document that continues into it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastetrail.llm.files import resolve_filesystem
from tastetrail.workspace import materialize_as_parquet, get_compute_heavy_partitions

BLOCK_TOKENS = 1 << 22


def list_token_files(
    spark: SparkSession, location: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``path`` and ``length`` in bytes of the matching files, without reading their contents."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(location).select("path", "length")


def document_lengths(
    files: DataFrame,
    end_id: int,
    dtype: str = "<u2",
    header_bytes: int = 0,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in ``files``, which store token ids of the NumPy ``dtype`` after ``header_bytes``.

    The output columns are ``path``, ``ordinal`` (0-based within the file), ``start`` (token offset), ``n_tokens``
    (excluding ``end_id``) and ``terminated``. Two consecutive end ids delimit an empty document. Tokens after a file's
    last end id form a document that is not ``terminated``. A document may span any number of blocks, but not files.

    ``files`` must have ``path`` and ``length`` columns, as returned by :func:`list_token_files`; other columns are
    ignored. Duplicate entries are read once. Rows with a null, files without tokens and empty input produce no rows.
    A file that ends partway through a token id raises an error, since it most likely has a different ``dtype``.
    """
    bytes_per_token = np.dtype(dtype).itemsize
    n_bytes = F.col("length") - header_bytes
    partial_token_error = F.raise_error(
        F.concat("path", F.lit(f" does not hold whole {dtype} ids"))
    )
    blocks = (
        files.select("path", "length")
        .filter(F.col("path").isNotNull() & (n_bytes > 0))
        .distinct()
        .select(
            "path",
            F.when(n_bytes % bytes_per_token == 0, n_bytes)
            .otherwise(partial_token_error)
            .alias("n_bytes"),
        )
        .selectExpr("path", f"n_bytes div {bytes_per_token} AS file_tokens")
        .selectExpr(
            "*", f"explode(sequence(0L, file_tokens - 1, {block_tokens}L)) AS first"
        )
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, file_tokens, block_start in zip(*batch.to_pydict().values()):
                n_tokens = min(block_tokens, file_tokens - block_start)
                file_system, fs_path = resolve_filesystem(path)
                with file_system.open_input_file(fs_path) as file:
                    token_ids = np.frombuffer(
                        file.read_at(
                            n_tokens * bytes_per_token,
                            header_bytes + block_start * bytes_per_token,
                        ),
                        dtype,
                        n_tokens,
                    )
                ends = block_start + np.flatnonzero(token_ids == end_id)
                if block_start + n_tokens == file_tokens and token_ids[-1] != end_id:
                    ends = np.append(ends, file_tokens)
                yield pa.record_batch(
                    {
                        "path": [path],
                        "file_tokens": [file_tokens],
                        "first": [block_start],
                        "ends": [ends],
                    }
                )

    repartitioned = blocks.repartition(
        get_compute_heavy_partitions(files.sparkSession), "path", "first"
    )
    block_ends = materialize_as_parquet(
        repartitioned.mapInArrow(
            find_document_ends,
            "path string, file_tokens long, first long, ends array<long>",
        )
    )

    # Run the window over block summaries only (about 100,000 rows for a 1 TB file), not the arrays of end offsets.
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = block_ends.selectExpr(
        "path", "first", "size(ends) AS n_ends", "array_max(ends) AS last_end"
    ).select(
        "path",
        "first",
        F.zeroifnull(F.sum("n_ends").over(preceding_blocks)).alias("n_before"),
        F.zeroifnull(F.max("last_end").over(preceding_blocks) + 1).alias("open_start"),
    )
    start_expr = "coalesce(get(ends, i - 1) + 1, open_start)"
    return (
        block_ends.join(block_offsets, ["path", "first"])
        .withColumn(
            "spans",
            F.expr(
                f"transform(ends, (stop, i) -> struct({start_expr} AS start, stop AS stop))"
            ),
        )
        .selectExpr("path", "file_tokens", "n_before", "posexplode(spans) AS (i, span)")
        .selectExpr(
            "path",
            "n_before + i AS ordinal",
            "span.start",
            "span.stop - span.start AS n_tokens",
            "span.stop < file_tokens AS terminated",
        )
    )
