"""Read text files with line numbers, so that every rejected line can be traced to its source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tastetrail.workspace import materialize, materialize_as_parquet

# Only encodings with ASCII-compatible line terminators are supported, so that files stay splittable.
ENCODINGS = ("UTF-8", "ISO-8859-1", "US-ASCII")


@dataclass(frozen=True)
class TextFiles:
    """Text files at or below ``path`` whose names match the glob ``pattern``.

    Lines end in LF, CRLF or CR. ``n_lines`` is the expected total line count, if the source provides one.
    """

    path: str
    encoding: str = "UTF-8"
    pattern: str = "*"
    n_lines: int | None = None

    def __post_init__(self) -> None:
        if self.encoding.upper() not in ENCODINGS:
            raise ValueError(
                f"encoding must be one of {', '.join(ENCODINGS)}: {self.encoding!r}"
            )

    def scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read ``(file_name, split_start, line)`` in file order using ``spark.read`` or ``spark.readStream``."""
        raw_df = reader.schema("value string").text(
            self.path, pathGlobFilter=self.pattern, recursiveFileLookup=True
        )
        line_expr = (
            "decode(binary(value), 'ISO-8859-1')"
            if self.encoding.upper() == "ISO-8859-1"
            else "value"
        )
        return raw_df.selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            f"{line_expr} AS line",
        )


def add_line_numbers(raw_df: DataFrame) -> DataFrame:
    """Replace ``split_start`` with a 1-based ``line_no`` per file. The input must not have been shuffled.

    Each task numbers its own input splits, and cumulative row counts give each split's offset. Files of any size
    are therefore read in parallel, without sorting the lines.
    """
    indexed_df = materialize(raw_df.withColumn("_id", F.monotonically_increasing_id()))
    splits_df = indexed_df.groupBy("file_name", "split_start").agg(
        F.max("_id").alias("last"), F.count("*").alias("n")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = materialize_as_parquet(
        splits_df.select(
            "file_name",
            "split_start",
            (cumulative_count - F.col("last")).alias("_shift"),
        )
    )
    numbered_df = indexed_df.join(offsets_df, ["file_name", "split_start"]).withColumn(
        "line_no", F.expr("_id + _shift")
    )
    return numbered_df.drop("split_start", "_id", "_shift")
