"""Restore text files from the store's archive tables, which hold one row per source line.

Each restored line is prefixed with its archive metadata: line id, line number and source file name. Any task can
therefore write any line without a shuffle, and the content of one line cannot affect how another is identified.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tastetrail.sources.lines import TextFiles
from tastetrail.sources.store import read_table
from tastetrail.workspace import resolve_hadoop_path

# Maximum number of lines per restored file.
MAX_CHUNK_LINES = 2_000_000
# Percent-encode the field and line delimiters so that they cannot split a record.
_ESCAPES = {"%": "%25", "\t": "%09", "\n": "%0A", "\r": "%0D"}
_UNENCODABLE_PATTERNS = {"ISO-8859-1": r"[^\x00-\xFF]", "US-ASCII": r"[^\x00-\x7F]"}


@dataclass(frozen=True)
class RestoredFiles(TextFiles):
    """Text files written by :func:`restore_files`."""

    def scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the original ``line_id``, ``file_name``, ``line_no`` and ``line``, plus an ``encodable`` flag."""
        line_id, line_no, file_name, encodable, line = (
            F.col("parts")[index] for index in range(5)
        )
        return (
            super()
            .scan(reader)
            .select(F.split("line", "\t").alias("parts"))
            .select(
                line_id.cast("bigint").alias("line_id"),
                F.url_decode(file_name).alias("file_name"),
                line_no.cast("bigint").alias("line_no"),
                (encodable == "1").alias("encodable"),
                F.when(encodable == "1", _unescape(line))
                .otherwise(F.url_decode(line))
                .alias("line"),
            )
        )


def read_archived_lines(
    spark: SparkSession, data_dir: str, release: str, table: str
) -> DataFrame:
    """Read the archived lines for one table of the ``csv`` or ``dat`` release."""
    if (release, table) == ("csv", "ratings"):
        return read_table(spark, data_dir, "rating_lines")
    archive_table = {"csv": "catalog_lines", "dat": "dat_lines"}[release]
    return (
        read_table(spark, data_dir, archive_table)
        .filter(F.col("kind") == table)
        .drop("kind")
    )


def restore_files(
    lines_df: DataFrame,
    folder: str,
    encoding: str = "UTF-8",
    piece_lines: int = MAX_CHUNK_LINES,
) -> RestoredFiles:
    """Append the archived lines that are not already in ``folder``.

    Lines that cannot be represented in ``encoding`` are flagged, and are quarantined when loaded.
    """
    spark, n_lines = lines_df.sparkSession, 0
    file_system, path = resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        existing_df = RestoredFiles(folder, encoding).scan(spark.read)
        lines_df = lines_df.join(existing_df, "line_id", "left_anti")
        n_lines = existing_df.count()
    n_lines += lines_df.count()
    unencodable_regex = _UNENCODABLE_PATTERNS.get(encoding.upper())
    encodable = (
        ~F.col("line").rlike(unencodable_regex) if unencodable_regex else F.lit(True)
    )
    encoded = (
        F.encode(_escape(F.col("line")), encoding).cast("string")
        if unencodable_regex
        else _escape(F.col("line"))
    )
    payload = F.when(encodable, encoded).otherwise(F.url_encode("line"))
    metadata_cols = (
        "line_id",
        "line_no",
        F.url_encode("file_name"),
        encodable.cast("int"),
    )
    output_df = lines_df.select(F.concat_ws("\t", *metadata_cols, payload))
    output_df.write.mode("append").option("maxRecordsPerFile", piece_lines).text(folder)
    return RestoredFiles(folder, encoding, n_lines=n_lines)


def _escape(text: Column) -> Column:
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape(text: Column) -> Column:
    for character, escape in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(escape), F.lit(character))
    return text
