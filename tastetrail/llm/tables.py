"""Readers for the corpus tables in a data directory, and helpers for passing rows through an operator unchanged."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def list_table_files(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> DataFrame:
    """List the path, length and modification time of every file in the given tables, without reading the contents."""
    files = spark.read.load(
        [f"{data_dir}/{name}.parquet" for name in table_names],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files.drop("content")


def fold(n_folds: int, id_column: str = "doc_id") -> Column:
    """Assign a fold as the CRC-32 of the id's decimal string modulo ``n_folds``. Return null for a null id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % n_folds


def wrap_rows_in_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside ``columns``, avoiding collisions with the caller's column names."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )
