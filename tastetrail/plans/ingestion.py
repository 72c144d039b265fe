"""Ingest the CSV and DAT dataset releases, and export ratings back to CSV.

The store archives each raw file line by line. These jobs restore the files and ingest them as new input,
quarantining rejected lines. Every row keeps the ``line_id`` of its source line.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.operators.catalog import decode_profiles
from tastetrail.sources import formats
from tastetrail.sources.archive import read_archived_lines, restore_files
from tastetrail.sources.export import export_ratings
from tastetrail.sources.ingest import ingest
from tastetrail.sources.release import LOADED_TABLES, publish_release
from tastetrail.sources.store import read_ratings, read_table
from tastetrail.workspace import resolve_job_folder


def ingest_ratings_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the CSV rating files into typed rows. With ``strict``, a rejected line fails the job."""
    return _ingest_archived_table(
        spark, data_dir, "csv", "ratings", output_dir, strict=strict
    )


def ingest_ratings_dat(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the ``::``-delimited rating files (whole stars only). With ``strict``, a rejected line fails the job."""
    return _ingest_archived_table(
        spark, data_dir, "dat", "ratings", output_dir, strict=strict
    )


def ingest_movies_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV movie catalog, parsing quoted titles, release years and genre lists."""
    return _ingest_archived_table(spark, data_dir, "csv", "movies", output_dir)


def ingest_movies_dat(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Load the ``::``-delimited movie catalog, whose titles contain unescaped colons, commas and quotes."""
    return _ingest_archived_table(
        spark, data_dir, "dat", "movies", output_dir, encoding=encoding
    )


def ingest_tags_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load users' free-text tags, preserving case, whitespace and accents."""
    return _ingest_archived_table(spark, data_dir, "csv", "tags", output_dir)


def ingest_links_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each movie's IMDb and TMDb ids, preserving leading zeros in the IMDb id."""
    return _ingest_archived_table(spark, data_dir, "csv", "links", output_dir)


def ingest_users_dat(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load user demographics from ``::``-delimited files and decode the age and occupation codes."""
    decode = partial(
        decode_profiles, codes=read_table(spark, data_dir, "profile_codes")
    )
    users = _ingest_archived_table(
        spark, data_dir, "dat", "users", output_dir, finish=decode
    )
    return users.select("line_id", "user_id", "gender", "age_band", "occupation", "zip")


def publish_csv_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full CSV release as a store for downstream jobs, and report movie id mismatches between files."""
    files = {
        table: restore_files(
            read_archived_lines(spark, data_dir, "csv", table),
            resolve_job_folder(spark, "delivery"),
        )
        for table in LOADED_TABLES
    }
    return publish_release(
        spark, files, resolve_job_folder(spark, "release", output_dir)
    )


def rating_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts by parse status and the first rejected line number for each CSV rating file."""
    status_by_column = {
        "n_header": formats.HEADER,
        "n_short": formats.BAD_FIELDS,
        "n_malformed": formats.MALFORMED,
        "n_out_of_scale": formats.OUT_OF_SCALE,
        "n_accepted": formats.ACCEPTED,
    }
    parsed = formats.parse_lines(
        read_archived_lines(spark, data_dir, "csv", "ratings"), formats.RATINGS_CSV
    )
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(F.col("status") == status).alias(name)
            for name, status in status_by_column.items()
        ),
        F.min(F.when(formats.is_rejected(), F.col("line_no"))).alias("first_bad_line"),
    )


def export_ratings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each active user's latest rating per movie as sorted CSV files, the input to the experiments."""
    return export_ratings(
        read_ratings(spark, data_dir), resolve_job_folder(spark, "export", output_dir)
    )


def _ingest_archived_table(
    spark: SparkSession,
    data_dir: str,
    release: str,
    table: str,
    output_dir: str | None,
    encoding: str = "UTF-8",
    strict: bool = False,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    lines = read_archived_lines(spark, data_dir, release, table)
    files = restore_files(lines, resolve_job_folder(spark, "delivery"), encoding)
    loaded = ingest(
        spark,
        files,
        formats.FORMATS[release][table],
        resolve_job_folder(spark, table, output_dir),
        strict,
        finish,
    )
    return loaded.drop("file_name", "line_no")
