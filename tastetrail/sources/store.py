"""Readers for the store, a directory of named Parquet tables with explicit schemas.

The output directory of a load can also be read as a store, using the tables of its latest version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastetrail.operators.cleaning import rating_events, filter_valid_ratings
from tastetrail.sources.versions import find_latest_version
from tastetrail.workspace import resolve_hadoop_path

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, ts bigint",
    "rating_feed": (
        "event_id bigint, user_id bigint, item_id bigint, rating double, ts bigint,"
        " deleted boolean, logged_at timestamp"
    ),
    "movies": "item_id bigint, title string, genres string",
    "movie_tags": "user_id bigint, item_id bigint, tag string, ts bigint",
    "user_profiles": "user_id bigint, gender string, age_code int, occupation_code int, zip string",
    "profile_codes": "code_type string, code int, label string",
    "rating_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "catalog_lines": "line_id bigint, kind string, file_name string, line_no bigint, line string",
    "dat_lines": "line_id bigint, kind string, file_name string, line_no bigint, line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the store without filtering its rows."""
    location = f"{data_dir}/{name}.parquet"
    file_system, path = resolve_hadoop_path(spark, location)
    if (
        file_system.exists(path)
        or (version := find_latest_version(spark, data_dir)) is None
    ):
        return spark.read.schema(SCHEMAS[name]).parquet(location)
    df = version.table(name)
    if name == "movies":
        df = df.withColumn("genres", F.array_join("genres", "|"))
    return df.select(*StructType.fromDDL(SCHEMAS[name]).names)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ratings, dropping incomplete and out-of-range records."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def read_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated rating events from the feed, using the schema of the ratings table."""
    return rating_events(read_table(spark, data_dir, "rating_feed")).select(
        "user_id", "item_id", "rating", "ts"
    )
