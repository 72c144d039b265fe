"""Publish the four file types of a CSV release as one store and check the referential integrity of movie ids."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.sources.formats import FORMATS
from tastetrail.sources.ingest import QUARANTINE, load_into
from tastetrail.sources.lines import TextFiles
from tastetrail.sources.versions import PendingVersion
from tastetrail.workspace import run_concurrently

# Target table for the accepted lines of each file type.
LOADED_TABLES = {
    "ratings": "ratings",
    "tags": "movie_tags",
    "movies": "movie_lines",
    "links": "link_lines",
}


def get_release_files(folder: str) -> dict[str, TextFiles]:
    """Return a release's files by type: ``ratings*.csv``, ``tags*.csv``, ``movies*.csv`` and ``links*.csv``."""
    return {kind: TextFiles(folder, pattern=f"{kind}*.csv") for kind in LOADED_TABLES}


def publish_release(
    spark: SparkSession, files: Mapping[str, TextFiles], output_dir: str
) -> DataFrame:
    """Atomically publish ``ratings``, ``movies``, ``movie_tags`` and ``links`` as a store in ``output_dir``.

    Movies and links are deduplicated by movie id, keeping the first line. Also writes a combined ``quarantine`` table
    for all files. Writes and returns ``id_check``, which summarizes each movie id across the four tables.
    """
    draft = PendingVersion(spark, output_dir)
    jobs = (
        partial(
            load_into,
            draft,
            files[kind],
            FORMATS["csv"][kind],
            table,
            f"{kind}_{QUARANTINE}",
        )
        for kind, table in LOADED_TABLES.items()
    )
    results = dict(zip(LOADED_TABLES, run_concurrently(spark, *jobs)))
    draft.write(
        QUARANTINE,
        reduce(
            DataFrame.unionByName, (result.quarantine for result in results.values())
        ),
    )
    movies_df, links_df = (
        draft.write(kind, _deduplicate_by_item(results[kind].table, kind))
        for kind in ("movies", "links")
    )
    id_check_df = draft.write(
        "id_check",
        _check_referential_integrity(
            results["ratings"].table, movies_df, results["tags"].table, links_df
        ),
    )
    draft.commit(**{kind: result.counts for kind, result in results.items()})
    return id_check_df


def _deduplicate_by_item(df: DataFrame, kind: str) -> DataFrame:
    sort_key = (
        F.col("line_id")
        if "line_id" in df.columns
        else F.struct("file_name", "line_no")
    )
    first_record = F.min_by(F.struct(*FORMATS["csv"][kind].columns), sort_key)
    return df.groupBy("item_id").agg(first_record.alias("first")).select("first.*")


def _check_referential_integrity(
    ratings_df: DataFrame, movies_df: DataFrame, tags_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    per_item_dfs = (
        movies_df,
        links_df,
        ratings_df.groupBy("item_id").agg(
            F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
        ),
        tags_df.groupBy("item_id").agg(F.count("*").alias("n_tags")),
    )
    items_df = reduce(
        lambda left, right: left.join(right, "item_id", "full"), per_item_dfs
    ).fillna(0, ["n_ratings", "n_tags"])
    # Movies always have a genre list and links always have an IMDb id, so a null means the join found no match.
    status = (
        F.when(F.isnull("genres"), "no_movie")
        .when(F.expr("n_ratings + n_tags = 0"), "unused")
        .when(F.isnull("imdb_id"), "no_link")
        .otherwise("ok")
    )
    metric_cols = "n_ratings", "n_tags", "mean_rating"
    return items_df.select(
        *movies_df.columns, *links_df.columns[1:], *metric_cols, status.alias("status")
    )
