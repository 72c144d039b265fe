"""Export ratings as CSV files for use in experiments."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.operators.cleaning import (
    MIN_ITEMS_PER_USER,
    RATING_COLUMNS,
    get_latest_ratings,
)
from tastetrail.operators.ordering import add_row_index
from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.sources.formats import RATINGS_CSV
from tastetrail.sources.versions import rename
from tastetrail.workspace import resolve_hadoop_path, materialize

# Marker file that identifies a directory as an export, which a later export may safely replace.
_MARKER = "_EXPORT"


def export_ratings(
    ratings: DataFrame, output_dir: str, min_items: int = MIN_ITEMS_PER_USER
) -> DataFrame:
    """Export the latest rating per user and movie, for users who rated at least ``min_items`` movies.

    Files are written to ``output_dir/ratings``, each with a header. Read in file name order, the rows are sorted by
    user and movie. Returns the exported lines with a global ``line_no``.

    Downstream tools do not read manifests, so staged and superseded exports are kept in hidden directories, which
    readers skip, and are swapped with two renames. Nothing is deleted.
    """
    spark = ratings.sparkSession
    target_dir = f"{output_dir}/{RATINGS_CSV.table}"
    run_id = uuid.uuid4().hex
    file_system, target_path = resolve_hadoop_path(spark, target_dir)
    if file_system.exists(target_path) and not file_system.exists(
        target_path.suffix(f"/{_MARKER}")
    ):
        raise FileExistsError(f"{target_dir} is not an earlier export")
    latest_df = materialize(get_latest_ratings(ratings))
    active_users_df = (
        latest_df.groupBy("user_id")
        .count()
        .filter(F.col("count") >= min_items)
        .select("user_id")
    )
    indexed_df = add_row_index(
        skew_safe_lookup_join(latest_df, active_users_df, "user_id", "left_semi"),
        ["user_id", "item_id"],
        "position",
    )
    # Indexing leaves the rows sorted within and across partitions, and each partition is written as one file.
    output_df = indexed_df.select(*RATING_COLUMNS).toDF(*RATINGS_CSV.header.split(","))
    staging_dir = f"{output_dir}/.unfinished-{run_id}"
    output_df.write.csv(staging_dir, header=True, encoding="UTF-8")
    file_system.createNewFile(resolve_hadoop_path(spark, f"{staging_dir}/{_MARKER}")[1])
    if file_system.exists(target_path):
        rename(spark, target_dir, f"{output_dir}/.superseded-{run_id}")
    rename(spark, staging_dir, target_dir)
    return indexed_df.select(
        (F.col("position") + 1).alias("line_no"),
        F.concat_ws(",", *RATING_COLUMNS).alias("line"),
    )
