"""Prepare training data from stored ratings: train/test splits, user sequences and the rating matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.operators import matrix, sequences, splits
from tastetrail.operators.cohorts import get_target_holdout
from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.plans.inputs import read_holdout
from tastetrail.sources.store import read_ratings
from tastetrail.sources.versions import PendingVersion, publish
from tastetrail.workspace import resolve_job_folder


def weighted_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Split the ratings roughly 70/30 by a hash of user and movie, and write them partitioned by split."""
    return _publish_split(
        splits.weighted_split(read_ratings(spark, data_dir), seed=seed), output_dir
    )


def exact_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.7,
    seed: int = 200,
) -> DataFrame:
    """Sample an exact fraction of the ratings as train, use the rest as test, and write them partitioned by split."""
    return _publish_split(
        splits.exact_split(read_ratings(spark, data_dir), fraction, seed), output_dir
    )


def split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows by cold-start category, and how many of them predate the user's latest train rating."""
    train, test = read_holdout(spark, data_dir)
    users = train.groupBy("user_id").agg(F.max("ts").alias("last_train_ts"))
    items = train.select("item_id").distinct().withColumn("known_item", F.lit(True))
    is_known_user = F.isnotnull("last_train_ts")
    is_known_item = F.col("known_item")
    coverage = (
        F.when(is_known_user & is_known_item, "known")
        .when(is_known_item, "new_user")
        .when(is_known_user, "new_item")
        .otherwise("both_new")
    )
    return (
        skew_safe_lookup_join(
            skew_safe_lookup_join(test, items, "item_id", "left"),
            users,
            "user_id",
            "left",
        )
        .groupBy(coverage.alias("coverage"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("item_id").alias("n_items"),
            F.expr("count_if(ts < last_train_ts) AS n_before_train"),
        )
    )


def eligible_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each user's eligibility status for per-user model evaluation, and write the eligible users' holdout."""
    labeled_ratings = splits.weighted_split(read_ratings(spark, data_dir))
    holdout = publish(
        get_target_holdout(splits.split_by_label(labeled_ratings)),
        "holdout",
        output_dir,
    )
    requests = (
        matrix.aggregate_rating_cells(holdout)
        .groupBy("user_id")
        .agg(F.expr("sort_array(collect_list(struct(item_id, n_ratings))) AS cells"))
        .selectExpr(
            "user_id",
            "flatten(transform(cells, cell -> array_repeat(cell.item_id, int(cell.n_ratings)))) AS requests",
        )
    )
    split_counts = labeled_ratings.groupBy("user_id").agg(
        *(
            F.expr(f"count_if(split = '{label}') AS n_{label}")
            for label in (splits.TRAIN, splits.TEST)
        )
    )
    return split_counts.join(requests, "user_id", "left").selectExpr(
        "* EXCEPT (requests)",
        "CASE WHEN n_train = 0 THEN 'no_train' WHEN n_test = 0 THEN 'no_test' ELSE 'eligible' END AS status",
        "coalesce(requests, array()) AS requests",
    )


def rating_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's ratings chronologically and flag timestamp ties, where the order is ambiguous."""
    ordered = sequences.add_event_positions(read_ratings(spark, data_dir))
    return ordered.select("user_id", "pos", "item_id", "rating", "ts", "tied")


def user_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's time-ordered list of train movies, the input to the similarity join."""
    return publish(
        sequences.build_user_sequences(read_holdout(spark, data_dir).train),
        "sequences",
        output_dir,
    )


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse movie-by-user matrix of all ratings with contiguous indices, averaging duplicates."""
    cells = matrix.with_matrix_indices(
        matrix.aggregate_rating_cells(read_ratings(spark, data_dir))
    )
    return cells.select(
        "item_id", "user_id", "row_index", "col_index", "rating", "n_ratings"
    )


def aligned_train_test_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the exact split's train and test matrices on the same cells, adding masks and zero-filling gaps."""
    return matrix.align_matrices(splits.exact_split(read_ratings(spark, data_dir)))


def support_counts_and_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train support and mean per user and movie, used to scale regularization and initialize the model."""
    return matrix.support_and_means(
        matrix.align_matrices(splits.weighted_split(read_ratings(spark, data_dir)))
    )


def _publish_split(labeled_ratings: DataFrame, output_dir: str | None) -> DataFrame:
    pending = PendingVersion(
        labeled_ratings.sparkSession,
        resolve_job_folder(labeled_ratings.sparkSession, "split", output_dir),
    )
    written = pending.write("ratings", labeled_ratings, partition_by=["split"])
    pending.commit()
    return written
