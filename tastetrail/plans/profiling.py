"""Data profiling and quality checks to run on the store before training."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.functions.times import format_epoch, is_valid_timestamp
from tastetrail.operators.catalog import explode_genres, find_duplicate_titles
from tastetrail.operators.cleaning import (
    MIN_ITEMS_PER_USER,
    RATING_COLUMNS,
    RATING_STEP,
    is_valid_rating,
)
from tastetrail.operators.evaluation import aggregate_variants, total
from tastetrail.operators.sequences import compute_rating_gaps
from tastetrail.sources.store import read_ratings, read_table

QUANTILE_PERCENTS = (10, 25, 50, 75, 90, 99)
# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A HyperLogLog sketch of 2^14 buckets has a standard error of 0.8%.
AUDIENCE_SKETCH_BITS = 14


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each data quality rule for a ratings release, across all stored rows."""
    ratings, movies, tags = (
        read_table(spark, data_dir, name)
        for name in ("ratings", "movies", "movie_tags")
    )
    rating = F.col("rating")
    row_rules = {
        "null_field": F.expr(
            " OR ".join(f"{column} IS NULL" for column in RATING_COLUMNS)
        ),
        "out_of_scale": ~is_valid_rating(rating),
        "off_step": is_valid_rating(rating) & (rating % RATING_STEP != 0),
        "bad_time": ~is_valid_timestamp(F.col("ts")),
    }
    pairs = ratings.filter("user_id IS NOT NULL").groupBy("user_id", "item_id").count()
    users = pairs.groupBy("user_id").agg(F.count("item_id").alias("n_items"))
    item_refs = (
        ratings.filter("item_id IS NOT NULL")
        .selectExpr("item_id", "1 AS rated", "0 AS tagged", "0 AS listed")
        .union(tags.selectExpr("item_id", "0", "1", "0"))
        .union(movies.selectExpr("item_id", "0", "0", "1"))
    )
    items = item_refs.groupBy("item_id").agg(
        *(F.sum(name).alias(name) for name in ("rated", "tagged", "listed"))
    )
    checks = [
        (
            ratings,
            {
                name: F.count_if(is_violation)
                for name, is_violation in row_rules.items()
            },
        ),
        (
            ratings.groupBy(*RATING_COLUMNS).count(),
            {"repeated_row": total("count") - F.count("*")},
        ),
        (
            pairs,
            {"repeated_pair": F.expr("count_if(count > 1 AND item_id IS NOT NULL)")},
        ),
        (users, {"thin_user": F.expr(f"count_if(n_items < {MIN_ITEMS_PER_USER})")}),
        (
            items,
            {
                "unknown_movie": F.expr(
                    "coalesce(sum(rated) FILTER (WHERE listed = 0), 0)"
                ),
                "unused_movie": F.expr("count_if(rated + tagged = 0)"),
            },
        ),
    ]
    reports = (
        aggregate_variants(
            df,
            "check_name",
            {name: {"n_found": count} for name, count in violation_counts.items()},
        )
        for df, violation_counts in checks
    )
    return reduce(DataFrame.unionByName, reports)


def duplicate_movie_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies listed under multiple ids, which fragments their ratings and understates overlap between users."""
    counts = (
        read_ratings(spark, data_dir)
        .groupBy("item_id")
        .agg(F.count("*").alias("n_ratings"))
    )
    duplicates = find_duplicate_titles(read_table(spark, data_dir, "movies"))
    return duplicates.join(counts, "item_id", "left").fillna({"n_ratings": 0})


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics: size, density, mean rating, time range and tag count."""
    valid_ts = F.when(is_valid_timestamp(F.col("ts")), F.col("ts"))
    n_users = F.count_distinct("user_id")
    n_items = F.count_distinct("item_id")
    n_pairs = F.count_distinct("user_id", "item_id")
    summary = read_ratings(spark, data_dir).agg(
        F.count("*").alias("n_ratings"),
        n_users.alias("n_users"),
        n_items.alias("n_items"),
        n_pairs.alias("n_pairs"),
        F.try_divide(n_pairs, n_users.cast("double") * n_items).alias("density"),
        F.avg("rating").alias("mean_rating"),
        F.min(valid_ts).alias("first_ts"),
        F.max(valid_ts).alias("last_ts"),
    )
    n_tags = read_table(spark, data_dir, "movie_tags").selectExpr(
        "count_if(trim(tag) != '')"
    )
    return summary.withColumn("n_tags", n_tags.scalar())


def format_rating_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``rated_at`` column with each rating's epoch timestamp formatted as a UTC datetime."""
    return read_ratings(spark, data_dir).withColumn(
        "rated_at", format_epoch(F.col("ts"))
    )


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per genre by merging per-movie HyperLogLog sketches, and count movies and ratings."""
    items = (
        read_ratings(spark, data_dir)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.hll_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("raters"),
        )
    )
    return (
        explode_genres(items, read_table(spark, data_dir, "movies"))
        .groupBy("genre")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("approx_users"),
            F.count("*").alias("approx_items"),
        )
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of history length, movie popularity and time between ratings.

    These distributions determine the cost of comparing users.
    """
    ratings = read_ratings(spark, data_dir)
    measures = {
        "user_ratings": ratings.groupBy("user_id").count().select("count"),
        "item_ratings": ratings.groupBy("item_id").count().select("count"),
        "gap_seconds": compute_rating_gaps(ratings).select("gap_seconds"),
    }
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in QUANTILE_PERCENTS], QUANTILE_ACCURACY
    )
    summaries = (
        df.toDF("value").agg(
            F.lit(name).alias("measure"),
            F.count("*").alias("n_values"),
            estimates.alias("estimates"),
        )
        for name, df in measures.items()
    )
    return (
        reduce(DataFrame.unionByName, summaries)
        .select("*", F.posexplode(F.lit(list(QUANTILE_PERCENTS))).alias("index", "pct"))
        .selectExpr("measure", "pct", "n_values", "estimates[index] AS estimate")
    )
