"""Exploratory jobs on the full rating history: sequential patterns, genre and demographic trends, and user clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.functions.ranking import score_desc_order
from tastetrail.operators import catalog, paths
from tastetrail.operators.clustering import taste_clusters
from tastetrail.operators.factor_model import MEAN_START, AlsParams
from tastetrail.operators.matrix import aggregate_rating_cells
from tastetrail.operators.skew import top_k_per_key
from tastetrail.plans.inputs import fit_serving_model
from tastetrail.sources.store import read_ratings, read_table


def next_item_transitions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each movie, return the ``k`` movies that users most often rate immediately after it."""
    return paths.top_transitions(read_ratings(spark, data_dir), k)


def frequent_rating_paths(
    spark: SparkSession, data_dir: str, min_users: int = 5
) -> DataFrame:
    """Mine contiguous movie sequences rated by at least ``min_users`` users, to explain why they are neighbours."""
    frequent_paths = paths.frequent_paths(read_ratings(spark, data_dir), min_users)
    return frequent_paths.selectExpr(
        "array_join(cast(path AS array<string>), '>') AS path",
        "size(path) AS path_length",
        "n_users",
    )


def top_movies_by_genre(
    spark: SparkSession, data_dir: str, k: int = 10, min_users: int = 5
) -> DataFrame:
    """Return each genre's top-rated movies, counting each user once, as a fallback for cold-start users."""
    item_stats = (
        aggregate_rating_cells(read_ratings(spark, data_dir))
        .groupBy("item_id")
        .agg(F.count("*").alias("n_users"), F.avg("rating").alias("mean_rating"))
        .filter(F.col("n_users") >= min_users)
    )
    item_genres = catalog.explode_genres(
        item_stats, read_table(spark, data_dir, "movies")
    )
    top_k = top_k_per_key(
        item_genres,
        ["genre"],
        score_desc_order("mean_rating", F.desc("n_users"), "item_id"),
        k,
    )
    return top_k.select("genre", "place", "item_id", "title", "n_users", "mean_rating")


def genre_taste_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating by genre, gender and age band, as a prior for users who have only a profile."""
    movies, profiles, codes = (
        read_table(spark, data_dir, name)
        for name in ("movies", "user_profiles", "profile_codes")
    )
    user_genre_totals = (
        catalog.explode_genres(
            aggregate_rating_cells(read_ratings(spark, data_dir)), movies
        )
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("n_cells"), F.sum("rating").alias("total"))
    )
    return (
        catalog.with_demographics(user_genre_totals, profiles, codes)
        .groupBy("genre", "gender", "age_band")
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n_cells").alias("n_cells"),
            F.expr("sum(total) / sum(n_cells) AS mean_rating"),
        )
    )


def top_tags_per_movie(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each movie's top ``k`` tags by distinct user count, for display alongside recommendations."""
    return catalog.top_tags(read_table(spark, data_dir, "movie_tags"), k)


def user_taste_clusters(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START, k: int = 8
) -> DataFrame:
    """Cluster users by their latent factors, as a coarse alternative to per-user neighbourhoods."""
    counts = (
        read_ratings(spark, data_dir)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_ratings"))
    )
    clusters = taste_clusters(
        fit_serving_model(spark, data_dir, params).users, params.rank, k, params.seed
    )
    return counts.join(clusters, "user_id")
