"""Popularity-based and neighbour-based recommenders that need no factor model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.operators.cohort_items import find_neighbor_hits
from tastetrail.operators.ordering import add_row_index
from tastetrail.operators.similarity import to_directed_edges, with_similarity
from tastetrail.operators.skew import skew_safe_lookup_join, top_k_per_key


def recommend_most_popular(cells: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` unrated items by number of raters as ``(user_id, place, item_id)``.

    Such an item ranks within ``k`` positions after the start of the popularity ranking or after an item the user
    rated, and within the top ``k + n`` for a user with ``n`` rated items. Only those ranks become candidates.
    """
    popularity = cells.groupBy("item_id").agg((-F.count("*")).alias("key"))
    item_ranks = add_row_index(popularity, ["key", "item_id"], "rank").drop("key")
    search_depths = users.join(
        cells.groupBy("user_id").count(), "user_id", "left"
    ).selectExpr("user_id", f"{k} + coalesce(count, 0) AS depth")
    rated_items = skew_safe_lookup_join(
        skew_safe_lookup_join(cells, item_ranks, "item_id"), search_depths, "user_id"
    )
    rated_ranks = rated_items.filter("rank < depth").select("user_id", "depth", "rank")
    candidate_ranks = (
        rated_ranks.unionByName(search_depths.withColumn("rank", F.lit(-1)))
        .selectExpr(
            "user_id", "depth", f"explode(sequence(rank + 1, rank + {k})) AS rank"
        )
        .filter("rank < depth")
    )
    top_unrated = top_k_per_key(
        candidate_ranks.subtract(rated_ranks), ["user_id"], ["rank"], k
    )
    return skew_safe_lookup_join(top_unrated, item_ranks, "rank").select(
        "user_id", "place", "item_id"
    )


def predict_from_neighbors(
    requests: DataFrame, pairs: DataFrame, cells: DataFrame
) -> DataFrame:
    """Add ``n_voters`` and ``prediction``, the similarity-weighted mean of neighbours' ratings, to distinct requests."""
    edges = with_similarity(to_directed_edges(pairs)).select(
        "target_id", "neighbor_id", "similarity"
    )
    neighbor_ratings = cells.selectExpr("user_id AS neighbor_id", "item_id", "rating")
    predictions = (
        skew_safe_lookup_join(
            find_neighbor_hits(requests, edges, cells),
            neighbor_ratings,
            ["neighbor_id", "item_id"],
        )
        .groupBy(F.col("target_id").alias("user_id"), "item_id")
        .agg(
            F.count("*").alias("n_voters"),
            F.expr("sum(similarity * rating) / sum(similarity) AS prediction"),
        )
    )
    return requests.join(predictions, ["user_id", "item_id"], "left").fillna(
        {"n_voters": 0}
    )
