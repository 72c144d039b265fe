"""Next-item recommendation based on what other users rated after a user's latest movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.ranking import score_desc_order
from tastetrail.operators.distances import pair_distances
from tastetrail.operators.sequences import build_user_sequences
from tastetrail.operators.similarity import LONGER_FIRST, with_similarity
from tastetrail.operators.skew import (
    cut_into_tiles,
    skew_safe_lookup_join,
    top_k_per_key,
)
from tastetrail.workspace import materialize

# SQL expression, per recommender, for the weight that each candidate occurrence adds to an item's score.
RECOMMENDERS = {"everyone": "1D", "neighbors": "similarity"}


def hold_out_last(ratings: DataFrame) -> DataFrame:
    """Return each user's distinct items ordered by first rating, moving the last to ``held_out`` if there are at least two."""
    sequences = build_user_sequences(
        ratings.groupBy("user_id", "item_id").agg(F.min("ts").alias("ts"))
    )
    return sequences.selectExpr(
        "user_id",
        "slice(items, 1, greatest(size(items) - 1, 1)) AS items",
        "greatest(n_items - 1, 1) AS n_items",
        "if(n_items > 1, element_at(items, -1), NULL) AS held_out",
    )


def recommend_next_items(histories: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` items as ``(recommender, user_id, place, item_id, score)`` for users with a ``held_out`` item.

    Every other user who rated the target user's latest movie contributes one candidate: the first later movie that is
    not in the target's history. That latest movie is the join key, and the join is tiled for hot keys. Similarity is
    computed only for pairs that yield a candidate.
    """
    users = histories.withColumn("length", F.size("items"))
    targets = users.filter("held_out IS NOT NULL").selectExpr(
        "user_id", "length", "items", "element_at(items, -1) AS met"
    )
    occurrences = users.selectExpr(
        "user_id", "posexplode(slice(items, 1, length - 1)) AS (pos, met)"
    )
    occurrences = skew_safe_lookup_join(
        occurrences, targets.select("met").distinct(), "met", "left_semi"
    )
    neighbors = occurrences.join(users, "user_id").selectExpr(
        "user_id", "length", "slice(items, pos + 2, length) AS later", "met"
    )
    targets, neighbors, join_keys = cut_into_tiles(
        targets, materialize(neighbors), "met"
    )
    candidate_expr = "if(array_contains(items, later[0]), get(array_except(later, items), 0), later[0]) AS item_id"
    pairs = targets.alias("a").hint("merge").join(neighbors.alias("b"), join_keys)
    candidates = pairs.selectExpr(*LONGER_FIRST, "a.user_id", candidate_expr).filter(
        "item_id IS NOT NULL"
    )

    stack_args = ", ".join(
        f"'{name}', {weight_expr}" for name, weight_expr in RECOMMENDERS.items()
    )
    scores = (
        with_similarity(pair_distances(candidates, histories))
        .selectExpr(
            "user_id",
            "item_id",
            f"stack({len(RECOMMENDERS)}, {stack_args}) AS (recommender, vote)",
        )
        .groupBy("recommender", "user_id", "item_id")
        .agg(F.sum("vote").alias("score"))
    )
    top_items = top_k_per_key(
        scores.filter("score > 0"),
        ["recommender", "user_id"],
        score_desc_order("score", "item_id"),
        k,
    )
    return top_items.select("recommender", "user_id", "place", "item_id", "score")
