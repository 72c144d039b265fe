"""Item-to-item transitions and frequent contiguous paths in users' rating sequences."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.operators.ordering import add_row_index
from tastetrail.operators.sequences import steps
from tastetrail.operators.skew import skew_safe_lookup_join, top_k_per_key
from tastetrail.workspace import materialize, materialize_as_parquet


def top_transitions(ratings: DataFrame, k: int) -> DataFrame:
    """Return each item's ``k`` most frequent next items (excluding itself), with their share of its outgoing transitions."""
    counts = materialize(
        steps(ratings)
        .filter("previous_item_id IS NOT NULL")
        .groupBy(
            F.col("previous_item_id").alias("item_id"),
            F.col("item_id").alias("next_item_id"),
        )
        .agg(F.count("*").alias("n_transitions"))
    )
    totals = counts.groupBy("item_id").agg(F.sum("n_transitions").alias("total"))
    top_counts = top_k_per_key(
        counts, ["item_id"], [F.desc("n_transitions"), "next_item_id"], k
    ).join(totals, "item_id")
    return top_counts.selectExpr(
        "item_id",
        "place",
        "next_item_id",
        "n_transitions",
        "n_transitions / total AS share",
    )


def frequent_paths(ratings: DataFrame, min_users: int) -> DataFrame:
    """Return ``(path, n_users)`` for every contiguous path of two or more items found in at least ``min_users`` sequences.

    Consecutive duplicates of an item count as one entry. Every subpath of a frequent path is frequent (the Apriori
    property), so paths of up to twice the current length are built from two overlapping occurrences of that length.
    Each pass thus doubles the length, and joins on positions, which are unique, rather than on users or items.
    """
    transitions = add_row_index(
        materialize(steps(ratings).filter("previous_item_id IS NOT NULL")),
        ["step"],
        "pos",
    )
    candidates = transitions.selectExpr(
        "user_id", "pos", "array(previous_item_id, item_id) AS path"
    )
    length = 2
    levels = []
    while True:
        support = candidates.groupBy("path").agg(
            F.count_distinct("user_id").alias("n_users")
        )
        levels.append(
            materialize_as_parquet(support.filter(F.col("n_users") >= min_users))
        )
        longest_paths = levels[-1].filter(F.size("path") == length).select("path")
        if longest_paths.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        occurrences = materialize_as_parquet(
            skew_safe_lookup_join(candidates, longest_paths, "path", "left_semi")
        )
        prefixes = occurrences.selectExpr(
            "user_id",
            "pos AS start",
            "path AS head",
            f"explode(sequence(pos + 1, pos + {length})) AS pos",
        )
        candidates = prefixes.join(occurrences, ["pos", "user_id"]).selectExpr(
            "user_id",
            "start AS pos",
            "concat(slice(head, 1, int(pos - start)), path) AS path",
        )
        length *= 2
