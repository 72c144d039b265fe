"""Per-user rating sequences ordered by timestamp, with ties broken by item id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.operators.ordering import (
    add_row_index,
    add_position_within_key,
    add_previous_value,
)
from tastetrail.operators.skew import skew_safe_lookup_join


def build_user_sequences(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, items, n_items)`` with each user's rated items in time order, including duplicates."""
    sequences = ratings.groupBy("user_id").agg(
        F.expr("sort_array(collect_list(struct(ts, item_id))).item_id AS items")
    )
    return sequences.selectExpr("user_id", "items", "bigint(size(items)) AS n_items")


def add_event_positions(ratings: DataFrame) -> DataFrame:
    """Add ``pos``, the 1-based position per user, and ``tied``, true if the user has another row in the same second."""
    numbered = add_position_within_key(
        ratings, "user_id", ["ts", "item_id", "rating"]
    ).drop("n_rows")
    tied_timestamps = (
        numbered.groupBy("user_id", "ts")
        .agg((F.count("*") > 1).alias("tied"))
        .filter("tied")
    )
    return skew_safe_lookup_join(
        numbered, tied_timestamps, ["user_id", "ts"], "left"
    ).fillna({"tied": False})


def steps(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, step, item_id, previous_item_id)`` for each sequence start and each change of item.

    ``step`` increases within each sequence and is unique across all users.
    """
    sort_cols = ["user_id", "ts", "item_id"]
    lagged = add_previous_value(
        add_row_index(ratings.select(*sort_cols), sort_cols, "step").drop("ts"),
        "step",
        "user_id",
        "item_id",
    )
    return lagged.filter("item_id IS DISTINCT FROM previous_item_id")


def compute_rating_gaps(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, gap_seconds)`` for each pair of consecutive ratings by the same user."""
    sort_cols = ["user_id", "ts"]
    lagged = add_previous_value(
        add_row_index(ratings.select(*sort_cols), sort_cols, "entry"),
        "entry",
        "user_id",
        "ts",
    )
    return lagged.filter("previous_ts IS NOT NULL").selectExpr(
        "user_id", "ts - previous_ts AS gap_seconds"
    )
