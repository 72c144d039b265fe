"""Validation and deduplication rules for stored ratings and feed events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5
# A dataset release guarantees at least this many rated movies per user.
MIN_ITEMS_PER_USER = 20


def is_valid_rating(rating: Column) -> Column:
    """Return whether a rating is within the valid range. NaN is not, as Spark orders it above every number."""
    return rating.between(MIN_RATING, MAX_RATING)


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and timestamp and an in-range rating. Duplicates are not removed."""
    return ratings.filter(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL"
    ).filter(is_valid_rating(F.col("rating")))


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user and item, breaking timestamp ties by highest rating."""
    latest = ratings.groupBy("user_id", "item_id").agg(
        F.max(F.struct("ts", "rating")).alias("latest")
    )
    return latest.select("user_id", "item_id", "latest.rating", "latest.ts")


def invalid_event_reason() -> Column:
    """Return the reason a feed row is invalid, or null for a valid rating or deletion."""
    return (
        F.when(F.expr("user_id IS NULL OR item_id IS NULL"), "missing_id")
        .when(F.isnull("ts"), "missing_time")
        .when(F.col("deleted"), None)
        .when(F.isnull("rating"), "missing_rating")
        .when(~is_valid_rating(F.col("rating")), "out_of_scale")
    )


def get_invalid_events(feed: DataFrame) -> DataFrame:
    """Return the invalid rows of a feed, each with its ``reason``."""
    return feed.withColumn("reason", invalid_event_reason()).filter(
        "reason IS NOT NULL"
    )


def is_rating_event() -> Column:
    """Return whether a feed row is a valid rating rather than a deletion or an invalid event."""
    return ~F.col("deleted") & invalid_event_reason().isNull()


def rating_events(feed: DataFrame) -> DataFrame:
    """Return the valid rating events of a batch or streaming feed, deduplicated by ``event_id``.

    A streaming query keeps every id in state, since a watermark would drop late events.
    """
    return feed.filter(is_rating_event()).dropDuplicates(["event_id"])
