"""Transformations for movie and user metadata: genres, titles, tags and profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions import text
from tastetrail.operators.skew import skew_safe_lookup_join, top_k_per_key

UNKNOWN = "unknown"


def explode_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add each item's ``title`` and explode to one row per ``genre``. Items without a genre get a placeholder."""
    catalog = movies.select(
        "item_id", "title", text.split_genres(F.col("genres")).alias("genres")
    )
    genres = F.when(F.size("genres") > 0, F.col("genres")).otherwise(
        F.lit([text.NO_GENRES])
    )
    return (
        skew_safe_lookup_join(df, catalog, "item_id", "left")
        .withColumn("genre", F.explode(genres))
        .drop("genres")
    )


def with_label(
    df: DataFrame, codes: DataFrame, code_type: str, label_column: str
) -> DataFrame:
    """Replace ``<code_type>_code`` with its label in ``label_column``, which is null for unmatched codes."""
    code_column = f"{code_type}_code"
    labels = codes.filter(F.col("code_type") == code_type).selectExpr(
        f"code AS {code_column}", f"label AS {label_column}"
    )
    return df.join(labels, code_column, "left").drop(code_column)


def decode_profiles(users: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace the age and occupation codes with ``age_band`` and ``occupation``."""
    return with_label(
        with_label(users, codes, "age", "age_band"), codes, "occupation", "occupation"
    )


def with_demographics(
    df: DataFrame, profiles: DataFrame, codes: DataFrame
) -> DataFrame:
    """Add each user's ``gender`` and ``age_band``, defaulting to ``unknown`` when missing or invalid."""
    demographics = profiles.select(
        "user_id", text.gender_code(F.col("gender")).alias("gender"), "age_code"
    )
    enriched = skew_safe_lookup_join(
        df, with_label(demographics, codes, "age", "age_band"), "user_id", "left"
    )
    return enriched.fillna(UNKNOWN, ["gender", "age_band"])


def find_duplicate_titles(movies: DataFrame) -> DataFrame:
    """Return ``(item_id, canonical_id, n_entries)`` for movies with duplicate titles, ignoring case and spacing."""
    normalized_titles = movies.select(
        "item_id", text.normalize_text(F.col("title")).alias("title")
    ).filter("title IS NOT NULL")
    groups = normalized_titles.groupBy("title").agg(
        F.min("item_id").alias("canonical_id"), F.count("*").alias("n_entries")
    )
    return skew_safe_lookup_join(
        normalized_titles, groups.filter("n_entries > 1"), "title"
    ).drop("title")


def tag_counts(tags: DataFrame) -> DataFrame:
    """Count distinct users per item and tag as ``(item_id, tag, n_users)``, ignoring case and spacing."""
    normalized_tags = tags.select(
        "item_id", "user_id", text.normalize_text(F.col("tag")).alias("tag")
    ).filter("tag IS NOT NULL")
    return normalized_tags.groupBy("item_id", "tag").agg(
        F.count_distinct("user_id").alias("n_users")
    )


def top_tags(tags: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` tags for each item, ranked by distinct user count."""
    ranked_tags = top_k_per_key(
        tag_counts(tags), ["item_id"], [F.desc("n_users"), "tag"], k
    )
    return ranked_tags.select("item_id", "place", "tag", "n_users")
