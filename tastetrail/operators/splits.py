"""Reproducible train/test splits of ratings.

Each split adds a ``split`` column. A row's assignment never depends on row order or partitioning.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.hashing import HASH_RANGE, seeded_digest, seeded_hash
from tastetrail.operators.ordering import add_row_index, add_position_within_key
from tastetrail.workspace import materialize

TRAIN, TEST = "train", "test"
# Length of the hex hash prefix that the exact split counts rows by, giving at most 4,096 groups.
_PREFIX_DIGITS = 3


class TrainTestSplit(NamedTuple):
    """The train and test sets of a split."""

    train: DataFrame
    test: DataFrame


def split_by_label(labelled: DataFrame) -> TrainTestSplit:
    """Separate rows into train and test sets by their ``split`` column."""
    return TrainTestSplit(
        *(
            labelled.filter(f"split = '{label}'").drop("split")
            for label in (TRAIN, TEST)
        )
    )


def in_hash_fraction(fraction: Fraction, seed: int = 0) -> Column:
    """Test whether the hash of a row's user and item falls in the lowest ``fraction`` of the hash range."""
    if fraction >= 1:
        return F.lit(True)
    return (
        seeded_digest(seed, "user_id", "item_id") < f"{int(fraction * HASH_RANGE):08x}"
    )


def assign_fold(n_folds: int, seed: int = 0) -> Column:
    """Return a row's cross-validation fold, derived from the hash of its user and item."""
    return (seeded_hash(seed, "user_id", "item_id") % n_folds).cast("int")


def weighted_split(
    ratings: DataFrame, weights: tuple[float, float] = (7, 3), seed: int = 0
) -> DataFrame:
    """Assign rows to train or test by a hash of user and item, without a shuffle.

    Split sizes only approximate ``weights``. A user's repeated ratings of a movie stay in the same split.
    """
    train_weight, test_weight = (Fraction(str(weight)) for weight in weights)
    if min(train_weight, test_weight) < 0 or train_weight + test_weight == 0:
        raise ValueError(f"weights must not be negative or both zero: {weights}")
    return ratings.withColumn(
        "split",
        _label(in_hash_fraction(train_weight / (train_weight + test_weight), seed)),
    )


def exact_split(
    ratings: DataFrame, fraction: float = 0.7, seed: int = 200
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows for training, rounded to the nearest row, without replacement.

    The train set is the rows with the lowest hashes. Counts per hash prefix determine the split for every
    prefix except the one containing the cutoff, so only about one row in 4,096 is sorted.
    """
    train_fraction = _share(fraction)
    hashed = ratings.withColumn(
        "_digest", seeded_digest(seed, "user_id", "item_id", "ts")
    )
    prefix = F.substring("_digest", 1, _PREFIX_DIGITS)
    prefix_counts = sorted(hashed.groupBy(prefix).count().collect())
    n_remaining = int(
        train_fraction * sum(count for _, count in prefix_counts) + Fraction(1, 2)
    )
    boundary_prefix = ""
    for boundary_prefix, count in prefix_counts:
        if n_remaining <= count:
            break
        n_remaining -= count
    non_boundary_rows = hashed.filter(prefix != boundary_prefix).withColumn(
        "split", _label(prefix < boundary_prefix)
    )
    boundary_rows = add_row_index(
        materialize(hashed.filter(prefix == boundary_prefix)),
        ["_digest", "rating"],
        "_number",
    )
    boundary_rows = boundary_rows.withColumn(
        "split", _label(F.col("_number") < n_remaining)
    ).drop("_number")
    return non_boundary_rows.unionByName(boundary_rows).drop("_digest")


def temporal_split(ratings: DataFrame, fraction: float = 0.7) -> DataFrame:
    """Assign the earliest ``fraction`` of each user's rows to train, rounded to the nearest row, and the rest to test."""
    numerator, denominator = _share(fraction).as_integer_ratio()
    is_train = F.expr(
        f"pos <= ({2 * numerator} * n_rows + {denominator}) div {2 * denominator}"
    )
    numbered = add_position_within_key(ratings, "user_id", ["ts", "item_id", "rating"])
    return numbered.select(*ratings.columns, _label(is_train).alias("split"))


def _label(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST)


def _share(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1: {fraction}")
    return Fraction(fraction).limit_denominator(10**6)
