"""Test the sizes, seeding and determinism of train/test splits."""

import pytest

from tastetrail.operators import splits
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.range(2000).selectExpr(
        "id % 50 AS user_id", "id div 100 AS item_id", "3D AS rating", "id AS ts"
    )


def test_weighted_split_depends_on_weights_and_seed_but_not_partitioning(ratings):
    train_df, test_df = splits.split_by_label(
        splits.weighted_split(ratings, (0.2, 0.8), seed=9)
    )
    assert train_df.count() == pytest.approx(400, rel=0.2)
    assert train_df.join(test_df, ["user_id", "item_id"]).isEmpty()
    assert_rows_equal(
        splits.split_by_label(
            splits.weighted_split(ratings.repartition(7), (1, 4), seed=9)
        ).train,
        collect_rows(train_df),
    )
    assert (
        not splits.split_by_label(splits.weighted_split(ratings, (1, 4), seed=10))
        .train.subtract(train_df)
        .isEmpty()
    )


@pytest.mark.parametrize("weights, n_train", [((1, 0), 2000), ((0, 1), 0)])
def test_weighted_split_allows_empty_train_or_test_set(ratings, weights, n_train):
    assert (
        splits.split_by_label(splits.weighted_split(ratings, weights)).train.count()
        == n_train
    )


@pytest.mark.parametrize("fraction, n_train", [(0, 0), (0.3, 5), (0.7, 11), (1, 15)])
def test_exact_split_handles_duplicate_rows(spark, fraction, n_train):
    duplicates_df = spark.range(15).selectExpr(
        "1L AS user_id", "2L AS item_id", "3D AS rating", "4L AS ts"
    )
    train_df, test_df = splits.split_by_label(
        splits.exact_split(duplicates_df, fraction)
    )
    assert (train_df.count(), test_df.count()) == (n_train, 15 - n_train)
    assert_rows_equal(duplicates_df.exceptAll(train_df), collect_rows(test_df))


def test_rejects_invalid_fraction_and_weights(ratings):
    with pytest.raises(ValueError, match="fraction"):
        splits.exact_split(ratings, 1.5)
    with pytest.raises(ValueError, match="weights"):
        splits.weighted_split(ratings, (0, 0))
