"""Tests for the per-user model jobs against a single-machine reference implementation."""

import pytest
from tastetrail.plans import private_models
from tests.brute_force import Split, fit, group_by_key, mean, pooled_and_macro_rmse, rms
from tests.compare import assert_rows_equal


def expected_comparison_row(split, model):
    errors = split.contest[model]
    return (
        model,
        sum(map(len, errors.values())),
        len(errors),
        *pooled_and_macro_rmse(errors),
    )


def rmse_improvement_by_user(split):
    return {
        user: rms(errors) - rms(split.contest["neighborhood"][user])
        for user, errors in split.contest["global"].items()
    }


def get_expected_user_results(split):
    expected = []
    for user, cells in group_by_key(
        (row[0], row[2:]) for row in split.privately_scored
    ).items():
        covered_errors = [
            rating - prediction
            for rating, prediction in cells
            if prediction is not None
        ]
        zero_filled_rmse = rms(
            rating - (prediction or 0) for rating, prediction in cells
        )
        expected.append(
            (
                user,
                len(split.neighbors[user]),
                len(cells),
                len(covered_errors),
                zero_filled_rmse,
                rms(covered_errors),
            )
        )
    return expected


def test_predictions(spark, store, truth):
    expected = [
        (*cell, prediction is not None, prediction or 0.0)
        for *cell, prediction in truth.hashed.privately_scored
    ]
    assert_rows_equal(private_models.cohort_predictions(spark, store), expected)


def test_learning_curves(spark, store, truth):
    iteration_predictions = Split.exact(truth.ratings).privately_traced
    errors_by_key = group_by_key(
        ((user, iteration), rating - (prediction or 0))
        for iteration, user, _, rating, prediction in iteration_predictions
    )
    assert_rows_equal(
        private_models.cohort_learning_curves(spark, store),
        [(*key, len(errors), rms(errors)) for key, errors in errors_by_key.items()],
    )


def test_per_user_rmse(spark, store, truth):
    assert_rows_equal(
        private_models.resumable_user_rmse(spark, store),
        get_expected_user_results(truth.hashed),
    )


def test_fallback_order(spark, store, truth):
    split = truth.hashed
    neighborhood_predictions = {
        (user, item): prediction for user, item, _, prediction in split.privately_scored
    }
    by_user, by_item = (
        group_by_key((row[key_index], row.rating) for row in split.train)
        for key_index in (0, 1)
    )
    global_mean = mean(row.rating for row in split.train)
    expected = []
    for user, item in split.test_cells:
        candidates = {
            "neighborhood": neighborhood_predictions.get((user, item)),
            "global": split.model.predict(user, item),
            "item_mean": mean(by_item.get(item, [])),
            "user_mean": mean(by_user.get(user, [])),
            "global_mean": global_mean,
        }
        expected.append(
            (
                user,
                item,
                *next(
                    candidate
                    for candidate in candidates.items()
                    if candidate[1] is not None
                ),
            )
        )
    assert_rows_equal(private_models.fallback_predictions(spark, store), expected)
