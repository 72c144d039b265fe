"""Tests that compare jobs built on the deterministic global factorization with a single-node reference."""

import math
from dataclasses import replace

import pytest

from tastetrail.operators.factor_model import MEAN_START, components
from tastetrail.plans import errors, factors
from tastetrail.plans.inputs_sql import ITEM_GENRES, VALID_RATINGS
from tastetrail.sources.models import load_model
from tests.brute_force import (
    Split,
    solve_factors,
    fit,
    group_by_key,
    iterate_als,
    mean,
    pooled_and_macro_rmse,
    rms,
)
from tests.compare import assert_rows_equal, run_sql


def prediction_errors_by_user(split):
    return group_by_key(
        (user, rating - prediction)
        for user, _, rating, prediction in split.scored
        if prediction is not None
    )


def zero_filled_rmse(model, cells):
    return rms(rating - (model.predict(*pair) or 0) for pair, rating in cells.items())


@pytest.mark.parametrize(
    "job, side", [(factors.solve_user_factors, 0), (factors.solve_item_factors, 1)]
)
def test_first_half_steps(spark, store, truth, job, side):
    vectors = fit(truth.hashed.cells, iterations=1)[side]
    ids = {row[side] for row in truth.ratings}
    assert_rows_equal(
        job(spark, store),
        [
            (key, k, x)
            for key in ids
            for k, x in enumerate(vectors.get(key, [0.0] * 12))
        ],
    )


def test_factors_are_returned_and_stored(spark, store, truth, tmp_path):
    assert_rows_equal(
        factors.als_wr_factors(spark, store, str(tmp_path)),
        truth.hashed.model.components(),
    )
    stored_model = load_model(spark, str(tmp_path))
    assert stored_model.params == MEAN_START
    assert_rows_equal(
        components(stored_model.vectors()), truth.hashed.model.components()
    )


def test_predictions(spark, store, truth):
    expected = [
        (
            user,
            item,
            rating,
            prediction is not None,
            prediction or 0.0,
            (rating - (prediction or 0)) ** 2,
        )
        for user, item, rating, prediction in truth.hashed.scored
    ]
    assert_rows_equal(factors.als_wr_predictions(spark, store), expected)


def test_learning_curve(spark, store, truth):
    cells = truth.hashed.cells
    test_cells = truth.hashed.test_cells
    expected = [
        (
            iteration,
            zero_filled_rmse(model, cells),
            zero_filled_rmse(model, test_cells),
            model.objective(cells),
        )
        for iteration, model in enumerate(iterate_als(cells), 1)
    ]
    assert_rows_equal(factors.als_wr_learning_curve(spark, store), expected)


@pytest.mark.parametrize("limit", [2, 50])
def test_training_stops_at_convergence_or_max_iterations(
    spark, store, truth, tmp_path, limit
):
    cells = truth.hashed.cells
    prev_objective = math.inf
    for iteration, model in enumerate(iterate_als(cells, limit), 1):
        objective = model.objective(cells)
        if (
            converged := iteration > 1
            and prev_objective - objective < 0.001 * prev_objective
        ):
            break
        prev_objective = objective
    covered_cells = {
        pair: rating
        for pair, rating in truth.hashed.test_cells.items()
        if model.predict(*pair) is not None
    }
    result = factors.als_wr_until_converged(
        spark, store, str(tmp_path), replace(MEAN_START, iterations=limit)
    )
    assert_rows_equal(
        result,
        [
            (
                iteration,
                bool(converged),
                objective,
                zero_filled_rmse(model, cells),
                zero_filled_rmse(model, covered_cells),
            )
        ],
    )
    assert load_model(spark, str(tmp_path)).params.iterations == iteration


def test_rmse_conventions(spark, store, truth):
    scored_errors = prediction_errors_by_user(truth.hashed)
    zero_filled_errors = group_by_key(
        (user, rating - (prediction or 0))
        for user, _, rating, prediction in truth.hashed.scored
    )
    n_scored, (pooled, macro) = sum(
        map(len, scored_errors.values())
    ), pooled_and_macro_rmse(scored_errors)
    expected = [
        ("drop", n_scored, len(scored_errors), pooled, macro),
        (
            "drop_empty_zero",
            n_scored,
            len(zero_filled_errors),
            pooled,
            mean(rms(scored_errors.get(user, [0])) for user in zero_filled_errors),
        ),
        (
            "zero",
            len(truth.hashed.scored),
            len(zero_filled_errors),
            *pooled_and_macro_rmse(zero_filled_errors),
        ),
    ]
    assert_rows_equal(errors.rmse_conventions(spark, store), expected)


def test_user_rmse(spark, store, truth):
    errors_by_user = prediction_errors_by_user(truth.hashed)
    expected = [
        (
            user,
            len(cells),
            len(errors_by_user.get(user, [])),
            rms(errors_by_user.get(user, [])),
        )
        for user, cells in truth.hashed.requests.items()
    ]
    assert_rows_equal(errors.user_rmse(spark, store), expected)


def test_masked_rmse(spark, store, truth):
    split = Split.exact(truth.ratings)
    cells_by_split = {"train": split.cells, "test": split.test_cells}
    expected = [
        (name, len(cells), zero_filled_rmse(split.model, cells))
        for name, cells in cells_by_split.items()
    ]
    assert_rows_equal(errors.masked_rmse(spark, store), expected)


def test_error_by_genre(spark, store, truth):
    genres_by_item = group_by_key(
        run_sql(f"WITH {VALID_RATINGS}, {ITEM_GENRES} FROM item_genres", store)[0]
    )
    expected = []
    for genre, cells in group_by_key(
        (genre, row[2:])
        for row in truth.hashed.scored
        for genre in genres_by_item[row[1]]
    ).items():
        covered_cells = [
            (rating, prediction)
            for rating, prediction in cells
            if prediction is not None
        ]
        means = mean(rating for rating, _ in covered_cells), mean(
            prediction for _, prediction in covered_cells
        )
        expected.append(
            (
                genre,
                len(cells),
                len(covered_cells),
                rms(rating - prediction for rating, prediction in covered_cells),
                *means,
            )
        )
    assert_rows_equal(errors.error_by_genre(spark, store), expected)


def test_error_by_demographics(spark, store, truth):
    age_bands = dict(
        run_sql("SELECT code, label FROM profile_codes WHERE code_type = 'age'", store)[
            0
        ]
    )
    group_by_user = {
        user: (
            {"M": "M", "F": "F"}.get((gender or "").strip(" ").upper(), "unknown"),
            age_bands.get(age, "unknown"),
        )
        for user, gender, age in run_sql(
            "SELECT user_id, gender, age_code FROM user_profiles", store
        )[0]
    }
    users_by_group = group_by_key(
        (group_by_user.get(user, ("unknown",) * 2), (user, user_errors))
        for user, user_errors in prediction_errors_by_user(truth.hashed).items()
    )
    expected = [
        (
            *group,
            len(users),
            sum(len(user_errors) for _, user_errors in users),
            *pooled_and_macro_rmse(dict(users)),
        )
        for group, users in users_by_group.items()
    ]
    assert_rows_equal(errors.error_by_demographics(spark, store), expected)


def test_ndcg(spark, store, truth):
    def compute_dcg(ratings):
        return sum(
            rating / math.log2(rank + 1) for rank, rating in enumerate(ratings[:10], 1)
        )

    ranked_rows = sorted(
        (row for row in truth.hashed.scored if row[3] is not None),
        key=lambda row: (-round(row[3], 6), row[1]),
    )
    expected = [
        (
            user,
            len(ratings),
            compute_dcg(ratings) / compute_dcg(sorted(ratings, reverse=True)),
        )
        for user, ratings in group_by_key(
            (user, rating) for user, _, rating, _ in ranked_rows
        ).items()
        if len(ratings) >= 2
    ]
    assert_rows_equal(errors.prediction_ndcg(spark, store), expected)
