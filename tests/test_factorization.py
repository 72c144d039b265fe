"""Tests that the solvers agree with each other and with a hand-computed example, regardless of partitioning."""

from dataclasses import replace

import pyarrow as pa
import pytest

from tastetrail.functions.ridge import RidgeRows
from tastetrail.operators import factorization, global_als, half_steps, private_models
from tastetrail.operators.cohorts import build_cohort_members, to_target_requests
from tastetrail.operators.evaluation import compare_error_conventions, pooled_rmse
from tastetrail.operators.factor_model import (
    MEAN_START,
    RANDOM_START,
    AlsParams,
    components,
)
from tastetrail.operators.factorization import fit_als_wr, iterate_als_wr, training_loss
from tastetrail.operators.global_als import fit_mllib_als
from tastetrail.operators.half_steps import BlockedCells
from tastetrail.operators.matrix import aggregate_rating_cells
from tastetrail.operators.private_models import CohortModels
from tastetrail.plans import global_model
from tastetrail.plans.inputs import read_holdout
from tastetrail.workspace import materialize
from tests.compare import assert_rows_equal, collect_rows
from tests.faults import spy_on

RATINGS_SCHEMA = "user_id long, item_id long, rating double"
SHORT_RUN_PARAMS = [
    replace(params, iterations=2, rank=5, reg=0.3, seed=8)
    for params in (MEAN_START, RANDOM_START)
]


@pytest.fixture(scope="module")
def holdout(spark, made_up_store):
    return read_holdout(spark, made_up_store)


@pytest.fixture(scope="module")
def cells(holdout):
    return materialize(aggregate_rating_cells(holdout.train))


@pytest.fixture(scope="module")
def members(holdout):
    return build_cohort_members(holdout.train)


def test_single_rank_one_iteration_matches_hand_computed_values(spark):
    train = spark.createDataFrame(
        [(1, 10, 4.0), (1, 20, 2.0), (2, 10, 5.0)], RATINGS_SCHEMA
    )
    test = spark.createDataFrame([(2, 20, 3.0), (2, 30, 4.0)], RATINGS_SCHEMA)
    model = fit_als_wr(aggregate_rating_cells(train), AlsParams(rank=1, iterations=1))
    expected = [
        ("item", 10, 0, 37 / 34.2),
        ("item", 20, 0, 6 / 9.1),
        ("user", 1, 0, 3.127766),
        ("user", 2, 0, 4.257842),
    ]
    assert_rows_equal(components(model.vectors()), expected, tolerance=1e-6)
    assert_rows_equal(
        pooled_rmse(model.score(test, "zero")), [(2, 2, 2.831705)], tolerance=1e-6
    )
    assert_rows_equal(
        pooled_rmse(model.score(test, "drop")), [(1, 1, 0.192632)], tolerance=1e-6
    )


def test_error_conventions_match_hand_computed_values(spark):
    rows = [(1, 4.0, 3.0), (1, 2.0, 3.0), (2, 5.0, 2.0), (3, 4.0, None)]
    scored = spark.createDataFrame(
        rows, "user_id long, rating double, prediction double"
    )
    expected = [
        ("drop", 3, 2, 1.914854, 2.0),
        ("drop_empty_zero", 3, 3, 1.914854, 4 / 3),
        ("zero", 4, 3, 2.598076, 8 / 3),
    ]
    assert_rows_equal(compare_error_conventions(scored), expected, tolerance=1e-6)


@pytest.mark.parametrize("params", SHORT_RUN_PARAMS)
def test_salting_hot_keys_does_not_change_model(cells, params):
    unsalted_model = fit_als_wr(cells, params)
    salted_model = fit_als_wr(cells, params, block_cells=40)
    assert_rows_equal(
        components(salted_model.vectors()),
        collect_rows(components(unsalted_model.vectors())),
    )
    assert_rows_equal(
        training_loss(salted_model), collect_rows(training_loss(unsalted_model))
    )


def test_hot_item_does_not_skew_block_sizes(spark):
    cells = spark.range(9000).selectExpr(
        "id div 3 AS user_id", "if(id % 3 = 0, -1, id % 500) AS item_id", "3D AS rating"
    )
    blocked = BlockedCells(cells, MEAN_START, block_cells=400)
    assert blocked.spread_sides == {"item"}
    assert (
        max(
            row["count"]
            for row in blocked.placed.groupBy("item_block").count().collect()
        )
        < 800
    )


def test_objective_is_non_increasing(cells):
    objectives = [
        training_loss(model).first().objective
        for model in iterate_als_wr(cells, RANDOM_START)
    ]
    assert objectives == sorted(objectives, reverse=True)


def test_mllib_is_used_regardless_of_key_skew(holdout, monkeypatch):
    monkeypatch.setattr(global_als, "BLOCK_CELLS", 500)
    skewed_train = holdout.train.unionByName(
        holdout.train.selectExpr("* EXCEPT (item_id)", "-1L AS item_id")
    )
    with spy_on(global_als.ALS, "fit") as spy:
        fit_mllib_als(skewed_train, replace(RANDOM_START, iterations=1))
    assert spy.call_count == 1 and skewed_train.filter("item_id = -1").count() > 500
    monkeypatch.setattr(global_als, "MAX_MLLIB_IDS", 10)
    with pytest.raises(ValueError, match="32 bits"):
        fit_mllib_als(skewed_train)


@pytest.mark.parametrize("params", SHORT_RUN_PARAMS)
@pytest.mark.parametrize("max_task_cells", [10, 220])
def test_distributed_fit_of_large_cohorts_matches_in_task_fit(
    holdout, members, cells, params, max_task_cells
):
    requests = to_target_requests(holdout.test)
    in_task_models = CohortModels(members, cells, params)
    hybrid_models = CohortModels(members, cells, params, max_task_cells)
    assert_rows_equal(
        hybrid_models.trace(requests), collect_rows(in_task_models.trace(requests))
    )


def test_distributed_fit_of_large_cohorts_gives_same_recommendations(members, cells):
    in_task_models = CohortModels(members, cells, SHORT_RUN_PARAMS[0])
    hybrid_models = CohortModels(members, cells, SHORT_RUN_PARAMS[0], 220)
    assert_rows_equal(
        hybrid_models.recommend(4), collect_rows(in_task_models.recommend(4))
    )


def test_large_cohorts_are_fitted_in_bounded_batches(holdout, members, cells):
    params = replace(MEAN_START, rank=3, iterations=1)
    requests = to_target_requests(holdout.test)
    in_task_models = CohortModels(members, cells, params)
    batched_models = CohortModels(members, cells, params, 220, 300)
    with spy_on(private_models, "iterate_als_wr") as spy:
        assert_rows_equal(
            batched_models.score(requests), collect_rows(in_task_models.score(requests))
        )
    batch_sizes = [call.args[0].count() for call in spy.call_args_list]
    max_cohort_cells = max(
        row["count"]
        for row in members.join(cells, "user_id").groupBy("target_id").count().collect()
    )
    assert len(batch_sizes) > 1 and max(batch_sizes) < 300 + max_cohort_cells < sum(
        batch_sizes
    )


def test_block_count_does_not_change_cohort_predictions(
    monkeypatch, holdout, members, cells
):
    expected = collect_rows(
        CohortModels(members, cells).score(to_target_requests(holdout.test))
    )
    monkeypatch.setattr(private_models, "BLOCK_CELLS", 50)
    assert_rows_equal(
        CohortModels(members, cells).score(to_target_requests(holdout.test)), expected
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"rank": 0},
        {"iterations": 0},
        {"reg": 0},
        {"start": "zero"},
        {"repeats": "last"},
    ],
)
def test_invalid_params_are_rejected(wrong):
    with pytest.raises(ValueError):
        AlsParams(**wrong)


def test_colocating_users_with_shared_items_limits_vector_replication(spark):
    cells = spark.range(12_000).selectExpr(
        "xxhash64(id div 15) AS user_id",
        "xxhash64(id div 150, id % 19) AS item_id",
        "3D AS rating",
    )
    blocked = BlockedCells(cells, MEAN_START, block_cells=8000)
    for id_col, block_col in (("user_id", "item_block"), ("item_id", "user_block")):
        assert (
            blocked.placed.select(id_col, block_col).distinct().count()
            < 1.5 * cells.select(id_col).distinct().count()
        )
        assert (
            max(
                row["count"]
                for row in blocked.placed.groupBy(block_col).count().collect()
            )
            < 6000
        )


def record_models_per_fit(job, spark, store, monkeypatch):
    """Return the number of models in each fit when the input of ``job`` exceeds ``JOINT_CELLS``.

    Also assert that lowering the threshold does not change the job's output.
    """
    params = replace(RANDOM_START, iterations=1)
    expected = collect_rows(job(spark, store, params))
    monkeypatch.setattr(factorization, "JOINT_CELLS", 10)
    model_counts = []

    def record_and_fit(cells, params, by):
        model_counts.append(cells.select(by).distinct().count())
        return fit_als_wr(cells, params, by=by)

    monkeypatch.setattr(global_model, "fit_als_wr", record_and_fit)
    assert_rows_equal(job(spark, store, params), expected)
    return model_counts


def test_large_folds_are_fitted_sequentially(spark, made_up_store, monkeypatch):
    assert (
        record_models_per_fit(
            global_model.als_cross_validation, spark, made_up_store, monkeypatch
        )
        == [1] * 5
    )


def test_large_grid_points_are_fitted_sequentially(spark, made_up_store, monkeypatch):
    assert (
        record_models_per_fit(
            global_model.als_grid_search, spark, made_up_store, monkeypatch
        )
        == [1] * 6
    )


def test_solver_batch_copies_only_referenced_vectors(monkeypatch):
    monkeypatch.setattr(half_steps, "_BATCH_CELLS", 20)
    common_fields = {"whole": True, "audience": [0], "ratings": [3.0], "weights": [1.0]}
    rows = pa.Table.from_pylist(
        [{"item_id": n, "partners": [n], **common_fields} for n in range(100)]
    )
    fixed_factors = pa.Table.from_pylist(
        [{"user_id": n, "features": [float(n)]} for n in reversed(range(100))]
    )
    with spy_on(RidgeRows, "summaries") as spy:
        solved_factors = half_steps._solve_block(
            rows, fixed_factors, ["item_id"], ["user_id"], AlsParams(rank=1)
        )
    assert [x for (x,) in solved_factors["features"].to_pylist()] == pytest.approx(
        [3 * n / (n * n + 0.1) for n in range(100)]
    )
    assert max(len(call.args[1]) for call in spy.call_args_list) == 10
