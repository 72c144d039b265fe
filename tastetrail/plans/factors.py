"""Reproducible ALS-WR factorisation of the full training matrix, from initial factors to predictions."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.functions.vectors import zero_vector
from tastetrail.operators.evaluation import rmse, squared_error
from tastetrail.operators.factor_model import (
    MEAN_START,
    AlsParams,
    apply_cold_start,
    components,
    init_factors,
)
from tastetrail.operators.factorization import (
    fit_until_converged,
    iterate_als_wr,
    solve_factors,
    training_loss,
)
from tastetrail.operators.matrix import aggregate_rating_cells
from tastetrail.plans.inputs import read_holdout, score_test_cells
from tastetrail.sources.models import fit_and_save, save_model
from tastetrail.sources.store import read_ratings
from tastetrail.workspace import resolve_job_folder, materialize

LONG_RUN = replace(MEAN_START, iterations=50)


def initial_user_factors(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START
) -> DataFrame:
    """Build reproducible initial user factors: the user's mean rating, then components uniform between 0 and 3."""
    return components(
        init_factors(
            aggregate_rating_cells(read_holdout(spark, data_dir).train), params
        )
    )


def solve_item_factors(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START
) -> DataFrame:
    """Solve for item factors given the initial user factors. Items without training rows get zero vectors."""
    cells = materialize(aggregate_rating_cells(read_holdout(spark, data_dir).train))
    item_factors = solve_factors(cells, "item", init_factors(cells, params), params)
    return _zero_fill_factors(
        read_ratings(spark, data_dir), item_factors, "item_id", params.rank
    )


def solve_user_factors(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START
) -> DataFrame:
    """Solve for user factors given the first iteration's item factors. Users without training rows get zero vectors."""
    (model,) = iterate_als_wr(
        aggregate_rating_cells(read_holdout(spark, data_dir).train),
        replace(params, iterations=1),
    )
    return _zero_fill_factors(
        read_ratings(spark, data_dir), model.users, "user_id", params.rank
    )


def als_wr_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = MEAN_START,
) -> DataFrame:
    """Factorise the training matrix and save the model. An interrupted run resumes after its last full iteration."""
    cells = aggregate_rating_cells(read_holdout(spark, data_dir).train)
    return components(
        fit_and_save(
            cells, params, resolve_job_folder(spark, "model", output_dir)
        ).vectors()
    )


def als_wr_predictions(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START
) -> DataFrame:
    """Score the held-out cells, predicting zero for unseen users and movies."""
    scored = apply_cold_start(score_test_cells(spark, data_dir, params), "zero")
    return scored.select(
        "user_id",
        "item_id",
        "rating",
        "seen",
        "prediction",
        squared_error().alias("sq_error"),
    )


def als_wr_learning_curve(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START
) -> DataFrame:
    """Return train RMSE, test RMSE and the objective after each iteration. Unseen test cells are predicted as 0."""
    train, test = read_holdout(spark, data_dir)
    test_cells = materialize(aggregate_rating_cells(test))
    iteration_metrics = [
        training_loss(model).select(
            F.lit(iteration).alias("iteration"),
            "train_rmse",
            model.score(test_cells, "zero").agg(rmse()).scalar().alias("test_rmse"),
            "objective",
        )
        for iteration, model in enumerate(
            iterate_als_wr(aggregate_rating_cells(train), params, keep_items=True), 1
        )
    ]
    return reduce(DataFrame.unionByName, iteration_metrics)


def als_wr_until_converged(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = LONG_RUN,
    tolerance: float = 0.001,
) -> DataFrame:
    """Train until the objective converges, to check whether five iterations are enough, and save the model."""
    train, test = read_holdout(spark, data_dir)
    model, iterations, converged = fit_until_converged(
        aggregate_rating_cells(train), params, tolerance
    )
    final_model = replace(model, params=replace(params, iterations=iterations))
    saved_model = save_model(
        final_model, resolve_job_folder(spark, "model", output_dir), converged=converged
    )
    return (
        training_loss(model)
        .filter("objective IS NOT NULL")
        .select(
            F.lit(iterations).alias("n_rounds"),
            F.lit(converged).alias("converged"),
            "objective",
            "train_rmse",
        )
        .withColumn(
            "test_rmse",
            saved_model.score(aggregate_rating_cells(test)).agg(rmse()).scalar(),
        )
    )


def _zero_fill_factors(
    ratings: DataFrame, factors: DataFrame, key: str, rank: int
) -> DataFrame:
    all_factors = ratings.select(key).distinct().join(factors, key, "left")
    return components(
        all_factors.select(
            key, F.coalesce("features", zero_vector(rank)).alias("features")
        )
    )
