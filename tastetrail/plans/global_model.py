"""Training, scoring, tuning and cross-validation of the randomly initialised global ALS model."""

from dataclasses import replace
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.operators.evaluation import pooled_rmse
from tastetrail.operators.factor_model import RANDOM_START, AlsParams
from tastetrail.operators.factorization import fit_als_wr, run_trials
from tastetrail.operators.global_als import fit_als
from tastetrail.operators.matrix import STACK_SIDES_EXPR, aggregate_rating_cells
from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.operators.splits import assign_fold, in_hash_fraction
from tastetrail.plans.inputs import read_holdout
from tastetrail.sources.models import load_model, save_model
from tastetrail.sources.store import read_ratings
from tastetrail.sources.versions import publish
from tastetrail.workspace import (
    resolve_job_folder,
    materialize_as_parquet,
    union_concurrently,
)

GRID_RANKS, GRID_REGS = (4, 12), (0.01, 0.1, 1.0)
# Training rows in the lowest 60% of the hash range are used for fitting; the rest form the validation set.
FIT_SHARE = Fraction(6, 10)


def global_als_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = RANDOM_START,
) -> DataFrame:
    """Train one model on all ratings, save it for later scoring, and return the saved factors."""
    ratings = read_ratings(spark, data_dir)
    model_dir = resolve_job_folder(spark, "model", output_dir)
    save_model(fit_als(ratings, params), model_dir)
    counts = (
        ratings.selectExpr(STACK_SIDES_EXPR)
        .groupBy("side", "id")
        .agg(F.count("*").alias("n_ratings"))
    )
    return counts.join(load_model(spark, model_dir).vectors(), ["side", "id"])


def global_als_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = RANDOM_START,
) -> DataFrame:
    """Write each held-out rating with its prediction. Rows with an unseen user or movie are dropped."""
    train, test = read_holdout(spark, data_dir)
    return publish(
        fit_als(train, params).score(test, "drop"), "scored_ratings", output_dir
    )


def als_cross_validation(
    spark: SparkSession,
    data_dir: str,
    params: AlsParams = RANDOM_START,
    n_folds: int = 5,
) -> DataFrame:
    """Run k-fold cross-validation to measure how much the error depends on the split."""
    ratings = read_ratings(spark, data_dir).drop("ts")
    cells = materialize_as_parquet(
        aggregate_rating_cells(ratings).withColumn("fold", assign_fold(n_folds))
    )
    ratings = materialize_as_parquet(ratings.withColumn("fold", assign_fold(n_folds)))

    def evaluate_folds(cells: DataFrame, fold_ids: list[int]) -> DataFrame:
        train_cells = cells.withColumn(
            "fold", F.explode(F.array_remove(F.lit(fold_ids), F.col("fold")))
        )
        fold_stats = train_cells.groupBy("fold").agg(
            F.sum("n_ratings").alias("n_train"),
            F.expr("sum(rating * n_ratings) / sum(n_ratings) AS train_mean"),
        )
        scored = fit_als_wr(train_cells, params, by=["fold"]).score(
            ratings.filter(F.col("fold").isin(fold_ids))
        )
        scored = skew_safe_lookup_join(scored, fold_stats, "fold", "left")
        errors = pooled_rmse(
            scored.withColumn("baseline", F.expr("nvl2(prediction, train_mean, NULL)")),
            ["fold"],
        )
        return fold_stats.drop("train_mean").join(errors, "fold", "full")

    return (
        spark.range(n_folds, numPartitions=1)
        .selectExpr("int(id) AS fold")
        .join(run_trials(cells, range(n_folds), evaluate_folds), "fold", "left")
        .fillna(0, ["n_train", "n_test", "n_scored"])
    )


def als_grid_search(
    spark: SparkSession, data_dir: str, params: AlsParams = RANDOM_START
) -> DataFrame:
    """Tune rank and regularisation on a validation set, then refit the best model and evaluate it on the holdout."""
    train, test = read_holdout(spark, data_dir)
    train = materialize_as_parquet(
        train.drop("ts").withColumn("fitted", in_hash_fraction(FIT_SHARE))
    )

    def evaluate_grid(
        cells: DataFrame, grid_points: list[tuple[int, float]]
    ) -> DataFrame:
        def evaluate_rank(rank: int) -> DataFrame:
            reg_col = F.explode(
                F.lit([reg for point_rank, reg in grid_points if point_rank == rank])
            ).alias("reg")
            models = fit_als_wr(
                cells.select("*", reg_col), replace(params, rank=rank), by=["reg"]
            )
            errors = pooled_rmse(
                models.score(train.filter("NOT fitted").select("*", reg_col)), ["reg"]
            )
            columns = (
                f"{rank} AS model_rank",
                "reg",
                "coalesce(n_scored, 0) AS n_scored",
                "rmse AS validation_rmse",
            )
            return (
                spark.range(1, numPartitions=1)
                .select(reg_col)
                .join(errors, "reg", "left")
                .selectExpr(*columns)
            )

        ranks = sorted({rank for rank, _ in grid_points})
        # Run a single rank on this thread: tables materialized in another thread are not released when the trial ends.
        return (
            evaluate_rank(ranks[0])
            if len(ranks) == 1
            else union_concurrently(spark, evaluate_rank, ranks)
        )

    fit_cells = materialize_as_parquet(aggregate_rating_cells(train.filter("fitted")))
    grid_results = run_trials(
        fit_cells, list(product(GRID_RANKS, GRID_REGS)), evaluate_grid
    )
    best_params = grid_results.orderBy(
        F.asc_nulls_last("validation_rmse"), "model_rank", F.desc("reg")
    ).first()
    best_model = fit_als(
        train, replace(params, rank=best_params.model_rank, reg=best_params.reg)
    )
    is_best = (F.col("model_rank") == best_params.model_rank) & (
        F.col("reg") == best_params.reg
    )
    test_rmse = F.lit(pooled_rmse(best_model.score(test)).first().rmse).cast("double")
    return grid_results.withColumns(
        {"best": is_best, "test_rmse": F.when(is_best, test_rmse)}
    )
