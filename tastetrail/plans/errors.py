"""Error analysis of the global factor model on the holdout set, by segment and by metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.operators import evaluation
from tastetrail.operators.catalog import explode_genres, with_demographics
from tastetrail.operators.factor_model import MEAN_START, AlsParams
from tastetrail.operators.factorization import fit_als_wr
from tastetrail.operators.matrix import align_matrices
from tastetrail.operators.splits import TEST, TRAIN, exact_split
from tastetrail.plans.inputs import read_holdout, score_test_cells
from tastetrail.sources.store import read_ratings, read_table
from tastetrail.workspace import materialize


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of simple mean predictors, the baselines that any factor model must beat."""
    return evaluation.mean_predictor_errors(*read_holdout(spark, data_dir))


def rmse_conventions(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START
) -> DataFrame:
    """Compare one model's RMSE under each experiment's averaging method and cold-start strategy."""
    return evaluation.compare_error_conventions(
        score_test_cells(spark, data_dir, params)
    )


def user_rmse(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START
) -> DataFrame:
    """Compute the global model's holdout RMSE per user, to find the users it predicts worst."""
    return evaluation.user_rmse(
        score_test_cells(spark, data_dir, params)
    ).withColumnRenamed("n_test", "n_cells")


def masked_rmse(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START
) -> DataFrame:
    """Compare RMSE on the observed train and test cells of the exact split, to measure overfitting."""
    aligned = materialize(align_matrices(exact_split(read_ratings(spark, data_dir))))
    cells = aligned.filter("train_mask = 1").selectExpr(
        "user_id", "item_id", "train_rating AS rating", "1 AS n_ratings"
    )
    model = fit_als_wr(cells, params)
    train_metrics, test_metrics = (
        evaluation.masked_rmse(aligned, model, split).selectExpr(
            f"'{split}' AS split", "n_test AS n_cells", "rmse"
        )
        for split in (TRAIN, TEST)
    )
    return train_metrics.unionByName(test_metrics)


def error_by_genre(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START
) -> DataFrame:
    """Compute the holdout error by movie genre; a cell counts towards every genre of its movie."""
    scored = explode_genres(
        score_test_cells(spark, data_dir, params), read_table(spark, data_dir, "movies")
    )
    return scored.groupBy("genre").agg(
        F.count("*").alias("n_cells"),
        F.count("prediction").alias("n_scored"),
        evaluation.rmse().alias("rmse"),
        F.expr("avg(rating) FILTER (WHERE prediction IS NOT NULL) AS mean_rating"),
        F.avg("prediction").alias("mean_prediction"),
    )


def error_by_demographics(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START
) -> DataFrame:
    """Compute the holdout RMSE by gender and age band, to check whether the model underperforms for any group."""
    user_errors = evaluation.user_rmse(
        score_test_cells(spark, data_dir, params)
    ).filter("n_scored > 0")
    profiles, codes = (
        read_table(spark, data_dir, name) for name in ("user_profiles", "profile_codes")
    )
    return (
        with_demographics(user_errors, profiles, codes)
        .groupBy("gender", "age_band")
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n_scored").alias("n_scored"),
            evaluation.pool_user_rmse().alias("pooled_rmse"),
            evaluation.macro_rmse().alias("macro_rmse"),
        )
    )


def prediction_ndcg(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START, k: int = 10
) -> DataFrame:
    """Compute NDCG@k per user, to measure how well the predictions rank their held-out movies."""
    return evaluation.user_ndcg(
        materialize(score_test_cells(spark, data_dir, params)), k
    ).filter("n_scored >= 2")
