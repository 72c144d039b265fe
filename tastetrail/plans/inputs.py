"""Derived inputs shared by multiple jobs.

Unless documented otherwise, jobs use the stored ratings that have no null fields and are within the rating scale,
including duplicates, and split them 70/30 with :func:`weighted_split`.
"""

from pyspark.sql import DataFrame, SparkSession

from tastetrail.operators.factor_model import MEAN_START, AlsParams, FactorModel
from tastetrail.operators.factorization import fit_als_wr
from tastetrail.operators.matrix import aggregate_rating_cells
from tastetrail.operators.sequences import build_user_sequences
from tastetrail.operators.splits import TrainTestSplit, split_by_label, weighted_split
from tastetrail.sources.models import load_model, build_model_provenance, save_model
from tastetrail.sources.store import read_ratings
from tastetrail.sources.versions import find_latest_version
from tastetrail.workspace import materialize


def read_holdout(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Read the stored ratings and split them into train and test sets."""
    return split_by_label(weighted_split(read_ratings(spark, data_dir)))


def load_train_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize each user's item sequence from the train set."""
    return materialize(build_user_sequences(read_holdout(spark, data_dir).train))


def load_full_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize each user's item sequence from their full rating history."""
    return materialize(build_user_sequences(read_ratings(spark, data_dir)))


def fit_serving_model(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START
) -> FactorModel:
    """Fit a factor model on all ratings, with no holdout."""
    return fit_als_wr(aggregate_rating_cells(read_ratings(spark, data_dir)), params)


def load_or_fit_serving_model(
    spark: SparkSession, data_dir: str, model_dir: str, params: AlsParams
) -> FactorModel:
    """Load the model from ``model_dir``, or fit one as in :func:`fit_serving_model` and save it if none exists.

    Raises ``ValueError`` if the saved model was originally trained on different ratings or with different
    parameters, including the iteration count.
    """
    cells = materialize(aggregate_rating_cells(read_ratings(spark, data_dir)))
    provenance = build_model_provenance(cells, params)
    latest_version = find_latest_version(spark, model_dir)
    if latest_version is None:
        return save_model(fit_als_wr(cells, params), model_dir, origin=provenance)
    if latest_version.notes.get("origin") != provenance:
        raise ValueError(
            f"{model_dir} holds a model of other ratings or with other parameters: {latest_version.notes}"
        )
    return load_model(spark, model_dir)


def score_test_cells(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START
) -> DataFrame:
    """Score the test cells with a global model fit on the train cells; unseen users and items get null predictions."""
    train, test = read_holdout(spark, data_dir)
    return fit_als_wr(aggregate_rating_cells(train), params).score(
        aggregate_rating_cells(test).drop("n_ratings")
    )
