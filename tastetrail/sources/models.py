"""Save and load factor models as versioned ``user_factors`` and ``item_factors`` tables with their parameters."""

from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tastetrail.operators.factor_model import AlsParams, FactorModel
from tastetrail.operators.factorization import iterate_als_wr
from tastetrail.sources.versions import (
    PendingVersion,
    Version,
    require_latest_version,
    find_latest_version,
)
from tastetrail.workspace import materialize


def save_model(model: FactorModel, folder: str, **metadata: Any) -> FactorModel:
    """Atomically replace the model in ``folder`` and return it reloaded from storage."""
    draft = PendingVersion(model.users.sparkSession, folder)
    draft.write("user_factors", model.users.select("user_id", "features"))
    draft.write("item_factors", model.items.select("item_id", "features"))
    return _load_model_from_version(
        draft.commit(params=asdict(model.params), **metadata)
    )


def update_model(model: FactorModel, folder: str) -> FactorModel:
    """Save a model derived from the one in ``folder`` with :func:`save_model`, preserving its provenance."""
    return save_model(
        model,
        folder,
        origin=require_latest_version(model.users.sparkSession, folder).notes.get(
            "origin"
        ),
    )


def build_model_provenance(ratings_df: DataFrame, params: AlsParams) -> dict[str, Any]:
    """Return the training data fingerprint and parameters of the initial fit, stored as the ``origin`` metadata."""
    return {"cells": fingerprint(ratings_df), **asdict(params)}


def load_model(spark: SparkSession, folder: str) -> FactorModel:
    """Load the latest model saved in ``folder``."""
    return _load_model_from_version(require_latest_version(spark, folder))


def fit_and_save(ratings_df: DataFrame, params: AlsParams, folder: str) -> FactorModel:
    """Fit a model and save it to ``folder``, resuming an interrupted run from its last completed iteration.

    Each iteration needs only the previous user factors, so these are checkpointed in ``folder/progress``.
    A checkpoint is reused only if the training data and the parameters other than ``iterations`` are unchanged.
    """
    spark = ratings_df.sparkSession
    checkpoint_dir = f"{folder}/progress"
    ratings_df = materialize(ratings_df)
    provenance = build_model_provenance(ratings_df, params)
    run_key = {**provenance, "iterations": None}
    saved_version = find_latest_version(spark, folder)
    if (
        saved_version
        and saved_version.notes.get("run") == run_key
        and saved_version.notes["params"] == asdict(params)
    ):
        return _load_model_from_version(saved_version)

    n_completed, initial_factors_df = 0, None
    checkpoint = find_latest_version(spark, checkpoint_dir)
    if (
        checkpoint
        and checkpoint.notes["run"] == run_key
        and checkpoint.notes["iteration"] < params.iterations
    ):
        n_completed = checkpoint.notes["iteration"]
        initial_factors_df = checkpoint.table("user_factors")
    resume_params = replace(params, iterations=params.iterations - n_completed)
    for iteration, model in enumerate(
        iterate_als_wr(ratings_df, resume_params, initial_factors_df), n_completed + 1
    ):
        if iteration < params.iterations:
            draft = PendingVersion(spark, checkpoint_dir)
            draft.write("user_factors", model.users.select("user_id", "features"))
            draft.commit(run=run_key, iteration=iteration)
    return save_model(
        replace(model, params=params), folder, run=run_key, origin=provenance
    )


def fingerprint(df: DataFrame) -> str:
    """Compute an order-independent hash of the rows, used to match a checkpoint to its input data."""
    # Cast doubles to float, because the low-order bits of a mean depend on summation order.
    columns = ", ".join(
        f"float({name})" if dtype == "double" else name for name, dtype in df.dtypes
    )
    return df.selectExpr(
        f"concat_ws(':', count(*), sum(cast(xxhash64({columns}) AS decimal(20))))"
    ).first()[0]


def _load_model_from_version(version: Version) -> FactorModel:
    return FactorModel(
        version.table("user_factors"),
        version.table("item_factors"),
        AlsParams(**version.notes["params"]),
    )
