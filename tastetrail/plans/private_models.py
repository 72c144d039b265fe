"""Per-user (private) models, each trained on the ratings of the user's neighbors by sequence similarity."""

import math
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.functions.hashing import hash_bucket
from tastetrail.operators.cohorts import build_cohort_members, to_target_requests
from tastetrail.operators.evaluation import rmse, total, user_rmse, with_means
from tastetrail.operators.factor_model import MEAN_START, AlsParams
from tastetrail.operators.factorization import fit_als_wr
from tastetrail.operators.matrix import aggregate_rating_cells
from tastetrail.operators.private_models import CohortModels, build_neighborhood_models
from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.operators.splits import exact_split, split_by_label, weighted_split
from tastetrail.plans.inputs import read_holdout
from tastetrail.sources.batch_tables import BatchTables, TableSpec
from tastetrail.sources.models import fingerprint
from tastetrail.sources.store import read_ratings
from tastetrail.sources.versions import (
    PendingVersion,
    Version,
    find_latest_version,
    publish,
)
from tastetrail.workspace import run_concurrently, resolve_job_folder, materialize

USER_RESULTS = {
    "user_rmse": TableSpec(
        "target_id bigint, n_neighbors bigint, n_cells bigint, n_scored bigint, rmse double, rmse_scored double"
    )
}
# Upper bound on the average number of cohort cells per resumable evaluation batch: a few minutes on 100 cores.
PART_CELLS = 2_000_000_000
# Prediction sources, from most to least personalized.
FALLBACK_ORDER = ("neighborhood", "global", "item_mean", "user_mean", "global_mean")


def cohort_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = MEAN_START,
) -> DataFrame:
    """Score each user's held-out cells with their own model and write the results; unseen movies score 0."""
    train, test = read_holdout(spark, data_dir)
    scored = build_neighborhood_models(train, params).score(
        to_target_requests(aggregate_rating_cells(test)), "zero"
    )
    return publish(
        scored.select("target_id", "item_id", "rating", "seen", "prediction"),
        "scored_ratings",
        output_dir,
    )


def cohort_learning_curves(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START
) -> DataFrame:
    """Compute each per-user model's RMSE by iteration on the exact split, to show who benefits from more training."""
    train, test = split_by_label(
        materialize(exact_split(read_ratings(spark, data_dir)))
    )
    scored = build_neighborhood_models(train, params).trace(
        to_target_requests(aggregate_rating_cells(test)), "zero"
    )
    return user_rmse(scored, ["iteration"]).selectExpr(
        "user_id AS target_id", "iteration", "n_test AS n_cells", "rmse"
    )


def fallback_predictions(
    spark: SparkSession, data_dir: str, params: AlsParams = MEAN_START
) -> DataFrame:
    """Score every request with the user's own model, falling back to the global model and then to a mean rating."""
    train, test = split_by_label(
        materialize(weighted_split(read_ratings(spark, data_dir)))
    )
    requests = test.select("user_id", "item_id").distinct()
    neighborhood_scores, global_model = run_concurrently(
        spark,
        lambda: materialize(
            build_neighborhood_models(train, params).score(
                to_target_requests(requests), "drop"
            )
        ),
        lambda: fit_als_wr(aggregate_rating_cells(train), params),
    )
    candidates = (
        with_means(global_model.score(requests), train)
        .withColumnRenamed("prediction", "global")
        .join(
            neighborhood_scores.withColumnRenamed("prediction", "neighborhood"),
            ["user_id", "item_id"],
            "left",
        )
    )
    source = F.coalesce(*(F.when(F.isnotnull(name), name) for name in FALLBACK_ORDER))
    return candidates.select(
        "user_id",
        "item_id",
        source.alias("source"),
        F.coalesce(*FALLBACK_ORDER).alias("prediction"),
    )


def resumable_user_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = MEAN_START,
    n_parts: int | None = None,
) -> DataFrame:
    """Evaluate per-user models in batches and persist each user's RMSE; an interrupted run loses at most one batch.

    Every batch reads its state from ``output_dir``, exactly as it would after a restart. Unless ``n_parts`` is
    given, there is one batch per ``PART_CELLS`` cohort cells, with a minimum of two.
    """
    folder = resolve_job_folder(spark, "evaluation", output_dir)
    prepare_evaluation(
        weighted_split(read_ratings(spark, data_dir)), folder, params, n_parts
    )
    while evaluate_next_part(spark, folder):
        pass
    return evaluation_results(spark, folder)


def prepare_evaluation(
    labeled_ratings: DataFrame,
    folder: str,
    params: AlsParams,
    n_parts: int | None = None,
) -> None:
    """Write a split's cohorts and cells to ``folder`` and assign targets to batches, unless already prepared."""
    run_metadata = {"ratings": fingerprint(labeled_ratings), "params": asdict(params)}
    if prepared := _get_prepared_inputs(labeled_ratings.sparkSession, folder):
        if prepared.notes != {
            **run_metadata,
            "n_parts": n_parts or prepared.notes["n_parts"],
        }:
            raise ValueError(
                f"{folder} holds an evaluation of other ratings or with other parameters"
            )
        return
    holdout = split_by_label(labeled_ratings)
    pending = PendingVersion(labeled_ratings.sparkSession, f"{folder}/inputs")
    members = pending.write("members", build_cohort_members(holdout.train))
    cells = pending.write("train_cells", aggregate_rating_cells(holdout.train))
    pending.write("test_cells", aggregate_rating_cells(holdout.test))
    if n_parts is None:
        n_cells = (
            skew_safe_lookup_join(members, cells.groupBy("user_id").count(), "user_id")
            .agg(total("count"))
            .first()[0]
        )
        n_parts = max(2, math.ceil(n_cells / PART_CELLS))
    # Identical cohorts hash to the same batch, so they can share a model.
    batch_id = hash_bucket(n_parts, F.min(F.xxhash64("user_id")), F.lit("part")).alias(
        "part"
    )
    pending.write(
        "targets",
        members.groupBy("target_id").agg(F.count("*").alias("n_neighbors"), batch_id),
    )
    pending.commit(**run_metadata, n_parts=n_parts)


def evaluate_next_part(spark: SparkSession, folder: str) -> bool:
    """Fit, score and commit the next pending batch of a prepared evaluation. Return False if none remains."""
    inputs = _get_prepared_inputs(spark, folder)
    results = BatchTables(spark, f"{folder}/results", USER_RESULTS)
    batch_id = results.next_batch
    if batch_id >= inputs.notes["n_parts"]:
        return False
    targets = inputs.table("targets").filter(F.col("part") == batch_id).drop("part")
    members = skew_safe_lookup_join(
        inputs.table("members"), targets, "target_id", "left_semi"
    )
    models = CohortModels(
        members, inputs.table("train_cells"), AlsParams(**inputs.notes["params"])
    )
    metrics = (
        models.score(to_target_requests(inputs.table("test_cells")))
        .groupBy("target_id")
        .agg(
            F.count("*").alias("n_cells"),
            F.count("prediction").alias("n_scored"),
            rmse("coalesce(prediction, 0)").alias("rmse"),
            rmse().alias("rmse_scored"),
        )
    )
    results.commit(batch_id, {"user_rmse": targets.join(metrics, "target_id")})
    return True


def evaluation_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the per-user metrics from the batches committed so far."""
    return BatchTables(spark, f"{folder}/results", USER_RESULTS).read("user_rmse")


def _get_prepared_inputs(spark: SparkSession, folder: str) -> Version | None:
    return find_latest_version(spark, f"{folder}/inputs")
