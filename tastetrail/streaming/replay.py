"""Replay the stored feed and files through the streaming jobs to backfill their tables.

The input is written to a landing directory in several batches. After each batch the job restarts from its
checkpoint, processes the available data and stops, as it would under a scheduler.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastetrail.operators.factor_model import MEAN_START, AlsParams, components
from tastetrail.operators.matrix import aggregate_rating_cells
from tastetrail.operators.ordering import build_dense_index
from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.plans.inputs import load_or_fit_serving_model
from tastetrail.sources.archive import read_archived_lines, restore_files
from tastetrail.sources.feed import feed_batches, feed_stream
from tastetrail.sources.store import read_ratings, read_table
from tastetrail.streaming.activity import (
    DailyItemRatingsJob,
    RatingSessionsJob,
    UserSequencesJob,
)
from tastetrail.streaming.base import StreamJob
from tastetrail.streaming.ingestion import RatingHistoryJob, RatingMatrixJob
from tastetrail.streaming.models import OnlineFactorsJob, PredictionErrorJob
from tastetrail.workspace import resolve_job_folder

DELIVERIES = 3


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append live rating events to the history exactly once, dropping duplicates and quarantining invalid events."""
    return _replay_feed(
        spark,
        data_dir,
        resolve_job_folder(spark, "history", output_dir),
        RatingHistoryJob,
    )


def stream_user_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each user's time-ordered movie sequence as rating events arrive out of order."""
    return _replay_feed(
        spark,
        data_dir,
        resolve_job_folder(spark, "sequences", output_dir),
        UserSequencesJob,
    )


def stream_daily_item_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each movie's daily rating count, distinct users and mean rating, to detect trends and repeat voting."""
    return _replay_feed(
        spark,
        data_dir,
        resolve_job_folder(spark, "daily", output_dir),
        DailyItemRatingsJob,
    )


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize live ratings, to distinguish bulk entry from ratings spread over time."""
    return _replay_feed(
        spark,
        data_dir,
        resolve_job_folder(spark, "sessions", output_dir),
        RatingSessionsJob,
    )


def stream_prediction_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = MEAN_START,
) -> DataFrame:
    """Score live ratings with the saved model and track daily error and coverage, to decide when to retrain."""
    folder = resolve_job_folder(spark, "daily-error", output_dir)
    load_or_fit_serving_model(spark, data_dir, f"{folder}/model", params)
    return _replay_feed(
        spark,
        data_dir,
        folder,
        partial(PredictionErrorJob, model_dir=f"{folder}/model"),
    )


def stream_online_factor_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = MEAN_START,
) -> DataFrame:
    """Update the model incrementally by re-solving the factors of the users and movies in each micro-batch."""
    folder = resolve_job_folder(spark, "online-model", output_dir)
    model = load_or_fit_serving_model(spark, data_dir, f"{folder}/model", params)
    OnlineFactorsJob(spark, folder, params).seed(
        model, aggregate_rating_cells(read_ratings(spark, data_dir))
    )
    return components(
        _replay_feed(spark, data_dir, folder, partial(OnlineFactorsJob, params=params))
    )


def stream_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Watch a directory for new CSV rating files and upsert their ratings into the mean rating matrix."""
    folder = resolve_job_folder(spark, "matrix", output_dir)
    lines = read_archived_lines(spark, data_dir, "csv", "ratings")
    file_index = build_dense_index(lines, "file_name", "index")
    for batch_id in range(DELIVERIES):
        batch_lines = skew_safe_lookup_join(
            lines,
            file_index.filter(f"index % {DELIVERIES} = {batch_id}"),
            "file_name",
            "left_semi",
        )
        files = restore_files(batch_lines, f"{folder}/inbox")
        RatingMatrixJob(spark, folder).catch_up(files.scan(spark.readStream))
    return RatingMatrixJob(spark, folder).result()


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    job: Callable[[SparkSession, str], StreamJob],
) -> DataFrame:
    landing_dir = f"{folder}/inbox"
    for batch in feed_batches(read_table(spark, data_dir, "rating_feed"), DELIVERIES):
        batch.write.mode("append").parquet(landing_dir)
        job(spark, folder).catch_up(feed_stream(spark, landing_dir))
    return job(spark, folder).result()
