"""Test streaming jobs with late events, redelivery and failures."""

import pytest
from pyspark.errors import StreamingQueryException
from tastetrail.sources.lines import TextFiles
from tastetrail.sources.store import read_table
from tastetrail.streaming import replay, replay_sql
from tastetrail.streaming.ingestion import RatingHistoryJob, RatingMatrixJob
from tests.brute_force import solve_factors, group_by_key, rms
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.faults import stopping
from tests.made_up_store import write_table


def test_invalid_events_are_quarantined_once_with_reason(
    spark, made_up_store, tmp_path
):
    replay.stream_ingest_ratings(spark, made_up_store, str(tmp_path))
    reason_counts_df = (
        RatingHistoryJob(spark, str(tmp_path))
        .tables.read("quarantine")
        .groupBy("reason")
        .count()
    )
    assert_rows_equal(
        reason_counts_df,
        [
            ("missing_id", 3),
            ("missing_rating", 1),
            ("missing_time", 1),
            ("out_of_scale", 2),
        ],
    )


def test_files_are_processed_exactly_once_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for ts, fail_after_commit in ((9, False), (8, True)):
        (input_dir / f"{ts}.csv").write_text(
            f"userId,movieId,rating,timestamp\n1,2,{ts - 5},{ts}\nbroken\n1,2,{ts - 5},{ts}\n"
        )
        with stopping(once_committed=fail_after_commit), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            RatingMatrixJob(spark, str(tmp_path)).catch_up(
                TextFiles(str(input_dir)).scan(spark.readStream)
            )
        job = RatingMatrixJob(spark, str(tmp_path))
        job.catch_up(TextFiles(str(input_dir)).scan(spark.readStream))
    assert_rows_equal(job.result(), [(1, 2, 4, 3.5, 9)])
    assert_rows_equal(
        job.tables.read("quarantine"),
        [(f"file:{input_dir}/{ts}.csv", 3, "bad_fields", "broken") for ts in (8, 9)],
    )


def test_restarted_replay_does_not_redeliver_files(spark, store, tmp_path):
    with stopping(after_commits=1), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        replay.stream_rating_files(spark, store, str(tmp_path))
    assert_matches_sql(
        replay.stream_rating_files(spark, store, str(tmp_path)),
        replay_sql.STREAM_RATING_FILES,
        store,
    )


def test_daily_prediction_error(spark, store, truth):
    scored_events = (
        (
            row.ts // 86_400 * 86_400,
            (row.rating, truth.whole.model.predict(row.user, row.item)),
        )
        for row in truth.events
    )
    expected = []
    for day, events in group_by_key(scored_events).items():
        errors = [
            rating - prediction
            for rating, prediction in events
            if prediction is not None
        ]
        expected.append((day, len(events), len(errors), rms(errors)))
    assert_rows_equal(replay.stream_prediction_error(spark, store), expected)
