"""Tests for end-to-end experiments and randomly initialized models, checking exact counts and holdout accuracy."""

import re
from collections import Counter
from operator import itemgetter
from statistics import pstdev

import numpy as np
import pyarrow.parquet as pq
import pytest

from tastetrail.plans import experiments, global_model
from tastetrail.plans.ingestion_sql import INGEST_RATINGS_CSV, INGEST_RATINGS_DAT
from tastetrail.sources.versions import require_latest_version
from tests.brute_force import (
    Rating,
    Split,
    solve_factors,
    digest,
    build_edges,
    group_by_key,
    mean,
    rms,
)
from tests.compare import assert_rows_equal, collect_rows, run_sql


def load_expected_ratings(query, store):
    return [Rating(*row[1:]) for row in run_sql(query, store)[0]]


def rows_covered_by_global_model(split):
    train_items = {row.item for row in split.train}
    return [
        row
        for row in split.test
        if row.user in split.sequences and row.item in train_items
    ]


def rows_covered_by_cohort_models(split):
    cohort_items = {
        user: {item for neighbor in neighbors for item in split.sequences[neighbor]}
        for user, neighbors in split.neighbors.items()
    }
    return [row for row in split.test if row.item in cohort_items.get(row.user, ())]


def baseline_errors(split, rows):
    global_mean = mean(row.rating for row in split.train)
    return [row.rating - global_mean for row in rows]


@pytest.mark.parametrize(
    "job", [experiments.global_als_experiment, experiments.mllib_als_experiment]
)
def test_global_experiment(spark, store, tmp_path, job):
    split = Split.hashed(load_expected_ratings(INGEST_RATINGS_CSV, store))
    covered_rows = rows_covered_by_global_model(split)
    (row,) = job(spark, store, str(tmp_path)).collect()
    assert_rows_equal(
        [row[:5]],
        [
            (
                12,
                len(split.train),
                len(split.test),
                len(covered_rows),
                rms(baseline_errors(split, covered_rows)),
            )
        ],
    )
    assert row.rmse < 0.9 * row.baseline_rmse

    (report,) = require_latest_version(spark, str(tmp_path)).table("report").collect()
    assert (
        report.rmse,
        report.model_rank,
        report.iterations,
        report.reg,
        report.seed,
    ) == (row.rmse, 12, 5, 0.1, 5)
    assert report.elapsed_seconds > 0
    assert (
        require_latest_version(spark, f"{tmp_path}/input").table("quarantine").count()
        > 0
    )


def test_experiment_without_timestamps(spark, store, capsys):
    lines = sorted(
        pq.read_table(f"{store}/rating_lines.parquet").to_pylist(),
        key=itemgetter("line_no", "line_id"),
    )
    files = group_by_key((row["file_name"], row["line"]) for row in lines).values()
    data_lines = [line for file in files for line in file if line != file[0]]
    matches = (
        re.fullmatch(
            r"(?sa) *(\d{1,18}) *, *(\d{1,18}) *, *(\d+(?:\.\d+)?) *(?:,.*)?", line
        )
        for line in data_lines
    )
    ratings = [
        Rating(int(m[1]), int(m[2]), float(m[3]), 0)
        for m in matches
        if m and 0.5 <= float(m[3]) <= 5
    ]
    split = Split.hashed(ratings)
    covered_rows = rows_covered_by_global_model(split)
    (row,) = experiments.untimed_ratings_experiment(spark, store).collect()
    counts = (
        len(lines) - len(data_lines),
        len(data_lines) - len(ratings),
        len(split.train),
        len(split.test),
        len(covered_rows),
    )
    assert_rows_equal(
        [row[:7]], [(12, *counts, rms(baseline_errors(split, covered_rows)))]
    )
    assert (
        row.rmse < 0.9 * row.baseline_rmse
        and f" rmse {row.rmse}, elapsed_seconds" in capsys.readouterr().out
    )


def test_neighborhood_experiment(spark, store, tmp_path):
    split = Split.hashed(load_expected_ratings(INGEST_RATINGS_CSV, store))
    covered_rows = rows_covered_by_cohort_models(split)
    baseline_errors_by_user = group_by_key(
        zip((row.user for row in covered_rows), baseline_errors(split, covered_rows))
    )
    n_targets = len(split.targets)
    n_test = sum(row.user in split.sequences for row in split.test)
    (row,) = experiments.neighborhood_als_experiment(
        spark, store, str(tmp_path)
    ).collect()
    assert_rows_equal(
        [row[:6]],
        [
            (
                12,
                n_targets,
                n_targets - len(baseline_errors_by_user),
                n_test,
                len(covered_rows),
                mean(map(rms, baseline_errors_by_user.values())),
            )
        ],
    )
    assert row.rmse == pytest.approx(
        row.rmse_nonempty * len(baseline_errors_by_user) / n_targets
    )
    assert row.rmse_nonempty < 0.9 * row.baseline_rmse
    written = require_latest_version(spark, str(tmp_path)).table("target_rmse")
    assert_rows_equal(written.select("target_id"), [(user,) for user in split.targets])


@pytest.mark.parametrize(
    "job, single_pass",
    [
        (experiments.neighborhood_als_wr_experiment, False),
        (experiments.single_pass_als_wr_experiment, True),
    ],
)
def test_neighborhood_als_wr_experiment(spark, store, tmp_path, job, single_pass):
    split = Split.exact(load_expected_ratings(INGEST_RATINGS_CSV, store))
    split.edges = build_edges(split.sequences, single_pass)
    scored_cells = split.privately_scored
    errors_by_user = group_by_key(
        (user, rating - (prediction or 0))
        for user, _, rating, prediction in scored_cells
    )
    n_unseen = sum(prediction is None for *_, prediction in scored_cells)
    expected = (
        12,
        len(split.train),
        len(errors_by_user),
        len(scored_cells),
        n_unseen,
        mean(map(rms, errors_by_user.values())),
    )
    assert_rows_equal(job(spark, store, str(tmp_path)), [expected])
    assert require_latest_version(spark, str(tmp_path)).table(
        "target_rmse"
    ).count() == 5 * len(errors_by_user)


def test_global_and_neighborhood_experiments_on_integer_ratings(spark, store):
    split = Split.hashed(load_expected_ratings(INGEST_RATINGS_DAT, store))
    covered_by_model = {
        "global": rows_covered_by_global_model(split),
        "neighborhood": rows_covered_by_cohort_models(split),
    }
    actual = experiments.dat_release_experiments(spark, store).collect()
    expected = [
        (
            model,
            len(rows),
            len({row.user for row in rows}),
            rms(baseline_errors(split, rows)),
        )
        for model, rows in covered_by_model.items()
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    assert all(row.pooled_rmse < 0.9 * row.baseline_rmse for row in actual)


def test_stored_global_model_updates_user_factors_last(spark, store, truth):
    actual = global_model.global_als_model(spark, store).collect()
    counts = Counter(
        key for row in truth.ratings for key in (("user", row.user), ("item", row.item))
    )
    assert_rows_equal(
        [row[:3] for row in actual], [(*key, count) for key, count in counts.items()]
    )
    user_factors, item_factors = (
        {row.id: np.array(row.features) for row in actual if row.side == side}
        for side in ("user", "item")
    )
    for user, vector in solve_factors(
        (row[:3] for row in truth.ratings), item_factors
    ).items():
        assert user_factors[user] == pytest.approx(vector, abs=1e-3)
    train_rmse = rms(
        row.rating - user_factors[row.user] @ item_factors[row.item]
        for row in truth.ratings
    )
    assert train_rmse < 0.6 * pstdev(row.rating for row in truth.ratings)


def test_global_predictions_include_every_covered_test_row(spark, store, truth):
    actual = collect_rows(global_model.global_als_predictions(spark, store))
    covered_rows = rows_covered_by_global_model(truth.hashed)
    assert_rows_equal([row[:4] for row in actual], covered_rows)
    assert len(
        {(user, item, prediction) for user, item, _, _, prediction in actual}
    ) == len({row[:2] for row in covered_rows})
    assert rms(row[2] - row[4] for row in actual) < 0.9 * rms(
        baseline_errors(truth.hashed, covered_rows)
    )


def test_cross_validation(spark, store, truth):
    fold_assignments = [
        (int(digest(0, row.user, row.item)[:8], 16) % 5, row) for row in truth.ratings
    ]
    expected = []
    for fold in range(5):
        split = Split(
            [row for row_fold, row in fold_assignments if row_fold != fold],
            [row for row_fold, row in fold_assignments if row_fold == fold],
        )
        covered_rows = rows_covered_by_global_model(split)
        expected.append(
            (
                fold,
                len(split.train),
                len(split.test),
                len(covered_rows),
                rms(baseline_errors(split, covered_rows)),
            )
        )
    actual = global_model.als_cross_validation(spark, store).collect()
    assert_rows_equal([row[:5] for row in actual], expected)
    assert all(row.rmse < 0.9 * row.baseline_rmse for row in actual)


def test_grid_search(spark, store, truth):
    rows_by_is_train = group_by_key(
        (digest(0, row.user, row.item) < "99999999", row) for row in truth.hashed.train
    )
    n_scored = len(
        rows_covered_by_global_model(
            Split(rows_by_is_train[True], rows_by_is_train[False])
        )
    )
    actual = global_model.als_grid_search(spark, store).collect()
    assert_rows_equal(
        [row[:3] for row in actual],
        [(rank, reg, n_scored) for rank in (4, 12) for reg in (0.01, 0.1, 1.0)],
    )
    best_row = min(
        actual, key=lambda row: (row.validation_rmse, row.model_rank, -row.reg)
    )
    assert all(
        row.best == (row is best_row) == (row.test_rmse is not None) for row in actual
    )
    assert best_row.test_rmse < 0.9 * rms(
        baseline_errors(truth.hashed, rows_covered_by_global_model(truth.hashed))
    )
