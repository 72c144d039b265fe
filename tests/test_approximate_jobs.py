"""Tests that approximate and heuristic jobs stay within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tastetrail.operators.sequences import build_user_sequences
from tastetrail.plans import discovery, profiling
from tastetrail.plans.inputs_sql import ITEM_GENRES, VALID_RATINGS
from tests.brute_force import group_by_key, mean
from tests.compare import assert_rows_equal, collect_rows, run_sql


def test_genre_audience(spark, store):
    select_clause = (
        "SELECT genre, count(*), count(DISTINCT user_id), count(DISTINCT item_id)"
    )
    query = f"WITH {VALID_RATINGS}, {ITEM_GENRES} {select_clause} FROM usable JOIN item_genres USING (item_id) GROUP BY 1"
    exact_rows, _ = run_sql(query, store)
    for actual, expected in zip(
        sorted(collect_rows(profiling.approx_genre_audience(spark, store))),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.05
        )


def test_activity_quantiles(spark, store, truth):
    user_timestamps = group_by_key((row.user, row.ts) for row in truth.ratings).values()
    measures = {
        "user_ratings": sorted(map(len, user_timestamps)),
        "item_ratings": sorted(Counter(row.item for row in truth.ratings).values()),
        "gap_seconds": sorted(
            later - earlier
            for timestamps in user_timestamps
            for earlier, later in pairwise(sorted(timestamps))
        ),
    }
    actual = collect_rows(profiling.approx_activity_quantiles(spark, store))
    expected = [
        (name, pct, len(values))
        for name, values in measures.items()
        for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert_rows_equal([row[:3] for row in actual], expected)
    for name, pct, n, estimate in actual:
        min_rank = bisect_left(measures[name], estimate) + 1
        max_rank = bisect_right(measures[name], estimate)
        tolerance = 0.001 * n + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= n * pct / 100 <= max_rank + tolerance
        )


def test_taste_clusters_have_low_within_cluster_variance(spark, store, truth):
    vectors = truth.whole.model.users
    actual = discovery.user_taste_clusters(spark, store).collect()
    clusters = group_by_key((row.cluster_id, row.user_id) for row in actual)
    assert len(clusters) == 8 and all(
        cluster == min(users) for cluster, users in clusters.items()
    )
    centroids = {
        cluster: np.mean([vectors[user] for user in users], axis=0)
        for cluster, users in clusters.items()
    }
    cluster_by_user = {row.user_id: row.cluster_id for row in actual}
    expected = [
        (
            user,
            len(truth.whole.sequences[user]),
            cluster_by_user[user],
            np.linalg.norm(vector - centroids[cluster_by_user[user]]),
        )
        for user, vector in vectors.items()
    ]
    assert_rows_equal(actual, expected)
    min_distances = {
        user: min(np.linalg.norm(vector - centroid) for centroid in centroids.values())
        for user, vector in vectors.items()
    }
    assert (
        mean(row.distance <= min_distances[row.user_id] + 1e-8 for row in actual)
        >= 0.99
    )
    assert (
        mean(row.distance**2 for row in actual)
        < 0.85 * np.var(list(vectors.values()), axis=0).sum()
    )
