"""Tests for how many vectors and rated cells the recommendation search moves between tasks."""

from unittest.mock import patch

import numpy as np
import pytest

from tastetrail.operators import vector_search
from tastetrail.operators.factor_model import AlsParams, FactorModel
from tastetrail.operators.skew import cut_into_tiles

N_VECTORS, K = 256, 5


@pytest.fixture(scope="module")
def search(spark):
    """A model with unit-norm item vectors (so none are pruned), its rated cells and the expected top-K rows."""
    user_factors, item_factors = np.random.default_rng(0).normal(size=(2, N_VECTORS, 4))
    item_factors /= np.linalg.norm(item_factors, axis=1, keepdims=True)
    ranked_items = np.argsort(
        -(user_factors @ item_factors.T).round(6), axis=1, kind="stable"
    ).tolist()
    factor_dfs = (
        spark.createDataFrame(
            list(enumerate(vectors.tolist())), f"{key} bigint, features array<double>"
        )
        for key, vectors in (("user_id", user_factors), ("item_id", item_factors))
    )
    rated_df = spark.createDataFrame(
        [(user, row[0]) for user, row in enumerate(ranked_items)],
        "user_id bigint, item_id bigint",
    )
    expected = {
        (user, rank, row[rank])
        for user, row in enumerate(ranked_items)
        for rank in range(1, K + 1)
    }
    return FactorModel(*factor_dfs, AlsParams(rank=4)), rated_df, expected


def test_large_search_limits_vector_replication_across_tiles(search, monkeypatch):
    model, rated_df, expected = search
    monkeypatch.setattr(vector_search, "PIECE_VECTORS", 8)
    with patch.object(vector_search, "cut_into_tiles", wraps=cut_into_tiles) as spy:
        assert {
            row[:3]
            for row in vector_search.recommend_top_unrated(model, rated_df, K).collect()
        } == expected
    probes_df, items_df, _ = cut_into_tiles(*spy.call_args.args)
    assert max(probes_df.count(), items_df.count()) <= 8 * N_VECTORS


def test_rated_cells_are_read_once_across_tiers(spark, search):
    model, rated_df, expected = search
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    actual_df = vector_search.recommend_top_unrated(
        model, rated_df.mapInArrow(count_rows, rated_df.schema), K, first_tier=32
    )
    assert {row[:3] for row in actual_df.collect()} == expected
    assert rows_read.value == N_VECTORS
