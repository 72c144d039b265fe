"""Tests for task memory usage when fitting a block of per-cohort models."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tastetrail.functions import ragged
from tastetrail.functions.cohort_batches import UserHistories
from tastetrail.operators import private_models
from tastetrail.operators.private_models import CohortModels
from tests.compare import assert_rows_equal, collect_rows
from tests.test_cohort_blocks import make_cells


def test_block_size_is_bounded_when_users_belong_to_many_dissimilar_cohorts(
    spark, monkeypatch
):
    """Use 400 cohorts, each with a target and nine users sampled pseudo-randomly from 1,000."""
    member_slots = spark.range(400).selectExpr(
        "id AS target_id", "explode(sequence(0, 9)) AS n"
    )
    members = member_slots.selectExpr(
        "target_id",
        "if(n = 0, target_id, pmod(xxhash64(target_id, n), 1000)) AS user_id",
    )
    members = members.distinct()
    cells = make_cells(spark, 1000, 10)
    requests = members.selectExpr("*", "1L AS item_id")
    expected = collect_rows(CohortModels(members, cells).score(requests))
    monkeypatch.setattr(private_models, "DISTINCT_CELLS", 500)
    models = CohortModels(members, cells)
    block_cells = (
        members.join(models._routes, "target_id")
        .select("block", "user_id")
        .distinct()
        .join(cells, "user_id")
    )
    assert (
        max(row["count"] for row in block_cells.groupBy("block").count().collect())
        <= 2 * 500
    )
    assert_rows_equal(models.score(requests), expected)


def test_indexing_histories_uses_less_memory_than_input_table():
    rng, shape = np.random.default_rng(0), (5000, 100)
    cells = {
        "items": rng.integers(0, 5000, shape),
        "ratings": rng.uniform(0.5, 5, shape),
        "weights": np.ones(shape),
    }
    list_columns = {
        **cells,
        "features": rng.random((5000, 12)),
        "models": rng.integers(0, 50, (5000, 1)),
    }
    users = pa.table(
        {
            "user_id": np.arange(5000),
            **{name: ragged.from_matrix(rows) for name, rows in list_columns.items()},
        }
    )
    tracemalloc.start()
    try:
        histories = UserHistories(users)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < users.nbytes
    np.testing.assert_array_equal(histories.item_ids, np.unique(cells["items"]))
    np.testing.assert_array_equal(
        histories.item_ids[histories.item_codes], cells["items"].ravel()
    )
