"""Tests for partitioning cohorts into blocks for model fitting."""

import pytest

from tastetrail.operators import private_models
from tastetrail.operators.private_models import CohortModels


def make_cells(spark, n_users, n_items):
    user_items = spark.range(n_users).selectExpr(
        "id AS user_id", f"explode(sequence(1L, {n_items}L)) AS item_id"
    )
    return user_items.selectExpr(
        "*", "double(1 + user_id * item_id % 5) AS rating", "1L AS n_ratings"
    )


def test_disjoint_cohorts_are_partitioned_by_distinct_cell_count(spark, monkeypatch):
    cells = make_cells(spark, 400, 5)
    members = spark.range(400).selectExpr("id - id % 2 AS target_id", "id AS user_id")
    requests = members.selectExpr("*", "1L AS item_id")
    expected = {
        row.user_id: row.prediction
        for row in CohortModels(members, cells).score(requests).collect()
    }
    monkeypatch.setattr(private_models, "DISTINCT_CELLS", 100, raising=False)
    models = CohortModels(members, cells)
    cells_per_block = (
        members.join(models._routes, "target_id")
        .join(cells, "user_id")
        .groupBy("block")
        .count()
    )
    assert max(row["count"] for row in cells_per_block.collect()) <= 250
    assert {
        row.user_id: row.prediction for row in models.score(requests).collect()
    } == pytest.approx(expected)


def test_community_histories_are_replicated_to_few_blocks(spark):
    """Use 100 communities of 40 users, where each cohort omits a different member of its community."""
    pairs = spark.range(4000).selectExpr(
        "id AS target_id", "explode(sequence(0, 38)) AS step"
    )
    members = pairs.selectExpr(
        "target_id", "target_id div 40 * 40 + (target_id + step) % 40 AS user_id"
    )
    routes = CohortModels(members, make_cells(spark, 4000, 50))._routes
    assert (
        members.join(routes, "target_id").select("block", "user_id").distinct().count()
        <= 2 * 4000
    )
    cohorts_per_block = [
        row["count"] for row in routes.groupBy("block").count().collect()
    ]
    assert max(cohorts_per_block) < 1.5 * 4000 / spark.sparkContext.defaultParallelism


def test_large_overlapping_cohorts_are_colocated(spark):
    """Use 12 communities of 12 highly active users, where each cohort omits a different member of its community."""
    pairs = spark.range(144).selectExpr(
        "id AS target_id", "explode(sequence(0, 10)) AS step"
    )
    members = pairs.selectExpr(
        "target_id", "target_id div 12 * 12 + (target_id + step) % 12 AS user_id"
    )
    routes = CohortModels(members, make_cells(spark, 144, 2500))._routes
    assert (
        members.join(routes, "target_id").select("block", "user_id").distinct().count()
        < 2 * 144
    )
    cohorts_per_block = [
        row["count"] for row in routes.groupBy("block").count().collect()
    ]
    assert (
        sum(cohorts_per_block) == 144
        and max(cohorts_per_block) - min(cohorts_per_block) <= 2
    )
