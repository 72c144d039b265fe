"""Tests for cohort output and the code paths for highly active users and very large cohorts."""

import pytest
from tastetrail.operators.cohorts import build_matrix_rows
from tastetrail.workspace import materialize
from tests.compare import assert_rows_equal
from tests.faults import get_shuffle_write_bytes


def test_overlapping_matrices_are_not_shuffled_cell_by_cell(spark):
    matrix_columns = spark.range(3600).selectExpr(
        "id div 60 AS target_id", "id % 60 AS index", "id % 60 AS user_id"
    )
    cells = materialize(
        spark.range(6000).selectExpr(
            "id % 60 AS user_id", "id div 60 AS item_id", "sin(id) AS rating"
        )
    )
    bytes_before = get_shuffle_write_bytes(spark)
    matrix_rows = build_matrix_rows(matrix_columns, cells, cells.filter("item_id = 0"))
    assert_rows_equal(
        matrix_rows.selectExpr("count(*)", "sum(size(train_ratings))"),
        [(6000, 360_000)],
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 2 * 360_000
