"""Tests that cohorts are written and summarized in bulk, without row-by-row processing in Spark."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tastetrail.operators import cohort_items, packs
from tastetrail.operators.cohorts import join_cohort_ratings, pack_members
from tastetrail.sources import tiles, versions
from tastetrail.sources.versions import publish
from tastetrail.workspace import materialize
from tests.compare import assert_rows_equal, collect_rows
from tests.faults import get_shuffle_write_bytes


@pytest.fixture
def members(spark):
    return spark.range(40).selectExpr(
        "id % 30 AS target_id", "if(id < 35, 0, id) AS user_id"
    )


@pytest.fixture
def train(spark):
    return spark.range(60).selectExpr(
        "if(id < 38, 0, id) AS user_id", "id % 3 AS item_id", "4.5D AS rating"
    )


def test_hot_key_on_both_join_sides_is_written_in_bounded_row_groups(spark, tmp_path):
    members = spark.range(3000).selectExpr("id AS target_id", "7L AS user_id")
    train = spark.range(3000).selectExpr("7L AS user_id", "id AS item_id")
    written = publish(
        join_cohort_ratings(pack_members(members), train),
        "cohorts",
        str(tmp_path),
        tiled=True,
    )
    assert_rows_equal(
        written.selectExpr("count(*)", "sum(target_id * item_id)"),
        [(3000**2, sum(range(3000)) ** 2)],
    )
    file_metadata = [
        pq.read_metadata(file) for file in tmp_path.glob("*/cohorts/part-*.parquet")
    ]
    assert sum(metadata.num_rows > 0 for metadata in file_metadata) > 1
    row_group_sizes = [
        metadata.row_group(n).num_rows
        for metadata in file_metadata
        for n in range(metadata.num_row_groups)
    ]
    assert max(row_group_sizes) <= tiles.ROW_GROUP_SIZE + packs.PACK_ROWS


def test_files_from_other_task_attempts_are_excluded(
    members, train, tmp_path, monkeypatch
):
    def write_with_duplicates(df, output_dir):
        files = tiles.write_files(df, output_dir)
        for file in files:
            shutil.copy(Path(output_dir, file), Path(output_dir, f"again-{file}"))
        return files

    monkeypatch.setattr(versions, "write_files", write_with_duplicates)
    written = publish(
        join_cohort_ratings(pack_members(members), train),
        "cohorts",
        str(tmp_path),
        tiled=True,
    )
    assert_rows_equal(
        written, collect_rows(members.join(train, "user_id").select(written.columns))
    )


def test_writes_same_rows_to_hadoop_only_filesystem(spark, members, train, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cohorts.link./out", tmp_path.as_uri()
    )
    written = publish(
        join_cohort_ratings(pack_members(members), train),
        "cohorts",
        "viewfs://cohorts/out/a",
        tiled=True,
    )
    assert_rows_equal(
        written,
        collect_rows(
            members.join(train, "user_id").select("target_id", *train.columns)
        ),
    )


def test_pack_members_rejects_nulls(spark):
    with pytest.raises(PythonException, match="nulls cannot be packed"):
        pack_members(
            spark.range(3).selectExpr("nullif(id, 1) AS target_id", "id AS user_id")
        )


def test_items_are_not_shuffled_once_per_cohort(spark):
    members = materialize(
        spark.range(200 * 200).selectExpr(
            "id div 200 AS target_id", "id % 200 AS user_id"
        )
    )
    cells = materialize(
        spark.range(200 * 100).selectExpr(
            "id % 200 AS user_id", "xxhash64(id % 15001) AS item_id"
        )
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert_rows_equal(
        cohort_items.CohortItems(members, cells).sizes(),
        [(target, 20_000, 15_001) for target in range(200)],
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 200 * 20_000
