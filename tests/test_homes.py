"""Tests for assigning users and movies to locality partitions."""

from pyspark.sql import functions as F

from tastetrail.operators.homes import with_locality_partitions
from tastetrail.workspace import materialize
from tests.faults import get_shuffle_write_bytes


def make_community_cells(spark):
    """Build ratings for 200 communities of 20 users, each rating about half of their community's 40 movies."""
    candidates_df = spark.range(4000).selectExpr(
        "id AS user_id", "explode(sequence(0, 39)) AS movie"
    )
    rated_df = candidates_df.filter("pmod(xxhash64(user_id, movie), 2) = 0")
    cells_df = rated_df.selectExpr(
        "user_id",
        "user_id div 20 * 40 + movie AS item_id",
        "double(1 + movie % 5) AS rating",
    )
    return materialize(cells_df.repartition(8, "user_id", "item_id"))


def test_locality_partitioning_costs_about_three_shuffles(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    cells_df = make_community_cells(spark)
    bytes_before = get_shuffle_write_bytes(spark)
    partitioned_df = materialize(with_locality_partitions(cells_df))
    bytes_after = get_shuffle_write_bytes(spark)
    materialize(partitioned_df.repartition("user_id", "item_id"))
    assert bytes_after - bytes_before < 3.3 * (
        get_shuffle_write_bytes(spark) - bytes_after
    )


def test_hot_ids_keep_all_rows_and_map_to_one_partition(spark):
    hot_item_df = spark.range(4000).selectExpr(
        "id AS user_id", "-1L AS item_id", "3D AS rating"
    )
    hot_user_df = spark.range(8000).selectExpr(
        "-1L AS user_id", "id AS item_id", "3D AS rating"
    )
    cells_df = materialize(
        make_community_cells(spark).union(hot_item_df).union(hot_user_df)
    )
    partitioned_df = with_locality_partitions(cells_df, home_cells=1000)
    assert sorted(partitioned_df.select(cells_df.columns).collect()) == sorted(
        cells_df.collect()
    )
    for key_col, partition_col in (("user_id", "user_home"), ("item_id", "item_home")):
        assert (
            partitioned_df.select(key_col, partition_col).distinct().count()
            == cells_df.select(key_col).distinct().count()
        )
        assert (
            partitioned_df.filter(f"{key_col} >= 0")
            .groupBy(partition_col)
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 2000
        )
