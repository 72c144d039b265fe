"""Tests for how sequence pairs are batched into tasks."""

from pyspark.sql import functions as F

from tastetrail.operators.distances import pair_distances


def test_pairs_are_batched_by_history_length(spark):
    users = spark.range(60).selectExpr(
        "id AS user_id", "if(id % 3 = 1, 1500 - id, 3 + id) AS n_items"
    )
    sequences = users.selectExpr("*", "array_repeat(7L, int(n_items)) AS items")
    pairs = users.filter("user_id > 0").selectExpr(
        "user_id AS long_id", "0L AS short_id", "int(n_items) AS length"
    )
    distances = (
        pair_distances(pairs, sequences)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row.length - row.distance for row in distances] == [3] * 59
    # Sorting by length keeps long histories from slowing down batches of short ones.
    sort_keys = [(row.task, row.length) for row in distances]
    assert sort_keys == sorted(sort_keys)
