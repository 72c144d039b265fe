"""Item-level cohort aggregations that avoid expanding cohorts into individual ratings.

Fully expanded, the cohorts contain each rating once per neighbour of its user. Shuffling a user's items as one
array and applying set operations to the arrays is much faster than shuffling that many rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions import ragged
from tastetrail.functions.hashing import hash_bucket
from tastetrail.functions.ranking import top_k_indices
from tastetrail.operators.cohorts import join_cohort_ratings, unpack_members
from tastetrail.operators.skew import (
    skew_safe_lookup_join,
    route_to_blocks,
    top_k_per_key,
)
from tastetrail.workspace import (
    repartition_by_block,
    materialize,
    materialize_as_parquet,
    get_compute_heavy_partitions,
)

# Upper bound on the average number of items in each of a user's packed arrays.
MAX_ITEMS_PER_PACK = 4096
# Cohorts with more cells than this are processed row by row instead of being collected into one array.
MAX_BAG_CELLS = 250_000
# Upper bound on the average number of cohort cells per block when counting items. Larger cohorts are counted row by row.
COUNTED_CELLS = 8_000_000


def pack_user_items(cells: DataFrame) -> DataFrame:
    """Collect each user's items into ``(user_id, items)`` arrays of bounded size. Most users need only one array."""
    pack_counts = (
        cells.groupBy("user_id")
        .agg(F.ceil(F.count("*") / MAX_ITEMS_PER_PACK).alias("n_packs"))
        .filter("n_packs > 1")
    )
    pack_id = hash_bucket(F.expr("coalesce(n_packs, 1)"), "item_id").alias("pack")
    by_pack = skew_safe_lookup_join(cells, pack_counts, "user_id", "left").groupBy(
        "user_id", pack_id
    )
    return by_pack.agg(F.collect_list("item_id").alias("items")).drop("pack")


def find_neighbor_hits(
    requests: DataFrame, edges: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return each edge once per ``item_id`` in both its target's distinct ``requests`` and its neighbour's cells."""
    with_requested = skew_safe_lookup_join(
        edges, pack_user_items(requests).toDF("target_id", "asked"), "target_id"
    )
    with_rated = skew_safe_lookup_join(
        with_requested,
        pack_user_items(cells).toDF("neighbor_id", "rated"),
        "neighbor_id",
    )
    return with_rated.selectExpr(
        *edges.columns, "explode(array_intersect(rated, asked)) AS item_id"
    )


def compute_cohort_totals(
    members: DataFrame, user_stats: DataFrame, *aggregates: Column
) -> DataFrame:
    """Materialise each target's total ``n_cells``, extra ``aggregates`` and a MinHash ``anchor`` that groups similar cohorts."""
    by_target = unpack_members(
        skew_safe_lookup_join(members, user_stats, "user_id")
    ).groupBy("target_id")
    min_hash = F.expr("min(xxhash64(user_id)) AS anchor")
    return materialize_as_parquet(
        by_target.agg(F.sum("n_cells").alias("n_cells"), min_hash, *aggregates)
    )


class CohortItems:
    """Item aggregations for each cohort in a member table. Both inputs are read several times and should be materialised.

    Pass precomputed ``totals`` from :func:`compute_cohort_totals` to save a pass over the members.
    """

    def __init__(
        self, members: DataFrame, cells: DataFrame, totals: DataFrame | None = None
    ):
        self._members = members
        self._cells = cells
        self._packed = materialize(pack_user_items(cells))
        if totals is None:
            totals = compute_cohort_totals(
                members, self._packed.selectExpr("user_id", "size(items) AS n_cells")
            )
        self._totals = totals

    def sizes(self) -> DataFrame:
        """Return ``(target_id, n_cells, n_items)`` for every cohort.

        Overlapping cohorts tend to be assigned to the same block, so each user's items are shuffled once per block.
        """
        cohort_sizes = self._totals.selectExpr("target_id", "anchor", "n_cells AS size")
        block_assignments, n_blocks, oversized_targets = route_to_blocks(
            cohort_sizes, "target_id", COUNTED_CELLS
        )
        members = (
            self._members
            if oversized_targets is None
            else skew_safe_lookup_join(
                self._members, oversized_targets, "target_id", "left_anti"
            )
        )
        member_lists = (
            members.repartition(
                get_compute_heavy_partitions(members.sparkSession), "target_id"
            )
            .groupBy("target_id")
            .agg(F.collect_list("user_id").alias("users"))
        )
        cohorts = materialize(
            repartition_by_block(
                member_lists.hint("merge").join(block_assignments, "target_id"),
                n_blocks,
            )
        )
        block_users = cohorts.selectExpr(
            "block", "explode(users) AS user_id"
        ).distinct()
        sizes = (
            repartition_by_block(cohorts, n_blocks)
            .groupBy("block")
            .cogroup(
                repartition_by_block(
                    skew_safe_lookup_join(block_users, self._packed, "user_id"),
                    n_blocks,
                ).groupBy("block")
            )
            .applyInArrow(
                _count_items,
                self._totals.selectExpr(
                    "target_id", "n_cells", "n_cells AS n_items"
                ).schema,
            )
        )
        if oversized_targets is None:
            return sizes
        return sizes.union(
            self._item_rows(oversized_targets)
            .groupBy("target_id")
            .agg(F.sum("n_raters"), F.count("*"))
        )

    def most_rated(self, k: int) -> DataFrame:
        """Return each cohort's ``k`` most-rated items that its target has not rated, as ``(user_id, place, item_id)``."""

        @F.arrow_udf("array<bigint>")
        def select_top_unrated_items(
            cohort_item_lists: pa.Array, target_item_lists: pa.Array
        ) -> pa.Array:
            top_item_lists = []
            for cohort_items, target_items in zip(cohort_item_lists, target_item_lists):
                items, counts = np.unique(
                    cohort_items.values.to_numpy(), return_counts=True
                )
                unrated_indices = np.delete(
                    np.arange(len(items)),
                    items.searchsorted(target_items.values.to_numpy()),
                )
                top_item_lists.append(
                    items[
                        unrated_indices[
                            top_k_indices(
                                counts[unrated_indices], items[unrated_indices], k
                            )
                        ]
                    ]
                )
            return pa.array(top_item_lists, pa.list_(pa.int64()))

        oversized_targets = materialize_as_parquet(
            self._totals.filter(F.col("n_cells") > MAX_BAG_CELLS).select("target_id")
        )
        # The ``bag`` column is a multiset: each item appears once per member who rated it.
        item_multisets = (
            skew_safe_lookup_join(
                self._members.join(oversized_targets, "target_id", "left_anti"),
                self._packed,
                "user_id",
            )
            .repartition(
                get_compute_heavy_partitions(oversized_targets.sparkSession),
                "target_id",
            )
            .groupBy("target_id")
            .agg(
                F.expr("flatten(collect_list(items)) AS bag"),
                F.expr(
                    "flatten(collect_list(items) FILTER (WHERE user_id = target_id)) AS own"
                ),
            )
        )
        top_items = item_multisets.select(
            "target_id",
            F.posexplode(select_top_unrated_items("bag", "own")).alias(
                "pos", "item_id"
            ),
        )
        top_items = top_items.selectExpr("target_id", "pos + 1 AS place", "item_id")
        if not oversized_targets.isEmpty():
            unrated = self._item_rows(oversized_targets).filter("NOT own")
            ranked = top_k_per_key(
                unrated, ["target_id"], [F.desc("n_raters"), "item_id"], k
            )
            top_items = top_items.unionByName(ranked.select(*top_items.columns))
        return top_items.withColumnRenamed("target_id", "user_id")

    def _item_rows(self, targets: DataFrame) -> DataFrame:
        """Return ``(target_id, item_id, n_raters, own)`` using a row-level join, which supports cohorts of any size."""
        return (
            join_cohort_ratings(
                self._members.join(targets, "target_id"),
                self._cells.select("user_id", "item_id"),
            )
            .groupBy("target_id", "item_id")
            .agg(
                F.count("*").alias("n_raters"),
                F.expr("bool_or(user_id = target_id) AS own"),
            )
        )


def _count_items(cohorts: pa.Table, packs: pa.Table) -> pa.Table:
    """Count the cells and distinct items of each cohort in a block, given the packed items of its ``users``."""
    packs = packs.sort_by("user_id")
    encoded = pa.array(ragged.values(packs["items"])).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    offsets = np.append(0, np.cumsum(ragged.list_lengths(packs["items"])))
    pack_user_ids = packs["user_id"].to_numpy()
    member_ids = ragged.values(cohorts["users"])
    starts, ends = (
        offsets[pack_user_ids.searchsorted(member_ids, side)]
        for side in ("left", "right")
    )
    split_points = np.cumsum(ragged.list_lengths(cohorts["users"]))[:-1]
    position_by_code = np.empty(len(encoded.dictionary), np.int32)
    n_cells = []
    n_items = []
    for cohort_starts, cohort_lengths in zip(
        np.split(starts, split_points), np.split(ends - starts, split_points)
    ):
        cohort_codes = codes[ragged.concat_ranges(cohort_starts, cohort_lengths)]
        # Only one position is stored per item, so the distinct count needs no sort and no buffer reset.
        position_by_code[cohort_codes] = positions = np.arange(
            len(cohort_codes), dtype=np.int32
        )
        n_cells.append(len(cohort_codes))
        n_items.append(np.count_nonzero(position_by_code[cohort_codes] == positions))
    return pa.table(
        {"target_id": cohorts["target_id"], "n_cells": n_cells, "n_items": n_items}
    )


def describe_cohorts(members: DataFrame, train: DataFrame) -> DataFrame:
    """Return the row, user and item counts, mean rating and time range of each cohort's ``train`` rows."""
    train_by_user = train.repartition(
        get_compute_heavy_partitions(train.sparkSession), "user_id"
    )
    user_stats = train_by_user.groupBy("user_id").agg(
        F.expr("count(*) AS n"),
        F.expr("count(DISTINCT item_id) AS n_cells"),
        F.expr("sum(rating) AS total"),
        F.expr("min(ts) AS first"),
        F.expr("max(ts) AS last"),
    )
    cohort_stats = compute_cohort_totals(
        members,
        user_stats,
        F.expr("sum(n) AS n_rows"),
        F.expr("count(*) AS n_users"),
        F.expr("sum(total) / sum(n) AS mean_rating"),
        F.expr("min(first) AS first_ts"),
        F.expr("max(last) AS last_ts"),
    )
    item_counts = CohortItems(
        unpack_members(members),
        train_by_user.select("user_id", "item_id").distinct(),
        cohort_stats,
    ).sizes()
    return cohort_stats.join(item_counts, "target_id").select(
        "target_id",
        "n_rows",
        "n_users",
        "n_items",
        "mean_rating",
        "first_ts",
        "last_ts",
    )


def matrix_shapes(
    members: DataFrame, train_cells: DataFrame, test_cells: DataFrame
) -> DataFrame:
    """Return the shape of the matrix covering each target's cohort and its own test cells, for targets that have both."""
    user_counts = members.groupBy("target_id").agg(
        F.count("*").alias("n_users"),
        F.expr("count_if(user_id < target_id) AS target_column"),
    )
    test_counts = test_cells.groupBy(F.col("user_id").alias("target_id")).agg(
        F.count("*").alias("n_test_cells")
    )
    hits = find_neighbor_hits(
        test_cells, members.withColumnRenamed("user_id", "neighbor_id"), train_cells
    )
    return (
        CohortItems(members, train_cells)
        .sizes()
        .join(user_counts, "target_id")
        .join(test_counts, "target_id")
        .join(
            hits.groupBy("target_id").agg(F.count_distinct("item_id").alias("n_seen")),
            "target_id",
            "left",
        )
        .withColumn("n_unseen_items", F.expr("n_test_cells - coalesce(n_seen, 0)"))
        .withColumn("n_items", F.expr("n_items + n_unseen_items"))
        .selectExpr(
            "target_id",
            "n_users",
            "n_items",
            "n_cells AS n_train_cells",
            "n_test_cells",
            "n_unseen_items",
            "n_cells / (double(n_users) * n_items) AS density",
            "target_column",
        )
    )
