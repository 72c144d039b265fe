"""Train an independent factor model for each target user in a single job.

Targets with identical cohorts share a model, which is fitted once. Cohorts up to a size limit are
packed into blocks and fitted locally within tasks. Overlapping cohorts tend to land in the same block, which
receives each user's ratings only once, so per-cohort rating rows are never shuffled. Larger cohorts
use the distributed factorisation instead, which gives the same results. That requires expanding them into
per-cohort rating rows, so they are fitted in sequential batches (waves) with a bounded number of cells.
"""

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastetrail.functions.cohort_batches import CohortBatch, UserHistories
from tastetrail.functions.edit_distance import Variant
from tastetrail.functions.ranking import score_desc_order, top_k_indices
from tastetrail.operators.cohorts import (
    build_cohort_members,
    join_cohort_ratings,
    to_target_requests,
)
from tastetrail.operators.factor_model import (
    MEAN_START,
    AlsParams,
    ColdStart,
    FactorModel,
    apply_cold_start,
    with_initial_vector,
)
from tastetrail.operators.factorization import iterate_als_wr
from tastetrail.operators.matrix import aggregate_rating_cells
from tastetrail.operators.ordering import add_running_totals
from tastetrail.operators.skew import skew_safe_lookup_join, top_k_per_key
from tastetrail.operators.vector_search import NO_FLOOR, search_cells
from tastetrail.workspace import (
    compute_block_count,
    run_concurrently,
    repartition_by_block,
    materialize,
    materialize_as_parquet,
    get_compute_heavy_partitions,
)

# Maximum number of rating matrix cells in a cohort that is fitted within a single task.
MAX_TASK_CELLS = 1_000_000
# Cell limit per wave of large cohorts (tens of gigabytes). May be exceeded by at most one cohort.
WAVE_CELLS = 1_000_000_000
# Limit on total cohort cells per block. May be exceeded by at most one cohort.
BLOCK_CELLS = 8_000_000
# Blocks with more distinct cells are split. This is the binding limit for low-overlap cohorts, such as communities.
DISTINCT_CELLS = 500_000
# Minimum block capacity as a multiple of its largest cohort, since fitting that cohort takes more memory anyway.
_ROOM_COHORTS = 3

ResultExtractor = Callable[[CohortBatch, pa.Table], Iterator[pa.Table]]


class CohortModels:
    """One model per target in ``members``, each trained on the ``cells`` of the users in its cohort.

    Models are fitted on demand and are not cached. Both inputs are read several times and
    should be materialised.
    """

    def __init__(
        self,
        members: DataFrame,
        cells: DataFrame,
        params: AlsParams = MEAN_START,
        max_task_cells: int = MAX_TASK_CELLS,
        wave_cells: int = WAVE_CELLS,
    ):
        self._wave_cells = wave_cells
        self._members = members
        self._cells = cells
        self._params = params
        self._max_task_cells = max_task_cells
        self._user_sizes = cells.groupBy("user_id").agg(F.count("*").alias("n_cells"))
        self._cohorts = materialize(_describe_cohorts(members, self._user_sizes))
        is_small = f"n_cells <= {max_task_cells}"
        distinct_cohorts = self._cohorts.filter("target_id = model_id")
        n_small_cells, self._n_large = distinct_cohorts.selectExpr(
            f"coalesce(sum(n_cells) FILTER (WHERE {is_small}), 0)",
            f"count_if(NOT {is_small})",
        ).first()
        block_cells = (
            n_small_cells
            // compute_block_count(cells.sparkSession, n_small_cells, BLOCK_CELLS)
            + 1
        )
        blocks = _split_oversized_blocks(
            _assign_blocks(distinct_cohorts.filter(is_small), block_cells),
            block_cells,
            members,
            self._user_sizes,
        )
        self._n_blocks = blocks.agg(F.zeroifnull(F.max("block"))).first()[0] + 1
        # The left join leaves block null for large cohorts.
        self._routes = skew_safe_lookup_join(
            self._cohorts, blocks, "model_id", "left"
        ).select("target_id", "model_id", "block")

    def score(self, requests: DataFrame, cold_start: ColdStart = "null") -> DataFrame:
        """Add ``prediction`` to distinct ``(target_id, user_id, item_id)`` rows, dropping unknown targets."""
        scored = self._predict(requests, first_iteration=self._params.iterations)
        return apply_cold_start(scored.drop("iteration"), cold_start)

    def score_own(self, ratings: DataFrame) -> DataFrame:
        """Add ``prediction`` from each user's own model. Requests are deduplicated so repeats don't inflate a block."""
        scored = materialize(
            self.score(
                to_target_requests(ratings.select("user_id", "item_id").distinct())
            )
        )
        return skew_safe_lookup_join(ratings, scored, ["user_id", "item_id"])

    def trace(self, requests: DataFrame, cold_start: ColdStart = "null") -> DataFrame:
        """Score requests like :meth:`score`, returning one row per request and ``iteration``."""
        return apply_cold_start(self._predict(requests, first_iteration=1), cold_start)

    def recommend(self, k: int) -> DataFrame:
        """Return each target's top ``k`` unrated items under their own model as ``(user_id, place, item_id, score)``."""
        routed_requests = materialize(
            self._routes.withColumnRenamed("target_id", "user_id")
        )
        extract_results = partial(_recommend_batch, params=self._params, k=k)
        top_items = self._in_tasks(
            routed_requests,
            extract_results,
            "user_id bigint, place int, item_id bigint, score double",
        )
        for wave_requests, models in self._waves(routed_requests):
            top_items = top_items.unionByName(
                materialize(
                    self._best_unrated(wave_requests, deque(models, maxlen=1).pop(), k)
                )
            )
        return top_items

    def _best_unrated(
        self, requests: DataFrame, model: FactorModel, k: int
    ) -> DataFrame:
        """Find the top ``k`` unrated items by tiled search, fetching one extra per rated item before the anti join."""
        user_factors = requests.select("model_id", "user_id").join(
            model.users, ["model_id", "user_id"]
        )
        queries = user_factors.join(self._user_sizes, "user_id").selectExpr(
            "model_id AS cell",
            "user_id AS query_id",
            "features",
            f"{k} + n_cells AS depth",
        )
        item_factors = model.items.withColumnRenamed("model_id", "cell")
        candidates = search_cells(
            materialize(queries.withColumn("floor", F.lit(NO_FLOOR))), item_factors
        )
        unrated = candidates.withColumnRenamed("query_id", "user_id").join(
            self._cells, ["user_id", "item_id"], "left_anti"
        )
        return top_k_per_key(
            unrated, ["user_id"], score_desc_order("score", "item_id"), k
        )

    def _predict(self, requests: DataFrame, first_iteration: int) -> DataFrame:
        routed_requests = materialize(
            skew_safe_lookup_join(requests, self._routes, "target_id")
        )
        schema = routed_requests.selectExpr(
            "*", "int(NULL) AS iteration", "double(NULL) AS prediction"
        ).schema
        results = [
            self._in_tasks(
                routed_requests,
                partial(_predict_batch, params=self._params, first=first_iteration),
                schema,
            )
        ]
        for wave_requests, models in self._waves(routed_requests):
            predictions = [
                model.score(wave_requests.withColumn("iteration", F.lit(iteration)))
                for iteration, model in enumerate(models, 1)
                if iteration >= first_iteration
            ]
            results.append(materialize(reduce(DataFrame.unionByName, predictions)))
        return reduce(DataFrame.unionByName, results).drop("model_id", "block")

    def _members_asked(self, routed_requests: DataFrame) -> DataFrame:
        """Return ``(model_id, block, user_id)`` for the cohort members of the requested models."""
        requested_models = routed_requests.select("model_id", "block").distinct()
        return skew_safe_lookup_join(
            self._members.withColumnRenamed("target_id", "model_id"),
            requested_models,
            "model_id",
        )

    def _in_tasks(
        self,
        routed_requests: DataFrame,
        extract_results: ResultExtractor,
        schema: StructType | str,
    ) -> DataFrame:
        """Fit the requested small models within tasks, applying ``extract_results`` to each batch and its requests."""
        routed_requests = routed_requests.filter("block IS NOT NULL")
        cells = self._cells
        if self._n_large:
            # Users above the per-task cell limit belong to no small cohort, and their cells must not be collected.
            cells = skew_safe_lookup_join(
                cells,
                self._user_sizes.filter(f"n_cells > {self._max_task_cells}"),
                "user_id",
                "left_anti",
            )
        cells_by_user = (
            cells.withColumn("weight", self._params.cell_weight())
            .groupBy("user_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(item_id, rating, weight))) AS cells"
                ),
                F.expr("avg(rating) AS mean_rating"),
            )
        )
        histories = with_initial_vector(cells_by_user, self._params).selectExpr(
            "user_id",
            "features",
            "cells.item_id AS items",
            "cells.rating AS ratings",
            "cells.weight AS weights",
        )
        if self._params.repeats == "average":
            histories = histories.drop("weights")
        memberships = (
            self._members_asked(routed_requests)
            .repartition(
                get_compute_heavy_partitions(cells.sparkSession), "block", "user_id"
            )
            .groupBy("block", "user_id")
            .agg(F.collect_list("model_id").alias("models"))
        )

        def process_block(users: pa.Table, requests: pa.Table) -> pa.Table:
            requests = requests.sort_by("model_id").combine_chunks()
            batches = UserHistories(users).batches()
            return pa.concat_tables(
                result
                for batch in batches
                for result in extract_results(batch, batch.select(requests))
            )

        return (
            repartition_by_block(
                skew_safe_lookup_join(memberships, histories, "user_id"), self._n_blocks
            )
            .groupBy("block")
            .cogroup(
                repartition_by_block(routed_requests, self._n_blocks).groupBy("block")
            )
            .applyInArrow(process_block, schema)
        )

    def _waves(
        self, routed_requests: DataFrame
    ) -> Iterator[tuple[DataFrame, Iterator[FactorModel]]]:
        """Yield the requests and the per-iteration models for each wave of requested large models.

        Once a wave's results are materialised, its cells and vectors are unreferenced and Spark can release them.
        """
        if not self._n_large:
            return
        large_requests = routed_requests.filter("block IS NULL")
        large_cohorts = self._cohorts.filter("target_id = model_id").join(
            large_requests.select("model_id").distinct(), "model_id"
        )
        running_totals = add_running_totals(
            large_cohorts.select("model_id", "n_cells"), ["model_id"], before="n_cells"
        )
        waves = materialize(
            running_totals.selectExpr(
                "model_id", f"before div {self._wave_cells} AS wave"
            )
        )
        for (wave,) in waves.select("wave").distinct().collect():
            wave_requests = materialize(
                skew_safe_lookup_join(
                    large_requests,
                    waves.filter(F.col("wave") == wave),
                    "model_id",
                    "left_semi",
                )
            )
            cells = join_cohort_ratings(
                self._members_asked(wave_requests).drop("block"), self._cells
            )
            yield wave_requests, iterate_als_wr(
                cells, self._params, by=["model_id"], keep_items=True
            )


def build_neighborhood_models(
    train: DataFrame,
    params: AlsParams = MEAN_START,
    min_similarity: float = 0.0,
    variant: Variant = "exact",
) -> CohortModels:
    """Build a model for every user in ``train``, trained on the ratings of users with similar sequences."""
    members, cells = run_concurrently(
        train.sparkSession,
        lambda: build_cohort_members(train, min_similarity, variant),
        lambda: materialize(aggregate_rating_cells(train)),
    )
    return CohortModels(members, cells, params)


def _describe_cohorts(members: DataFrame, user_sizes: DataFrame) -> DataFrame:
    """Return each target's cohort size, ``anchor`` and ``model_id`` (the smallest target id with the same cohort).

    The anchor is a MinHash of the members, so the more two cohorts overlap, the more likely they are to share it.
    Cohorts are deduplicated by size and a 128-bit fingerprint of their members. Targets with the same cohort
    are all members of it, so a window partition holds at most the square root of the ``members`` row count.
    """
    cohorts = (
        skew_safe_lookup_join(members, user_sizes, "user_id")
        .groupBy("target_id")
        .agg(
            F.expr("count(*) AS n_users"),
            F.expr("sum(n_cells) AS n_cells"),
            F.expr("min(xxhash64(user_id)) AS anchor"),
            F.expr(
                "struct(bit_xor(xxhash64(1, user_id)), bit_xor(xxhash64(2, user_id))) AS fingerprint"
            ),
        )
    )
    cohort_window = Window.partitionBy("fingerprint", "n_users", "n_cells")
    return cohorts.withColumn("model_id", F.min("target_id").over(cohort_window)).drop(
        "fingerprint"
    )


def _assign_blocks(cohorts: DataFrame, block_cells: int) -> DataFrame:
    """Return ``(model_id, n_cells, block, offset)``, where ``offset`` is the model's cell offset within its block.

    Blocks are filled sequentially in anchor order, so overlapping cohorts of any size are co-located.
    """
    running_totals = add_running_totals(
        cohorts.select("anchor", "model_id", "n_cells"),
        ["anchor", "model_id"],
        before="n_cells",
    )
    return running_totals.selectExpr(
        "model_id",
        "n_cells",
        f"before div {block_cells} AS block",
        f"before % {block_cells} AS offset",
    )


def _split_oversized_blocks(
    blocks: DataFrame, block_cells: int, members: DataFrame, user_sizes: DataFrame
) -> DataFrame:
    """Split each block into ``ceil(distinct cells / capacity)`` equal parts and return ``(model_id, block)``.

    A part's input is bounded by both the whole block's input and its own cohort cells. Regardless of cohort
    overlap, that is at most the geometric mean of ``block_cells`` and the capacity (``room``), plus one cohort.
    """
    blocks = materialize_as_parquet(blocks)
    block_users = skew_safe_lookup_join(
        members, blocks.selectExpr("model_id AS target_id", "block"), "target_id"
    ).select("block", "user_id")
    block_sizes = (
        skew_safe_lookup_join(block_users.distinct(), user_sizes, "user_id")
        .groupBy("block")
        .agg(F.sum("n_cells").alias("n_held"))
    )
    capacities = blocks.groupBy("block").agg(
        F.expr(f"greatest({DISTINCT_CELLS}, {_ROOM_COHORTS} * max(n_cells)) AS room")
    )
    part_counts = materialize(
        block_sizes.join(capacities, "block").selectExpr(
            "block", "ceil(n_held / room) AS n_parts"
        )
    )
    blocks_with_parts = skew_safe_lookup_join(
        blocks,
        add_running_totals(part_counts, ["block"], first_part="n_parts"),
        "block",
    )
    part_id_sql = f"first_part + offset * n_parts div {block_cells}"
    return materialize_as_parquet(
        blocks_with_parts.selectExpr("model_id", f"int({part_id_sql}) AS block")
    )


def _predict_batch(
    batch: CohortBatch, requests: pa.Table, params: AlsParams, first: int
) -> Iterator[pa.Table]:
    user_rows = batch.user_rows(requests)
    item_rows = batch.item_rows(requests)
    is_unknown = (user_rows < 0) | (item_rows < 0)
    for iteration, score_fn in enumerate(batch.fit(params.iterations, params.reg), 1):
        if iteration >= first:
            predictions = pa.array(score_fn(user_rows, item_rows), mask=is_unknown)
            iterations = pa.array(np.full(len(requests), iteration, np.int32))
            yield requests.append_column("iteration", iterations).append_column(
                "prediction", predictions
            )


def _recommend_batch(
    batch: CohortBatch, requests: pa.Table, params: AlsParams, k: int
) -> Iterator[pa.Table]:
    score_fn = deque(batch.fit(params.iterations, params.reg), maxlen=1).pop()
    top_ids, top_scores = [], []
    for user_row in batch.user_rows(requests):
        item_rows, item_ids = batch.unrated(user_row)
        scores = score_fn(user_row, item_rows)
        top_indices = top_k_indices(scores, item_ids, k)
        top_ids.append(item_ids[top_indices])
        top_scores.append(scores[top_indices])
    counts = [len(ids) for ids in top_ids]
    yield pa.table(
        {
            "user_id": np.repeat(requests["user_id"].to_numpy(), counts),
            "place": np.concatenate(
                [np.arange(1, count + 1, dtype=np.int32) for count in counts]
            ),
            "item_id": np.concatenate(top_ids),
            "score": np.concatenate(top_scores),
        }
    )
