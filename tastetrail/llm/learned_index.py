"""Approximate maximum inner product search (MIPS) over learned partitions.

The ``routing`` classifiers assign each row to its most probable partition. A query probes several of its most
probable partitions and is scored exactly against all their rows. The probe count is calibrated by running a sample
of queries through brute-force search and choosing the smallest count that reaches the target recall.
Small partitions are grouped into blocks, and a query is shuffled to a block once for all partitions it probes there.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions import ragged
from tastetrail.llm import vectors as vx
from tastetrail.llm.routing import Router, RouterTree, fit_router
from tastetrail.llm.texts import to_list_array, segment_ids
from tastetrail.llm.vectors import SCORING_ROWS, to_double_matrix, is_valid_vector
from tastetrail.operators.skew import cut_into_tiles
from tastetrail.workspace import materialize_as_parquet, get_compute_heavy_partitions

log = logging.getLogger(__name__)

# Minimum number of sampled training rows per partition.
MIN_SAMPLES_PER_PARTITION = 32
# Number of query-partition scores held in memory at once.
_ROUTING_CELLS = 1 << 20
_BLOCK_FRACTION = 0.75


@dataclass(frozen=True)
class SearchParams:
    """Index sizing parameters and the target search recall.

    Each router is fitted in one task on at most ``sample_rows`` rows, and ``audit_queries`` queries are collected to
    measure recall; both are sampled by a seeded hash. A task scores about ``tile_rows`` queries against ``tile_rows``
    rows at a time.
    """

    recall: float = 0.95
    sample_rows: int = 16_384
    audit_queries: int = 512
    tile_rows: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class LearnedIndex:
    """The materialized ``rows`` with their partition ID (``part``), the routers, and the row count per partition."""

    rows: DataFrame
    router: RouterTree
    part_sizes: np.ndarray
    params: SearchParams

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` of the top ``k`` rows found per query.

        Queries have the same schema and validation rules as indexed rows. A row with the query's own ID is excluded.
        Scores are exact inner products in double precision, and ties go to the smaller ID. A query probes additional
        partitions until it has ``k`` candidates or none remain. ``probes`` defaults to the smallest count whose
        measured recall reaches ``params.recall``.
        """
        queries = materialize_as_parquet(
            _filter_valid_vectors(queries, len(self.router.top.weights))
        )
        if probes is None:
            recalls = self.recall_by_probes(queries, k)
            probes = int(np.argmax(recalls >= self.params.recall)) + 1
            log.info(
                "probing %d of %d parts for a measured recall of %.3f",
                probes,
                len(recalls),
                recalls[probes - 1],
            )
        # Keep blocks smaller than tiles so that few blocks need to be split.
        parts_per_block = max(
            1,
            int(
                _BLOCK_FRACTION * self.params.tile_rows / max(self.part_sizes.mean(), 1)
            ),
        )
        routed = materialize_as_parquet(
            queries.withColumn("visits", self._visits(k, probes, parts_per_block))
        )
        block_queries = routed.select(
            "vec_id", "embedding", F.explode("visits").alias("parts")
        )
        tiled_queries, tiled_rows, tile_key = cut_into_tiles(
            block_queries.withColumn(
                "block", F.expr(f"parts[0] div {parts_per_block}")
            ),
            self.rows.withColumn("block", F.expr(f"part div {parts_per_block}")),
            "block",
            self.params.tile_rows,
        )

        def rerank(query_tile: pa.Table, row_tile: pa.Table) -> pa.Table:
            return vx.to_scored_lists(_search_partitions(query_tile, row_tile, k))

        return _explode_ranked_results(
            tiled_queries.groupBy(tile_key)
            .cogroup(tiled_rows.groupBy(tile_key))
            .applyInArrow(rerank, vx.SCORED_LISTS_SCHEMA),
            k,
        )

    def recall_by_probes(self, queries: DataFrame, k: int) -> np.ndarray:
        """Return recall@k for 1, 2, 3... probes, measured on a sample of queries against brute-force search."""
        valid_queries = _filter_valid_vectors(queries, len(self.router.top.weights))
        n_samples = self.params.audit_queries
        # Pre-filter by hash so that each task does not contribute a full ``n_samples`` rows to the limit.
        id_hash = _uniform_id_hash(self.params.seed + 1)
        prefiltered = valid_queries.filter(
            id_hash * valid_queries.count() < 2 * n_samples + 100
        )
        sample = prefiltered.orderBy(id_hash, "vec_id").limit(n_samples).toArrow()

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from vx.to_scored_lists(
                    _search_rows(sample, pa.table(batch), k)
                ).to_batches()

        exact_top_k = _explode_ranked_results(
            self.rows.mapInArrow(brute_force_search, vx.SCORED_LISTS_SCHEMA), k
        )
        # Safe to broadcast and collect: at most ``audit_queries * k`` rows.
        ground_truth = (
            self.rows.join(F.broadcast(exact_top_k), "vec_id")
            .select("query_id", "part")
            .toArrow()
        )
        if not len(ground_truth):
            return np.ones(len(self.part_sizes))
        query_idx = ragged.find_indices(
            [ground_truth["query_id"].to_numpy()], [sample["vec_id"].to_numpy()]
        )
        ranks = (
            np.argsort(ranked).astype(np.int32)
            for ranked in _rank_partitions(self.router, sample["embedding"])
        )
        probe_ranks = np.vstack(list(ranks))[query_idx, ground_truth["part"].to_numpy()]
        return np.bincount(probe_ranks, minlength=len(self.part_sizes)).cumsum() / len(
            probe_ranks
        )

    def _visits(self, k: int, probes: int, parts_per_block: int) -> Column:
        """Return the partitions each query probes, grouped into one list per block."""
        router, part_sizes = self.router, self.part_sizes

        @F.arrow_udf("array<array<int>>")
        def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ranked in (
                ranked
                for vectors in batches
                for ranked in _rank_partitions(router, vectors)
            ):
                sizes = part_sizes[ranked]
                is_probed = (
                    (np.arange(len(part_sizes)) < probes)
                    | (sizes.cumsum(axis=1) - sizes <= k)
                ) & (sizes > 0)
                query_idx, part = np.nonzero(
                    np.take_along_axis(is_probed, np.argsort(ranked), axis=1)
                )
                block_keys, n_parts = np.unique(
                    query_idx * len(part_sizes) + part // parts_per_block,
                    return_counts=True,
                )
                n_blocks = np.bincount(
                    block_keys // len(part_sizes), minlength=len(ranked)
                )
                yield to_list_array(
                    to_list_array(part.astype(np.int32), n_parts), n_blocks
                )

        return route("embedding")


def build_index(
    vectors: DataFrame,
    params: SearchParams = SearchParams(),
    n_parts: int | None = None,
) -> LearnedIndex:
    """Build an index from the ``vec_id`` and ``embedding`` columns; other columns are ignored.

    A row is dropped if its ID is null, or its vector is null, zero, contains a null or non-finite component, or
    differs from the most common dimension. Rows are deduplicated by ID, keeping the lexicographically smallest
    vector. Searching an empty index returns no results.

    The index has about ``n_parts`` partitions, by default half the square root of the row count. The top-level router
    creates as many regions as its sample size supports, and a region large enough for several partitions is split by
    its own router. Every task receives all routers, which hold one vector per partition: 50,000 for ten billion rows.
    """
    lengths = vectors.filter(is_valid_vector("embedding")).select(
        F.size("embedding").alias("length")
    )
    dimension = lengths.agg(F.mode("length", deterministic=True)).first()[0] or 1
    rows = materialize_as_parquet(_filter_valid_vectors(vectors, dimension)).withColumn(
        "part", F.lit(0)
    )
    n_rows = max(rows.count(), 1)
    n_parts = n_parts or math.isqrt(n_rows) // 2

    def fit_level(partitioned: DataFrame, sizes: np.ndarray) -> dict[int, Router]:
        return _fit_routers(partitioned, sizes, sizes * n_parts // n_rows, params)

    single_part_router = Router(np.zeros((dimension, 1)), np.zeros(1))
    top_router = fit_level(rows, np.array([n_rows])).get(0, single_part_router)
    by_region = _assign_partitions(rows, RouterTree(top_router, {}))
    router = RouterTree(
        top_router,
        fit_level(
            by_region, _count_partition_rows(by_region, len(top_router.intercepts))
        ),
    )
    indexed = materialize_as_parquet(_assign_partitions(rows, router))
    return LearnedIndex(
        indexed, router, _count_partition_rows(indexed, router.fan_outs.sum()), params
    )


def _filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    valid = rows.filter(
        F.col("vec_id").isNotNull()
        & is_valid_vector("embedding")
        & (F.size("embedding") == dimension)
    )
    return valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _uniform_id_hash(seed: int) -> Column:
    """Hash ``vec_id`` to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vec_id"), 11) / 2.0**53


def _fit_routers(
    rows: DataFrame, sizes: np.ndarray, fan_outs: np.ndarray, params: SearchParams
) -> dict[int, Router]:
    """Fit a router for each ``part`` with a fan-out above one, in parallel, on a sample of its rows."""
    if fan_outs.max() < 2:
        return {}
    fractions = np.where(fan_outs > 1, params.sample_rows / np.maximum(sizes, 1), 0.0)
    hashed = rows.withColumn("draw", _uniform_id_hash(params.seed))
    sampled = hashed.filter(F.col("draw") < F.lit(fractions.tolist())[F.col("part")])

    def fit(sample: pa.Table) -> pa.Table:
        part = sample["part"][0].as_py()
        sample = sample.sort_by("draw")[: params.sample_rows]
        n_parts = max(
            1, min(int(fan_outs[part]), len(sample) // MIN_SAMPLES_PER_PARTITION)
        )
        router = fit_router(to_double_matrix(sample["embedding"]), n_parts, params.seed)
        return pa.table(
            {
                "part": [part],
                "weights": [router.weights.ravel()],
                "intercepts": [router.intercepts],
            }
        )

    by_part = sampled.repartition(
        get_compute_heavy_partitions(rows.sparkSession), "part"
    ).groupBy("part")
    fitted = by_part.applyInArrow(
        fit, "part long, weights array<double>, intercepts array<double>"
    ).toArrow()
    return {
        int(part): Router(weights.reshape(-1, len(intercepts)), intercepts)
        for part, weights, intercepts in zip(
            *(column.to_numpy() for column in fitted.columns)
        )
    }


def _assign_partitions(rows: DataFrame, router: RouterTree) -> DataFrame:
    @F.arrow_udf("int")
    def predict_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.part_of(to_double_matrix(embeddings)), pa.int32())

    return rows.withColumn("part", predict_partition("embedding"))


def _count_partition_rows(rows: DataFrame, n_parts: int) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(n_parts)])


def _rank_partitions(
    router: RouterTree, vectors: ragged.ArrowColumn
) -> Iterator[np.ndarray]:
    """Yield each vector's ranked partitions, in batches to bound memory use."""
    for batch_slice in ragged.batches(
        np.full(len(vectors), router.fan_outs.sum()), _ROUTING_CELLS
    ):
        yield router.ranked_parts(to_double_matrix(vectors[batch_slice]))


def _search_partitions(queries: pa.Table, rows: pa.Table, k: int) -> vx.Candidates:
    """Return each query's top ``k`` candidates among the ``rows`` in the partitions it probes (``parts``)."""
    query_idx = segment_ids(ragged.list_lengths(queries["parts"]))
    probed_parts = ragged.values(queries["parts"])
    row_parts = rows["part"].to_numpy()
    candidates = [
        _search_rows(
            queries.take(query_idx[probed_parts == part]),
            rows.filter(row_parts == part),
            k,
        )
        for part in np.intersect1d(probed_parts, row_parts)
    ]
    return _top_k_candidates(vx.concat_candidates(candidates), k)


def _search_rows(queries: pa.Table, rows: pa.Table, k: int) -> vx.Candidates:
    """Return each query's exact top ``k`` candidates among ``rows``, excluding self-matches."""
    candidates = []
    if len(queries) and len(rows):
        rows = rows.sort_by("vec_id")
        vec_ids = rows["vec_id"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        # Matrix multiplication may round identical rows differently, so score each distinct vector once.
        unique_vectors, inverse = np.unique(
            to_double_matrix(rows["embedding"]), axis=0, return_inverse=True
        )
        query_matrix = to_double_matrix(queries["embedding"])
        for start in range(0, len(queries), SCORING_ROWS):
            batch = query_matrix[start : start + SCORING_ROWS]
            query_idx, row_idx = _top_k_per_row(
                (batch @ unique_vectors.T).take(inverse, axis=1),
                min(k + 1, len(vec_ids)),
            )
            # Recompute with a fixed summation order so that a pair's score does not depend on its tile.
            scores = (batch[query_idx] * unique_vectors[inverse[row_idx]]).sum(axis=1)
            not_self = query_ids[start + query_idx] != vec_ids[row_idx]
            candidates.append(
                (
                    query_ids[start + query_idx][not_self],
                    vec_ids[row_idx][not_self],
                    scores[not_self],
                )
            )
    return _top_k_candidates(vx.concat_candidates(candidates), k)


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, breaking ties by lowest column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > kth_score
    tied = scores == kth_score
    return np.nonzero(
        above
        | tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )


def _top_k_candidates(candidates: vx.Candidates, k: int) -> vx.Candidates:
    query_ids, vec_ids, scores = candidates
    order = np.lexsort([vec_ids, -scores, query_ids])
    top_idx = order[vx.positions_within_groups(query_ids[order]) < k]
    return query_ids[top_idx], vec_ids[top_idx], scores[top_idx]


def _explode_ranked_results(candidate_lists: DataFrame, k: int) -> DataFrame:
    merged = vx.merge_lists(
        candidate_lists, lambda candidates: _top_k_candidates(candidates, k)
    )
    exploded = merged.selectExpr("node", "posexplode(arrays_zip(neighbors, scores))")
    return exploded.selectExpr(
        "node AS query_id",
        "pos + 1 AS rank",
        "col.neighbors AS vec_id",
        "col.scores AS score",
    )
