"""Top-k dot-product search that scores each query against only a small subset of the catalogue."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.functions import ragged
from tastetrail.functions.ranking import SCORE_DECIMALS, SCORE_STEP, score_desc_order
from tastetrail.functions.vectors import dot, unit_vector
from tastetrail.operators.clustering import UNLIMITED_ITERATIONS
from tastetrail.operators.factor_model import FactorModel
from tastetrail.operators.ordering import add_row_index
from tastetrail.operators.skew import (
    cut_into_tiles,
    skew_safe_lookup_join,
    top_k_per_key,
)
from tastetrail.workspace import materialize, materialize_as_parquet

# Number of items in the first tier of a recommendation search, and the growth factor between tiers.
FIRST_TIER_ITEMS, TIER_GROWTH = 4096, 4
# Target items per cluster in a similarity search, and the k-means convergence tolerance on unit vectors.
CLUSTER_ITEMS, CENTRE_TOLERANCE = 1024, 0.01
# Number of sampled items whose exact neighbours are computed by brute force to measure recall.
AUDIT_ITEMS = 256
# Default limit on the average number of vectors per tile side, and the maximum limit for large searches.
PIECE_VECTORS, MAX_PIECE_VECTORS = 4096, 1 << 17
_TILES_PER_CORE = 8
# Scores computed per batch; sized to fit in the CPU cache.
_BATCH_SCORES = 1 << 17
NO_FLOOR = float("-inf")


def recommend_top_unrated(
    model: FactorModel,
    rated: DataFrame,
    k: int,
    min_recall: float = 1.0,
    first_tier: int = FIRST_TIER_ITEMS,
) -> DataFrame:
    """Return each user's top ``k`` items not in ``rated``, as ``(user_id, place, item_id, score)``.

    A score is bounded by the product of the two vector norms (Teflioudi, Gemulla and Mykytiuk 2015). Items
    are therefore searched in growing tiers by descending norm, and a user is pruned as soon as no remaining item
    could enter their top ``k``. With ``min_recall`` below 1, the search stops once that fraction of all result
    rows is guaranteed correct, which skips the largest tiers.
    """
    norm = F.sqrt(dot("features", "features", model.params.rank))
    ranked = add_row_index(
        model.items.select("item_id", "features", (-norm).alias("key")),
        ["key", "item_id"],
        "rank",
    )
    items = ranked.withColumn(
        "cell", F.expr(f"int(ceil(log({TIER_GROWTH}, rank div {first_tier} + 1)))")
    )
    tier_stats = items.groupBy("cell").agg(
        (-F.min("key")).alias("longest"), F.count("*").alias("n_items")
    )
    stats_by_tier = {row.cell: row for row in tier_stats.collect()}
    rated = rated.select("user_id", "item_id")
    active_users = model.users.select(
        "user_id", "features", norm.alias("length"), F.lit(NO_FLOOR).alias("floor")
    )
    users = active_users.drop("floor")
    top_k = rated.selectExpr("*", "double(0) AS score", "0 AS place").limit(0)
    tiers = sorted(stats_by_tier)
    rated = materialize_as_parquet(
        skew_safe_lookup_join(rated, items.select("item_id", "cell"), "item_id")
    )
    for tier, next_tier in zip(tiers, [*tiers[1:], None]):
        tier_items = items.filter(f"cell = {tier}")
        tier_rated = rated.filter(f"cell = {tier}").drop("cell")
        # Fetch one extra candidate per rated item, so an anti join can remove them however many a user has.
        probes = active_users.join(
            tier_rated.groupBy("user_id").count(), "user_id", "left"
        ).selectExpr(
            f"{tier} AS cell",
            "user_id AS query_id",
            "features",
            "floor",
            f"{k} + coalesce(count, 0) AS depth",
        )
        probes = materialize(probes)
        tile_size = _choose_tile_size(
            probes.count() * stats_by_tier[tier].n_items, rated.sparkSession
        )
        candidates = search_cells(probes, tier_items, tile_size).withColumnRenamed(
            "query_id", "user_id"
        )
        candidates = candidates.join(
            tier_rated, ["user_id", "item_id"], "left_anti"
        ).unionByName(top_k.drop("place"))
        top_k = materialize(
            top_k_per_key(
                candidates, ["user_id"], score_desc_order("score", "item_id"), k
            )
        )
        if next_tier is None:
            break
        progress = _summarize_search_progress(
            users, top_k, k, stats_by_tier[next_tier].longest
        )
        totals = progress.selectExpr(
            "sum(listed)", "sum(proven)", f"count_if(listed < {k})"
        )
        n_listed, n_proven, n_incomplete = totals.first()
        if not n_incomplete and (n_proven or 0) >= min_recall * (n_listed or 0):
            break
        active_users = progress.filter(f"proven < {k}")
    return top_k.select("user_id", "place", "item_id", "score")


def find_similar_items(
    items: DataFrame,
    rank: int,
    k: int,
    seed: int = 0,
    cluster_items: int = CLUSTER_ITEMS,
    min_recall: float = 0.97,
) -> DataFrame:
    """Return each item's ``k`` approximate nearest neighbours by cosine, as ``(item_id, similar_id, cosine)``.

    Vectors are normalised and clustered. Each item searches its own cluster first, then probes as many of the next
    nearest clusters as a measured recall of ``min_recall`` requires, keeping only matches that improve its top ``k``.
    """
    normalized = materialize(
        items.select("item_id", unit_vector("features", rank).alias("features"))
    )
    centroids = _fit_centroids(normalized, rank, seed, cluster_items)
    clustered = materialize(
        _with_nearest_clusters(
            normalized,
            centroids,
            _estimate_n_probes(normalized, centroids, k, seed, min_recall),
        )
    )
    indexed_items = clustered.selectExpr("cells[0] AS cell", "item_id", "features")
    queries = clustered.selectExpr(
        "item_id AS query_id", "features", "cells", "n_cells", f"{k + 1} AS depth"
    )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_k_per_key(
            candidates.filter("query_id != item_id"),
            ["query_id"],
            [F.desc("score"), "item_id"],
            k,
        )

    own_cluster_probes = queries.withColumns(
        {"cell": F.expr("cells[0]"), "floor": F.lit(NO_FLOOR)}
    )
    first_pass = materialize(
        select_top_k(search_cells(own_cluster_probes, indexed_items))
    )
    # An item with fewer than k neighbours in its own cluster probes all other clusters.
    other_clusters_expr = (
        "array_remove(if(floor IS NULL, sequence(0, n_cells - 1), cells), cells[0])"
    )
    other_cluster_probes = (
        queries.join(
            first_pass.filter(f"place = {k}").selectExpr("query_id", "score AS floor"),
            "query_id",
            "left",
        )
        .withColumn("cell", F.explode(F.expr(other_clusters_expr)))
        .fillna({"floor": NO_FLOOR})
    )
    top_k = select_top_k(
        search_cells(other_cluster_probes, indexed_items).unionByName(
            first_pass.drop("place")
        )
    )
    return top_k.selectExpr(
        "query_id AS item_id", "item_id AS similar_id", "score AS cosine"
    )


def search_cells(
    probes: DataFrame, items: DataFrame, tile_size: int = PIECE_VECTORS
) -> DataFrame:
    """Search each probe's ``cell`` and return the matches as ``(query_id, item_id, score)``.

    The result includes at least the top ``depth`` items among those that score ``floor`` or higher.
    """
    probes = probes.select("cell", "query_id", "features", "floor", "depth")
    probes, items, tile_keys = cut_into_tiles(
        probes, items.select("cell", "item_id", "features"), "cell", tile_size
    )
    return (
        probes.groupBy(*tile_keys)
        .cogroup(items.groupBy(*tile_keys))
        .applyInArrow(_search_tile, "query_id bigint, item_id bigint, score double")
    )


def _choose_tile_size(n_scores: int, spark: SparkSession) -> int:
    """Return the largest tile side that keeps all cores busy.

    Larger tiles are cheaper because each vector is replicated once per block of the other side.
    """
    n_tiles = _TILES_PER_CORE * spark.sparkContext.defaultParallelism
    return min(max(math.isqrt(n_scores // n_tiles), PIECE_VECTORS), MAX_PIECE_VECTORS)


def _search_tile(probes: pa.Table, items: pa.Table) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "item_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_batches(
        _iter_tile_matches(probes, items, schema) if len(probes) and len(items) else [],
        schema,
    )


def _iter_tile_matches(
    probes: pa.Table, items: pa.Table, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    n_blocks = max(round(len(items) / PIECE_VECTORS), 1)
    id_blocks = np.array_split(items["item_id"].to_numpy(), n_blocks)
    blocks = [
        np.ascontiguousarray(part.T)
        for part in np.array_split(ragged.to_matrix(items["features"]), n_blocks)
    ]
    for batch in probes.sort_by("depth").to_batches(
        max(_BATCH_SCORES // len(id_blocks[0]), 1)
    ):
        queries = ragged.to_matrix(batch["features"])
        depths = batch["depth"].to_numpy()
        floors = batch["floor"].to_numpy().copy()
        matches = []
        for item_ids, vectors in zip(id_blocks, blocks):
            scores = queries @ vectors
            unbounded = floors == NO_FLOOR
            kth = len(item_ids) - depths[-1]
            if kth >= 0 and unbounded.any():
                floors[unbounded] = np.partition(scores[unbounded], kth)[:, kth]
            rows, columns = np.divmod(
                np.flatnonzero(scores >= floors[:, None] - SCORE_STEP), len(item_ids)
            )
            matches.append((rows, item_ids[columns], scores[rows, columns]))
        rows, item_ids, scores = map(np.concatenate, zip(*matches))
        order = np.lexsort([item_ids, -scores.round(SCORE_DECIMALS), rows])
        sorted_rows = rows[order]
        top_idx = order[
            np.arange(len(sorted_rows)) - np.searchsorted(sorted_rows, sorted_rows)
            < depths[sorted_rows]
        ]
        yield pa.record_batch(
            [batch["query_id"].take(rows[top_idx]), item_ids[top_idx], scores[top_idx]],
            schema=schema,
        )


def _summarize_search_progress(
    users: DataFrame, best: DataFrame, k: int, max_remaining_norm: float
) -> DataFrame:
    """Add each user's result count (``listed``), count of final results (``proven``) and score to beat (``floor``)."""
    user_scores = best.groupBy("user_id").agg(F.collect_list("score").alias("scores"))
    scores = F.coalesce("scores", F.array())
    upper_bound = F.col("length") * max_remaining_norm + 2 * SCORE_STEP
    return users.join(user_scores, "user_id", "left").select(
        *users.columns,
        F.size(scores).alias("listed"),
        F.size(F.filter(scores, lambda score: score > upper_bound)).alias("proven"),
        F.when(F.size(scores) == k, F.array_min(scores))
        .otherwise(NO_FLOOR)
        .alias("floor"),
    )


def _fit_centroids(
    normalized: DataFrame, rank: int, seed: int, cluster_items: int
) -> np.ndarray:
    """Fit k-means centroids on all vectors.

    Every item is compared with every centroid, so more than ``4 * sqrt(n_items)`` clusters would cost more than they
    save. That cap also limits the centroids, which every task holds, to 40 MB for ten billion items of rank 12.
    """
    n_items = normalized.count()
    n_clusters = min(n_items // cluster_items, 4 * math.isqrt(n_items))
    if n_clusters < 2:
        return np.zeros((1, rank))
    kmeans = KMeans(
        k=n_clusters,
        initMode="random",
        maxIter=UNLIMITED_ITERATIONS,
        tol=CENTRE_TOLERANCE,
        seed=seed,
    )
    return np.array(
        kmeans.fit(
            normalized.select(array_to_vector("features").alias("features"))
        ).clusterCenters()
    )


def _estimate_n_probes(
    normalized: DataFrame, centroids: np.ndarray, k: int, seed: int, min_recall: float
) -> int:
    """Return the minimum number of nearest clusters to probe to reach ``min_recall`` on a sample of items."""
    if len(centroids) == 1:
        return 1
    nonzero = normalized.filter("exists(features, x -> x != 0)").withColumnRenamed(
        "item_id", "query_id"
    )
    sample = nonzero.orderBy(F.xxhash64(F.lit(seed), "query_id")).limit(AUDIT_ITEMS)
    queries = materialize(_with_nearest_clusters(sample, centroids, len(centroids)))
    probes = queries.withColumns(
        {"cell": F.lit(0), "floor": F.lit(NO_FLOOR), "depth": F.lit(k + 1)}
    )
    candidates = search_cells(probes, normalized.withColumn("cell", F.lit(0))).filter(
        "query_id != item_id"
    )
    ground_truth = top_k_per_key(
        candidates, ["query_id"], [F.desc("score"), "item_id"], k
    ).join(normalized, "item_id")
    neighbor_clusters = _with_nearest_clusters(ground_truth, centroids, 1).selectExpr(
        "query_id", "cells[0] AS home"
    )
    n_probes_expr = f"percentile_disc({min_recall}) WITHIN GROUP (ORDER BY array_position(cells, home))"
    return int(
        neighbor_clusters.join(queries, "query_id").selectExpr(n_probes_expr).first()[0]
        or 1
    )


def _with_nearest_clusters(
    normalized: DataFrame, centroids: np.ndarray, n_probes: int
) -> DataFrame:
    """Add ``cells``, the ``n_probes`` nearest clusters ordered by distance, and ``n_cells``, the cluster count."""

    @F.arrow_udf("array<int>")
    def nearest_clusters(features: pa.Array) -> pa.Array:
        vectors = ragged.to_matrix(features)
        half_sq_norms = (centroids**2).sum(axis=1) / 2
        chunks = np.array_split(
            vectors, math.ceil(len(vectors) * len(centroids) / _BATCH_SCORES)
        )
        nearest = [
            np.argsort(half_sq_norms - chunk @ centroids.T)[:, :n_probes].astype(
                np.int32
            )
            for chunk in chunks
        ]
        return ragged.from_matrix(np.vstack(nearest))

    return normalized.withColumns(
        {"cells": nearest_clusters("features"), "n_cells": F.lit(len(centroids))}
    )
