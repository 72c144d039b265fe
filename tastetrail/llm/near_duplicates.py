"""Cluster near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification.

Two texts share an edge if their signatures match in a whole band and in enough positions overall, and the exact
probability Jaccard similarity of their weighted shingles meets the threshold. Clusters are the connected components
of this graph. Bucket sizes are not capped, and candidate pairs are never materialized:

1. Identical texts are deduplicated into one node, so a group of exact copies costs the same as a single text.
2. LSH buckets with the same minimum node are merged (column ``pool``), since near duplicates collide in many bands.
3. Buckets are split into stripes of bounded size. A task compares the texts in a stripe, skips pairs that it has
   already connected, and returns only the edges that merge two clusters.
4. In a multi-stripe bucket, texts outside the largest cluster are *unmatched* (column ``stray``). A bucket with many
   of them, such as pages from one template, is split by ``rare_shingles``, and the sub-buckets go through step 3.
5. The remaining unmatched texts are compared with all other texts in their bucket, in tiles of bounded size.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.hashing import hash_bucket
from tastetrail.llm import texts as tx
from tastetrail.llm.probminhash import (
    CHECKSUM_BYTES,
    pack_bands,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
    weighted_shingles,
)
from tastetrail.llm.rare_shingles import split_buckets
from tastetrail.llm.tables import wrap_rows_in_struct
from tastetrail.operators.graph import label_components_by_min_node
from tastetrail.operators.skew import broadcast_if_small, skew_safe_lookup_join
from tastetrail.workspace import materialize_as_parquet, get_compute_heavy_partitions

# This many failed verifications per text cost about as much as computing upper bounds for all pairs in a tile.
_FAILURES_PER_TEXT = 2
_MEMBER = ["pool", "node", "label", "leads", "n_bytes", "signature"]


@dataclass(frozen=True)
class NearDuplicateParams:
    """Similarity settings and per-task size limits for near-duplicate detection.

    32 bands of 7 positions detect a pair at similarity 0.8 with probability 0.9994, and one at 0.85 with 0.999996.
    ``stripe_texts`` and ``stripe_bytes`` are averages. Splitting buckets pays off once the unmatched texts of any
    bucket fill more than ``stray_stripes`` stripes. These three settings affect the cost but not the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 7
    seed: int = 0
    stripe_texts: int = 512
    stripe_bytes: int = 4 << 20
    stray_stripes: int = 8

    @property
    def signature_size(self) -> int:
        """Number of positions in a signature."""
        return self.bands * self.band_size

    @property
    def band_bytes(self) -> int:
        """Stored size of a band in bytes, including its checksum."""
        return self.band_size + CHECKSUM_BYTES

    @property
    def min_agreement(self) -> float:
        """Matching positions required to verify a pair: five standard deviations below the mean at the threshold."""
        expected = self.signature_size * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))


def cluster_near_duplicates(
    docs: DataFrame, params: NearDuplicateParams = NearDuplicateParams()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (its cluster's minimum id), ``class_size`` in rows, and ``kept``.

    One document per cluster is marked ``kept``: the one with the lowest id (nulls last), with ties broken by the
    lowest fingerprint. Texts are shingled without truncation. A null text is treated as empty, and a text without
    words matches only its exact copies. Rows with the same id and text are reported once. Empty input gives empty
    output, and other columns are ignored.
    """
    return _build_clusters(docs, params).distinct().drop("fingerprint")


def drop_near_duplicates(
    docs: DataFrame, params: NearDuplicateParams = NearDuplicateParams()
) -> DataFrame:
    """Return exactly one row, with all columns, per cluster of :func:`cluster_near_duplicates`: the ``kept`` one.

    Duplicates are removed by an anti-join, which shuffles no text as long as their keys are few enough to broadcast.
    """
    duplicates = _build_clusters(docs, params).filter("class_size > 1")
    key_counts = materialize_as_parquet(
        duplicates.groupBy(
            F.struct("doc_id", "fingerprint").alias("key"), "kept"
        ).count()
    )
    rows = wrap_rows_in_struct(docs, key=_join_key())
    deduplicated = rows.join(
        broadcast_if_small(key_counts.filter("NOT kept OR count > 1")),
        "key",
        "left_anti",
    )
    if not (repeated_keys := key_counts.filter("kept AND count > 1")).isEmpty():
        deduplicated = deduplicated.union(
            rows.join(
                broadcast_if_small(repeated_keys), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _fingerprint() -> Column:
    return F.unhex(F.substring(F.sha2(tx.sanitize_text("text"), 256), 1, 32))


def _join_key() -> Column:
    """Build the row join key. Including ``doc_id`` avoids skew by spreading the copies of a text across tasks."""
    return F.struct("doc_id", _fingerprint().alias("fingerprint"))


def _signature(params: NearDuplicateParams) -> Column:
    """Compute the packed signature of ``text``, which is empty if the text has no words."""

    def compute_packed_signatures(texts: pa.Array) -> pa.Array:
        shingles = weighted_shingles(texts, params.shingle_words)
        signatures = compute_signatures(shingles, params.signature_size, params.seed)[
            shingles.sizes > 0
        ]
        offsets = tx.sizes_to_offsets(
            (shingles.sizes > 0) * params.bands * params.band_bytes
        )
        return tx.split_at_offsets(
            pack_bands(signatures, params.band_size).ravel(), offsets
        ).cast(pa.binary())

    return tx.map_texts("text", lambda: compute_packed_signatures, "binary")


def _build_clusters(docs: DataFrame, params: NearDuplicateParams) -> DataFrame:
    n_bytes = F.octet_length(tx.sanitize_text("text"))
    signatures = docs.select("doc_id", _fingerprint(), n_bytes, _signature(params))
    signatures = materialize_as_parquet(
        signatures.toDF("doc_id", "fingerprint", "n_bytes", "signature")
    )
    distinct_texts = signatures.groupBy("fingerprint", "n_bytes", "signature").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("n_rows")
    )
    # Node ids are arbitrary but stable once materialized; results do not depend on them.
    nodes = materialize_as_parquet(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )

    labels = _label_near_duplicates(docs, nodes, params)
    labelled = nodes.select("node", "fingerprint", "least_id", "n_rows").join(
        labels, "node", "left"
    )
    sort_key = F.struct(F.isnull("least_id").alias("no_id"), "least_id", "fingerprint")
    by_label = labelled.filter("label IS NOT NULL").groupBy("label")
    clusters = by_label.agg(
        F.min(sort_key).alias("first"), F.sum("n_rows").alias("class_size")
    )
    text_clusters = skew_safe_lookup_join(
        labelled.withColumn("label", F.coalesce("label", "node")),
        clusters,
        "label",
        "left",
    ).select(
        "fingerprint",
        F.coalesce("first", sort_key).alias("first"),
        F.coalesce("class_size", "n_rows").alias("class_size"),
    )
    return skew_safe_lookup_join(
        signatures.select("doc_id", "fingerprint"), text_clusters, "fingerprint"
    ).selectExpr(
        "doc_id",
        "first.least_id AS class_id",
        "class_size",
        "doc_id <=> first.least_id AND fingerprint = first.fingerprint AS kept",
        "fingerprint",
    )


def _label_near_duplicates(
    docs: DataFrame, nodes: DataFrame, params: NearDuplicateParams
) -> DataFrame:
    """Return ``(node, label)`` for each node that has a near duplicate."""
    members = materialize_as_parquet(_assign_lsh_buckets(nodes, params))
    candidate_keys = broadcast_if_small(
        materialize_as_parquet(members.select("key", "node").distinct())
    )
    texts = docs.select(
        _join_key().alias("key"), tx.sanitize_text("text").alias("text")
    ).join(candidate_keys, "key")
    texts = materialize_as_parquet(
        texts.select("node", "text").dropDuplicates(["node"])
    )

    def update_labels(labels: DataFrame, tiles: DataFrame) -> DataFrame:
        known_edges = labels.selectExpr("node", "label AS other")
        return label_components_by_min_node(
            _verify(tiles, texts, params).unionByName(known_edges)
        )

    large_buckets = _find_large_buckets(members, params)
    labels = label_components_by_min_node(
        _verify(_build_stripe_tiles(members, large_buckets), texts, params)
    )
    if large_buckets.isEmpty():
        return labels
    flagged_members = _flag_unmatched_members(
        members.join(large_buckets, "pool", "left_semi"), labels, params
    )
    if not flagged_members.filter(F.col("n_stray") > params.stray_stripes).isEmpty():
        unsplit, to_split = (
            flagged_members.filter(condition).select(_MEMBER)
            for condition in ("n_stray = 1", "n_stray > 1")
        )
        sub_buckets = split_buckets(
            to_split, texts, params.shingle_words, params.threshold
        )
        large_buckets = _find_large_buckets(sub_buckets, params)
        labels = update_labels(labels, _build_stripe_tiles(sub_buckets, large_buckets))
        flagged_members = _flag_unmatched_members(
            unsplit.unionByName(sub_buckets.join(large_buckets, "pool", "left_semi")),
            labels,
            params,
        )
    return update_labels(labels, _build_unmatched_tiles(flagged_members))


def _assign_lsh_buckets(nodes: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """Return one row per node and merged bucket (``pool``). Any two nodes that match in a band share a bucket."""
    band_bytes = params.band_bytes
    band_hashes = ", ".join(
        f"xxhash64({n}, substring(signature, {n * band_bytes + 1}, {band_bytes}))"
        for n in range(params.bands)
    )
    postings = nodes.filter("length(signature) > 0").selectExpr(
        "node", f"explode(array({band_hashes})) AS bucket"
    )
    shared_buckets = (
        postings.groupBy("bucket")
        .agg(F.min("node").alias("pool"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    members = (
        skew_safe_lookup_join(postings, shared_buckets.drop("n"), "bucket")
        .select("pool", "node")
        .distinct()
    )
    enriched = members.join(nodes, "node").selectExpr(
        "*", "node AS label", "node = pool AS leads"
    )
    return enriched.selectExpr(
        *_MEMBER, "struct(least_id AS doc_id, fingerprint) AS key"
    )


def _count_stripes(condition: Column, params: NearDuplicateParams) -> Column:
    """Build an aggregate expression for the number of stripes needed by the members that satisfy ``condition``."""
    load = F.least(
        F.greatest(
            F.lit(1 / params.stripe_texts), F.col("n_bytes") / params.stripe_bytes
        ),
        F.lit(1.0),
    )
    return F.ceil(
        F.sum(F.when(condition, load).otherwise(0).cast("decimal(18, 9)"))
    ).cast("int")


def _find_large_buckets(members: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """Materialize ``(pool, n_stripes)`` for each bucket that needs more than one stripe."""
    stripe_counts = members.groupBy("pool").agg(
        _count_stripes(F.lit(True), params).alias("n_stripes")
    )
    return materialize_as_parquet(stripe_counts.filter("n_stripes > 1"))


def _build_stripe_tiles(members: DataFrame, large_buckets: DataFrame) -> DataFrame:
    """Build one tile per stripe. A bucket's leader is replicated to all stripes to connect its duplicates across them."""
    with_stripe_counts = skew_safe_lookup_join(
        members, large_buckets, "pool", "left"
    ).fillna(1, ["n_stripes"])
    own_stripe = F.array(hash_bucket(F.col("n_stripes"), "pool", "node"))
    stripes = F.when(F.col("leads"), F.expr("sequence(0, n_stripes - 1)")).otherwise(
        own_stripe
    )
    return with_stripe_counts.withColumn("tile", F.explode(stripes)).selectExpr(
        "*", "true AS asks", "true AS answers"
    )


def _flag_unmatched_members(
    members: DataFrame, labels: DataFrame, params: NearDuplicateParams
) -> DataFrame:
    """Relabel members and flag those outside their bucket's largest cluster as ``stray``.

    Only buckets with unmatched members are returned. ``n_stray`` and ``n_settled`` are the numbers of stripes needed
    for a bucket's unmatched and matched members.
    """
    relabelled = skew_safe_lookup_join(
        members.drop("label"), labels, "node", "left"
    ).withColumn("label", F.coalesce("label", "node"))
    members = materialize_as_parquet(relabelled.select(_MEMBER))
    cluster_sizes = members.groupBy("pool", "label").count()
    largest_clusters = cluster_sizes.groupBy("pool").agg(
        F.expr("max(struct(count, label)).label AS largest")
    )
    flagged = skew_safe_lookup_join(
        members, materialize_as_parquet(largest_clusters), "pool"
    ).withColumn("stray", F.expr("label != largest"))
    stripe_counts = flagged.groupBy("pool").agg(
        _count_stripes(F.col("stray"), params).alias("n_stray"),
        _count_stripes(~F.col("stray"), params).alias("n_settled"),
    )
    return skew_safe_lookup_join(
        flagged, materialize_as_parquet(stripe_counts.filter("n_stray > 0")), "pool"
    )


def _build_unmatched_tiles(flagged_members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair in a bucket with at least one unmatched member.

    Unmatched members fill the first stripes. Each tile pairs one of those stripes with itself or a later stripe.
    """
    stripe = F.when(F.col("stray"), hash_bucket(F.col("n_stray"), "node")).otherwise(
        F.col("n_stray") + hash_bucket(F.col("n_settled"), "node")
    )
    return (
        flagged_members.withColumn("stripe", stripe)
        .withColumn(
            "partner",
            F.expr("explode(sequence(0, n_stray + if(stray, n_settled, 0) - 1))"),
        )
        .selectExpr(
            "*",
            "shiftleft(bigint(least(stripe, partner)), 32) + greatest(stripe, partner) AS tile",
            "stripe <= partner AS asks",
            "stripe >= partner AS answers",
        )
    )


def _verify(
    tiles: DataFrame, texts: DataFrame, params: NearDuplicateParams
) -> DataFrame:
    """Compare each tile's query rows (``asks``) with its candidate rows (``answers``).

    Returns spanning edges ``(node, other)`` that give the same connected components as all similar pairs would.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = tile["node"].to_numpy()[
            np.array(_find_spanning_edges(tile, params), np.intp).reshape(-1, 2)
        ]
        return pa.table({"node": edges[:, 0], "other": edges[:, 1]})

    rows = tiles.select(
        "pool", "tile", "node", "label", "asks", "answers", "signature"
    ).join(texts, "node")
    repartitioned = rows.repartition(
        get_compute_heavy_partitions(tiles.sparkSession), "pool", "tile"
    )
    return repartitioned.groupBy("pool", "tile").applyInArrow(
        verify_tile, "node bigint, other bigint"
    )


def _find_spanning_edges(
    tile: pa.Table, params: NearDuplicateParams
) -> list[tuple[int, int]]:
    """Return the tile's edges as row index pairs. Shingling is deferred until a pair passes the signature filter."""
    bands = tx.to_byte_buffer(tile["signature"].combine_chunks())[0].reshape(
        len(tile), params.bands, -1
    )
    signatures = bands[:, :, : params.band_size].reshape(len(tile), -1)
    labels = tile["label"].to_numpy().copy()
    is_pending = tile["answers"].to_numpy().copy()
    get_shingles = cache(
        lambda: weighted_shingles(tile["text"].combine_chunks(), params.shingle_words)
    )
    get_shingles_by_text = cache(lambda: get_shingles().split())
    # Allow for floating-point error so that a similarity exactly at the threshold still matches.
    min_similarity = params.threshold - 1e-9
    may_match = np.ones((len(tile), 1), bool)
    edges = []
    n_failed = 0
    for query in np.flatnonzero(tile["asks"].to_numpy()):
        is_pending[query] = False
        others = np.flatnonzero(
            is_pending & may_match[query] & (labels != labels[query])
        )
        candidates = others[
            (signatures[others] == signatures[query]).sum(axis=1, dtype=np.int32)
            >= params.min_agreement
        ]
        for candidate in candidates[
            (bands[candidates] == bands[query]).all(axis=2).any(axis=1)
        ]:
            if labels[candidate] == labels[query]:
                continue
            if (
                probability_jaccard(
                    get_shingles_by_text()[query], get_shingles_by_text()[candidate]
                )
                >= min_similarity
            ):
                labels[labels == labels[candidate]] = labels[query]
                edges.append((query, candidate))
            elif (n_failed := n_failed + 1) == _FAILURES_PER_TEXT * len(tile):
                # Pages from one template often fall just below the threshold. Upper bounds prune most such pairs at once.
                may_match = similarity_upper_bounds(get_shingles()) >= min_similarity
    return edges
