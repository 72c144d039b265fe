"""Item-based and content-based rating prediction from a user's own ratings of similar movies."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions import ragged, text
from tastetrail.operators.catalog import tag_counts
from tastetrail.operators.skew import (
    many_to_many_skew_join,
    skew_safe_lookup_join,
    route_to_blocks,
)
from tastetrail.workspace import (
    repartition_by_block,
    materialize,
    materialize_as_parquet,
    get_compute_heavy_partitions,
)

# Tolerance below which norms and cosines are treated as floating-point noise.
NEGLIGIBLE = 1e-6
# Upper bound on the average number of movie pairs per block. A movie with more pairs is not processed in a single task.
BLOCK_PAIRS = 1_000_000
_CELL = ["user_id", "item_id"]


def predict_item_based(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``n_similar`` and ``prediction`` (the user's mean rating, weighted by adjusted cosine) to distinct requests.

    A movie's vector holds its ratings, centered on each rater's mean. Two movies are compared only if they share a rater
    and at least one is requested. Movies with common raters tend to share a block, which receives each user's history
    once, so their pairs are not shuffled. Movies too popular for one block use a tiled skew join instead.
    """
    users = materialize_as_parquet(
        cells.groupBy("user_id").agg(
            F.avg("rating").alias("mean"), F.count("*").alias("size")
        )
    )
    deviations = (
        skew_safe_lookup_join(cells, users, "user_id")
        .selectExpr(*_CELL, "rating - mean AS weight")
        .filter("weight != 0")
    )
    unit_vectors = materialize(_normalize_vectors(deviations, NEGLIGIBLE))
    # Each movie needs the histories of both its raters and its requesting users. Requests are marked by a zero weight.
    edges = unit_vectors.unionByName(requests.selectExpr(*_CELL, "0D AS weight"))
    item_workloads = (
        skew_safe_lookup_join(edges, users, "user_id")
        .groupBy("item_id")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("min(xxhash64(user_id)) AS anchor"),
            F.expr("bool_or(weight = 0) AS asked"),
        )
    )
    routes, n_blocks, hot_items = route_to_blocks(
        item_workloads.filter("asked"), "item_id", BLOCK_PAIRS
    )
    # Users whose history exceeds the block limit must not be collected into one row. All of their movies are hot anyway.
    bounded_cells = skew_safe_lookup_join(
        cells, users.filter(F.col("size") > BLOCK_PAIRS), "user_id", "left_anti"
    )
    predictions = _predict_by_block(
        skew_safe_lookup_join(edges, routes, "item_id"),
        bounded_cells.join(unit_vectors, _CELL, "left"),
        n_blocks,
    )
    if hot_items is not None:
        predictions = predictions.unionByName(
            _predict_by_pair(
                skew_safe_lookup_join(requests, hot_items, "item_id", "left_semi"),
                cells,
                unit_vectors,
            )
        )
    return requests.join(predictions, _CELL, "left").fillna({"n_similar": 0})


def _predict_by_block(
    edges: DataFrame, weighted_cells: DataFrame, n_blocks: int
) -> DataFrame:
    user_edges = (
        edges.repartition(
            get_compute_heavy_partitions(edges.sparkSession), "block", "user_id"
        )
        .groupBy("block", "user_id")
        .agg(F.expr("collect_list(struct(item_id, weight)) AS ties"))
        .selectExpr(
            "block",
            "user_id",
            "ties.item_id AS tied_items",
            "ties.weight AS tied_weights",
        )
    )
    histories = (
        weighted_cells.repartition(
            get_compute_heavy_partitions(edges.sparkSession), "user_id"
        )
        .groupBy("user_id")
        .agg(
            F.expr(
                "collect_list(struct(item_id, double(rating) AS rating, nvl(weight, 0) AS weight)) AS cells"
            )
        )
        .selectExpr(
            "user_id",
            "cells.item_id AS items",
            "cells.rating AS ratings",
            "cells.weight AS weights",
        )
    )
    blocks = repartition_by_block(
        skew_safe_lookup_join(user_edges, histories, "user_id"), n_blocks
    ).groupBy("block")
    return blocks.applyInArrow(
        _predict_block,
        "user_id bigint, item_id bigint, n_similar bigint, prediction double",
    )


def _predict_block(users: pa.Table) -> pa.Table:
    """Predict one block's requests by pairing each user-item edge with every cell of that user.

    Pairs from rating edges are summed into cosine similarities, which pairs from request edges then look up.
    """
    user_indices = np.repeat(
        np.arange(len(users)), ragged.list_lengths(users["tied_items"])
    )
    edge_items = ragged.values(users["tied_items"])
    edge_weights = ragged.values(users["tied_weights"])
    sizes = ragged.list_lengths(users["items"])
    cell_indices = ragged.concat_ranges(
        ragged.start_offsets(sizes)[user_indices], sizes[user_indices]
    )
    edge_indices = np.repeat(np.arange(len(user_indices)), sizes[user_indices])
    item_ids, item_codes = np.unique(
        np.append(edge_items, ragged.values(users["items"])), return_inverse=True
    )
    pair_codes = (
        pa.array(
            item_codes[edge_indices] * len(item_ids)
            + item_codes[len(user_indices) + cell_indices]
        )
        .dictionary_encode()
        .indices.to_numpy()
    )
    cosines = np.bincount(
        pair_codes,
        edge_weights[edge_indices] * ragged.values(users["weights"])[cell_indices],
    )[pair_codes]
    neighbor_mask = (edge_weights == 0)[edge_indices] & (cosines > NEGLIGIBLE)
    request_edges, request_indices, n_similar = np.unique(
        edge_indices[neighbor_mask], return_inverse=True, return_counts=True
    )
    cosines = cosines[neighbor_mask]
    ratings = ragged.values(users["ratings"])[cell_indices[neighbor_mask]]
    return pa.table(
        {
            "user_id": users["user_id"]
            .take(user_indices[request_edges])
            .cast(pa.int64()),
            "item_id": edge_items[request_edges].astype(np.int64),
            "n_similar": n_similar,
            "prediction": np.bincount(request_indices, cosines * ratings)
            / np.bincount(request_indices, cosines),
        }
    )


def _predict_by_pair(
    requests: DataFrame, cells: DataFrame, unit_vectors: DataFrame
) -> DataFrame:
    requested_vectors = skew_safe_lookup_join(
        unit_vectors, requests.select("item_id").distinct(), "item_id", "left_semi"
    )
    similarities = (
        many_to_many_skew_join(
            materialize(requested_vectors),
            unit_vectors.selectExpr(
                "user_id", "item_id AS other_id", "weight AS other"
            ),
            "user_id",
        )
        .groupBy("item_id", "other_id")
        .agg(F.expr("sum(weight * other) AS similarity"))
        .filter(F.col("similarity") > NEGLIGIBLE)
    )
    user_ratings = many_to_many_skew_join(
        requests.select(_CELL),
        cells.selectExpr("user_id", "item_id AS other_id", "rating"),
        "user_id",
    )
    return (
        skew_safe_lookup_join(user_ratings, similarities, ["item_id", "other_id"])
        .groupBy(_CELL)
        .agg(
            F.count("*").alias("n_similar"),
            F.expr("sum(similarity * rating) / sum(similarity) AS prediction"),
        )
    )


def build_term_vectors(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return L2-normalised TF-IDF vectors of genres and tags as ``(item_id, term, weight)``.

    Term frequency is 1 for a genre and the number of tagging users for a tag. IDF is ``ln((N + 1) / n)``, where ``N``
    is the number of movies with any term and ``n`` the number with this term.
    """
    genres = movies.select(
        "item_id",
        F.explode(text.split_genres(F.col("genres"), (text.NO_GENRES,))).alias("genre"),
    )
    terms = materialize(
        genres.selectExpr(
            "item_id", "concat('genre:', genre) AS term", "1L AS frequency"
        ).union(
            tag_counts(tags).selectExpr("item_id", "concat('tag:', tag)", "n_users")
        )
    )
    n_items = terms.select("item_id").distinct().count()
    idf = terms.groupBy("term").agg(F.ln((n_items + 1) / F.count("*")).alias("rarity"))
    return _normalize_vectors(
        skew_safe_lookup_join(terms, idf, "term").selectExpr(
            "item_id", "term", "frequency * rarity AS weight"
        )
    )


def predict_content_based(
    requests: DataFrame, cells: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Add ``prediction`` to distinct requests: the user's mean rating, weighted by cosine similarity of movie ``vectors``.

    The cosine of unit vectors is linear in each one, so a user's movies are first aggregated into a per-term profile.
    This avoids generating movie pairs, however common a genre is.
    """
    profiles = (
        many_to_many_skew_join(cells, vectors, "item_id")
        .groupBy("user_id", "term")
        .agg(
            F.expr("sum(weight * rating) AS liking"), F.sum("weight").alias("exposure")
        )
    )
    matched = skew_safe_lookup_join(
        many_to_many_skew_join(requests.select(_CELL), vectors, "item_id"),
        profiles,
        ["user_id", "term"],
    )
    predictions = matched.groupBy(_CELL).agg(
        F.expr("sum(weight * liking) / sum(weight * exposure) AS prediction")
    )
    return requests.join(predictions, _CELL, "left")


def _normalize_vectors(entries: DataFrame, min_norm: float = 0.0) -> DataFrame:
    norms = entries.groupBy("item_id").agg(F.expr("sqrt(sum(weight * weight)) AS norm"))
    with_norms = skew_safe_lookup_join(
        entries, norms.filter(F.col("norm") >= min_norm), "item_id"
    )
    return with_norms.withColumn("weight", F.expr("weight / norm")).drop("norm")
