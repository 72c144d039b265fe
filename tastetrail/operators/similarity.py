"""Edit-distance similarity join that finds users who rated movies in a similar order.

Similarity is ``1 - d/n``, where ``d`` is the edit distance and ``n`` the longer length. An alignment with
``k`` matches that leaves ``g`` entries of the shorter sequence unaligned costs ``n - k + g``, so similarity
exceeds ``t`` exactly when some alignment has ``k - g > t * n``. The rarest matched movie gives two bounds:

* ``k`` is at most either user's *reach*: the number of their entries at least as popular as that movie;
* ``g`` is at least the *overhang*: how far the shorter sequence extends past the ends of the longer one
  when the two are aligned at that movie.

Candidate pairs therefore come from a self-join on the movie, keeping only those where reach minus overhang
exceeds ``t * n``. There are no false negatives, and popular movies produce few candidates: at ``t = 0`` the most
popular one, rated once, yields only true neighbours, and at higher thresholds it is pruned before the join.

A *pair* table has one row per unordered pair of distinct users: ``user_a < user_b``, ``distance`` and
``length``, the longer length. An *edge* table has both directions plus a self-edge for each user.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastetrail.functions.edit_distance import Variant, similarity
from tastetrail.functions.hashing import hash_bucket
from tastetrail.operators.distances import pair_distances
from tastetrail.operators.skew import (
    TILE_USERS,
    cut_into_tiles,
    skew_safe_lookup_join,
    self_join_postings,
    top_k_per_key,
)
from tastetrail.workspace import (
    materialize,
    materialize_as_parquet,
    get_compute_heavy_partitions,
)

# Similarity thresholds that the nearest-neighbour search tries in order.
SEARCH_STEPS = (0.3, 0.1, 0.0)
# Movies with at most ANCHORED_RATERS raters are partitioned by one rater with at most ANCHOR_LENGTH entries.
ANCHORED_RATERS, ANCHOR_LENGTH = 128, 256
_ANCHORS = 1 << 16
_A_LEADS = "a.length > b.length OR a.length = b.length AND a.user_id < b.user_id"
# Puts the users of two joined postings in canonical order, regardless of which one is ``a``.
LONGER_FIRST = (
    f"if({_A_LEADS}, a.user_id, b.user_id) AS long_id",
    f"if({_A_LEADS}, b.user_id, a.user_id) AS short_id",
    "greatest(a.length, b.length) AS length",
)


def exceeds_similarity_threshold(
    min_similarity: float,
    match_score: str = "length - distance",
    length: str = "length",
) -> Column:
    """Test ``match_score / length > min_similarity`` in integer arithmetic, as similarities often equal a threshold."""
    if not 0 <= min_similarity < 1:
        raise ValueError(
            f"min_similarity must be at least 0 and below 1: {min_similarity}"
        )
    numerator, denominator = (
        Fraction(min_similarity).limit_denominator(10**6).as_integer_ratio()
    )
    return F.expr(f"{denominator}L * ({match_score}) > {numerator}L * {length}")


def with_similarity(scored: DataFrame) -> DataFrame:
    """Add ``similarity`` to rows with ``distance`` and ``length``."""
    return scored.withColumn(
        "similarity", similarity(F.col("distance"), F.col("length"))
    )


def find_similar_pairs(
    sequences: DataFrame,
    min_similarity: float = 0.0,
    involving: DataFrame | None = None,
) -> DataFrame:
    """Return the pair table of all users with similarity strictly above ``min_similarity``.

    ``sequences`` is read several times and should be materialised. ``involving``, a table of
    distinct ``user_id``, restricts the search to pairs that include at least one of those users.
    """
    return verify_candidate_pairs(
        generate_candidate_pairs(sequences, min_similarity, involving),
        sequences,
        min_similarity,
    )


def verify_candidate_pairs(
    candidates: DataFrame, sequences: DataFrame, min_similarity: float
) -> DataFrame:
    """Compute distances for ``(long_id, short_id, length)`` candidates and return the pair table above the threshold."""
    return (
        pair_distances(candidates, sequences)
        .filter(exceeds_similarity_threshold(min_similarity))
        .selectExpr(
            "least(long_id, short_id) AS user_a",
            "greatest(long_id, short_id) AS user_b",
            "distance",
            "length",
        )
    )


def similarity_join(
    sequences: DataFrame,
    min_similarity: float = 0.0,
    variant: Variant = "exact",
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return the edge table ``(target_id, neighbor_id, distance, length, similarity)`` above ``min_similarity``.

    ``targets``, a table of distinct ``user_id``, restricts the targets; neighbours still come from all users.
    """
    if variant == "exact":
        neighbor_edges = to_directed_edges(
            find_similar_pairs(sequences, min_similarity, targets)
        )
    else:
        # The exact distance is a lower bound for every variant, so the same candidates suffice.
        scored = pair_distances(
            generate_candidate_pairs(sequences, min_similarity, targets),
            sequences,
            variant,
        )
        stack_args = "long_id, short_id, distance, short_id, long_id, reverse_distance"
        neighbor_edges = scored.selectExpr(
            f"stack(2, {stack_args}) AS (target_id, neighbor_id, distance)", "length"
        )
        neighbor_edges = neighbor_edges.filter(
            exceeds_similarity_threshold(min_similarity)
        )
    self_edges = sequences.selectExpr(
        "user_id AS target_id",
        "user_id AS neighbor_id",
        "0 AS distance",
        "int(n_items) AS length",
    )
    edges = with_similarity(neighbor_edges.unionByName(self_edges))
    if targets is None:
        return edges
    return skew_safe_lookup_join(
        edges, targets.selectExpr("user_id AS target_id"), "target_id", "left_semi"
    )


def find_neighbor_pairs(sequences: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b)`` for all pairs with similarity above 0, for callers that don't need distances.

    A shared movie with zero overhang guarantees positive similarity, so most pairs skip the distance computation.
    """
    neighbors = _filter_neighbor_pairs(generate_candidate_pairs(sequences), sequences)
    return neighbors.selectExpr(
        "least(long_id, short_id) AS user_a", "greatest(long_id, short_id) AS user_b"
    )


def find_neighbors_in_panel(
    sequences: DataFrame, postings: DataFrame, targets: DataFrame, in_panel: Column
) -> DataFrame:
    """Return ``(target_id, neighbor_id)`` for each target's neighbours that satisfy ``in_panel``, without self-edges.

    ``postings`` is the materialised :func:`build_item_postings` output for the sequences. No other pairs are generated.
    """
    target_postings = skew_safe_lookup_join(postings, targets, "user_id", "left_semi")
    target_postings, panel_postings, tile_keys = cut_into_tiles(
        target_postings, postings.filter(in_panel), "item_id"
    )
    joined_postings = (
        target_postings.alias("a")
        .hint("merge")
        .join(panel_postings.alias("b"), tile_keys)
        .filter("a.user_id != b.user_id")
    )
    candidates = _aggregate_by_user_pair(
        joined_postings.filter(_may_exceed_threshold(0)),
        "a.user_id AS target_id",
        "b.user_id AS neighbor_id",
    )
    return _filter_neighbor_pairs(candidates, sequences).select(
        "target_id", "neighbor_id"
    )


def to_directed_edges(pairs: DataFrame) -> DataFrame:
    """Expand each ``(user_a, user_b)`` into two ``(target_id, neighbor_id)`` rows, keeping the other columns."""
    other_cols = [
        column for column in pairs.columns if column not in ("user_a", "user_b")
    ]
    return pairs.selectExpr(
        "stack(2, user_a, user_b, user_b, user_a) AS (target_id, neighbor_id)",
        *other_cols,
    )


def find_nearest_neighbors(sequences: DataFrame, k: int) -> DataFrame:
    """Return each user's ``k`` most similar other users, ranked in ``place``, with ties broken by the smaller id.

    The threshold is lowered in steps. Users with ``k`` neighbours above it leave the search, which avoids generating
    and scoring their many low-similarity pairs, such as those from a popular movie. No pair is scored twice.
    """
    pending_users, scored = None, None
    for threshold in SEARCH_STEPS:
        candidates = generate_candidate_pairs(sequences, threshold, pending_users).drop(
            "proven"
        )
        if scored is None:
            scored = materialize_as_parquet(pair_distances(candidates, sequences))
        else:
            new_candidates = candidates.join(
                scored, ["long_id", "short_id"], "left_anti"
            )
            scored = scored.unionByName(
                materialize_as_parquet(pair_distances(new_candidates, sequences))
            )
        pairs = scored.withColumnsRenamed({"long_id": "user_a", "short_id": "user_b"})
        similar_pairs = pairs.filter(exceeds_similarity_threshold(threshold))
        edges = with_similarity(to_directed_edges(similar_pairs)).select(
            "target_id", "neighbor_id", "similarity"
        )
        completed_users = (
            edges.groupBy(F.col("target_id").alias("user_id"))
            .count()
            .filter(F.col("count") >= k)
        )
        pending_users = sequences.select("user_id").join(
            completed_users, "user_id", "left_anti"
        )
    return top_k_per_key(edges, ["target_id"], [F.desc("similarity"), "neighbor_id"], k)


def generate_candidate_pairs(
    sequences: DataFrame,
    min_similarity: float = 0.0,
    involving: DataFrame | None = None,
    tile_users: int = TILE_USERS,
) -> DataFrame:
    """Return ``(long_id, short_id, length, proven)`` for pairs that may exceed the threshold; see the module docstring.

    ``proven`` is true where the similarity is guaranteed to be above 0.
    """
    postings = build_item_postings(sequences, involving).filter(
        exceeds_similarity_threshold(min_similarity, "reach")
    )
    return _aggregate_by_user_pair(
        self_join_postings(
            postings, "item_id", _may_exceed_threshold(min_similarity), tile_users
        )
    )


def find_overlapping_pairs(sequences: DataFrame) -> DataFrame:
    """Return ``(length, distance, n_shared, n_either)`` for each user pair sharing an item, counting distinct items.

    Edit distance is computed only for candidate pairs. For all other pairs it equals ``length``.
    """
    item_counts = sequences.selectExpr(
        "user_id", "size(array_distinct(items)) AS n_distinct"
    )
    joined_postings = self_join_postings(
        build_item_postings(sequences).join(item_counts, "user_id"),
        "item_id",
        F.lit(True),
    )
    pairs = materialize(
        joined_postings.select(
            *map(F.expr, [*LONGER_FIRST, "a.n_distinct + b.n_distinct AS n_both"]),
            _may_exceed_threshold(0).alias("may"),
        )
        .groupBy("long_id", "short_id", "length", "n_both")
        .agg(F.count("*").alias("n_shared"), F.bool_or("may").alias("is_candidate"))
    )
    non_candidates = pairs.filter("NOT is_candidate").withColumn(
        "distance", F.col("length")
    )
    scored = (
        pair_distances(pairs.filter("is_candidate"), sequences)
        .drop("reverse_distance")
        .unionByName(non_candidates)
    )
    return scored.selectExpr(
        "length", "distance", "n_shared", "n_both - n_shared AS n_either"
    )


def build_item_postings(
    sequences: DataFrame, involving: DataFrame | None = None
) -> DataFrame:
    """Return one row per user and distinct item: ``first`` and ``last`` position, ``copies``, popularity and ``reach``.

    Niche movies with common raters tend to have the same ``anchor``. Two users who share many of them are then
    joined in few tasks, each of which shuffles the pair only once.
    """
    user_cols = ["user_id", "length"]
    count_exprs = [F.count("*").alias("n_users")]
    sequences = sequences.withColumn("length", F.col("n_items").cast("int"))
    if involving is not None:
        sequences = sequences.join(
            involving.selectExpr("user_id", "true AS active"), "user_id", "left"
        ).fillna(False)
        user_cols.append("active")
        count_exprs.append(F.count_if("active").alias("n_active"))
    # Repartition before exploding: sequences are much smaller than their exploded rows, which then group without a shuffle.
    postings = (
        sequences.repartition(
            get_compute_heavy_partitions(sequences.sparkSession), "user_id"
        )
        .selectExpr(*user_cols, "posexplode(items) AS (pos, item_id)")
        .groupBy(*user_cols, "item_id")
        .agg(
            F.min("pos").alias("first"),
            F.max("pos").alias("last"),
            F.count("*").alias("copies"),
        )
    )
    user_items = sequences.selectExpr(
        *user_cols, "explode(array_distinct(items)) AS item_id"
    )
    min_rater_hash = F.min(F.when(F.col("length") <= ANCHOR_LENGTH, F.hash("user_id")))
    anchor = F.coalesce(
        F.when(F.count("*") <= ANCHORED_RATERS, min_rater_hash), "item_id"
    )
    popularity = user_items.groupBy("item_id").agg(
        *count_exprs, hash_bucket(_ANCHORS, anchor).alias("anchor")
    )
    popularity_window = Window.partitionBy("user_id").orderBy(
        F.desc("n_users"), "item_id"
    )
    reach = F.sum("copies").over(
        popularity_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return skew_safe_lookup_join(postings, popularity, "item_id").withColumn(
        "reach", reach
    )


def _may_exceed_threshold(min_similarity: float) -> Column:
    """Test whether the similarity upper bound from two joined postings exceeds the threshold."""
    upper_bound = f"least(a.reach, b.reach) - {_min_overhang_sql('b.first - a.last', 'b.last - a.first')}"
    return exceeds_similarity_threshold(
        min_similarity, upper_bound, "greatest(a.length, b.length)"
    )


def _aggregate_by_user_pair(joined_postings: DataFrame, *columns: str) -> DataFrame:
    """Aggregate joined postings into one candidate per user pair."""
    has_zero_overhang = " OR ".join(
        f"{_min_overhang_sql(offset, offset)} = 0"
        for offset in ("b.first - a.first", "b.last - a.last")
    )
    # Pigeonhole principle: if a movie's combined occurrences exceed the shorter length, two align at some valid offset.
    has_guaranteed_match = "a.copies + b.copies > least(a.length, b.length)"
    pairs = joined_postings.selectExpr(
        *LONGER_FIRST,
        *columns,
        f"{has_zero_overhang} OR {has_guaranteed_match} AS proven",
    )
    return pairs.groupBy(pairs.columns[:-1]).agg(F.bool_or("proven").alias("proven"))


def _filter_neighbor_pairs(candidates: DataFrame, sequences: DataFrame) -> DataFrame:
    candidates = materialize(candidates)
    verified = pair_distances(candidates.filter("NOT proven"), sequences).filter(
        "distance < length"
    )
    return candidates.filter("proven").unionByName(verified.select(candidates.columns))


def _min_overhang_sql(min_offset: str, max_offset: str) -> str:
    """Return SQL for the minimum overhang, given bounds on a movie's position in ``b`` minus its position in ``a``."""
    length_diff = "b.length - a.length"
    return f"greatest(({min_offset}) - greatest({length_diff}, 0), least({length_diff}, 0) - ({max_offset}), 0)"
