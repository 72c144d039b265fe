"""Skew-resistant joins and rankings for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastetrail.functions.hashing import hash_bucket
from tastetrail.workspace import (
    compute_block_count,
    materialize,
    materialize_as_parquet,
    get_compute_heavy_partitions,
)

# Upper bound on the average number of users on each side of a tile.
TILE_USERS = 1024
# Upper bound on the average rows per key and salt bucket on each side of a many-to-many join.
PIECE_ROWS = 1024
# Broadcast limits: row count (assuming a narrow table) and total bytes in string and binary columns.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20
# Approximate number of bundles per block. A bundle co-locates overlapping work items.
BLOCK_BUNDLES = 10


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Measure a materialised table and hint a broadcast join if it is small, or a sort-merge join otherwise.

    Columns must be string, binary or fixed-width. Spark's own estimate is the compressed file size, which can
    be far below the in-memory size, so large tables get an explicit hint too.
    """
    byte_sums = (
        F.sum(F.octet_length(name))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    )
    n_rows, *n_bytes = table.agg(F.count("*"), *map(F.zeroifnull, byte_sums)).first()
    return table.hint(
        "broadcast"
        if n_rows <= BROADCAST_ROWS and sum(n_bytes) <= BROADCAST_BYTES
        else "merge"
    )


def skew_safe_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with few rows per key onto ``rows``, whose keys may be skewed.

    Adaptive query execution (AQE) splits a hot key only if the join shares its partitioning with no upstream or
    downstream aggregate. Recomputing the key before and after the join ensures that. Shuffling the lookup table
    also gives Spark its actual size, so it is broadcast only when it is small.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    recomputed_keys = {key: F.expr(f"greatest({key}, {key})") for key in keys}
    return rows.join(lookup.withColumns(recomputed_keys), keys, how).withColumns(
        recomputed_keys
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_shard: int
) -> DataFrame | None:
    """Return keys with more than ``rows_per_shard`` rows and their shard count ``n_shares``, or None if there are none.

    ``rows`` should be materialised. Counting every key would shuffle nearly all rows when most keys occur once per
    task, so hash buckets are counted first, followed by only the keys in buckets large enough to hold a hot key.
    """
    bucketed = rows.select(
        *keys,
        hash_bucket(4 * rows.count() // rows_per_shard + 1, *keys).alias("_bucket"),
    )
    large_buckets = materialize(
        bucketed.groupBy("_bucket").count().filter(F.col("count") > rows_per_shard)
    )
    if large_buckets.isEmpty():
        return None
    candidate_groups = bucketed.join(
        broadcast_if_small(large_buckets), "_bucket", "left_semi"
    ).groupBy(*keys)
    hot_keys = materialize_as_parquet(
        candidate_groups.agg(
            F.ceil(F.count("*") / rows_per_shard).alias("n_shares")
        ).filter("n_shares > 1")
    )
    return None if hot_keys.isEmpty() else broadcast_if_small(hot_keys)


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``k`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(f"place <= {k}")


def self_join_postings(
    postings: DataFrame, key: str, condition: Column, tile_users: int = TILE_USERS
) -> DataFrame:
    """Return each unordered user pair, as ``a`` and ``b``, whose postings match on ``key`` and satisfy ``condition``.

    ``postings`` has one row per key and ``user_id``, with the key's user count in ``n_users``. If it also has an
    ``active`` flag and its count ``n_active``, only pairs with at least one active user are generated.

    The users of a hot key are salted into buckets, and each pair of buckets is joined as a separate tile, which
    bounds the work per task for any key. Other keys form a single tile and are not replicated. When all pairs are
    generated, keys with the same ``anchor``, an optional column, are co-located in one task.
    """
    if "active" not in postings.columns:
        return _generate_user_pairs(postings, key, tile_users).filter(condition)
    tile_keys = [key, "_row", "_column"]
    n_partitions = get_compute_heavy_partitions(postings.sparkSession)
    n_salts_sql = {
        "_row": f"int(ceil(n_active / {tile_users}))",
        "_column": f"int(ceil(n_users / {tile_users}))",
    }

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salt = hash_bucket(F.expr(n_salts_sql[salt_col]), "user_id").alias(salt_col)
        other_salts = F.expr(
            f"explode(sequence(0, {n_salts_sql[other_salt_col]} - 1)) AS {other_salt_col}"
        )
        return rows.select("*", salt, other_salts).repartition(n_partitions, *tile_keys)

    left = salt_and_replicate(postings.filter("active"), "_row", "_column").alias("a")
    right = salt_and_replicate(
        postings.filter("n_active > 0"), "_column", "_row"
    ).alias("b")
    return (
        left.hint("merge")
        .join(right, tile_keys)
        .filter("a.user_id < b.user_id OR NOT b.active")
        .filter(condition)
    )


def _generate_user_pairs(postings: DataFrame, key: str, tile_users: int) -> DataFrame:
    """Generate all user pairs per key. Each tile collects both its salt buckets, so postings are shuffled only once."""
    n_salts_sql = f"int(ceil(n_users / {tile_users}))"
    partition_col = "anchor" if "anchor" in postings.columns else key
    salt = hash_bucket(F.expr(n_salts_sql), "user_id").alias("_stripe")
    collect_users_sql = f"collect_list(struct({', '.join(name for name in postings.columns if name not in (key, partition_col))}))"
    return (
        postings.filter(F.isnotnull(key))
        .select("*", salt, F.expr(f"explode(sequence(0, {n_salts_sql} - 1)) AS _met"))
        .selectExpr(
            "* EXCEPT (_met)",
            "least(_stripe, _met) AS _row",
            "greatest(_stripe, _met) AS _column",
        )
        .repartition(
            get_compute_heavy_partitions(postings.sparkSession),
            partition_col,
            "_row",
            "_column",
        )
        .groupBy(*dict.fromkeys([partition_col, key]), "_row", "_column")
        .agg(
            *(
                F.expr(
                    f"{collect_users_sql} FILTER (WHERE _stripe = {side}) AS {side}_users"
                )
                for side in ("_row", "_column")
            )
        )
        .withColumn("a", F.explode("_row_users"))
        .select(key, "_row", "_column", "a", F.explode("_column_users").alias("b"))
        .filter("_row < _column OR a.user_id < b.user_id")
    )


def cut_into_tiles(
    askers: DataFrame, rows: DataFrame, key: str, piece_rows: int = PIECE_ROWS
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a many-to-many join on ``key``, returning the co-partitioned tables and their join keys.

    Such a join costs far more than its input sizes suggest, and AQE considers only those sizes. Both sides
    of a hot key are therefore salted into buckets, and each pair of buckets forms a tile. A hot key present
    on only one side has no matches and forms no tile.
    """
    tagged_keys = askers.selectExpr(key, "true AS asks").unionByName(
        rows.selectExpr(key, "false AS asks")
    )
    salt_counts = tagged_keys.groupBy(key).agg(
        F.expr(f"int(ceil(count_if(asks) / {piece_rows})) AS _asker_pieces"),
        F.expr(f"int(ceil(count_if(NOT asks) / {piece_rows})) AS _row_pieces"),
    )
    hot_keys = materialize_as_parquet(
        salt_counts.filter("greatest(_asker_pieces, _row_pieces) > 1")
    )
    tile_keys = [key, "_asker_piece", "_row_piece"]

    def salt_and_replicate(
        table: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        with_counts = (
            table.join(hot_keys, key, "left")
            .fillna(1, ["_asker_pieces", "_row_pieces"])
            .filter(f"{other_salt_col}s > 0")
        )
        # Hashing the source partition id spreads duplicate rows across buckets and is deterministic on task retry.
        salt = hash_bucket(
            F.col(f"{salt_col}s"), F.spark_partition_id(), *table.columns
        ).alias(salt_col)
        tiled = with_counts.select(
            *table.columns,
            salt,
            F.expr(f"explode(sequence(0, {other_salt_col}s - 1)) AS {other_salt_col}"),
        )
        return tiled.toDF(*tiled.columns).repartition(
            get_compute_heavy_partitions(table.sparkSession), *tile_keys
        )

    return (
        salt_and_replicate(askers, "_asker_piece", "_row_piece"),
        salt_and_replicate(rows, "_row_piece", "_asker_piece"),
        tile_keys,
    )


def many_to_many_skew_join(
    askers: DataFrame, rows: DataFrame, key: str, piece_rows: int = PIECE_ROWS
) -> DataFrame:
    """Inner join ``askers`` and ``rows`` on ``key``, which may be skewed on both sides."""
    askers, rows, tile_keys = cut_into_tiles(askers, rows, key, piece_rows)
    return askers.hint("merge").join(rows, tile_keys).drop(*tile_keys[1:])


def route_to_blocks(
    work_items: DataFrame, key: str, block_size: int
) -> tuple[DataFrame, int, DataFrame | None]:
    """Pack ``(key, size, anchor)`` work items into blocks whose average size is at most ``block_size``.

    Items with the same anchor tend to share a block. Returns ``(key, block)``, the number of blocks, and the keys
    that are too large for a block, or None if there are none.
    """
    work_items = materialize_as_parquet(work_items)
    fits_in_block = F.col("size") <= block_size
    total_size, n_large = work_items.agg(
        F.sum(F.when(fits_in_block, F.col("size"))), F.count_if(~fits_in_block)
    ).first()
    small_items = work_items.filter(fits_in_block)
    n_blocks = compute_block_count(work_items.sparkSession, total_size or 0, block_size)
    bundle_counts = small_items.groupBy("anchor").agg(
        F.ceil(F.sum("size") * BLOCK_BUNDLES / block_size).alias("n_bundles")
    )
    block = hash_bucket(n_blocks, "anchor", hash_bucket(F.col("n_bundles"), key)).alias(
        "block"
    )
    routes = materialize_as_parquet(
        skew_safe_lookup_join(small_items, bundle_counts, "anchor").select(key, block)
    )
    return (
        routes,
        n_blocks,
        work_items.filter(~fits_in_block).select(key) if n_large else None,
    )
