"""Seeded hashes that replace random numbers and stay deterministic across retries, repartitioning and reordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 1 << 32


def seeded_digest(seed: int, *keys: Column | str) -> Column:
    """Return the lowercase hex MD5 of ``seed:key:key...``, with numbers formatted in decimal."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *keys))


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return the digest's first eight hex digits as an integer in ``[0, HASH_RANGE)``."""
    return F.conv(F.substring(seeded_digest(seed, *keys), 1, 8), 16, 10).cast("bigint")


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic value uniformly distributed over [0, 1)."""
    return seeded_hash(seed, *keys) / HASH_RANGE


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Return a bucket id from 0 to ``n_buckets - 1``, independent of Spark's partitioning hash."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")
