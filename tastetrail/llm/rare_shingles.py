"""Split oversized candidate buckets by their rarest shingles, without separating any pair of similar texts.

Pages generated from the same template collide in many LSH bands, and comparing all pairs would take quadratic time.
Instead, shingles are ordered globally by document frequency, rarest first. Two texts have no overlap before their
first common shingle, so if fractions ``a`` and ``b`` of their weights remain at that point, their similarity is at
most ``1 / (1 / a + 1 / b - 1)``. Only a short prefix of a text's shingles can therefore start a match, and template
shingles sort last (prefix filtering; Xiao et al. 2008).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastetrail.llm import texts as tx
from tastetrail.llm.probminhash import weighted_shingles
from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.workspace import materialize_as_parquet

# Exceeds the floating-point error that can accumulate when summing normalized weights.
_ROUNDING_TOLERANCE = 1e-6


def split_buckets(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Split each bucket into sub-buckets and materialize their ``members``. The cost is linear in their texts' size.

    Each member has a ``pool`` (bucket id), a ``node`` (join key to ``texts``), a ``label`` (current cluster) and a
    ``leads`` flag. Any two members of a bucket with different labels and a similarity of at least ``threshold`` share
    a sub-bucket. Its leader is the member most likely to match the others. Members with no possible match are dropped.
    """
    min_similarity = threshold - _ROUNDING_TOLERANCE
    labelled_texts = texts.join(members.select("node", "label").distinct(), "node")
    shingles = materialize_as_parquet(
        labelled_texts.select(
            "node", "label", F.inline(_normalized_shingle_weights(shingle_words))
        )
    )
    shared_shingles = materialize_as_parquet(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    remaining_weight = F.sum("share").over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    prefixes = skew_safe_lookup_join(shingles, shared_shingles, "shingle").select(
        "node", "label", "shingle", remaining_weight.alias("remains")
    )

    # Similar texts collide on many shingles, so merge the candidate groups that have the same leader.
    candidates = _filter_candidates(
        prefixes.filter(F.col("remains") >= min_similarity), "shingle", min_similarity
    )
    merged = candidates.groupBy("node", "leader").agg(F.max("remains").alias("remains"))
    sub_buckets = (
        members.join(merged, "node")
        .withColumn("pool", F.xxhash64("pool", "leader"))
        .drop("leader")
    )
    with_leaders = _filter_candidates(sub_buckets, "pool", min_similarity).withColumn(
        "leads", F.expr("node = leader")
    )
    return materialize_as_parquet(with_leaders.select(members.columns))


def _normalized_shingle_weights(shingle_words: int) -> Column:
    """Return an array of each ``shingle`` in the text with its ``share`` of the text's total weight."""

    def compute_weights(texts: pa.Array) -> pa.Array:
        keys, weights, sizes = weighted_shingles(texts, shingle_words)
        text_indices = tx.segment_ids(sizes)
        normalized = weights / np.bincount(text_indices, weights)[text_indices]
        return tx.to_list_array(
            pa.StructArray.from_arrays(
                [keys.view(np.int64), normalized], ["shingle", "share"]
            ),
            sizes,
        )

    return tx.map_texts(
        "text", lambda: compute_weights, "array<struct<shingle long, share double>>"
    )


def _filter_candidates(df: DataFrame, key: str, min_similarity: float) -> DataFrame:
    """For keys with more than one label, return the rows that could match the key's ``leader``.

    The leader is the node with the largest remaining weight.
    """
    df = materialize_as_parquet(df)
    leader = F.expr("max(struct(remains, node)) AS best")
    has_multiple_labels = F.expr("min(label) < max(label) AS mixed")
    joined = skew_safe_lookup_join(
        df, df.groupBy(key).agg(leader, has_multiple_labels).filter("mixed"), key
    )
    upper_bound = 1 / (1 / F.col("remains") + 1 / F.col("best.remains") - 1)
    return joined.filter(upper_bound >= min_similarity).selectExpr(
        *df.columns, "best.node AS leader"
    )
