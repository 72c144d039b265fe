"""Build a global capture index, ordered by URL key and timestamp, with an external merge sort.

Each input partition is sorted locally into a run. The runs are range-partitioned on sampled keys into ranges of
bounded size, and each range merges its slice of every run with a loser tree. Range boundaries use the full sort key,
so even the captures of a single hot URL are spread across tasks.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.workspace import materialize_as_parquet, get_compute_heavy_partitions

SORT_KEY = ["url_key", "timestamp", "record_id", "archive", "offset"]
# Upper bound on the average number of captures merged per task (about 100 MB).
CAPTURES_PER_RANGE = 100_000
# ``monotonically_increasing_id`` stores the row number within a partition in its lowest 33 bits.
_ROW_BITS = 33
_URL_PATTERN = r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(?::([0-9]*))?([^?#]*)(?:\?([^#]*))?"

Item = TypeVar("Item")


def url_key(url: Column | str) -> Column:
    """The sort-friendly form of a URL: ``https://www.Example.com/a/?y=2&x=1#top`` gives ``com,example)/a?x=1&y=2``.

    Case, scheme, user, ``www``, default ports, a final slash, the order of arguments and the fragment are dropped.
    Text without a host is only lower-cased, and null gives the empty key.
    """
    normalized = F.lower(F.trim(F.coalesce(url, F.lit(""))))
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    key = F.concat(
        F.array_join(
            F.reverse(F.split(F.regexp_replace(host, r"^www[0-9]*\.|\.$", ""), r"\.")),
            ",",
        ),
        F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port)),
        F.lit(")/"),
        F.regexp_replace(path, "^/|/$", ""),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )
    return F.when(host == "", normalized).otherwise(key)


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """K-way merge ascending runs, using one comparison per tree level for each item (Knuth, TAOCP 5.4.1).

    Each internal node stores the run that lost its comparison, so a new item only updates its leaf-to-root path.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(runs)

    def precedes(run_a: int, run_b: int) -> bool:
        return heads[run_b] is None or (
            heads[run_a] is not None and heads[run_a] < heads[run_b]
        )

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + k) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_index(
    captures: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Materialize an index of WARC records, dropping payloads and adding ``url_key``, ``timestamp`` and ``position``.

    ``position`` is the zero-based global row number in ``SORT_KEY`` order, which is also the stored files' row order.
    ``timestamp`` is the first 14 digits of the date. Nulls sort first, duplicate rows get consecutive positions, and
    empty input gives an empty result. Existing columns with the added names are overwritten.
    """
    timestamp = F.substring(F.regexp_replace("date", "[^0-9]", ""), 1, 14)
    keyed = captures.drop("payload", "position").withColumns(
        {"url_key": url_key("url"), "timestamp": timestamp}
    )
    # Encode the sort key as one byte-comparable string. Tab is a safe delimiter because no field contains one.
    fields = [
        F.lpad(F.col(name).cast("string"), 19, "0") if name == "offset" else F.col(name)
        for name in SORT_KEY
    ]
    key = F.concat_ws("\t", *(F.coalesce(field, F.lit("")) for field in fields)).cast(
        "binary"
    )
    entries = keyed.select(key.alias("key"), F.struct("*").alias("row"))
    runs = materialize_as_parquet(
        entries.sortWithinPartitions("key").withColumn(
            "place", F.monotonically_increasing_id()
        )
    )

    n_ranges = max(
        get_compute_heavy_partitions(captures.sparkSession),
        math.ceil(runs.count() / range_captures),
    )
    # A shuffle does not guarantee row order, so sort by ``place`` to restore the runs.
    run_slices = runs.repartitionByRange(n_ranges, "key", "place").sortWithinPartitions(
        "place"
    )
    merged = run_slices.mapInArrow(_merge_range, entries.select("row").schema)
    merged = materialize_as_parquet(
        merged.withColumn("place", F.monotonically_increasing_id())
    )

    # The unpartitioned window and the broadcast are safe because they only see one row per range.
    ranges = merged.withColumn("range", F.shiftright("place", _ROW_BITS))
    start = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = (
        ranges.groupBy("range")
        .count()
        .select("range", (start - F.shiftleft("range", _ROW_BITS)).alias("shift"))
    )
    return ranges.join(F.broadcast(offsets), "range").selectExpr(
        "row.*", "place + shift AS position"
    )


def add_capture_history(index: DataFrame) -> DataFrame:
    """Add ``capture_number`` (one-based) and ``n_captures``, both per URL key, to the output of :func:`merge_index`."""
    stats = index.groupBy("url_key").agg(
        F.min("position").alias("capture_number"), F.count("*").alias("n_captures")
    )
    joined = skew_safe_lookup_join(
        index.drop("capture_number", "n_captures"), stats, "url_key"
    )
    return joined.withColumn("capture_number", F.expr("position - capture_number + 1"))


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (buffered := list(batches)):
        return
    entries = pa.Table.from_batches(buffered)
    keys = entries["key"].to_pylist()
    run_ids = entries["place"].to_numpy() >> _ROW_BITS
    run_offsets = [0, *(np.flatnonzero(np.diff(run_ids)) + 1), len(run_ids)]
    merged = loser_tree_merge(
        [
            zip(keys[start:end], range(start, end))
            for start, end in pairwise(run_offsets)
        ]
    )
    yield from entries.select(["row"]).take(
        [row_idx for _, row_idx in merged]
    ).to_batches()
