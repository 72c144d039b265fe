"""Pack documents into training sequences using first-fit decreasing, run independently within random groups.

``pack_pieces(chunk_documents(docs, vocabulary))`` assigns every token to exactly one sequence, and
``assemble_sequences`` concatenates the packed chunks into padded rows. A document is split only if it is longer than
a sequence (Ding et al. 2024).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tastetrail.functions import ragged
from tastetrail.functions.hashing import hash_bucket
from tastetrail.llm.tables import wrap_rows_in_struct
from tastetrail.llm.texts import (
    split_at_offsets,
    configure_arrow_batch_size,
    cache_per_worker,
    segment_ids,
    release_memory,
    iter_slices,
    sanitize_text,
)
from tastetrail.llm.tokenizing import ENCODING_BYTES, ID_TYPE, Encoder, Vocabulary

SEQUENCE_TOKENS = 1024
# Average number of documents per group. Going beyond a few thousand reduces padding only slightly.
DOCUMENTS_PER_GROUP = 4096
# A sequence id holds the group number in its high bits and the index within the group in this many low bits.
_SEQUENCE_BITS = 32
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class FirstFitPacker:
    """First-fit bin packer for bins of equal capacity, backed by a tournament tree.

    Each tree node stores the maximum free space of any bin below it, so finding the first bin that fits and updating
    the tree take logarithmic time (Johnson 1974).
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin with enough free space; return the bin index and the item's offset in it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self._capacity}"
            )
        if self._room[1] < length:
            self._double()
        free_space = self._room
        node = 1
        n_bins = len(self._room) // 2
        while node < n_bins:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - n_bins, self._capacity - free_space[node]
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
        return placement

    def _double(self) -> None:
        n_bins = len(self._room) // 2
        free_space = (
            [0] * (2 * n_bins) + self._room[n_bins:] + [self._capacity] * n_bins
        )
        for node in range(2 * n_bins - 1, 0, -1):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        self._room = free_space


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split it into chunks of ``capacity`` tokens plus a remainder.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian unsigned 32-bit). A null or empty text yields only ``end_id``, and long texts are tokenized
    whole. Every row is treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    get_encoder = cache_per_worker(lambda: Encoder(vocabulary))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_row = 0
            for texts in iter_slices(batch["text"], ENCODING_BYTES):
                ids, doc_tokens = get_encoder().encode(texts, end_id)
                n_chunks = -(-doc_tokens // capacity)
                doc_indices = segment_ids(n_chunks)
                starts = (
                    ragged.concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
                )
                offsets = np.append(
                    ragged.start_offsets(doc_tokens)[doc_indices] + starts, len(ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(first_row + doc_indices),
                        "start": starts,
                        "length": np.diff(offsets),
                        "doc_tokens": doc_tokens[doc_indices],
                        "ids": split_at_offsets(ids, offsets).cast(pa.binary()),
                    }
                )
                first_row += len(texts)
        release_memory()

    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    ).mapInArrow(chunk_batches, _PIECES_SCHEMA)


def compute_group_count(
    docs: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    """Return the number of groups needed for about ``documents_per_group`` documents each."""
    return max(1, math.ceil(docs.count() / documents_per_group))


def pack_pieces(
    chunks: DataFrame, n_groups: int, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`chunk_documents`, replacing columns of those names.

    Chunks are assigned to ``n_groups`` groups by a seeded hash. Spark sorts each group by descending length, breaking
    ties by hash, and streams it through :class:`FirstFitPacker`, so a task holds the tree but never a whole group's
    tokens. Sequences are contiguous from offset 0. Empty input gives empty output, and other columns are preserved.
    """
    chunks = chunks.drop("sequence_id", "offset")
    # Hashing the input partition id separates duplicates of a document and is deterministic across task retries.
    chunk_hash = F.xxhash64(
        F.lit(seed), "doc_id", "start", "doc_tokens", F.spark_partition_id()
    )
    with_groups = wrap_rows_in_struct(
        chunks, length=F.col("length"), draw=chunk_hash
    ).withColumn("group", hash_bucket(n_groups, "draw"))
    sorted_chunks = with_groups.repartition("group").sortWithinPartitions(
        "group", F.desc("length"), "draw"
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, packer = None, None
        for batch in batches:
            placements = []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    packer = FirstFitPacker(capacity)
                placements.append(packer.place(length))
            bin_index, offset = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_id = (
                batch["group"].to_numpy().astype(np.int64) << _SEQUENCE_BITS | bin_index
            )
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_id, "offset": offset}
            )

    schema = (
        StructType([sorted_chunks.schema["row"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return sorted_chunks.mapInArrow(pack_batches, schema).select(
        "row.*", "sequence_id", "offset"
    )


def padded_length(n_tokens: Column, capacity: int = SEQUENCE_TOKENS) -> Column:
    """Return ``capacity``, or ``n_tokens`` if it is a power of two, since those lengths batch without padding."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, its ordered ``pieces`` (for attention masks) and padded ``ids``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    ).alias("parts")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    n_padding = (padded_length(F.col("n_tokens"), capacity) - F.col("n_tokens")).cast(
        "int"
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), n_padding)
    )
    tokens = F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        F.concat(tokens, padding).alias("ids"),
    )
