"""Helpers for executor-side kernels that process text batches as flat NumPy arrays of code points, words and shingles."""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tastetrail.functions import ragged

# Bytes of text per kernel call. A kernel's intermediate arrays are a few dozen times as large.
SLICE_BYTES = 1 << 20
# Bytes per Arrow batch sent to Python. Each batch is copied several times in transit, outside the JVM heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20
# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

Kernel = Callable[[pa.Array], pa.Array]
Made = TypeVar("Made")


class Multisets(NamedTuple):
    """Concatenated multisets: each one's sorted distinct ``keys``, their ``counts``, and its key count in ``sizes``."""

    keys: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for a kernel by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` each. A single text is never split, even if it is larger."""
    row_overhead = 256
    for row_slice in ragged.batches(
        pc.binary_length(texts).to_numpy().astype(np.int64) + row_overhead, slice_bytes
    ):
        yield texts[row_slice]


def cache_per_worker(factory: Callable[[], Made]) -> Callable[[], Made]:
    """Broadcast ``factory`` and return a getter that calls it once per Python worker and caches the result.

    Any lookup tables and caches it builds are shared by all tasks of that worker and released with the broadcast.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"make": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Made:
        if "made" not in broadcast.value:
            broadcast.value["made"] = cloudpickle.loads(broadcast.value["make"])()
        return broadcast.value["made"]

    return get_or_create


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Spark reuses Python workers, which would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    text: Column | str,
    make_kernel: Callable[[], Kernel],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to slices of a text column. Only the text is sent to Python; other columns stay in the JVM."""
    configure_arrow_batch_size(SparkSession.active())
    get_kernel = cache_per_worker(make_kernel)

    @F.arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(get_kernel(), iter_slices(batch, slice_bytes))
        release_memory()

    return apply_kernel(sanitize_text(text))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the value offsets, rebased to start at 0."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``values`` between consecutive ``offsets`` as a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group ``values`` into an Arrow list array with the given list ``sizes``."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the count per text, both including a newline appended to each text."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, np.fromiter(map(len, strings), np.int64, len(strings)) + 1


def build_character_class_table(*patterns: str) -> np.ndarray:
    """Build a lookup table from code point to the 1-based index of the first matching pattern, or 0 if none match."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    class_table = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in reversed(list(enumerate(patterns, 1))):
        for match in regex.finditer(f"{pattern}+", all_chars):
            class_table[match.start() : match.end()] = class_id
    return class_table


def dictionary_encode_parts(
    parts: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode split texts, returning the dictionary, the non-empty parts' codes, and their count per text."""
    flat = parts.flatten()
    non_empty = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.dictionary_encode()
    sizes = np.diff(
        sizes_to_offsets(non_empty)[sizes_to_offsets(ragged.list_lengths(parts))]
    )
    return encoded.dictionary, encoded.indices.to_numpy()[non_empty], sizes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to mix the bits of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def shingle_multisets(
    word_hashes: np.ndarray, n_words: np.ndarray, width: int
) -> Multisets:
    """Return each text's multiset of hashed ``width``-word shingles.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    padded_sizes = n_words + width - 1
    padded = np.zeros(padded_sizes.sum() + width, np.uint64)
    padded[ragged.concat_ranges(ragged.start_offsets(padded_sizes), n_words)] = (
        word_hashes
    )
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift - width]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    keys = rolling_hashes[
        ragged.concat_ranges(ragged.start_offsets(padded_sizes), n_shingles)
    ]
    offsets = sizes_to_offsets(n_shingles)
    for text_keys in np.split(keys, offsets[1:-1]):
        text_keys.sort()
    is_run_start = np.ones(len(keys) + 1, bool)
    is_run_start[1:-1] = keys[1:] != keys[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Multisets(
        keys[run_starts[:-1]],
        np.diff(run_starts),
        np.diff(run_starts.searchsorted(offsets)),
    )
