"""Edit distance between two array columns of item ids.

Spark's ``levenshtein`` compares characters, and a large catalogue has more ids than there are
characters. It also fills its dynamic programming (DP) table cell by cell. These Arrow kernels take
64-bit ids and are vectorised across all pairs in a batch. Memory use is linear in sequence length.
"""

from itertools import groupby
from typing import Literal, NamedTuple, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastetrail.functions import ragged
from tastetrail.functions.run_distance import UNSETTLED, compute_run_length_distances

Variant = Literal["exact", "single_pass"]

WORD_BITS = 64
# Sequence entries per batch; sized to fit in the CPU cache.
BATCH_ENTRIES = 1 << 18
# Above this length, it is worth skipping segments that share no items with the other sequence.
VERY_LONG = 2048
# Maximum total size of these compressed copies per Arrow batch. Pairs that do not fit are compared at full length.
MAX_COPIED_ENTRIES = 1 << 26
# Minimum sequence length and minimum average run length for using the run-length algorithm.
REPETITIVE_LENGTH, REPETITIVE_RUN = 256, 2
_ITEMS = pa.list_(pa.int64())


class _PairSlices(NamedTuple):
    """Offsets and lengths of each pair's longer and shorter sequence in a flat array."""

    long_start: np.ndarray
    long_size: np.ndarray
    short_start: np.ndarray
    short_size: np.ndarray

    def short_entries(self, codes: np.ndarray) -> np.ndarray:
        """Return the shorter sequences, concatenated."""
        return codes[ragged.concat_ranges(self.short_start, self.short_size)]


def edit_distance(
    left: Column | str, right: Column | str, variant: Variant = "exact"
) -> Column:
    """Return the cost of transforming one sequence into the other by inserting, deleting and substituting ids.

    ``exact`` is the Levenshtein distance. ``single_pass`` may skip only one entry of the shorter
    sequence per entry of the longer, except at the start. It can exceed the exact distance and is
    asymmetric for equal lengths, where ``left`` is treated as the longer sequence.
    The result is null if either array is null. The arrays must not contain null elements.
    """
    validate_variant(variant)

    @F.arrow_udf("int")
    def sequence_distance(first: pa.Array, second: pa.Array) -> pa.Array:
        sequences = pa.chunked_array([first.cast(_ITEMS), second.cast(_ITEMS)])
        rows = np.arange(len(first))
        distances = compute_pair_distances(sequences, rows, rows + len(first), variant)
        return pc.if_else(pc.and_(first.is_valid(), second.is_valid()), distances, None)

    return sequence_distance(left, right)


def similarity(distance: Column, longer_length: Column) -> Column:
    """Return ``1 - distance / longer_length``, in [0, 1], or null for two empty sequences."""
    return 1 - F.try_divide(distance, longer_length)


def validate_variant(variant: str) -> None:
    """Raise ``ValueError`` for an unknown variant, to fail fast before any task starts."""
    if variant not in get_args(Variant):
        raise ValueError(f"unknown edit distance variant: {variant!r}")


def compute_pair_distances(
    sequences: ragged.ArrowColumn, left: np.ndarray, right: np.ndarray, variant: Variant
) -> np.ndarray:
    """Compute the edit distance for each pair of sequences indexed by ``left`` and ``right``."""
    encoded = pa.array(ragged.values(sequences)).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    sizes = ragged.list_lengths(sequences)
    starts = ragged.start_offsets(sizes)
    longer, shorter = np.where(sizes[left] < sizes[right], [right, left], [left, right])
    pairs = _PairSlices(starts[longer], sizes[longer], starts[shorter], sizes[shorter])
    distances = np.full(len(longer), UNSETTLED, np.int32)
    if variant == "exact" and len(
        repetitive_idx := _find_repetitive_pairs(codes, pairs)
    ):
        distances[repetitive_idx] = compute_run_length_distances(
            codes, *(field[repetitive_idx] for field in pairs)
        )
    pending = distances == UNSETTLED
    distances[pending] = _compute_dp_distances(
        codes, _PairSlices(*(field[pending] for field in pairs)), variant
    )
    return distances


def _find_repetitive_pairs(codes: np.ndarray, pairs: _PairSlices) -> np.ndarray:
    """Return the indices of pairs whose shorter sequence is long and consists mostly of consecutive repeats."""
    candidates = np.flatnonzero(pairs.short_size >= REPETITIVE_LENGTH)
    run_ends = np.flatnonzero(codes[1:] != codes[:-1])
    starts = pairs.short_start[candidates]
    sizes = pairs.short_size[candidates]
    n_runs = (
        run_ends.searchsorted(starts + sizes - 1) - run_ends.searchsorted(starts) + 1
    )
    return candidates[REPETITIVE_RUN * n_runs <= sizes]


def _compute_dp_distances(
    codes: np.ndarray, whole: _PairSlices, variant: Variant
) -> np.ndarray:
    codes, pairs = _compress_unmatched_entries(codes, whole)
    if variant == "exact":
        n_words = -(-pairs.short_size // WORD_BITS)
        kernel = _levenshtein
        n_steps = pairs.long_size + n_words
        n_entries = n_words * WORD_BITS
    else:
        kernel = _single_pass_distances
        n_steps = pairs.long_size
        n_entries = 2 * pairs.short_size
    distances = pairs.long_size.copy()
    order = np.argsort(-n_steps)
    order = order[pairs.short_size[order] > 0]
    for batch in ragged.batches(n_entries[order], BATCH_ENTRIES):
        batch_idx = order[batch]
        distances[batch_idx] = kernel(
            codes, _PairSlices(*(field[batch_idx] for field in pairs))
        )
    return distances + whole.long_size - pairs.long_size


def _compress_unmatched_entries(
    codes: np.ndarray, pairs: _PairSlices
) -> tuple[np.ndarray, _PairSlices]:
    """Truncate the unmatched segments of very long sequences, so each pair's cost scales with its overlap.

    In a segment that shares no items with the shorter sequence, at most that sequence's length can be aligned.
    Every alignment deletes the rest of the segment, at a cost of one per entry.
    """
    skewed_pairs = np.flatnonzero(
        pairs.long_size > np.maximum(VERY_LONG, 4 * pairs.short_size)
    )
    parts, end = [codes], len(codes)
    starts = pairs.long_start.copy()
    sizes = pairs.long_size.copy()
    for (start, size), group in groupby(
        skewed_pairs, lambda pair: (pairs.long_start[pair], pairs.long_size[pair])
    ):
        item_order = np.argsort(codes[start : start + size], kind="stable")
        sorted_items = codes[start + item_order]
        for pair in group:
            short_items = np.unique(
                codes[pairs.short_start[pair] :][: pairs.short_size[pair]]
            )
            low = sorted_items.searchsorted(short_items)
            high = sorted_items.searchsorted(short_items, "right")
            segment_starts = np.append(
                0, np.sort(item_order[ragged.concat_ranges(low, high - low)])
            )
            segment_sizes = np.minimum(
                np.diff(segment_starts, append=size), pairs.short_size[pair] + 1
            )
            if end + segment_sizes.sum() <= len(codes) + MAX_COPIED_ENTRIES:
                parts.append(
                    codes[ragged.concat_ranges(start + segment_starts, segment_sizes)]
                )
                starts[pair], sizes[pair], end = (
                    end,
                    len(parts[-1]),
                    end + len(parts[-1]),
                )
    return np.concatenate(parts), pairs._replace(long_start=starts, long_size=sizes)


def _count_active_pairs(step_counts: np.ndarray) -> list[int]:
    """Return the number of active pairs at each step. ``step_counts`` must be sorted in descending order."""
    return np.searchsorted(-step_counts, -np.arange(step_counts[0])).tolist()


def _levenshtein(codes: np.ndarray, pairs: _PairSlices) -> np.ndarray:
    """Compute bit-vector edit distances (Myers 1999), with one lane per 64 entries of each shorter sequence.

    Each lane stores the positive and negative vertical deltas (``vp``, ``vn``) of its part of the current
    DP column as bit masks; ``hp`` and ``hn`` are the horizontal deltas. A lane runs one step behind the
    previous lane, so its carry is ready and all lanes of all pairs advance in one vector operation.
    """
    n_words = -(-pairs.short_size // WORD_BITS)
    first_lane = ragged.start_offsets(n_words)
    last_lane = first_lane + n_words - 1
    lanes = np.zeros((n_words.sum(), WORD_BITS), codes.dtype)
    lanes.ravel()[ragged.concat_ranges(first_lane * WORD_BITS, pairs.short_size)] = (
        pairs.short_entries(codes)
    )
    delay = np.arange(len(lanes)) - np.repeat(first_lane, n_words)
    max_delay = n_words.max() - 1
    cursor = np.repeat(pairs.long_start, n_words) - delay

    vn, hp_carry, hn_carry = np.zeros((3, len(lanes)), np.uint64)
    vp = ~vn
    last_row_mask = np.uint64(1) << ((pairs.short_size - 1) % WORD_BITS).astype(
        np.uint64
    )
    distances = pairs.short_size.copy()
    for step, n_active in enumerate(_count_active_pairs(pairs.long_size + n_words - 1)):
        n = last_lane[n_active - 1] + 1
        vp = vp[:n]
        vn = vn[:n]
        hp_carry = hp_carry[:n]
        hn_carry = hn_carry[:n]
        hp_carry[first_lane[:n_active]], hn_carry[first_lane[:n_active]] = 1, 0
        entry = codes.take(cursor[:n] + step, mode="clip")
        matches = np.packbits(lanes[:n] == entry[:, None], bitorder="little").view(
            "<u8"
        )
        if step < max_delay:
            matches[delay[:n] > step] = 0
        match_or_carry = matches | hn_carry
        diag_zero = (((match_or_carry & vp) + vp) ^ vp) | match_or_carry | vn
        hp, hn = vn | ~(diag_zero | vp), vp & diag_zero
        distances[:n_active] += (
            hp[last_lane[:n_active]] & last_row_mask[:n_active]
        ) != 0
        distances[:n_active] -= (
            hn[last_lane[:n_active]] & last_row_mask[:n_active]
        ) != 0
        hp_shifted = (hp << 1) | hp_carry
        hn_shifted = (hn << 1) | hn_carry
        vp = hn_shifted | ~(diag_zero | hp_shifted)
        vn = hp_shifted & diag_zero
        hp_carry[1:], hn_carry[1:] = hp[:-1] >> (WORD_BITS - 1), hn[:-1] >> (
            WORD_BITS - 1
        )
    return distances


def _single_pass_distances(codes: np.ndarray, pairs: _PairSlices) -> np.ndarray:
    """Compute single-pass distances by counting the edits saved relative to deleting and inserting every entry.

    A substitution saves one edit and a match saves two. The DP rows of all pairs are concatenated in one array.
    """
    widths = pairs.short_size + 1
    starts = ragged.start_offsets(widths)
    ends = np.cumsum(widths)
    short_codes = np.zeros(ends[-1], codes.dtype)
    short_codes[ragged.concat_ranges(starts + 1, pairs.short_size)] = (
        pairs.short_entries(codes)
    )
    savings, aligned_savings = np.zeros(
        (2, len(short_codes)), np.min_scalar_type(2 * widths.max())
    )
    for step, n_active in enumerate(_count_active_pairs(pairs.long_size)):
        n = ends[n_active - 1]
        matches = short_codes[:n] == np.repeat(
            codes[step:].take(pairs.long_start[:n_active]), widths[:n_active]
        )
        np.maximum(
            savings[1:n], savings[: n - 1] + matches[1:] + 1, out=aligned_savings[1:n]
        )
        aligned_savings[starts[:n_active]] = 0
        np.maximum(aligned_savings[1:n], aligned_savings[: n - 1], out=savings[1:n])
        savings[starts[:n_active]] = 0
    return pairs.long_size + pairs.short_size - savings[ends - 1]
