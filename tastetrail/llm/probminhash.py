"""Weighted word shingles, their exact probability Jaccard similarity, and ProbMinHash signatures that estimate it."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastetrail.llm import texts as tx

# A shingle counts as common if it occurs in more than this fraction of the texts being compared.
_COMMON_FRACTION = 1 / 8
CHECKSUM_BYTES = 2


class Shingles(NamedTuple):
    """Shingles of one or more texts: hashes sorted within each text (``keys``), ``weights`` and counts (``sizes``)."""

    keys: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def split(self) -> list["Shingles"]:
        """Return a separate ``Shingles`` for each text."""
        offsets = np.cumsum(self.sizes)[:-1]
        return list(
            map(
                Shingles,
                np.split(self.keys, offsets),
                np.split(self.weights, offsets),
                self.sizes[:, None],
            )
        )


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build shingles of ``width`` lowercased, whitespace-separated words; a text with fewer words is one shingle.

    A shingle's weight is ``1 + ln(occurrences)``, so repetition counts but a repeated line cannot dominate a text.
    """
    words, codes, n_words = tx.dictionary_encode_parts(pc.utf8_split_whitespace(texts))
    multisets = tx.shingle_multisets(
        tx.hash_strings(pc.utf8_lower(words))[codes], n_words, width
    )
    return Shingles(multisets.keys, 1 + np.log(multisets.counts), multisets.sizes)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` (Moulton and Jiang 2018).

    With equal weights this is the Jaccard similarity. In descending order of ``x / y``, the maximum is the first
    term up to ``i`` and the second after it, so cumulative sums give all denominators.
    """
    if not len(right.keys):
        return 0.0
    indices = right.keys.searchsorted(left.keys)
    is_shared = right.keys.take(indices, mode="clip") == left.keys
    x = left.weights[is_shared]
    y = right.weights[indices[is_shared]]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    prefix_sums = left.weights.sum() - x.sum() + x.cumsum()
    suffix_sums = right.weights.sum() - y.cumsum()
    return float((1 / (prefix_sums / x + suffix_sums / y)).sum())


def similarity_upper_bounds(shingles: Shingles) -> np.ndarray:
    """Compute pairwise upper bounds on probability Jaccard similarity. Every text must contain words.

    If shared shingles make up fractions ``a`` and ``b`` of two texts' weights, the bound is
    ``1 / (1 / a + 1 / b - 1)``. One matrix product computes these fractions for the common shingles. Any other
    shingle that occurs in at least two texts is assumed to be shared.
    """
    _, shingle_ids, doc_freq = np.unique(
        shingles.keys, return_inverse=True, return_counts=True
    )
    text_ids = tx.segment_ids(shingles.sizes)
    is_common = doc_freq > max(1, _COMMON_FRACTION * len(shingles.sizes))
    fractions = shingles.weights / np.bincount(text_ids, shingles.weights)[text_ids]
    common_mask = is_common[shingle_ids]
    common_weights = np.zeros((len(shingles.sizes), is_common.sum()))
    common_weights[
        text_ids[common_mask], is_common.cumsum()[shingle_ids[common_mask]] - 1
    ] = fractions[common_mask]
    overlap = (
        common_weights @ np.sign(common_weights).T
        + np.bincount(
            text_ids, fractions * (~common_mask & (doc_freq[shingle_ids] > 1))
        )[:, None]
        + 1e-9
    )
    return 1 / (1 / overlap + 1 / overlap.T - 1)


def compute_signatures(shingles: Shingles, size: int, seed: int) -> np.ndarray:
    """Compute a ProbMinHash signature (Ertl 2020) of ``size`` positions for each text.

    The chance that two signatures match at a position is the texts' probability Jaccard similarity. Each shingle
    seeds a Poisson process whose rate is its weight, each arrival is assigned to a random position, and each position
    keeps its earliest arrival. A shingle stops once its arrival time exceeds the latest time stored for its text,
    since it can no longer update any position; in a long text most stop at their first arrival. Each position
    stores a random 24-bit tag from its earliest arrival.
    """
    tag_mask = np.uint64(0xFFFFFF)
    # Positive doubles sort like their bit patterns, so one minimum finds both the earliest time and its low-bit tag.
    earliest = np.full((len(shingles.sizes), size), np.inf).view(np.uint64)
    stream_seeds = tx.splitmix64(shingles.keys + np.uint64(seed))
    text_ids = tx.segment_ids(shingles.sizes)
    mean_gaps = 1 / shingles.weights
    last_times = np.zeros(len(stream_seeds))
    n_drawn = 0
    while len(stream_seeds):
        # A short text has few shingles that each need hundreds of arrivals, so draw them in growing batches.
        draw_indices = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
        n_drawn += len(draw_indices)
        bits = tx.splitmix64(stream_seeds + draw_indices[:, None] * tx.GOLDEN_GAMMA)
        times = np.log(((bits >> np.uint64(32)) + 0.5) / 2**32) * -mean_gaps
        times[0] += last_times
        if len(draw_indices) > 1:
            np.cumsum(times, axis=0, out=times)
        positions = (
            (bits & np.uint64(0xFFFFFF00)) * np.uint64(size) >> np.uint64(32)
        ).view(np.int64)
        tagged_times = times.view(np.uint64) & ~tag_mask | bits & tag_mask
        np.minimum.at(
            earliest.ravel(),
            (text_ids * size + positions).ravel(),
            tagged_times.ravel(),
        )
        active = np.flatnonzero(
            times[-1] < earliest.max(axis=1).view(np.float64)[text_ids]
        )
        stream_seeds = stream_seeds[active]
        text_ids = text_ids[active]
        mean_gaps = mean_gaps[active]
        last_times = times[-1, active]
    return (earliest & tag_mask).astype(np.uint32)


def pack_bands(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Pack signatures by ``[text, band]``: each position's low byte, then a ``CHECKSUM_BYTES`` checksum of the other bits.

    One byte is enough to count matching positions. However, pages from one template often differ in a single position
    of a band, and without the checksum one in 256 such pairs would collide in the same bucket.
    """
    bands = signatures.reshape(
        len(signatures), signatures.shape[1] // band_size, band_size
    )
    checksums = np.bitwise_xor.reduce(bands >> 8, axis=2, keepdims=True).astype(
        f"<u{CHECKSUM_BYTES}"
    )
    return np.concatenate([bands.astype(np.uint8), checksums.view(np.uint8)], axis=2)
