"""Exact edit distance using run-length encoding, for long histories with many consecutive repeats.

The distance is the length difference, plus one per substituted entry of the shorter sequence and two per unaligned
entry. Entries of a run that outnumber the item's occurrences in the longer sequence always cost at least one; any
further cost is *excess*. For each excess below a bound, the search tracks the shortest prefix of the longer sequence
that the runs so far can consume. It takes O(runs * bound ** 2) steps, regardless of sequence length.
"""

from collections.abc import Iterator

import numpy as np

from tastetrail.functions import ragged

UNSETTLED = -1
# Approximate cost of one search step, measured in DP cells of the bit-vector algorithm.
_CELLS_PER_STEP = 24
_BATCH_STEPS = 1 << 20
# State transitions evaluated at once, across all pairs in a batch.
_BATCH_MOVES = 1 << 16
# Most runs are short enough that the excess they add is below this threshold.
_NARROW = 3


def compute_run_length_distances(
    codes: np.ndarray,
    long_start: np.ndarray,
    long_size: np.ndarray,
    short_start: np.ndarray,
    short_size: np.ndarray,
) -> np.ndarray:
    """Return the distance for each pair of non-empty ``codes`` slices, or ``UNSETTLED`` where full DP is cheaper."""
    search = _RunSearch(codes, long_start, long_size, short_start, short_size)
    distances = np.full(len(long_size), UNSETTLED)
    pending = np.argsort(-search.n_runs)
    bound = 1
    step_budget = long_size * short_size // _CELLS_PER_STEP
    while len(
        pending := pending[
            ((distances == UNSETTLED) & (search.steps(bound) <= step_budget))[pending]
        ]
    ):
        for batch in ragged.batches(np.full(len(pending), bound**2), _BATCH_STEPS):
            distances[pending[batch]] = search.within(pending[batch], bound)
        bound *= 3
    return distances


def _iter_transitions(
    bound: int, n_increments: int, n_pairs: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(before, after)`` excess values below ``bound`` that rise by less than ``n_increments``."""
    after = np.arange(bound)
    counts = np.minimum(after + 1, n_increments)
    for batch in ragged.batches(counts * n_pairs, _BATCH_MOVES):
        yield ragged.concat_ranges(
            after[batch] + 1 - counts[batch], counts[batch]
        ), np.repeat(after[batch], counts[batch])


class _RunSearch:
    """Run-length encoding of the shorter sequences, with an inverted index of item positions in the longer ones."""

    def __init__(
        self,
        codes: np.ndarray,
        long_start: np.ndarray,
        long_size: np.ndarray,
        short_start: np.ndarray,
        short_size: np.ndarray,
    ):
        n_codes = int(codes.max()) + 1
        self._stride = 4 * (long_size.max() + 2)
        starts, first_idx, long_idx = np.unique(
            long_start, return_index=True, return_inverse=True
        )
        sizes = long_size[first_idx]
        keys = (
            np.repeat(np.arange(len(sizes)) * n_codes, sizes)
            + codes[ragged.concat_ranges(starts, sizes)]
        )
        order = np.argsort(keys, kind="stable")
        unique_keys, key_starts, counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self._positions = ragged.concat_ranges(np.zeros_like(sizes), sizes)[order]
        # Offset each (longer sequence, item) key into its own range, so one binary search covers all keys.
        self._places = (
            np.repeat(np.arange(len(unique_keys)) * self._stride, counts)
            + self._positions
        )
        self._gains = self._places + ragged.concat_ranges(
            np.full_like(counts, 2), counts
        )

        boundaries = np.union1d(
            np.flatnonzero(codes[1:] != codes[:-1]) + 1,
            [short_start, short_start + short_size],
        )
        first_boundary = boundaries.searchsorted(short_start)
        self.n_runs = boundaries.searchsorted(short_start + short_size) - first_boundary
        runs = ragged.concat_ranges(first_boundary, self.n_runs)
        key_idx = ragged.find_indices_sorted(
            np.repeat(long_idx * n_codes, self.n_runs) + codes[boundaries[runs]],
            unique_keys,
        )
        run_lengths = boundaries[runs + 1] - boundaries[runs]
        occurrences = np.append(counts, 0)[key_idx]
        self._runs = np.stack(
            [
                run_lengths,
                occurrences,
                np.append(key_starts, 0)[key_idx],
                key_idx * self._stride,
            ]
        )
        self._first_run = ragged.start_offsets(self.n_runs)
        self._long_size = long_size
        self._least = (
            long_size
            - short_size
            + np.add.reduceat(np.maximum(run_lengths - occurrences, 0), self._first_run)
        )
        self._narrow = run_lengths + np.minimum(run_lengths, occurrences) < _NARROW
        self._n_narrow = np.add.reduceat(self._narrow, self._first_run, dtype=np.int64)

    def steps(self, bound: int) -> np.ndarray:
        """Estimate the number of steps :meth:`within` takes for each pair."""
        return bound * (
            self._n_narrow * _NARROW + (self.n_runs - self._n_narrow) * (bound + 1) // 2
        )

    def within(self, pairs: np.ndarray, bound: int) -> np.ndarray:
        """Return the distance for each pair whose excess is below ``bound``, and ``UNSETTLED`` for the rest."""
        consumed = np.zeros((len(pairs), bound), np.int64)
        sizes = self._long_size[pairs]
        active = np.arange(len(pairs))
        step = 0
        while len(
            active := active[
                (step < self.n_runs[pairs[active]])
                & (consumed[active, -1] <= sizes[active])
            ]
        ):
            runs = self._first_run[pairs[active]] + step
            for is_narrow in (True, False):
                if len(rows := active[mask := self._narrow[runs] == is_narrow]):
                    transitions = _iter_transitions(
                        bound, _NARROW if is_narrow else bound, len(rows)
                    )
                    next_states = [
                        self._advance(consumed[rows], runs[mask], *transition)
                        for transition in transitions
                    ]
                    consumed[rows] = np.minimum(
                        np.hstack(next_states), sizes[rows, None] + 1
                    )
            step += 1
        feasible = consumed <= sizes[:, None]
        return np.where(
            feasible[:, -1], self._least[pairs] + feasible.argmax(axis=1), UNSETTLED
        )

    def _advance(
        self,
        consumed: np.ndarray,
        runs: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
    ) -> np.ndarray:
        """Return the prefix lengths consumed after each row's next run, as excess goes from ``before`` to ``after``."""
        run_lengths, occurrences, key_start, offset = self._runs[:, runs, None]
        start = consumed[:, before]
        n_passed = (self._places.searchsorted(offset + consumed) - key_start)[:, before]
        # The run needs a segment with enough matches, and whose length plus match count is also large enough.
        n_matches = np.minimum(run_lengths, occurrences) - (after - before)
        last_match = self._positions.take(
            key_start + n_passed + n_matches - 1, mode="clip"
        )
        match_end = np.where(
            n_matches <= 0,
            start,
            np.where(n_passed + n_matches <= occurrences, last_match + 1, self._stride),
        )
        required_gain = np.maximum(start + n_passed + run_lengths + n_matches, 0)
        alignment_end = required_gain - (
            self._gains.searchsorted(offset + required_gain, "right") - key_start
        )
        return np.minimum.reduceat(
            np.maximum(match_end, alignment_end),
            np.flatnonzero(np.diff(after, prepend=-1)),
            axis=1,
        )
