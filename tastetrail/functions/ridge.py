"""Batched ridge regression for one half-step of alternating least squares (ALS).

Each row ``x`` (a user or an item) minimises ``sum(w * (rating - x . fixed_factor) ** 2) + reg * sum(w) * |x| ** 2``
over its ratings. This is the count-weighted regularisation of Zhou, Wilkinson, Schreiber and Pan (2008).
"""

import math
from collections.abc import Iterator

import numpy as np

from tastetrail.functions import ragged

# Ratings gathered and linear systems solved per batch; sized to fit in the CPU cache.
BATCH_CELLS, BATCH_SYSTEMS = 1 << 14, 1 << 10


class RidgeRows:
    """Per-row ridge regression problems, bucketed by rating count so each NumPy call handles many rows.

    Row ``i`` has the next ``sizes[i]`` ratings, at least one. ``partners`` indexes the fixed factor matrix.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        partners: np.ndarray,
        ratings: np.ndarray,
        weights: np.ndarray,
    ):
        starts = ragged.start_offsets(sizes)
        self.support = np.add.reduceat(weights, starts)
        # Pad short rows with a sentinel entry that points to a zero factor vector.
        partners = np.append(partners, -1)
        ratings = np.append(ratings, 0)
        scales = np.sqrt(np.append(weights, 1))
        pad_multiple = 1 << np.maximum(np.frexp(sizes)[1] - 3, 0)
        widths = -(-sizes // pad_multiple) * pad_multiple
        self._stacks = []
        for width in np.unique(widths):
            bucket_rows = np.flatnonzero(widths == width)
            offsets = np.arange(width)
            batch_size = max(BATCH_CELLS // width, 1)
            for start in range(0, len(bucket_rows), batch_size):
                rows = bucket_rows[start : start + batch_size]
                rating_idx = np.where(
                    offsets < sizes[rows, None], starts[rows, None] + offsets, -1
                )
                weighted_idx = np.nonzero(scales[rating_idx] != 1)
                self._stacks.append(
                    (
                        rows,
                        partners[rating_idx],
                        ratings[rating_idx],
                        weighted_idx,
                        scales[rating_idx[weighted_idx], None],
                    )
                )

    def _designs(
        self, fixed_factors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each batch's row indices and weighted ``[fixed factor, rating]`` design matrices."""
        padded = np.zeros((fixed_factors.shape[0] + 1, fixed_factors.shape[1] + 1))
        padded[:-1, :-1] = fixed_factors
        for rows, factor_idx, ratings, weighted_idx, scales in self._stacks:
            design = padded.take(factor_idx, axis=0)
            design[:, :, -1] = ratings
            if len(scales):
                design[weighted_idx] *= scales
            yield rows, design

    def solve(self, fixed_factors: np.ndarray, reg: float) -> np.ndarray:
        """Solve for each row's factor vector, holding the other side's factors fixed."""
        rank = fixed_factors.shape[1]
        factors = np.empty((len(self.support), rank))
        ridge = reg * self.support
        pending_rows, moments = [], []
        for batch_number, (rows, design) in enumerate(self._designs(fixed_factors), 1):
            features = design[:, :, :-1]
            if 2 * design.shape[1] <= rank:
                # For rows with few ratings, the dual system is much smaller and gives the same solution.
                dual_coef = _solve_cholesky(
                    np.vecdot(features[:, :, None], features[:, None]),
                    design[:, :, -1],
                    ridge[rows],
                )
                factors[rows] = np.einsum("ni,nik->nk", dual_coef, features)
            else:
                pending_rows.append(rows)
                moments.append(features.transpose(0, 2, 1) @ design)
            if pending_rows and (
                batch_number == len(self._stacks)
                or sum(map(len, pending_rows)) >= BATCH_SYSTEMS
            ):
                system_rows = np.concatenate(pending_rows)
                systems = np.concatenate(moments)
                factors[system_rows] = _solve_cholesky(
                    systems[:, :, :-1], systems[:, :, -1], ridge[system_rows]
                )
                pending_rows, moments = [], []
        return factors

    def summaries(
        self, fixed_factors: np.ndarray, reg: np.ndarray | float
    ) -> np.ndarray:
        """Return each row's total weight, total weight times ``reg``, and flattened second-moment matrix.

        These are sufficient statistics for :func:`solve_summaries` and can be summed across partitions of the ratings.
        """
        summaries = np.empty((len(self.support), 2 + (fixed_factors.shape[1] + 1) ** 2))
        summaries[:, 0], summaries[:, 1] = self.support, reg * self.support
        for rows, design in self._designs(fixed_factors):
            summaries[rows, 2:] = (design.transpose(0, 2, 1) @ design).reshape(
                len(rows), -1
            )
        return summaries


def solve_summaries(summaries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's optimal factors, its squared error, and its ratings' L2 penalty on user and item factors."""
    width = math.isqrt(summaries.shape[1] - 2)
    support = summaries[:, 0]
    ridge = summaries[:, 1]
    moments = summaries[:, 2:].reshape(-1, width, width)
    gram = moments[:, :-1, :-1]
    factors = _solve_cholesky(gram, moments[:, :-1, -1], ridge)
    residual_coef = np.column_stack([factors, -np.ones(len(factors))])
    sq_error = np.einsum(
        "ni,ni->n", residual_coef, np.einsum("nij,nj->ni", moments, residual_coef)
    )
    penalty = ridge * (
        np.einsum("ni,ni->n", factors, factors) + np.einsum("nii->n", gram) / support
    )
    return factors, np.maximum(sq_error, 0), penalty


def _solve_cholesky(gram: np.ndarray, rhs: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Solve ``(gram + ridge * I) x = rhs`` for a batch of linear systems.

    Uses a Cholesky decomposition vectorised along the last axis. For systems this small, it is about
    twice as fast as ``np.linalg.solve``, which makes one LAPACK call per system.
    """
    solutions = np.empty(rhs.shape)
    size = rhs.shape[1]
    for start in range(0, len(rhs), BATCH_SYSTEMS):
        batch = slice(start, start + BATCH_SYSTEMS)
        upper = np.empty((size, size + 1, len(ridge[batch])))
        upper[:, :size], upper[:, size] = gram[batch].transpose(1, 2, 0), rhs[batch].T
        for j in range(size):
            upper[j, j] += ridge[batch]
            upper[j, j:] -= np.einsum("kn,kin->in", upper[:j, j], upper[:j, j:])
            upper[j, j:] *= upper[j, j] ** -0.5
        x = upper[:, size]
        for j in reversed(range(size)):
            x[j] /= upper[j, j]
            x[:j] -= upper[:j, j] * x[j]
        solutions[batch] = x.T
    return solutions
