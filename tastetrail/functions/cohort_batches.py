"""Batched ALS training of many small cohorts in one task, as a block-diagonal matrix with one block per cohort.

Cohorts share no matrix entries, so their models are independent, but each NumPy call updates all of them.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from tastetrail.functions import ragged
from tastetrail.functions.ridge import RidgeRows

# Target number of rating matrix entries (cells) per training batch.
BATCH_CELLS = 1 << 17

Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]


class UserHistories:
    """The distinct users of a block, with their initial factors, ratings, and the models that train on them.

    Rating weights default to 1 if there is no ``weights`` column.
    """

    def __init__(self, users: pa.Table):
        self.user_ids = users["user_id"].to_numpy()
        self.start = ragged.to_matrix(users["features"])
        self.sizes = ragged.list_lengths(users["items"])
        self.begins = ragged.start_offsets(self.sizes)
        self.item_ids, self.item_codes = _factorize_ids(ragged.values(users["items"]))
        self.ratings = ragged.values(users["ratings"])
        weights = (
            ragged.values(users["weights"]) if "weights" in users.column_names else 1.0
        )
        self.weights = np.broadcast_to(weights, self.ratings.shape)
        self._models = ragged.values(users["models"])
        self._members = np.repeat(
            np.arange(len(users)), ragged.list_lengths(users["models"])
        )

    def batches(self) -> Iterator["CohortBatch"]:
        """Yield all models in ascending id order, in batches with a bounded number of ratings."""
        order = np.lexsort([self.user_ids[self._members], self._models])
        models = self._models[order]
        members = self._members[order]
        model_ids, model_starts, model_idx = np.unique(
            models, return_index=True, return_inverse=True
        )
        offsets = np.append(model_starts, len(members))
        for batch in ragged.batches(
            np.add.reduceat(self.sizes[members], model_starts), BATCH_CELLS
        ):
            rows = slice(offsets[batch.start], offsets[batch.stop])
            yield CohortBatch(
                self, model_ids[batch], model_idx[rows] - batch.start, members[rows]
            )


class CohortBatch:
    """A batch of models from one block. A *user row* is a (model, user) pair and an *item row* a (model, item) pair.

    Most items in a cohort are singletons, rated by only one user. The factors of a user's singleton items are all
    multiples of one vector, proportional to the rating, and together affect that user like a single item with their
    root mean square rating. They are therefore merged into one *solved row* without changing the results.
    """

    def __init__(
        self,
        histories: UserHistories,
        model_ids: np.ndarray,
        model_idx: np.ndarray,
        members: np.ndarray,
    ):
        self._model_ids = model_ids
        self._item_ids = histories.item_ids
        self._start = histories.start[members]
        self._model_of = model_idx
        self._user_ids = histories.user_ids[members]
        sizes = histories.sizes[members]
        rating_idx = ragged.concat_ranges(histories.begins[members], sizes)
        user_rows = np.repeat(np.arange(len(members)), sizes)
        keys = (
            np.repeat(model_idx * len(self._item_ids), sizes)
            + histories.item_codes[rating_idx]
        )
        self._rated_keys = keys
        self._rated_bounds = np.append(0, np.cumsum(sizes))

        item_order = np.argsort(keys, kind="stable")
        keys = keys[item_order]
        rating_idx = rating_idx[item_order]
        user_rows = user_rows[item_order]
        item_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        self._item_keys = keys[item_starts]
        self._lay_out(
            np.diff(item_starts, append=len(keys)),
            user_rows,
            histories.ratings[rating_idx],
            histories.weights[rating_idx],
        )

    def _lay_out(
        self,
        item_sizes: np.ndarray,
        user_rows: np.ndarray,
        ratings: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Build both ALS half-steps from ratings sorted by item, merging each user's singleton items."""
        n_users = len(self._start)
        is_shared_item = item_sizes > 1
        shared_mask = np.repeat(is_shared_item, item_sizes)
        singletons = np.flatnonzero(~shared_mask)
        weight_sums = np.bincount(user_rows[singletons], weights[singletons], n_users)
        singleton_users = np.flatnonzero(weight_sums)
        sum_squares = np.bincount(
            user_rows[singletons],
            weights[singletons] * ratings[singletons] ** 2,
            n_users,
        )
        rms_ratings = np.sqrt(
            sum_squares[singleton_users] / weight_sums[singleton_users]
        )

        merged_row = (np.cumsum(weight_sums > 0) - 1)[user_rows[singletons]]
        self._solved_row, self._multiple = np.cumsum(is_shared_item) - 1, np.ones(
            len(item_sizes)
        )
        self._solved_row[~is_shared_item] = is_shared_item.sum() + merged_row
        self._multiple[~is_shared_item] = (
            ratings[singletons] / np.where(rms_ratings > 0, rms_ratings, 1)[merged_row]
        )

        sizes = np.append(item_sizes[is_shared_item], np.ones_like(singleton_users))
        user_rows = np.append(user_rows[shared_mask], singleton_users)
        ratings = np.append(ratings[shared_mask], rms_ratings)
        weights = np.append(weights[shared_mask], weight_sums[singleton_users])
        solved_rows = np.repeat(np.arange(len(sizes)), sizes)
        self._items = RidgeRows(sizes, user_rows, ratings, weights)
        user_order = np.argsort(
            user_rows.astype(np.min_scalar_type(n_users)), kind="stable"
        )
        self._users = RidgeRows(
            np.bincount(user_rows),
            solved_rows[user_order],
            ratings[user_order],
            weights[user_order],
        )

    def fit(self, iterations: int, reg: float) -> Iterator[Scorer]:
        """Run ALS, yielding after each iteration a function that predicts ratings for user rows and item rows."""
        user_factors = self._start
        for _ in range(iterations):
            item_factors = self._items.solve(user_factors, reg)
            user_factors = self._users.solve(item_factors, reg)
            yield partial(self._score, user_factors, item_factors)

    def _score(
        self,
        users: np.ndarray,
        items: np.ndarray,
        user_rows: np.ndarray,
        item_rows: np.ndarray,
    ) -> np.ndarray:
        return self._multiple[item_rows] * np.vecdot(
            users[user_rows], items.take(self._solved_row[item_rows], axis=0)
        )

    def select(self, requests: pa.Table) -> pa.Table:
        """Return the requests for this batch's models. ``requests`` must be sorted by ``model_id``."""
        model_ids = requests["model_id"].to_numpy()
        return requests[
            model_ids.searchsorted(self._model_ids[0]) : model_ids.searchsorted(
                self._model_ids[-1], "right"
            )
        ]

    def user_rows(self, requests: pa.Table) -> np.ndarray:
        """Return the user row of each request, or -1 if not found."""
        return ragged.find_indices(
            [self._models(requests), requests["user_id"].to_numpy()],
            [self._model_of, self._user_ids],
        )

    def item_rows(self, requests: pa.Table) -> np.ndarray:
        """Return the item row of each request, or -1 if not found."""
        codes = ragged.find_indices_sorted(
            requests["item_id"].to_numpy(), self._item_ids
        )
        keys = np.where(
            codes < 0, -1, self._models(requests) * len(self._item_ids) + codes
        )
        return ragged.find_indices_sorted(keys, self._item_keys)

    def unrated(self, user_row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the item rows and item ids in this user row's model that the user has not rated."""
        first_key = self._model_of[user_row] * len(self._item_ids)
        low, high = self._item_keys.searchsorted(
            [first_key, first_key + len(self._item_ids)]
        )
        rated_keys = self._rated_keys[
            self._rated_bounds[user_row] : self._rated_bounds[user_row + 1]
        ]
        rows = np.delete(
            np.arange(low, high), self._item_keys[low:high].searchsorted(rated_keys)
        )
        return rows, self._item_ids[self._item_keys[rows] - first_key]

    def _models(self, requests: pa.Table) -> np.ndarray:
        return self._model_ids.searchsorted(requests["model_id"].to_numpy())


def _factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each input id's index into them, using half the memory of ``np.unique``."""
    order = ids.argsort()
    ids, is_new = ids[order], np.ones(len(ids), bool)
    np.not_equal(ids[1:], ids[:-1], out=is_new[1:])
    ids = ids[is_new]
    codes = np.empty(len(order), np.int32)
    codes[order] = is_new.cumsum(dtype=np.int32)
    codes -= 1
    return ids, codes
