"""Naive single-machine reference implementations that share no code with the library."""

import hashlib
import math
from collections import defaultdict, namedtuple
from functools import cached_property
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq

Rating = namedtuple("Rating", "user item rating ts")


def digest(*parts):
    return hashlib.md5(":".join(map(str, parts)).encode()).hexdigest()


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def mean(values):
    values = list(values)
    return fmean(values) if values else None


def rms(errors):
    errors = list(errors)
    return math.sqrt(fmean(error**2 for error in errors)) if errors else None


def pooled_and_macro_rmse(errors_by_user):
    error_lists = list(errors_by_user.values())
    return rms(error for errors in error_lists for error in errors), mean(
        map(rms, error_lists)
    )


def edit_distance(a, b, single_pass=False):
    if len(a) < len(b):
        a, b = b, a
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        without_insert = [i] + [
            min(row[j + 1] + 1, row[j] + (x != y)) for j, y in enumerate(b)
        ]
        row = [i]
        for j in range(len(b)):
            row.append(
                min(
                    without_insert[j + 1],
                    (without_insert if single_pass else row)[j] + 1,
                )
            )
    return row[-1]


def build_sequences(rows):
    return group_by_key(
        (row.user, row.item) for row in sorted(rows, key=lambda row: (row.ts, row.item))
    )


def build_edges(sequences, single_pass=False):
    """Return ``{(target, neighbor): (edit distance, max sequence length)}`` for all pairs with similarity above 0."""
    item_sets = {user: set(items) for user, items in sequences.items()}
    distances = {
        (a, b): (
            edit_distance(sequences[a], sequences[b], single_pass),
            max(len(sequences[a]), len(sequences[b])),
        )
        for a in sequences
        for b in sequences
        if not item_sets[a].isdisjoint(item_sets[b])
    }
    return {
        pair: (distance, length)
        for pair, (distance, length) in distances.items()
        if distance < length
    }


def build_cells(rows):
    return {
        pair: fmean(values)
        for pair, values in group_by_key(
            ((row.user, row.item), row.rating) for row in rows
        ).items()
    }


def init_user_factors(cells, rank=12, seed=5):
    return {
        user: np.array(
            [fmean(values)]
            + [3 * int(digest(seed, user, k)[:8], 16) / 2**32 for k in range(1, rank)]
        )
        for user, values in group_by_key(
            (user, rating) for (user, _), rating in cells.items()
        ).items()
    }


def solve_factors(observations, fixed_factors, reg=0.1):
    """Solve a ridge regression per id from ``(id, other_id, rating)`` rows and the other side's ``fixed_factors``."""
    factors = {}
    for key, ratings in group_by_key(
        (key, (other_id, rating)) for key, other_id, rating in observations
    ).items():
        design = np.array([fixed_factors[other_id] for other_id, _ in ratings])
        ridge = reg * len(ratings) * np.eye(design.shape[1])
        factors[key] = np.linalg.solve(
            design.T @ design + ridge, design.T @ [rating for _, rating in ratings]
        )
    return factors


class Model(namedtuple("Model", "users items")):
    def predict(self, user, item):
        return (
            float(self.users[user] @ self.items[item])
            if user in self.users and item in self.items
            else None
        )

    def objective(self, cells, reg=0.1):
        return sum(
            (rating - self.predict(user, item)) ** 2
            + reg * (sum(self.users[user] ** 2) + sum(self.items[item] ** 2))
            for (user, item), rating in cells.items()
        )

    def ranking(self, user, rated, k=10):
        """Return the user's top ``k`` ``(item, score)`` pairs, excluding items already in ``rated``."""
        scores = [
            (item, float(self.users[user] @ vector))
            for item, vector in self.items.items()
            if (user, item) not in rated
        ]
        return sorted(scores, key=lambda pair: (-round(pair[1], 6), pair[0]))[:k]

    def components(self):
        sides = (("user", self.users), ("item", self.items))
        return [
            (side, key, k, x)
            for side, vectors in sides
            for key, vector in vectors.items()
            for k, x in enumerate(vector)
        ]


def iterate_als(cells, iterations=5, initial_factors=None):
    users = {**init_user_factors(cells), **(initial_factors or {})}
    for _ in range(iterations):
        items = solve_factors(
            ((item, user, rating) for (user, item), rating in cells.items()), users
        )
        users = solve_factors(
            ((user, item, rating) for (user, item), rating in cells.items()), items
        )
        yield Model(users, items)


def fit(cells, iterations=5, initial_factors=None):
    return list(iterate_als(cells, iterations, initial_factors))[-1]


class Split:
    """A train/test split with its derived cells, similarity graph, models and predictions."""

    def __init__(self, train, test):
        self.train, self.test = train, test
        self.cells = build_cells(train)
        self.test_cells = build_cells(test)
        self.sequences = build_sequences(train)
        self.requests = group_by_key(
            (user, (item, rating)) for (user, item), rating in self.test_cells.items()
        )
        self.targets = [user for user in self.requests if user in self.sequences]

    @classmethod
    def hashed(cls, rows):
        splits = group_by_key(
            (digest(0, row.user, row.item) < "b3333333", row) for row in rows
        )
        return cls(splits.get(True, []), splits.get(False, []))

    @classmethod
    def exact(cls, rows):
        return cls._first_seven_tenths(
            [
                sorted(
                    rows,
                    key=lambda row: (
                        digest(200, row.user, row.item, row.ts),
                        row.rating,
                    ),
                )
            ]
        )

    @classmethod
    def temporal(cls, rows):
        sorted_rows = sorted(rows, key=lambda row: (row.ts, row.item, row.rating))
        return cls._first_seven_tenths(
            group_by_key((row.user, row) for row in sorted_rows).values()
        )

    @classmethod
    def _first_seven_tenths(cls, groups):
        cutoffs = [(rows, (7 * len(rows) + 5) // 10) for rows in groups]
        return cls(
            [row for rows, n_train in cutoffs for row in rows[:n_train]],
            [row for rows, n_train in cutoffs for row in rows[n_train:]],
        )

    @cached_property
    def edges(self):
        return build_edges(self.sequences)

    @cached_property
    def neighbors(self):
        return group_by_key(self.edges.keys())

    @cached_property
    def model(self):
        return fit(self.cells)

    @cached_property
    def scored(self):
        """``(user, item, rating, prediction or None)`` for each test cell, scored by the global model."""
        return [
            (*pair, rating, self.model.predict(*pair))
            for pair, rating in self.test_cells.items()
        ]

    def cohort_cells(self, users):
        return {
            (user, item): self.cells[user, item]
            for user in users
            for item in self.sequences[user]
        }

    @cached_property
    def privately_traced(self):
        """``(iteration, user, item, rating, prediction or None)`` per test cell, from each target's neighborhood model."""
        return [
            (iteration, user, item, rating, model.predict(user, item))
            for user in self.targets
            for iteration, model in enumerate(
                iterate_als(self.cohort_cells(self.neighbors[user])), 1
            )
            for item, rating in self.requests[user]
        ]

    @cached_property
    def privately_scored(self):
        return [row[1:] for row in self.privately_traced if row[0] == 5]

    @cached_property
    def contest(self):
        """Errors by model and user, on the test cells that the user's neighborhood model can score."""
        covered = [row for row in self.privately_scored if row[3] is not None]
        return {
            "global": group_by_key(
                (user, rating - self.model.predict(user, item))
                for user, item, rating, _ in covered
            ),
            "neighborhood": group_by_key(
                (user, rating - prediction) for user, _, rating, prediction in covered
            ),
        }


def usable(records):
    rows = (
        Rating(row["user_id"], row["item_id"], row["rating"], row["ts"])
        for row in records
    )
    return [row for row in rows if None not in row and 0.5 <= row.rating <= 5]


def rating_events(feed):
    return usable({row["event_id"]: row for row in feed if not row["deleted"]}.values())


class BruteForceReference:
    """The valid ratings and events of a store, and their train/test splits."""

    def __init__(self, folder):
        self.ratings = usable(pq.read_table(f"{folder}/ratings.parquet").to_pylist())
        self.events = rating_events(
            pq.read_table(f"{folder}/rating_feed.parquet").to_pylist()
        )
        self.hashed, self.whole = Split.hashed(self.ratings), Split(self.ratings, [])
