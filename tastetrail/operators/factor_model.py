"""Factor models stored as user and item factor tables, with their hyperparameters, initialisation and scoring."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.hashing import seeded_uniform
from tastetrail.functions.vectors import dot, unit_vector
from tastetrail.operators.skew import skew_safe_lookup_join

ColdStart = Literal["null", "drop", "zero"]
# Initial components other than the mean rating are uniformly distributed between 0 and this value.
START_SPREAD = 3


@dataclass(frozen=True)
class AlsParams:
    """Hyperparameters for alternating least squares. ``reg`` is scaled by each user's and item's support.

    ``start``: ``mean`` initialises each user with their mean rating followed by hash-based components;
    ``random`` uses a hash-based unit vector.
    ``repeats``: duplicate ratings of a movie by the same user either count as one cell (``average``), or each
    contribute to the loss and the support (``count``).
    """

    rank: int = 12
    iterations: int = 5
    reg: float = 0.1
    seed: int = 5
    start: Literal["mean", "random"] = "mean"
    repeats: Literal["average", "count"] = "average"

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1:
            raise ValueError("rank and iterations must be at least 1")
        if not self.reg > 0:
            raise ValueError(
                "reg must be positive, or users with few ratings have no unique vector"
            )
        if self.start not in ("mean", "random") or self.repeats not in (
            "average",
            "count",
        ):
            raise ValueError(
                f"unknown start or repeats: {self.start!r}, {self.repeats!r}"
            )

    def cell_weight(self) -> Column:
        """Return a cell's weight in the training loss."""
        return (
            F.col("n_ratings").cast("double") if self.repeats == "count" else F.lit(1.0)
        )


MEAN_START = AlsParams()
RANDOM_START = AlsParams(start="random", repeats="count")


@dataclass(frozen=True)
class FactorModel:
    """User and item factor tables, each with an id and ``features``. The ``by`` columns distinguish multiple models."""

    users: DataFrame
    items: DataFrame
    params: AlsParams
    by: tuple[str, ...] = ()

    def score(self, requests: DataFrame, cold_start: ColdStart = "null") -> DataFrame:
        """Add ``prediction``, the unclipped dot product, to rows with ``user_id`` and ``item_id``."""
        joined = requests
        for join_key, factors, features_col in (
            ("item_id", self.items, "_item"),
            ("user_id", self.users, "_user"),
        ):
            joined = skew_safe_lookup_join(
                joined,
                factors.select(
                    *self.by, join_key, F.col("features").alias(features_col)
                ),
                [*self.by, join_key],
                "left",
            )
        scored = joined.select(
            *requests.columns,
            dot("_user", "_item", self.params.rank).alias("prediction"),
        )
        return apply_cold_start(scored, cold_start)

    def vectors(self) -> DataFrame:
        """Union the user and item factors into one ``(side, id, features)`` table."""
        user_factors = self.users.selectExpr(
            *self.by, "'user' AS side", "user_id AS id", "features"
        )
        return user_factors.unionByName(
            self.items.selectExpr(
                *self.by, "'item' AS side", "item_id AS id", "features"
            )
        )


def apply_cold_start(scored: DataFrame, cold_start: ColdStart) -> DataFrame:
    """Apply the cold-start strategy to rows with no prediction: keep the null, drop the row, or predict 0."""
    if cold_start == "null":
        return scored
    if cold_start == "drop":
        return scored.filter("prediction IS NOT NULL")
    if cold_start == "zero":
        return scored.withColumn("seen", F.isnotnull("prediction")).withColumn(
            "prediction", F.zeroifnull("prediction")
        )
    raise ValueError(f"unknown cold start rule: {cold_start!r}")


def components(factors: DataFrame) -> DataFrame:
    """Explode ``features`` into one row per ``component`` with its ``weight``."""
    other_cols = [column for column in factors.columns if column != "features"]
    return factors.selectExpr(
        *other_cols, "posexplode(features) AS (component, weight)"
    )


def init_factors(cells: DataFrame, params: AlsParams = MEAN_START) -> DataFrame:
    """Return the initial ``(user_id, features)`` factors for every user in ``cells``."""
    user_means = cells.groupBy("user_id").agg(F.avg("rating").alias("mean_rating"))
    return with_initial_vector(user_means, params).drop("mean_rating")


def with_initial_vector(users: DataFrame, params: AlsParams) -> DataFrame:
    """Add the initial factor vector, ``features``, to rows with ``user_id`` and ``mean_rating``."""
    component_indices = F.sequence(F.lit(0), F.lit(params.rank - 1))

    def sample_uniform(component: Column) -> Column:
        return seeded_uniform(params.seed, "user_id", component)

    if params.start == "random":
        unnormalized = users.withColumn(
            "features", F.transform(component_indices, sample_uniform)
        )
        return unnormalized.withColumn("features", unit_vector("features", params.rank))
    initial_vector = F.transform(
        component_indices,
        lambda i: F.when(i == 0, F.col("mean_rating")).otherwise(
            START_SPREAD * sample_uniform(i)
        ),
    )
    return users.withColumn("features", initial_vector)
