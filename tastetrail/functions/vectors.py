"""Arithmetic on factor vectors, unrolled over the components to stay within whole-stage codegen."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two array columns, or null if either is null."""
    return F.expr(" + ".join(f"{left}[{k}] * {right}[{k}]" for k in range(rank)))


def squared_distance(left: str, right: str, rank: int) -> Column:
    """Return the squared Euclidean distance between two array columns."""
    return F.expr(
        " + ".join(f"pow({left}[{k}] - {right}[{k}], 2)" for k in range(rank))
    )


def unit_vector(vector: str, rank: int) -> Column:
    """L2-normalize a vector, leaving zero vectors unchanged."""
    length = F.sqrt(dot(vector, vector, rank))
    return F.zip_with(
        vector,
        F.array_repeat(length, rank),
        lambda x, norm: F.zeroifnull(F.try_divide(x, norm)),
    )


def mean_vector(vector: str, rank: int) -> Column:
    """Return an aggregate expression for the element-wise mean."""
    return F.expr(f"array({', '.join(f'avg({vector}[{k}])' for k in range(rank))})")


def zero_vector(rank: int) -> Column:
    """Return a zero vector, the default for users and items without training ratings."""
    return F.array_repeat(F.lit(0.0), rank)
