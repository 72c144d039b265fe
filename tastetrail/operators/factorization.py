"""Alternating least squares with count-weighted regularisation (ALS-WR) on DataFrames, from given initial factors.

MLlib's ALS chooses its own initial factors, so it can neither reproduce a specified run nor warm-start from a
saved model. These operators support both, and also handle 64-bit ids and hot keys.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.operators.factor_model import (
    MEAN_START,
    AlsParams,
    FactorModel,
    with_initial_vector,
)
from tastetrail.operators.half_steps import (
    BLOCK_CELLS,
    OTHER_SIDE,
    BlockedCells,
    HalfStep,
    Side,
)
from tastetrail.operators.homes import with_locality_partitions
from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.workspace import materialize, materialize_as_parquet, temporary_tables

# Trials are fitted together if the trial count times the cell count does not exceed this limit.
JOINT_CELLS = 4_000_000


class ConvergenceResult(NamedTuple):
    """The final model, iteration count and convergence status of a run with early stopping."""

    model: FactorModel
    iterations: int
    converged: bool


def iterate_als_wr(
    cells: DataFrame,
    params: AlsParams = MEAN_START,
    start: DataFrame | None = None,
    by: Sequence[str] = (),
    block_cells: int = BLOCK_CELLS,
    keep_items: bool = False,
) -> Iterator[FactorModel]:
    """Yield the model after each iteration, which updates all item factors and then all user factors.

    Users in ``start`` are warm-started from their vector there; the rest are initialised according to ``params``.
    The ``by`` columns group the cells into independent models, which are fitted in the same stages. A ``by`` column
    named ``reg`` sets the regularisation per model.

    User factors are checkpointed every iteration, so a lost executor costs at most one iteration. Intermediate item
    factors are recomputed when read, unless ``keep_items`` is set to checkpoint them too.
    """
    blocked_cells = BlockedCells(cells, params, by, block_cells)
    with HalfStep(blocked_cells, "item") as item_step, HalfStep(
        blocked_cells, "user"
    ) as user_step:
        user_factors = with_initial_vector(user_step.means(), params)
        if start is not None:
            user_factors = user_factors.join(
                start.selectExpr(*by, "user_id", "features AS given"),
                [*by, "user_id"],
                "left",
            )
            user_factors = user_factors.withColumn(
                "features", F.coalesce("given", "features")
            )
        for iteration in range(1, params.iterations + 1):
            item_factors = item_step.solve(user_factors)
            if keep_items or iteration == params.iterations:
                item_factors = materialize(item_factors)
            user_factors = materialize(user_step.solve(item_factors))
            yield FactorModel(
                user_factors.drop("audience"),
                item_factors.drop("audience"),
                params,
                tuple(by),
            )


def fit_als_wr(
    cells: DataFrame,
    params: AlsParams = MEAN_START,
    start: DataFrame | None = None,
    by: Sequence[str] = (),
    block_cells: int = BLOCK_CELLS,
) -> FactorModel:
    """Run all iterations of :func:`iterate_als_wr` and return the final model."""
    return deque(iterate_als_wr(cells, params, start, by, block_cells), maxlen=1).pop()


def run_trials(
    cells: DataFrame,
    trials: Sequence[Any],
    run: Callable[[DataFrame, list[Any]], DataFrame],
) -> DataFrame:
    """Call ``run`` on batches of ``trials`` and union the results. Each trial fits a model to materialised ``cells``.

    Small trials run in a single batch. Large ones run sequentially, so that scratch space holds only one trial's
    cells at a time, and reuse the same locality partitioning.
    """
    if cells.count() * len(trials) <= JOINT_CELLS:
        return run(cells, list(trials))
    results = []
    with temporary_tables():
        partitioned_cells = materialize_as_parquet(with_locality_partitions(cells))
        for trial in trials:
            with temporary_tables():
                results.append(materialize(run(partitioned_cells, [trial])))
    return reduce(DataFrame.unionByName, results)


def fit_until_converged(
    cells: DataFrame, params: AlsParams, tolerance: float
) -> ConvergenceResult:
    """Fit until the relative decrease in the objective is below ``tolerance``, for at most ``params.iterations``."""
    previous_objective = None
    for iteration, model in enumerate(iterate_als_wr(cells, params), 1):
        objective = training_loss(model).first().objective
        if (
            objective is None
            or previous_objective is not None
            and previous_objective - objective < tolerance * previous_objective
        ):
            return ConvergenceResult(model, iteration, True)
        previous_objective = objective
    return ConvergenceResult(model, iteration, False)


def training_loss(model: FactorModel) -> DataFrame:
    """Return one row of ``objective`` and ``train_rmse``, using the per-user loss columns of a freshly fitted model."""
    return model.users.selectExpr(
        "sum(sq_error + penalty) AS objective",
        "sqrt(sum(sq_error) / sum(support)) AS train_rmse",
    )


def solve_factors(
    cells: DataFrame,
    side: Side,
    fixed_factors: DataFrame,
    params: AlsParams = MEAN_START,
) -> DataFrame:
    """Run a single ALS half-step and return ``features`` and ``support`` for each id of ``side``.

    Cells whose id on the other side has no vector in ``fixed_factors`` are ignored.
    """
    fixed_key = f"{OTHER_SIDE[side]}_id"
    matched_cells = skew_safe_lookup_join(
        cells, fixed_factors.select(fixed_key), fixed_key, "left_semi"
    )
    step = HalfStep(BlockedCells(matched_cells, params, only=side), side)
    return step.solve(step.address(fixed_factors)).select(
        f"{side}_id", "features", "support"
    )
