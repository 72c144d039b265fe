"""A global ALS model trained on all users, with random initialisation."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame

from tastetrail.operators.factor_model import RANDOM_START, AlsParams, FactorModel
from tastetrail.operators.factorization import fit_als_wr
from tastetrail.operators.half_steps import BLOCK_CELLS
from tastetrail.operators.matrix import STACK_SIDES_EXPR, aggregate_rating_cells
from tastetrail.operators.ordering import add_row_index
from tastetrail.operators.skew import skew_safe_lookup_join
from tastetrail.workspace import compute_block_count, materialize

MAX_MLLIB_IDS = 2**31 - 1


def fit_als(train: DataFrame, params: AlsParams = RANDOM_START) -> FactorModel:
    """Fit one explicit-feedback ALS model to all ``train`` rows, initialised with hash-based non-negative unit vectors."""
    return fit_als_wr(aggregate_rating_cells(train), params)


def fit_mllib_als(train: DataFrame, params: AlsParams = RANDOM_START) -> FactorModel:
    """Minimise the :func:`fit_als` objective with MLlib and its own initialisation. Empty input gives an empty model.

    MLlib's initial factors can have either sign. Separate groups of users then converge in opposing directions, so
    with few iterations its error is higher and varies with the number of cores. It requires 32-bit ids, so ids are
    mapped to indices, and it processes all rows of an id in one task; :func:`fit_als` has neither limitation.
    """
    id_counts = materialize(
        train.selectExpr(STACK_SIDES_EXPR).groupBy("side", "id").count()
    )
    n_ids, n_rows = id_counts.selectExpr("count(*)", "sum(count) div 2").first()
    if n_ids > MAX_MLLIB_IDS:
        raise ValueError(f"MLlib cannot index {n_ids} users and movies with 32 bits")
    if not n_ids:
        empty_factors = train.selectExpr(
            "user_id", "item_id", "cast(NULL AS array<double>) AS features"
        )
        return FactorModel(
            empty_factors.drop("item_id"), empty_factors.drop("user_id"), params
        )
    id_index = add_row_index(id_counts.drop("count"), ["side", "id"], "index")

    def get_id_mapping(side: str) -> DataFrame:
        return id_index.filter(f"side = '{side}'").selectExpr(
            f"id AS {side}_id", f"int(index) AS {side}"
        )

    def restore_ids(factors: DataFrame, side: str) -> DataFrame:
        vectors = factors.selectExpr(
            f"id AS {side}", "cast(features AS array<double>) AS features"
        )
        return materialize(
            vectors.join(get_id_mapping(side), side).select(f"{side}_id", "features")
        )

    n_blocks = compute_block_count(train.sparkSession, n_rows, BLOCK_CELLS)
    estimator = ALS(
        rank=params.rank,
        maxIter=params.iterations,
        regParam=params.reg,
        seed=params.seed,
    )
    indexed_train = skew_safe_lookup_join(
        skew_safe_lookup_join(train, get_id_mapping("item"), "item_id"),
        get_id_mapping("user"),
        "user_id",
    )
    mllib_model = estimator.setNumBlocks(n_blocks).fit(indexed_train)
    return FactorModel(
        restore_ids(mllib_model.userFactors, "user"),
        restore_ids(mllib_model.itemFactors, "item"),
        params,
    )
