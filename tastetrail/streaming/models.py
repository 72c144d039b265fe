"""Streaming jobs for a saved factor model: prediction error monitoring and online factor updates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.functions.times import day_start
from tastetrail.operators.cleaning import rating_events
from tastetrail.operators.evaluation import squared_error
from tastetrail.operators.factor_model import AlsParams, FactorModel, init_factors
from tastetrail.operators.factorization import solve_factors
from tastetrail.operators.matrix import aggregate_rating_cells
from tastetrail.sources.batch_tables import TableSpec
from tastetrail.sources.models import load_model
from tastetrail.streaming.base import StreamJob
from tastetrail.workspace import materialize

_CELLS_SCHEMA = "user_id bigint, item_id bigint, rating double, n_ratings bigint"


class PredictionErrorJob(StreamJob):
    """Scores live ratings with the frozen model in ``model_dir`` and tracks its coverage and error per UTC day."""

    TABLES = {
        "daily_error": TableSpec(
            "day_start bigint, n_events bigint, n_scored bigint, sq_error double",
            ("day_start",),
        )
    }

    def __init__(self, spark: SparkSession, folder: str, model_dir: str):
        super().__init__(spark, folder)
        self._model = load_model(spark, model_dir)

    def transform(self, stream: DataFrame) -> DataFrame:
        return rating_events(stream)

    def changes(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        events = batch.withColumn("day_start", day_start(F.col("ts")))
        metrics = {
            "n_events": F.lit(1),
            "n_scored": F.isnotnull("prediction").cast("int"),
            "sq_error": squared_error(),
        }
        incoming = (
            self._model.score(events).withColumns(metrics).select("day_start", *metrics)
        )
        combined = incoming.unionByName(
            self.tables.read("daily_error", among=events.select("day_start"))
        )
        return {
            "daily_error": combined.groupBy("day_start").agg(
                *(F.sum(name).alias(name) for name in metrics)
            )
        }

    def result(self) -> DataFrame:
        totals = self.tables.read("daily_error")
        return totals.selectExpr(
            "day_start",
            "n_events",
            "n_scored",
            "sqrt(try_divide(sq_error, n_scored)) AS rmse",
        )


class OnlineFactorsJob(StreamJob):
    """Re-solves the factors of each micro-batch's users, then of its movies, using all of their rating cells.

    A new user who has rated only new movies gets their initial factors. All other users and movies are unchanged.
    """

    TABLES = {
        # Store the matrix keyed by user and by item, so that lookups on either side can use bucket pruning.
        "user_cells": TableSpec(_CELLS_SCHEMA, ("user_id", "item_id")),
        "item_cells": TableSpec(_CELLS_SCHEMA, ("item_id", "user_id")),
        "user_factors": TableSpec(
            "user_id bigint, features array<double>", ("user_id",)
        ),
        "item_factors": TableSpec(
            "item_id bigint, features array<double>", ("item_id",)
        ),
    }

    def __init__(self, spark: SparkSession, folder: str, params: AlsParams):
        super().__init__(spark, folder)
        self._params = params

    def seed(self, model: FactorModel, cells: DataFrame) -> None:
        """Initialize the tables from a fitted model and its rating cells. Tables already in use are unchanged."""
        factors = {"user_factors": model.users, "item_factors": model.items}
        self.tables.commit(0, {"user_cells": cells, "item_cells": cells, **factors})

    def transform(self, stream: DataFrame) -> DataFrame:
        return rating_events(stream)

    def changes(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        incoming = materialize(aggregate_rating_cells(batch))
        user_cells, item_cells = (
            materialize(self._cells_of(side, incoming)) for side in ("user", "item")
        )
        item_factors = self.tables.read(
            "item_factors", among=user_cells.select("item_id")
        )
        solved = solve_factors(
            user_cells, "user", item_factors, self._params
        ).withColumnRenamed("features", "solved")
        updated_users = materialize(
            init_factors(user_cells, self._params)
            .join(solved, "user_id", "left")
            .selectExpr("user_id", "coalesce(solved, features) AS features")
        )
        user_factors = self.tables.read(
            "user_factors", among=item_cells.select("user_id")
        )
        user_factors = user_factors.join(
            updated_users, "user_id", "left_anti"
        ).unionByName(updated_users)
        changed_cells = user_cells.filter("changed")
        return {
            "user_cells": changed_cells,
            "item_cells": changed_cells,
            "user_factors": updated_users,
            "item_factors": solve_factors(
                item_cells, "item", user_factors, self._params
            ),
        }

    def model(self) -> FactorModel:
        """Return the model as of the last completed micro-batch."""
        return FactorModel(
            self.tables.read("user_factors"),
            self.tables.read("item_factors"),
            self._params,
        )

    def result(self) -> DataFrame:
        return self.model().vectors()

    def _cells_of(self, side: str, incoming: DataFrame) -> DataFrame:
        """Merge ``incoming`` with all stored cells of its users or movies, flagging its cells as ``changed``."""
        return (
            self.tables.read(f"{side}_cells", among=incoming.select(f"{side}_id"))
            .withColumn("changed", F.lit(False))
            .unionByName(incoming.withColumn("changed", F.lit(True)))
            .groupBy("user_id", "item_id")
            .agg(
                F.expr("sum(rating * n_ratings) / sum(n_ratings) AS rating"),
                F.sum("n_ratings").alias("n_ratings"),
                F.bool_or("changed").alias("changed"),
            )
        )
