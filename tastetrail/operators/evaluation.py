"""Error and ranking metrics for *scored* rows, which have ``user_id``, ``rating`` and a nullable ``prediction``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.ranking import score_desc_order
from tastetrail.operators.factor_model import FactorModel
from tastetrail.operators.skew import skew_safe_lookup_join, top_k_per_key
from tastetrail.operators.splits import TEST

# Absolute tolerance within which two errors are considered equal.
ERROR_MARGIN = 1e-6


def squared_error(prediction_expr: str = "prediction") -> Column:
    """Return each row's squared error, or null if it has no prediction."""
    return F.expr(f"pow(rating - {prediction_expr}, 2)")


def rmse(prediction_expr: str = "prediction") -> Column:
    """Aggregate rows with a prediction into an unweighted root mean squared error, or null if there are none."""
    return F.sqrt(F.avg(squared_error(prediction_expr)))


def pooled_rmse(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_test``, ``n_scored`` and ``rmse``, plus ``baseline_rmse`` if there is a ``baseline`` column."""
    baseline_aggs = (
        [rmse("baseline").alias("baseline_rmse")]
        if "baseline" in scored.columns
        else []
    )
    count_aggs = F.count("*").alias("n_test"), F.count("prediction").alias("n_scored")
    return scored.groupBy(*group_cols).agg(
        *count_aggs, *baseline_aggs, rmse().alias("rmse")
    )


def user_rmse(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`pooled_rmse` for each user."""
    return pooled_rmse(scored, [*group_cols, "user_id"])


def pool_user_rmse(rmse_col: str = "rmse", count_col: str = "n_scored") -> Column:
    """Aggregate per-user RMSEs into the RMSE over all their rows, which gives heavy raters more weight."""
    return F.expr(
        f"sqrt(try_divide(sum({count_col} * pow({rmse_col}, 2)), sum({count_col})))"
    )


def macro_rmse(rmse_col: str = "rmse", empty_as_zero: bool = False) -> Column:
    """Average per-user RMSEs with equal weight. Users with no predictions are excluded, or count as 0 if ``empty_as_zero``."""
    return F.avg(F.zeroifnull(rmse_col) if empty_as_zero else rmse_col)


def total(column: str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.zeroifnull(F.sum(column))


def aggregate_variants(
    df: DataFrame, label_col: str, variants: Mapping[object, Mapping[str, Column]]
) -> DataFrame:
    """Compute each variant's named aggregates in a single pass, returning one row per variant even if ``df`` is empty."""
    variant_structs = [
        F.struct(
            F.lit(name).alias(label_col),
            *(agg_expr.alias(column) for column, agg_expr in aggregates.items()),
        )
        for name, aggregates in variants.items()
    ]
    return df.agg(F.array(*variant_structs).alias("variants")).select(
        F.inline("variants")
    )


def with_baseline(scored: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``baseline``, the global mean train rating, to rows that have a prediction."""
    global_mean = train.agg(F.avg("rating")).first()[0]
    return scored.withColumn(
        "baseline", F.when(F.isnotnull("prediction"), F.lit(global_mean).cast("double"))
    )


def with_means(df: DataFrame, train: DataFrame) -> DataFrame:
    """Add the ``item_mean``, ``user_mean`` and ``global_mean`` train ratings, each null if no train rows match."""
    for side in ("item", "user"):
        means = train.groupBy(f"{side}_id").agg(F.avg("rating").alias(f"{side}_mean"))
        df = skew_safe_lookup_join(df, means, f"{side}_id", "left")
    return df.withColumn("global_mean", train.agg(F.avg("rating")).scalar())


def masked_rmse(aligned: DataFrame, model: FactorModel, split: str = TEST) -> DataFrame:
    """Compute :func:`pooled_rmse` over the aligned cells observed in ``split``, predicting 0 for unseen ids."""
    observed = aligned.filter(f"{split}_mask = 1").selectExpr(
        "user_id", "item_id", f"{split}_rating AS rating"
    )
    return pooled_rmse(model.score(observed, "zero"))


def compare_error_conventions(scored: DataFrame) -> DataFrame:
    """Evaluate the same predictions under three common cold-start conventions, whose metrics are not comparable.

    ``drop`` ignores rows with no prediction. ``drop_empty_zero`` also ignores them, but assigns an RMSE of 0 to
    users with no predictions. ``zero`` replaces missing predictions with 0.
    """
    user_metrics = scored.groupBy("user_id").agg(
        F.count("*").alias("n_test"),
        F.count("prediction").alias("n_scored"),
        rmse().alias("rmse"),
        rmse("coalesce(prediction, 0)").alias("zero_rmse"),
    )

    def build_aggregates(
        rmse_col: str, count_col: str, include_all_users: bool
    ) -> dict[str, Column]:
        return {
            "n_cells": total(count_col),
            "n_users": F.count("*" if include_all_users else rmse_col),
            "pooled_rmse": pool_user_rmse(rmse_col, count_col),
            "macro_rmse": macro_rmse(rmse_col, empty_as_zero=include_all_users),
        }

    conventions = {
        "drop": build_aggregates("rmse", "n_scored", include_all_users=False),
        "drop_empty_zero": build_aggregates("rmse", "n_scored", include_all_users=True),
        "zero": build_aggregates("zero_rmse", "n_test", include_all_users=True),
    }
    return aggregate_variants(user_metrics, "convention", conventions)


def mean_predictor_errors(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the test RMSE and MAE of baseline predictors that use only train means."""
    user_mean_expr = "coalesce(user_mean, global_mean)"
    item_mean_expr = "coalesce(item_mean, global_mean)"
    predictors = {
        "global_mean": "global_mean",
        "user_mean": user_mean_expr,
        "item_mean": item_mean_expr,
    }
    predictors["user_item"] = f"({user_mean_expr} + {item_mean_expr} - global_mean)"
    user_metrics = (
        with_means(test, train)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_test"),
            *(
                rmse(formula).alias(f"{name}_rmse")
                for name, formula in predictors.items()
            ),
            *(
                F.expr(f"sum(abs(rating - {formula})) AS {name}_error")
                for name, formula in predictors.items()
            ),
        )
    )
    error_aggs = {
        name: {
            "n_test": total("n_test"),
            "pooled_rmse": pool_user_rmse(f"{name}_rmse", "n_test"),
            "macro_rmse": macro_rmse(f"{name}_rmse"),
            "mae": F.sum(f"{name}_error") / F.sum("n_test"),
        }
        for name in predictors
    }
    return aggregate_variants(user_metrics, "predictor", error_aggs)


def user_ndcg(scored: DataFrame, k: int) -> DataFrame:
    """Compute each user's normalised discounted cumulative gain (NDCG) at ``k``, as ``(user_id, n_scored, ndcg)``."""
    scored = scored.filter("prediction IS NOT NULL")

    def compute_dcg(order_by: list[Column | str], output_col: str) -> DataFrame:
        ranked = top_k_per_key(scored, ["user_id"], order_by, k)
        return ranked.groupBy("user_id").agg(
            F.expr(f"sum(rating / log2(place + 1)) AS {output_col}")
        )

    return (
        scored.groupBy("user_id")
        .agg(F.count("*").alias("n_scored"))
        .join(
            compute_dcg(score_desc_order("prediction", "item_id"), "reached"), "user_id"
        )
        .join(compute_dcg([F.desc("rating")], "ideal"), "user_id")
        .selectExpr("user_id", "n_scored", "reached / ideal AS ndcg")
    )


def hit_rates(recommendations: DataFrame, held_out: DataFrame, k: int) -> DataFrame:
    """Compute hits, precision and recall at ``k`` against ``held_out``. Both inputs must be unique on ``(user_id, item_id)``."""
    flagged = recommendations.selectExpr("user_id", "item_id", "true AS listed").join(
        held_out.selectExpr("user_id", "item_id", "true AS wanted"),
        ["user_id", "item_id"],
        "right",
    )
    user_hits = flagged.groupBy("user_id").agg(
        F.count("listed").alias("n_hits"), F.count("wanted").alias("n_wanted")
    )
    return user_hits.agg(
        F.count("*").alias("n_targets"),
        total("n_hits").alias("n_hits"),
        (F.avg("n_hits") / k).alias(f"precision_at_{k}"),
        F.expr(f"avg(n_hits / n_wanted) AS recall_at_{k}"),
    ).withColumn("n_items", recommendations.agg(F.count_distinct("item_id")).scalar())
