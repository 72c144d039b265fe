"""End-to-end experiments, from a directory of rating files to a metrics report.

Their error metrics use different conventions and are not comparable; for a like-for-like comparison see
:func:`tastetrail.plans.comparisons.global_vs_neighborhood`.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.functions.edit_distance import Variant
from tastetrail.operators.cohorts import to_target_requests
from tastetrail.operators.evaluation import (
    macro_rmse,
    pool_user_rmse,
    pooled_rmse,
    rmse,
    total,
    user_rmse,
    with_baseline,
)
from tastetrail.operators.factor_model import (
    MEAN_START,
    RANDOM_START,
    AlsParams,
    FactorModel,
)
from tastetrail.operators.global_als import fit_als, fit_mllib_als
from tastetrail.operators.matrix import aggregate_rating_cells
from tastetrail.operators.private_models import CohortModels, build_neighborhood_models
from tastetrail.operators.splits import exact_split, split_by_label, weighted_split
from tastetrail.plans.reports import Stopwatch, build_metrics_report
from tastetrail.sources.archive import read_archived_lines, restore_files
from tastetrail.sources.formats import FORMATS
from tastetrail.sources.ingest import ingest
from tastetrail.sources.lines import TextFiles
from tastetrail.sources.versions import PendingVersion, require_latest_version
from tastetrail.workspace import resolve_job_folder, materialize

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExperimentRun:
    """The input ratings, settings and pending output version of one experiment run."""

    ratings: DataFrame
    params: AlsParams
    min_similarity: float
    variant: Variant
    output: PendingVersion

    def private_models(self, train: DataFrame) -> CohortModels:
        """Build a neighbourhood model for each user in ``train`` using this run's settings."""
        return build_neighborhood_models(
            train, self.params, self.min_similarity, self.variant
        )


def _run_global(
    trial: ExperimentRun, fit: Callable[[DataFrame, AlsParams], FactorModel] = fit_als
) -> DataFrame:
    train, test = split_by_label(weighted_split(trial.ratings))
    scored = with_baseline(fit(train, trial.params).score(test), train)
    return pooled_rmse(scored).selectExpr(
        f"{trial.params.rank} AS model_rank", f"{train.count()}L AS n_train", "*"
    )


def _run_neighborhood(trial: ExperimentRun) -> DataFrame:
    train, test = split_by_label(weighted_split(trial.ratings))
    scored = with_baseline(trial.private_models(train).score_own(test), train)
    return trial.output.write(
        "target_rmse", user_rmse(scored).withColumnRenamed("user_id", "target_id")
    ).agg(
        F.lit(trial.params.rank).alias("model_rank"),
        F.count("*").alias("n_targets"),
        F.expr("count_if(n_scored = 0) AS n_empty"),
        total("n_test").alias("n_test"),
        total("n_scored").alias("n_scored"),
        macro_rmse("baseline_rmse").alias("baseline_rmse"),
        macro_rmse(empty_as_zero=True).alias("rmse"),
        macro_rmse().alias("rmse_nonempty"),
    )


def _run_strict(trial: ExperimentRun) -> DataFrame:
    train, test = split_by_label(materialize(exact_split(trial.ratings)))
    learning_curves = (
        trial.private_models(train)
        .trace(to_target_requests(aggregate_rating_cells(test)), "zero")
        .groupBy("target_id", "iteration")
        .agg(
            F.count("*").alias("n_cells"),
            F.expr("count_if(NOT seen) AS n_unseen"),
            rmse().alias("rmse"),
        )
    )
    final = trial.output.write("target_rmse", learning_curves).filter(
        F.col("iteration") == trial.params.iterations
    )
    return final.agg(
        F.lit(trial.params.rank).alias("model_rank"),
        F.expr(f"{train.count()}L AS n_train"),
        F.count("*").alias("n_targets"),
        total("n_cells").alias("n_cells"),
        total("n_unseen").alias("n_unseen"),
        macro_rmse().alias("rmse"),
    )


def _run_comparison(trial: ExperimentRun) -> DataFrame:
    train, test = split_by_label(weighted_split(trial.ratings))

    def summarize(model_name: str, scored: DataFrame) -> DataFrame:
        return user_rmse(with_baseline(scored, train)).agg(
            F.lit(model_name).alias("model"),
            total("n_scored").alias("n_scored"),
            F.count("rmse").alias("n_users"),
            pool_user_rmse("baseline_rmse").alias("baseline_rmse"),
            pool_user_rmse().alias("pooled_rmse"),
            macro_rmse().alias("macro_rmse"),
        )

    global_metrics = summarize("global", fit_als(train, trial.params).score(test))
    return global_metrics.unionByName(
        summarize("neighborhood", trial.private_models(train).score_own(test))
    )


class Experiment(NamedTuple):
    """An experiment definition: its metrics function, default parameters and whether it requires timestamps."""

    measure: Callable[[ExperimentRun], DataFrame]
    params: AlsParams
    needs_times: bool = True


EXPERIMENTS = {
    "global": Experiment(_run_global, RANDOM_START, needs_times=False),
    "mllib": Experiment(
        partial(_run_global, fit=fit_mllib_als), RANDOM_START, needs_times=False
    ),
    "neighborhood": Experiment(_run_neighborhood, RANDOM_START),
    "strict": Experiment(_run_strict, MEAN_START),
    "both": Experiment(_run_comparison, RANDOM_START),
}


def run_experiment(
    spark: SparkSession,
    name: str,
    files: TextFiles,
    output_dir: str,
    file_format: str = "csv",
    params: AlsParams | None = None,
    min_similarity: float = 0.0,
    variant: Variant = "exact",
) -> DataFrame:
    """Ingest rating files, run one of ``EXPERIMENTS`` on them and return its metrics.

    Parsed ratings and quarantined lines are written to ``output_dir/input``. The ``report`` table, with the
    parameters and elapsed seconds, and any per-user errors are written to a new version of ``output_dir``.
    """
    stopwatch = Stopwatch()
    experiment = EXPERIMENTS[name]
    line_format = FORMATS[file_format]["ratings"]
    ratings = ingest(spark, files, line_format, f"{output_dir}/input").select(
        *line_format.columns
    )
    if not read_line_counts(spark, output_dir)["n_accepted"]:
        _log.warning(
            "no line of %s fits the %s format, so there is nothing to measure",
            files.path,
            file_format,
        )
    trial = ExperimentRun(
        ratings,
        params or experiment.params,
        min_similarity,
        variant,
        PendingVersion(spark, output_dir),
    )
    metrics = materialize(experiment.measure(trial))
    settings = {
        "experiment": name,
        "file_format": file_format,
        "min_similarity": min_similarity,
        "variant": variant,
    }
    trial.output.write(
        "report", build_metrics_report(metrics, trial.params, stopwatch.lap(), settings)
    )
    trial.output.commit(source=files.path)
    return metrics


def read_line_counts(spark: SparkSession, output_dir: str) -> dict[str, int]:
    """Return ``n_accepted``, ``n_header`` and ``n_rejected`` for the latest experiment in ``output_dir``."""
    metadata = require_latest_version(spark, f"{output_dir}/input").notes
    return {name: count for name, count in metadata.items() if name.startswith("n_")}


def format_report(spark: SparkSession, output_dir: str) -> str:
    """Format the latest report in ``output_dir`` as one line per model with rank, errors and elapsed seconds."""
    report = require_latest_version(spark, output_dir).table("report")
    columns = [
        name
        for name in report.columns
        if name in ("model", "model_rank", "elapsed_seconds") or "rmse" in name
    ]
    return "\n".join(
        ", ".join(f"{name} {row[name]}" for name in columns) for row in report.collect()
    )


def global_als_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = RANDOM_START,
) -> DataFrame:
    """Run the control experiment: one global model, evaluated on held-out ratings of known users and movies."""
    return _run_on_archive(spark, data_dir, "global", "csv", output_dir, params)


def untimed_ratings_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = RANDOM_START,
) -> DataFrame:
    """Run the control experiment on files with any header and optional timestamps, and print its report."""
    experiment_dir = resolve_job_folder(spark, "experiment", output_dir)
    metrics = _run_on_archive(
        spark, data_dir, "global", "untimed", experiment_dir, params
    )
    print(format_report(spark, experiment_dir))
    count_exprs = (
        f"{read_line_counts(spark, experiment_dir)[name]}L AS {name}"
        for name in ("n_header", "n_rejected")
    )
    return metrics.selectExpr("model_rank", *count_exprs, "* EXCEPT (model_rank)")


def mllib_als_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = RANDOM_START,
) -> DataFrame:
    """Run the control experiment with MLlib's solver and initialisation, as an off-the-shelf benchmark."""
    return _run_on_archive(spark, data_dir, "mllib", "csv", output_dir, params)


def neighborhood_als_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = RANDOM_START,
) -> DataFrame:
    """Run the main experiment: one randomly initialised model per user, evaluated on movies seen in its training."""
    return _run_on_archive(spark, data_dir, "neighborhood", "csv", output_dir, params)


def neighborhood_als_wr_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = MEAN_START,
) -> DataFrame:
    """Run the strict experiment: exact split, per-user models initialised from user means, unseen movies scored 0."""
    return _run_on_archive(spark, data_dir, "strict", "csv", output_dir, params)


def single_pass_als_wr_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = MEAN_START,
) -> DataFrame:
    """Run the strict experiment with single-pass edit distance neighbours, to measure that approximation's effect."""
    return _run_on_archive(
        spark, data_dir, "strict", "csv", output_dir, params, variant="single_pass"
    )


def dat_release_experiments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = RANDOM_START,
) -> DataFrame:
    """Run the global and per-user experiments on the ``::``-delimited release, which has whole-star ratings."""
    return _run_on_archive(spark, data_dir, "both", "dat", output_dir, params)


def _run_on_archive(
    spark: SparkSession,
    data_dir: str,
    name: str,
    file_format: str,
    output_dir: str | None,
    params: AlsParams,
    variant: Variant = "exact",
) -> DataFrame:
    release = "dat" if file_format == "dat" else "csv"
    files = restore_files(
        read_archived_lines(spark, data_dir, release, "ratings"),
        resolve_job_folder(spark, "delivery"),
    )
    return run_experiment(
        spark,
        name,
        files,
        resolve_job_folder(spark, "experiment", output_dir),
        file_format,
        params,
        variant=variant,
    )
