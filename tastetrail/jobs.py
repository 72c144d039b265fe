"""Job discovery. A job is a public function in a job module whose first parameters are ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastetrail.plans import (
    cohorts,
    comparisons,
    discovery,
    errors,
    experiments,
    factors,
    global_model,
    ingestion,
    neighbors,
    preparation,
    private_models,
    profiling,
    recommendations,
    updates,
)
from tastetrail.streaming import replay

JOB_MODULES = (
    experiments,
    comparisons,
    ingestion,
    profiling,
    preparation,
    neighbors,
    cohorts,
    factors,
    global_model,
    private_models,
    errors,
    recommendations,
    discovery,
    updates,
    replay,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by function name, in ``JOB_MODULES`` order."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
