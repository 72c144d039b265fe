"""Report tables that combine an experiment's metrics with its parameters and run time."""

import time
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.operators.factor_model import AlsParams


class Stopwatch:
    """Measures elapsed wall-clock time since creation or the previous lap."""

    def __init__(self) -> None:
        self._since = time.perf_counter()

    def lap(self) -> float:
        """Return the elapsed seconds and reset the timer."""
        start, self._since = self._since, time.perf_counter()
        return self._since - start


def build_metrics_report(
    metrics: DataFrame,
    params: AlsParams,
    elapsed_seconds: Column | float,
    settings: Mapping[str, object] | None = None,
) -> DataFrame:
    """Add columns to ``metrics`` for each model parameter, each extra setting and ``elapsed_seconds``."""
    run_metadata = {
        **asdict(params),
        **(settings or {}),
        "elapsed_seconds": elapsed_seconds,
    }
    run_metadata["model_rank"] = run_metadata.pop("rank")
    return metrics.withColumns(
        {name: F.lit(value) for name, value in run_metadata.items()}
    )
