"""Helpers for materializing intermediate results in shared storage and controlling parallelism."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
CONCURRENT_JOBS = 6

_tables_in_scope: ContextVar[list[tuple[JavaObject, JavaObject]]] = ContextVar(
    "tables_in_scope"
)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared directory in ``spark.checkpoint.dir``, setting it on the SparkContext if that has none.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tastetrail-")
    if current_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_job_folder(
    spark: SparkSession, prefix: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in shared storage."""
    return output_dir or f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, which survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a Parquet table in shared storage and read it back. The table is deleted when Spark exits.

    The checkpoint from :func:`materialize` keeps the size estimate of its plan, and in iterative self-joins
    those estimates grow without bound. A Parquet table reports its actual size. Pass ``spark`` to read the
    table with a different session.
    """
    spark = spark or df.sparkSession
    folder = resolve_job_folder(spark, "table")
    df.write.parquet(folder)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    _tables_in_scope.get([]).append((file_system, path))
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables :func:`materialize_as_parquet` writes in this block when it exits, for long-running jobs."""
    created_tables: list[tuple[JavaObject, JavaObject]] = []
    token = _tables_in_scope.set(created_tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for file_system, path in created_tables:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent chains of Spark jobs in a thread pool to improve core utilization."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def union_concurrently(
    spark: SparkSession, run_trial: Callable[[Any], DataFrame], trials: Iterable[Any]
) -> DataFrame:
    """Materialize ``run_trial(trial)`` for all trials concurrently and union the results."""
    results = run_concurrently(
        spark, *(lambda trial=trial: materialize(run_trial(trial)) for trial in trials)
    )
    return reduce(DataFrame.unionByName, results)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` of a location, for operations Spark's readers do not support."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. If unset in local mode, use the core count, as 200 only adds overhead."""
    sc = spark.sparkContext
    if spark.conf.get(PARTITIONS_SETTING, None) is None and sc.master.startswith(
        "local"
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def get_compute_heavy_partitions(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage, which Spark would coalesce because its input is small."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def compute_block_count(spark: SparkSession, total: int, block_size: int) -> int:
    """Return a block count that divides evenly across the cores, with a mean block size of at most ``block_size``."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(total / (block_size * cores)))


def repartition_by_block(df: DataFrame, n_blocks: int) -> DataFrame:
    """Partition round-robin by the int column ``block``; hash partitioning so few keys would leave cores idle."""
    # Alias each column to its own name, because cogroup rejects inputs that share a column reference.
    return df.toDF(*df.columns).repartitionById(
        min(n_blocks, get_compute_heavy_partitions(df.sparkSession)), "block"
    )
