"""Versioned output directories with atomic commits.

Each run writes its tables to a new subdirectory and then adds a small manifest to ``_commits``. Readers use
the latest manifest, so a rerun replaces the result and a failed run leaves the last committed version
readable. Nothing is overwritten or deleted. Concurrent writers to the same directory are not supported.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastetrail.sources.tiles import explode_tiles, write_files
from tastetrail.workspace import resolve_hadoop_path, resolve_job_folder

_COMMITS = "_commits"


class Version:
    """A committed set of tables and its commit metadata."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._spark = spark
        self._manifest_path = f"{folder}/{_COMMITS}/{name}.json"
        self.path = f"{folder}/{name}"
        self.number = int(name[1:].partition("-")[0])

    @cached_property
    def _manifest(self) -> dict[str, Any]:
        file_system, path = resolve_hadoop_path(self._spark, self._manifest_path)
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata recorded at commit time, such as the run's parameters."""
        return self._manifest["notes"]

    def table(self, name: str) -> DataFrame:
        """Read a table from this version."""
        if name not in self._manifest["schemas"]:
            raise FileNotFoundError(f"{self.path} has no table {name}")
        schema = StructType.fromJson(self._manifest["schemas"][name])
        return self._spark.read.schema(schema).parquet(f"{self.path}/{name}")


class PendingVersion:
    """An uncommitted version, invisible to readers until :meth:`commit` is called."""

    def __init__(self, spark: SparkSession, folder: str, number: int | None = None):
        if number is None:
            latest = find_latest_version(spark, folder)
            number = latest.number + 1 if latest else 1
        self.spark = spark
        self._folder = folder
        self.name = f"v{number:08d}-{uuid.uuid4().hex[:8]}"
        self._schemas: dict[str, Any] = {}
        self.path = f"{folder}/{self.name}"

    def write(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Write a Parquet table and return it reloaded from storage."""
        df.write.parquet(f"{self.path}/{name}", partitionBy=partition_by)
        self._schemas[name] = df.schema.jsonValue()
        return self.table(name)

    def write_tiles(self, name: str, tiles_df: DataFrame) -> DataFrame:
        """Like :meth:`write`, but expand join tiles into flat rows; see :mod:`tastetrail.sources.tiles`."""
        exploded_df = explode_tiles(tiles_df)
        staging_dir = f"{self.path}/parts-{uuid.uuid4().hex}"
        if (files := write_files(tiles_df, staging_dir)) is None:
            return self.write(name, exploded_df)
        self.write(name, exploded_df.limit(0))
        for file in files:
            rename(self.spark, f"{staging_dir}/{file}", f"{self.path}/{name}/{file}")
        return self.table(name)

    def write_apart(
        self,
        df: DataFrame,
        table_name: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, int]:
        """Route rows to multiple tables, each with its own columns, in one pass; return the row count per table."""
        routed_df = df.withColumn("_table", table_name)
        staging_dir = f"{self.path}/parts-{uuid.uuid4().hex}"
        routed_df.write.parquet(staging_dir, partitionBy="_table")
        row_counts = dict(
            self.spark.read.schema(routed_df.schema)
            .parquet(staging_dir)
            .groupBy("_table")
            .count()
            .collect()
        )
        for name, columns in columns_by_table.items():
            file_system, partition_path = resolve_hadoop_path(
                self.spark, f"{staging_dir}/_table={name}"
            )
            file_system.mkdirs(partition_path)
            rename(self.spark, f"{staging_dir}/_table={name}", f"{self.path}/{name}")
            self._schemas[name] = df.select(*columns).schema.jsonValue()
        return {name: row_counts.get(name, 0) for name in columns_by_table}

    def table(self, name: str) -> DataFrame:
        """Read a table already written to this version."""
        return self.spark.read.schema(StructType.fromJson(self._schemas[name])).parquet(
            f"{self.path}/{name}"
        )

    def commit(self, **notes: Any) -> Version:
        """Commit the version by writing its manifest to a temporary file and renaming it into place."""
        manifest_path = f"{self._folder}/{_COMMITS}/{self.name}.json"
        file_system, pending_path = resolve_hadoop_path(
            self.spark, f"{manifest_path}.pending"
        )
        stream = file_system.create(pending_path, False)
        try:
            stream.write(
                json.dumps({"schemas": self._schemas, "notes": notes}).encode()
            )
        finally:
            stream.close()
        rename(self.spark, f"{manifest_path}.pending", manifest_path)
        return Version(self.spark, self._folder, self.name)


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    file_system, path = resolve_hadoop_path(spark, old)
    if not file_system.rename(path, resolve_hadoop_path(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the committed versions in ``folder``, oldest first."""
    file_system, commits_path = resolve_hadoop_path(spark, f"{folder}/{_COMMITS}")
    if not file_system.exists(commits_path):
        return []
    names = sorted(
        status.getPath().getName() for status in file_system.listStatus(commits_path)
    )
    return [
        Version(spark, folder, name.removesuffix(".json"))
        for name in names
        if name.endswith(".json")
    ]


def find_latest_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version in ``folder``, or None if there is none."""
    versions = list_versions(spark, folder)
    return versions[-1] if versions else None


def require_latest_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest committed version in ``folder``, or raise :class:`FileNotFoundError` if there is none."""
    version = find_latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return version


def publish(
    df: DataFrame,
    name: str,
    output_dir: str | None = None,
    tiled: bool = False,
    **notes: Any,
) -> DataFrame:
    """Commit ``df`` as table ``name`` in a new version of ``output_dir`` and return it reloaded from storage.

    With ``tiled``, ``df`` holds join tiles, which are expanded into flat rows on write.
    """
    draft = PendingVersion(
        df.sparkSession, resolve_job_folder(df.sparkSession, name, output_dir)
    )
    written_df = draft.write_tiles(name, df) if tiled else draft.write(name, df)
    draft.commit(**notes)
    return written_df
