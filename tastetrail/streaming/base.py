"""Base class for streaming jobs, providing checkpointing and exactly-once table updates per micro-batch."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import ExitStack
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastetrail.session import STREAM_STATE_SETTINGS, session_setting
from tastetrail.sources.batch_tables import BatchTables, TableSpec
from tastetrail.workspace import (
    PARTITIONS_SETTING,
    materialize_as_parquet,
    get_shuffle_partitions,
    temporary_tables,
)


class StreamJob(ABC):
    """A streaming job that writes to tables in ``folder``. A new job on the same folder resumes from its checkpoint.

    Jobs do not set a watermark, because events may arrive days late and must not be dropped.
    """

    TABLES: ClassVar[Mapping[str, TableSpec]]
    OUTPUT_MODE: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._checkpoint = f"{folder}/checkpoint"
        self.tables = BatchTables(spark, f"{folder}/tables", self.TABLES)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        """Return the rows to append or upsert for a micro-batch, keyed by table name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query. ``trigger`` options are passed to Spark, e.g. ``processingTime="1 minute"``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.OUTPUT_MODE)
            .foreachBatch(self._apply)
        )
        writer = writer.option("checkpointLocation", self._checkpoint)
        # The number of state partitions is fixed when the query first starts, and they are never coalesced.
        settings = {
            **STREAM_STATE_SETTINGS,
            PARTITIONS_SETTING: get_shuffle_partitions(self.spark),
        }
        with ExitStack() as stack:
            for key, value in settings.items():
                stack.enter_context(session_setting(self.spark, key, value))
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _settle(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch once, which commits its state, and reload it in the job's own SparkSession.

        A stateful query's session has adaptive query execution disabled, and therefore no skew join handling.
        """
        return materialize_as_parquet(batch_df, self.spark)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch number 0 is reserved for bootstrapping the tables before the stream starts.
        batch_number = batch_id + 1
        with temporary_tables():
            materialized_df = self._settle(batch_df)
            if batch_number >= self.tables.next_batch:
                self.tables.commit(batch_number, self.changes(materialized_df))
