"""Streaming ingestion of ratings: live events into the history table, and new files into the rating matrix."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.operators.cleaning import (
    RATING_COLUMNS,
    get_invalid_events,
    is_rating_event,
)
from tastetrail.sources.batch_tables import TableSpec
from tastetrail.sources.formats import ACCEPTED, RATINGS_CSV, is_rejected
from tastetrail.sources.ingest import QUARANTINE, QUARANTINE_SCHEMA, classify_lines
from tastetrail.sources.store import SCHEMAS
from tastetrail.streaming.base import StreamJob
from tastetrail.workspace import materialize_as_parquet


class RatingHistoryJob(StreamJob):
    """Appends deduplicated rating events and their logging delay to the history, and quarantines invalid events."""

    TABLES = {
        "history": TableSpec(
            f"event_id bigint, {SCHEMAS['ratings']}, delay_seconds bigint"
        ),
        QUARANTINE: TableSpec(f"{SCHEMAS['rating_feed']}, reason string"),
    }

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["event_id"])

    def changes(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        events = batch.filter(is_rating_event())
        history = events.selectExpr(
            "event_id", *RATING_COLUMNS, "unix_seconds(logged_at) - ts AS delay_seconds"
        )
        return {"history": history, QUARANTINE: get_invalid_events(batch)}

    def result(self) -> DataFrame:
        return self.tables.read("history")


class RatingMatrixJob(StreamJob):
    """Upserts ratings from incoming CSV files into the mean rating matrix, and quarantines rejected lines."""

    TABLES = {
        "matrix": TableSpec(
            "user_id bigint, item_id bigint, n_ratings bigint, total double, last_ts bigint",
            ("user_id", "item_id"),
        ),
        QUARANTINE: TableSpec(QUARANTINE_SCHEMA),
    }

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def changes(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        lines = materialize_as_parquet(classify_lines(batch, RATINGS_CSV), self.spark)
        accepted = lines.filter(F.col("status") == ACCEPTED)
        rejected = lines.filter(is_rejected())
        incoming = accepted.selectExpr(
            "user_id", "item_id", "1L AS n_ratings", "rating AS total", "ts AS last_ts"
        )
        cells = (
            self.tables.read("matrix", among=incoming.select("user_id", "item_id"))
            .unionByName(incoming)
            .groupBy("user_id", "item_id")
            .agg(
                F.sum("n_ratings").alias("n_ratings"),
                F.sum("total").alias("total"),
                F.max("last_ts").alias("last_ts"),
            )
        )
        return {"matrix": cells, QUARANTINE: rejected}

    def result(self) -> DataFrame:
        return self.tables.read("matrix").selectExpr(
            "user_id", "item_id", "n_ratings", "total / n_ratings AS rating", "last_ts"
        )

    def _settle(self, batch: DataFrame) -> DataFrame:
        """Return the batch unchanged, because line numbers depend on the scan order."""
        return batch
