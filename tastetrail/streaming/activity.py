"""Streaming jobs for user activity: rating sequences, sessions and daily per-movie metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastetrail.functions.times import day_start
from tastetrail.operators.cleaning import is_rating_event, rating_events
from tastetrail.sources.batch_tables import REMOVED, TableSpec
from tastetrail.streaming.base import StreamJob

# Inactivity timeout: a longer gap between consecutive ratings starts a new session.
SESSION_GAP_SECONDS = 1800


class UserSequencesJob(StreamJob):
    """Maintains each user's rated movies in event-time order. Only users with new events are rewritten."""

    TABLES = {
        "sequences": TableSpec(
            "user_id bigint, entries array<struct<ts: bigint, item_id: bigint>>",
            ("user_id",),
        )
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return rating_events(stream_df)

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        new_entries_df = batch_df.groupBy("user_id").agg(
            F.expr("collect_list(struct(ts, item_id)) AS arrived")
        )
        existing_df = self.tables.read("sequences", among=batch_df.select("user_id"))
        merge_expr = (
            "sort_array(concat(coalesce(entries, array()), arrived)) AS entries"
        )
        return {
            "sequences": new_entries_df.join(existing_df, "user_id", "left").selectExpr(
                "user_id", merge_expr
            )
        }

    def result(self) -> DataFrame:
        return self.tables.read("sequences").selectExpr(
            "user_id",
            "entries.item_id AS items",
            "bigint(size(entries)) AS n_items",
            "element_at(entries, -1).ts AS last_ts",
        )


class RatingSessionsJob(StreamJob):
    """Sessionizes each user's events. A late event may extend a session or merge existing sessions."""

    TABLES = {
        "sessions": TableSpec(
            f"user_id bigint, start_ts bigint, end_ts bigint, n_events bigint, total double, {REMOVED} boolean",
            ("user_id", "start_ts"),
        )
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return rating_events(stream_df)

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        # Events in a time bucket as wide as the session gap always belong to the same session. Pre-aggregating
        # them bounds each user's window partition by the time span rather than the event count.
        buckets_df = batch_df.groupBy(
            "user_id", F.expr(f"ts - pmod(ts, {SESSION_GAP_SECONDS}) AS slot")
        ).agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_events"),
            F.sum("rating").alias("total"),
        )
        existing_df = self.tables.read(
            "sessions", among=batch_df.select("user_id")
        ).drop(REMOVED)
        user_window = Window.partitionBy("user_id").orderBy("start_ts", "slot")
        gap = F.col("start_ts") - F.max("end_ts").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions_df = (
            buckets_df.unionByName(existing_df, allowMissingColumns=True)
            .withColumn("opens", gap > SESSION_GAP_SECONDS)
            .withColumn(
                "session",
                F.count_if("opens").over(
                    user_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy("user_id", "session")
            .agg(
                F.min("start_ts").alias("first_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("n_events").alias("n_events"),
                F.sum("total").alias("total"),
                F.count("slot").alias("n_new"),
                F.expr(
                    "collect_list(start_ts) FILTER (WHERE slot IS NULL) AS absorbed"
                ),
            )
        )
        changes_df = sessions_df.filter("n_new > 0").withColumn(
            "start_ts", F.expr("explode(array_union(absorbed, array(first_ts)))")
        )
        return {
            "sessions": changes_df.withColumn(REMOVED, F.expr("start_ts != first_ts"))
        }

    def result(self) -> DataFrame:
        return self.tables.read("sessions").selectExpr(
            "user_id",
            "start_ts",
            "end_ts",
            "n_events",
            "total / n_events AS mean_rating",
        )


class DailyItemRatingsJob(StreamJob):
    """Tracks event count, exact distinct users and mean rating per movie and UTC day. Late events update past days."""

    TABLES = {
        "daily": TableSpec(
            "day_start bigint, item_id bigint, n_events bigint, n_users bigint, mean_rating double",
            ("day_start", "item_id"),
        )
    }
    OUTPUT_MODE = "update"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.filter(is_rating_event()).withColumn(
            "day_start", day_start(F.col("ts"))
        )
        ratings_df = rating_events(events_df).select("day_start", "item_id", "rating")
        # Streaming does not support distinct counts. Deduplicating and then counting avoids keeping a set per movie.
        distinct_users_df = events_df.select(
            "day_start", "item_id", "user_id"
        ).distinct()
        return (
            ratings_df.unionByName(distinct_users_df, allowMissingColumns=True)
            .groupBy("day_start", "item_id")
            .agg(
                F.count("rating").alias("n_events"),
                F.count("user_id").alias("n_users"),
                F.avg("rating").alias("mean_rating"),
            )
        )

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        return {"daily": batch_df}

    def result(self) -> DataFrame:
        return self.tables.read("daily")
