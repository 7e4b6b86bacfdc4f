"""Streaming jobs that incrementally update the daily report metrics and the first-seen registry.

These jobs accept arbitrarily late data, so they have no watermark. State is stored on disk by key, and each batch
looks up only its own keys: it adds its events and each day's newly seen users without rescanning the day.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_date,
    current_timestamp,
    explode,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from daybrief.functions import measures as m
from daybrief.functions.clock import loaded_before_report
from daybrief.operators.activity import NEW_USER_KEYS, union_activity
from daybrief.operators.series import join_daily
from daybrief.storage.table import Batch, Table
from daybrief.streaming.job import StreamJob, add_counts, foreach_new_batch
from daybrief.streaming.state import deduplicate_stream

_FEED_DAY_SCHEMA = "event_date date, likes bigint, views bigint, feed_dau bigint"
_AUDIENCE_DAY_SCHEMA = (
    "event_date date, app_dau bigint, android_dau bigint, ios_dau bigint"
)
_LATE_ROW_SCHEMA = """
    log_name string, event_date date, user_id bigint, post_id bigint, receiver_id bigint, action string,
    time timestamp_ntz, os string, source string, loaded_at timestamp_ntz"""
_CHANGE_SCHEMA = """
    user_id bigint, source string, first_time timestamp_ntz, last_time timestamp_ntz, first_log string,
    batch_no bigint, changed_on date"""


class FeedKpis(StreamJob):
    """Computes daily likes, views, CTR and active users from the feed stream. Late events update past days."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = Table(spark, f"{folder}/days", _FEED_DAY_SCHEMA)

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = feed_df.filter(m.all_not_null("event_date"))
        event_flags = {"likes": m.is_like(), "views": m.is_view()}
        counts_df = valid_df.select(
            "event_date",
            *(flag.cast("long").alias(name) for name, flag in event_flags.items()),
        )
        users_df = deduplicate_stream(
            valid_df.filter(m.all_not_null("user_id")).select("event_date", "user_id")
        )
        deltas_df = counts_df.unionByName(
            users_df.select("event_date", lit(1).alias("feed_dau")),
            allowMissingColumns=True,
        )
        return {
            "days": foreach_new_batch(
                deltas_df, self.days, partial(add_counts, self.days)
            ).outputMode("update")
        }

    def read(self) -> DataFrame:
        return self.days.read().select(
            "event_date", "likes", "views", m.ctr().alias("ctr"), "feed_dau"
        )


class ClosedDayAudience(StreamJob):
    """Computes the app's daily active users as of the next morning's report cutoff. Late rows go to a side table.

    Lateness depends only on each row's ``loaded_at``, so lag between the two logs does not affect the result.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = Table(spark, f"{folder}/days", _AUDIENCE_DAY_SCHEMA)

    def writers(self, *logs: DataFrame) -> dict[str, DataStreamWriter]:
        activity_df = union_activity(*logs)
        segment_col = explode(
            array(lit(m.ALL), m.known_or_other("os", m.SYSTEMS))
        ).alias("audience")
        on_time_df = activity_df.filter(loaded_before_report()).select(
            "event_date", "user_id", segment_col
        )
        segments = {"app_dau": m.ALL, "android_dau": m.ANDROID, "ios_dau": m.IOS}
        flags = {
            name: m.all_not_null("user_id") & (col("audience") == segment)
            for name, segment in segments.items()
        }
        users_df = deduplicate_stream(on_time_df.filter(col("audience") != m.OTHER))
        deltas_df = users_df.select(
            "event_date", *(flags[name].cast("long").alias(name) for name in segments)
        )
        late_df = activity_df.filter(~loaded_before_report())
        return {
            "days": foreach_new_batch(
                deltas_df, self.days, partial(add_counts, self.days)
            ).outputMode("update"),
            "late_rows": late_df.writeStream.format("parquet").option(
                "path", f"{self.folder}/late_rows"
            ),
        }

    def read(self) -> DataFrame:
        """Return total, Android and iOS active users and the late row count for each day."""
        late_counts_df = (
            self.late_rows().groupBy("event_date").agg(count("*").alias("late_rows"))
        )
        return join_daily(self.days.read(), late_counts_df, how="full").fillna(0)

    def late_rows(self) -> DataFrame:
        """Return the unmodified rows that missed their day's report cutoff."""
        return self.spark.read.schema(_LATE_ROW_SCHEMA).parquet(
            f"{self.folder}/late_rows"
        )


class FirstSeenRegistry(StreamJob):
    """Tracks when each (user, source) pair was first and last seen, so new users can be found without a rescan.

    The registry is the query's checkpointed state, which holds one row per pair and is updated by key. Each batch also
    appends its updated pairs to the ``changes`` changelog for downstream replicas. Events dated before ``since`` or
    after their load time are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, since: date) -> None:
        super().__init__(spark, folder)
        self.since = since
        self.changes = Table(
            spark, f"{folder}/changed_pairs", _CHANGE_SCHEMA, partition_by="changed_on"
        )

    def writers(self, *logs: DataFrame) -> dict[str, DataStreamWriter]:
        has_valid_time = (col("event_date") >= self.since) & (
            col("time") <= col("loaded_at")
        )
        # The min and max each carry the timestamp of the batch that first set them. 'feed' sorts first, so it wins ties.
        batch_time = unix_micros(current_timestamp())
        bounds_df = (
            union_activity(*logs)
            .filter(m.all_not_null("user_id") & has_valid_time)
            .withColumn("set_at", batch_time)
            .groupBy(*NEW_USER_KEYS)
            .agg(
                F.min(struct("time", "log_name", "set_at")).alias("min"),
                F.max(struct("time", (-col("set_at")).alias("seniority"))).alias("max"),
            )
        )
        changed_df = bounds_df.filter(
            (col("min.set_at") == batch_time) | (col("max.seniority") == -batch_time)
        )
        return {
            "pairs": foreach_new_batch(
                _format_first_seen_pairs(changed_df), self.changes, self._store
            ).outputMode("update")
        }

    def read(self) -> DataFrame:
        """Read the registry from the state store, including the log in which each pair first appeared."""
        if (last_batch_id := self.last_batch("pairs")) < 0:
            return self.changes.read(()).drop("batch_no", "changed_on")
        state_df = self.spark.read.load(
            self.checkpoint_folder("pairs"), "statestore", batchId=last_batch_id
        )
        return _format_first_seen_pairs(state_df.select("key.*", "value.*"))

    def _store(self, batch_df: DataFrame, batch: Batch) -> None:
        self.changes.append(
            batch_df.withColumns(
                {"batch_no": lit(batch.number), "changed_on": current_date()}
            ),
            batch,
        )


def _format_first_seen_pairs(bounds_df: DataFrame) -> DataFrame:
    """Flatten the ``min`` and ``max`` structs, which use the state store's names so batches and state both work."""
    flattened_df = bounds_df.select(
        *NEW_USER_KEYS, "min.time", "max.time", "min.log_name"
    )
    return flattened_df.toDF(*NEW_USER_KEYS, "first_time", "last_time", "first_log")
