"""Streaming jobs for intraday metrics: sliding-window activity, sessions and view-to-like conversion."""

from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    spark_partition_id,
    unix_micros,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from daybrief.functions import measures as m
from daybrief.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    to_timestamp_ntz,
    event_day,
    loaded_within,
    seconds_between,
    slot_number,
    slot_start,
)
from daybrief.metrics.posts import hourly_view_conversion
from daybrief.metrics.users import SESSION_GAP
from daybrief.operators.activity import union_activity
from daybrief.operators.skew import MAX_BROADCAST_ROWS, SkewProfile
from daybrief.storage.scratch import cached
from daybrief.storage.table import Batch, Table
from daybrief.streaming.job import (
    StreamJob,
    add_counts,
    foreach_batch,
    foreach_new_batch,
)
from daybrief.streaming.state import (
    filter_and_watermark,
    format_duration,
    deduplicate_stream_by_case,
)

SLIDE = timedelta(minutes=15)
SLIDES_PER_HOUR = HOUR // SLIDE
# Allowed lateness for each job, measured from event time to load time.
ACTIVITY_DELAY = timedelta(hours=2)
SESSION_DELAY = timedelta(hours=24)
CONVERSION_DELAY = timedelta(hours=24)

_WINDOW_SCHEMA = "window_start timestamp_ntz, views bigint, likes bigint, messages bigint, active_users bigint"
_SESSION_SCHEMA = "event_date date, user_id bigint, row_count bigint, seconds double, closed_in_batch bigint"
_ACTION_KEYS = ("user_id", "post_id", "action", "time")
_ACTION_SCHEMA = """
    event_date date, user_id bigint, post_id bigint, action string, time timestamp_ntz, hour bigint, batch_no bigint"""
_CONVERSION_SCHEMA = "hour_start timestamp_ntz, views bigint, converted bigint"


class SlidingActivity(StreamJob):
    """Counts events and exact distinct users in one-hour windows sliding every 15 minutes, including open windows.

    The state tracks the users already counted in each open window. Each batch adds its events and newly
    seen users to the stored windows. Events are pre-aggregated per 15-minute slot, then exploded to its four windows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.windows = Table(spark, f"{folder}/windows", _WINDOW_SCHEMA)

    def writers(self, *logs: DataFrame) -> dict[str, DataStreamWriter]:
        # Each log has its own watermark and Spark uses the minimum, so either log may lag behind the other.
        activity_df = union_activity(
            *(filter_and_watermark(log, ACTIVITY_DELAY) for log in logs)
        )
        event_flags = {
            "views": m.is_view(),
            "likes": m.is_like(),
            "messages": m.is_message(),
        }
        counts_df = activity_df.select(
            slot_number("time", SLIDE).alias("quarter"),
            lit(SLIDES_PER_HOUR).alias("windows"),
            *(flag.cast("long").alias(name) for name, flag in event_flags.items()),
        )
        users_df = _deduplicate_user_windows(activity_df).withColumns(
            {"windows": lit(1), "active_users": lit(1)}
        )
        deltas_df = counts_df.unionByName(users_df, allowMissingColumns=True)
        return {
            "windows": foreach_new_batch(
                deltas_df, self.windows, self._store
            ).outputMode("update")
        }

    def read(self) -> DataFrame:
        return self.windows.read()

    def _store(self, deltas_df: DataFrame, batch: Batch) -> None:
        """Add each delta to ``windows`` consecutive windows, the last of which starts at slot ``quarter``."""
        totals_df = deltas_df.groupBy("quarter", "windows").agg(
            *m.sum_columns("views", "likes", "messages", "active_users")
        )
        start_slots = explode(sequence(col("quarter") - col("windows") + 1, "quarter"))
        windowed_df = totals_df.withColumn("start", start_slots).withColumn(
            "window_start", slot_start("start", SLIDE)
        )
        add_counts(self.windows, windowed_df, batch)


class FeedSessions(StreamJob):
    """Sessionizes feed events as they arrive. A late event that bridges two sessions merges them.

    A session stays in the state store until no event within the allowed lateness can extend it, and is then written out.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.closed = Table(
            spark, f"{folder}/closed", _SESSION_SCHEMA, partition_by="event_date"
        )

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        # Spark merges events that are exactly one gap apart, so shorten the gap to start a new session in that case.
        session_window = F.session_window(
            "instant", format_duration(SESSION_GAP - MICROSECOND)
        )
        events_df = filter_and_watermark(
            feed_df.filter(m.all_not_null("user_id")).select(
                "user_id", "time", "loaded_at"
            ),
            SESSION_DELAY,
        )
        # Each task sorts all its rows to merge them into sessions, and a file split is too large for that.
        # Salting by hour splits up a high-volume user, and the input partition ID splits up even identical rows.
        events_df = events_df.repartition(
            "user_id", slot_number("time", HOUR), spark_partition_id()
        )
        # Match the state store's column names so that open and closed sessions can be read the same way.
        sessions_df = events_df.groupBy("user_id", session_window).agg(
            F.min("time").alias("min"),
            F.max("time").alias("max"),
            count("*").alias("count"),
        )
        return {
            "sessions": foreach_new_batch(
                _format_sessions(sessions_df), self.closed, self._store
            )
        }

    def read(self) -> DataFrame:
        """Return session, user and event counts and mean duration by session start date, including open sessions."""
        return (
            self.sessions()
            .groupBy("event_date")
            .agg(
                count("*").alias("sessions"),
                count_distinct("user_id").alias("session_users"),
                *m.sum_columns("row_count"),
                avg("seconds").alias("mean_seconds"),
            )
        )

    def sessions(self) -> DataFrame:
        """Return closed and open sessions, both as of the last committed batch to avoid duplicates."""
        checkpoint_path = self.checkpoint_folder("sessions")
        last_batch_id = self.last_batch("sessions")
        closed_df = (
            self.closed.read()
            .filter(col("closed_in_batch") <= last_batch_id)
            .drop("closed_in_batch")
        )
        if last_batch_id < 0:
            return closed_df
        state_df = self.spark.read.load(
            checkpoint_path, "statestore", batchId=last_batch_id
        )
        return closed_df.unionByName(_format_sessions(state_df.select("value.*")))

    def _store(self, sessions_df: DataFrame, batch: Batch) -> None:
        self.closed.append(
            sessions_df.withColumn("closed_in_batch", lit(batch.number)), batch
        )


class ViewConversion(StreamJob):
    """Computes the hourly share of views followed by a like within the conversion window, regardless of arrival order.

    Views and likes are persisted in a table. Each batch looks up earlier batches' actions for its (user, post) pairs in
    the same and adjacent hours, and applies the resulting change in counts. A stream-stream join would compare every
    view with every like for a hot key.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.actions = Table(
            spark, f"{folder}/actions", _ACTION_SCHEMA, partition_by="event_date"
        )
        self.hours = Table(spark, f"{folder}/hours", _CONVERSION_SCHEMA)

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        is_valid_action = m.all_not_null("user_id", "post_id") & col("action").isin(
            *m.ACTIONS
        )
        valid_df = feed_df.filter(is_valid_action & loaded_within(CONVERSION_DELAY))
        actions_df = valid_df.withColumn("hour", slot_number("time", HOUR))
        return {
            "hours": foreach_batch(
                actions_df.select(*self.actions.schema.names[:-1]), self._store
            )
        }

    def read(self) -> DataFrame:
        return self.hours.read().withColumn(
            "conversion", col("converted") / col("views")
        )

    def _store(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            if not (
                hourly_counts := batch_df.groupBy("event_date", "hour")
                .agg(count("*").alias("size"))
                .collect()
            ):
                return
            # Take the snapshot before appending, so that the batch does not scan its own files.
            history_df = self._earlier(batch_df, hourly_counts, batch)
            self.actions.append(
                batch_df.withColumn("batch_no", lit(batch.number)), batch
            )
            # Deduplicating costs a shuffle that only pays off for hot keys. A key's row count is bounded by its hour's.
            skew = SkewProfile.measure(
                batch_df,
                "user_id",
                "post_id",
                "hour",
                row_count=max(row.size for row in hourly_counts),
            )
            new_df = (
                batch_df.select(*_ACTION_KEYS).distinct()
                if skew.parts
                else batch_df.select(*_ACTION_KEYS)
            )
            combined_df = history_df.withColumn("earlier", lit(True)).union(
                new_df.withColumn("earlier", lit(False))
            )
            add_counts(
                self.hours,
                hourly_view_conversion(combined_df, counted=col("earlier")),
                batch,
            )

    def _earlier(
        self, batch_df: DataFrame, hourly_counts: list[Row], batch: Batch
    ) -> DataFrame:
        """Return earlier batches' distinct actions for this batch's (user, post) pairs, within an hour of its hour range."""
        first_hour = min(row.hour for row in hourly_counts)
        last_hour = max(row.hour for row in hourly_counts)
        keys_df = batch_df.select("user_id", "post_id").distinct()
        can_broadcast = sum(row.size for row in hourly_counts) <= MAX_BROADCAST_ROWS
        return (
            self.actions.read(
                row.event_date + offset * DAY
                for row in hourly_counts
                for offset in (-1, 0, 1)
            )
            .filter(
                col("hour").between(first_hour - 1, last_hour + 1)
                & (col("batch_no") < batch.number)
            )
            .join(
                broadcast(keys_df) if can_broadcast else keys_df,
                keys_df.columns,
                "left_semi",
            )
            .select(*_ACTION_KEYS)
            .distinct()
        )


def _deduplicate_user_windows(activity_df: DataFrame) -> DataFrame:
    """Emit a window's start slot (``quarter``) the first time each user appears in that window.

    A user's windows that start in the same clock hour share one state row, so an event updates at most two keys.
    """
    state_window = window(
        "instant", format_duration(2 * HOUR - SLIDE), format_duration(HOUR)
    )
    events_df = activity_df.filter(m.all_not_null("user_id")).withColumn(
        "quarter", slot_number("time", SLIDE)
    )
    first_slot = call_function(
        "div", unix_micros("window.start"), lit(SLIDE // MICROSECOND)
    )
    offsets_df = events_df.select(state_window, "user_id", "quarter").withColumn(
        "place", col("quarter") - first_slot
    )
    in_window = [
        col("place").isin(*range(start, start + SLIDES_PER_HOUR))
        for start in range(SLIDES_PER_HOUR)
    ]
    deduped_df = deduplicate_stream_by_case(
        offsets_df, ["window", "user_id"], in_window
    )
    return deduped_df.select((first_slot + col("case")).alias("quarter"))


def _format_sessions(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.select(
        event_day("min").alias("event_date"),
        "user_id",
        col("count").alias("row_count"),
        seconds_between("min", "max").alias("seconds"),
    )
