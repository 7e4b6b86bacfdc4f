"""Operators that union both logs into one activity table and aggregate it by user and by group.

Exact distinct counts use two-stage aggregation: one row per group and user, then a plain count. The
first stage pre-aggregates high-volume accounts before the shuffle and is shared by any number of
segments, whereas multiple ``count_distinct`` calls would each duplicate the input.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from daybrief.functions import measures as m
from daybrief.functions.clock import HOUR, slot_number
from daybrief.periods import Period

NEW_USER_KEYS = ("user_id", "source")
USER_COUNTS = (
    "feed_rows",
    "message_rows",
    "views",
    "likes",
    "messages",
    "android_rows",
    "ios_rows",
)


def union_activity(*logs: DataFrame) -> DataFrame:
    """Union the logs by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), logs
    )


def filter_identified_activity(activity: DataFrame, period: Period) -> DataFrame:
    """Return the rows in the period that have a non-null ``user_id``."""
    return activity.filter(period.covers() & m.all_not_null("user_id"))


def distinct_user_days(activity: DataFrame, *dimensions: str) -> DataFrame:
    """Return distinct combinations of log, day, user and ``dimensions``, excluding rows with a null date."""
    dated_events = activity.filter(m.all_not_null("event_date"))
    return dated_events.select(
        "log_name", "event_date", "user_id", *dimensions
    ).distinct()


def first_seen(activity: DataFrame) -> DataFrame:
    """Return first-seen dates per user and source: in the feed, in the messenger and overall (``event_date``)."""
    event_date = col("event_date")
    return activity.groupBy(*NEW_USER_KEYS).agg(
        F.min(when(m.in_feed(), event_date)).alias("feed_first_day"),
        F.min(when(m.in_messenger(), event_date)).alias("messenger_first_day"),
        F.min(event_date).alias("event_date"),
    )


def visits(activity: DataFrame) -> DataFrame:
    """Return each user's active days, with the adjacent active days as ``previous_date`` and ``next_date``."""
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    adjacent_dates = {
        "previous_date": lag("event_date").over(user_window),
        "next_date": lead("event_date").over(user_window),
    }
    return (
        activity.select("user_id", "event_date").distinct().withColumns(adjacent_dates)
    )


def idle_days(activity: DataFrame, period: Period) -> DataFrame:
    """Count the ``users`` seen up to each day, grouped by the ``idle_days`` since their latest visit.

    Counts are also grouped by that visit's ``first_visit`` flag and ``next_date``. Visits are aggregated
    before being exploded over the following days, which avoids creating a row per user per day.
    """
    is_first_visit = col("previous_date").isNull().alias("first_visit")
    visit_counts = (
        visits(filter_identified_activity(activity, period))
        .groupBy(col("event_date").alias("visit_date"), "next_date", is_first_visit)
        .agg(count("*").alias("users"))
    )
    date_range = sequence(
        "visit_date", coalesce(date_sub("next_date", 1), lit(period.last))
    )
    return visit_counts.select(
        posexplode(date_range).alias("idle_days", "event_date"),
        *visit_counts.columns[1:],
    )


def user_totals(
    activity: DataFrame, *keys: str, segments: m.Segments = m.Segments()
) -> DataFrame:
    """Aggregate activity by ``keys`` and user. Column pruning skips the inputs of unused aggregates."""
    return activity.groupBy(*keys, "user_id").agg(
        count_if(m.in_feed()).alias("feed_rows"),
        count_if(m.in_messenger()).alias("message_rows"),
        m.count_views(),
        m.count_likes(),
        m.messages(),
        count_if(col("os") == segments.android).alias("android_rows"),
        count_if(col("os") == segments.ios).alias("ios_rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def merge_user_totals(partial_totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up any subset of :func:`user_totals` columns from batches or finer groups to one row per group and user."""
    agg_funcs = dict.fromkeys(USER_COUNTS, F.sum) | {
        "first_time": F.min,
        "last_time": F.max,
    }
    agg_exprs = (
        agg_funcs[name](name).alias(name)
        for name in partial_totals.columns
        if name in agg_funcs
    )
    return partial_totals.groupBy(*keys, "user_id").agg(*agg_exprs)


def activity_totals(
    activity: DataFrame, *keys: str, segments: m.Segments = m.Segments()
) -> DataFrame:
    """Count events and distinct users per group. A user is counted in every segment they appear in."""
    return aggregate_user_totals(user_totals(activity, *keys, segments=segments), *keys)


def aggregate_user_totals(per_user_totals: DataFrame, *keys: str) -> DataFrame:
    """Compute :func:`activity_totals` from the output of :func:`user_totals`."""
    return per_user_totals.groupBy(*keys).agg(
        *m.sum_columns("feed_rows", "message_rows", "views", "likes", "messages"),
        count("user_id").alias("app_dau"),
        m.count_users_where(col("feed_rows") > 0).alias("feed_dau"),
        m.count_users_where(col("message_rows") > 0).alias("messenger_dau"),
        m.count_users_where(col("android_rows") > 0).alias("android_dau"),
        m.count_users_where(col("ios_rows") > 0).alias("ios_dau"),
    )


def post_totals(activity: DataFrame, *keys: str) -> DataFrame:
    """Count the distinct ``posts`` with activity in each group that has feed rows."""
    return (
        activity.filter(m.in_feed())
        .groupBy(*keys)
        .agg(count_distinct("post_id").alias("posts"))
    )


def hourly_audience(
    activity: DataFrame, period: Period, **segments: Sequence[str]
) -> DataFrame:
    """Count ``active_users`` per ``hour`` (a slot number) and listed segment value, filling gaps with zero."""
    events = filter_identified_activity(activity, period).withColumn(
        "hour", slot_number("time", HOUR)
    )
    first_hour = slot_number(lit(period.first).cast("timestamp_ntz"), HOUR)
    hour_offsets = activity.sparkSession.range(24 * len(period), numPartitions=1)
    grid = hour_offsets.select((first_hour + col("id")).alias("hour"))
    for column, values in segments.items():
        events = events.filter(col(column).isin(*values))
        grid = grid.withColumn(column, explode(lit(list(values))))
    counts = events.groupBy(*grid.columns).agg(
        count_distinct("user_id").alias("active_users")
    )
    return grid.join(counts, grid.columns, "left").fillna(0, "active_users")
