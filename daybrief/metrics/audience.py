"""Audience and volume metrics over the full history, and by time zone, calendar period and segment."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    inline,
    lag,
    last_day,
    lit,
    map_from_arrays,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from daybrief.functions import measures as m
from daybrief.functions.clock import to_zoned_timestamp, local_day
from daybrief.metrics.daily import AUDIENCES, nullify_missing_log_metrics
from daybrief.operators.activity import (
    activity_totals,
    merge_user_totals,
    aggregate_user_totals,
    idle_days,
    post_totals,
    user_totals,
)
from daybrief.operators.series import build_date_spine, with_changes
from daybrief.operators.spread import estimate_partition_count
from daybrief.periods import Period

# Trailing window lengths for the active-user counts, in days.
ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def audience_history(activity: DataFrame) -> DataFrame:
    """Return app, feed and messenger DAU per day. A product's DAU is null on days when its log has no events."""
    totals = activity_totals(
        activity.filter(m.all_not_null("event_date")), "event_date"
    )
    return nullify_missing_log_metrics(totals).select("event_date", *AUDIENCES)


def dau_change_history(activity: DataFrame) -> DataFrame:
    """Return :func:`audience_history` with day-over-day and week-over-week changes."""
    return with_changes(audience_history(activity), AUDIENCES)


def local_day_metrics(activity: DataFrame, time_zones: Sequence[str]) -> DataFrame:
    """Compute event volumes and DAU per local date in each time zone. Log timestamps are interpreted as UTC."""
    local_dates = {zone: local_day("instant", zone) for zone in time_zones}
    events = activity.filter(m.all_not_null("time")).withColumn(
        "instant", to_zoned_timestamp("time")
    )
    totals = _aggregate_by_calendars(
        events,
        local_dates,
        "time_zone",
        "local_date",
        estimate_partition_count(activity),
    )
    return totals.select(
        "time_zone", "local_date", "views", "likes", "messages", "app_dau"
    )


def product_overlap_daily(activity: DataFrame) -> DataFrame:
    """Break down daily active users into feed-only users, messenger-only users and users of both."""
    totals = activity_totals(
        activity.filter(m.all_not_null("user_id", "event_date")), "event_date"
    )
    app_dau, feed_dau, messenger_dau = (col(name) for name in AUDIENCES)
    overlap = feed_dau + messenger_dau - app_dau
    return totals.select(
        "event_date",
        (app_dau - messenger_dau).alias("feed_only"),
        (app_dau - feed_dau).alias("messenger_only"),
        overlap.alias("both_products"),
        (overlap / app_dau).alias("both_share"),
    )


def rolling_active_users(activity: DataFrame, period: Period) -> DataFrame:
    """Compute exact DAU, WAU, MAU, cumulative users and DAU/MAU stickiness for each day.

    A user is active in a trailing window if their latest visit falls within it, so one count by idle days covers all
    windows. Windows are truncated at the start of the period.
    """
    window_aggs = (
        m.sum_where(col("idle_days") < n, "users").alias(name)
        for name, n in ACTIVE_WINDOWS.items()
    )
    counts = (
        idle_days(activity, period)
        .groupBy("event_date")
        .agg(*window_aggs, F.sum("users").alias("total_users"))
    )
    daily_counts = (
        build_date_spine(activity.sparkSession, period)
        .join(counts, "event_date", "left")
        .fillna(0)
    )
    return daily_counts.withColumn("stickiness", try_divide("dau", "mau"))


def calendar_period_metrics(activity: DataFrame, period: Period) -> DataFrame:
    """Compute event volumes, distinct users and period-over-period user change per calendar week and month.

    A week or month is ``complete`` if it lies entirely within ``period``; otherwise its change is null.
    """
    start = col("period_start")
    is_week = col("grain") == "week"
    starts = {grain: trunc("event_date", grain) for grain in ("week", "month")}
    keys = ["grain", "period_start"]
    events = activity.filter(period.covers())
    posts = events.withColumns(starts).select("log_name", "post_id", *starts).distinct()
    posts = post_totals(posts.unpivot(["log_name", "post_id"], None, *keys), *keys)
    totals = _aggregate_by_calendars(
        events, starts, *keys, estimate_partition_count(activity)
    ).join(posts, keys, "left")

    end = when(is_week, date_add(start, 6)).otherwise(last_day(start))
    is_complete = (start >= period.first) & (end <= period.last)
    window = Window.partitionBy("grain").orderBy(start)
    previous_users = when(
        lag(end).over(window) == date_sub(start, 1), lag("app_dau").over(window)
    )
    return totals.select(
        *keys,
        is_complete.alias("complete"),
        "views",
        "likes",
        "messages",
        m.ctr().alias("ctr"),
        zeroifnull("posts").alias("posts"),
        col("feed_dau").alias("feed_users"),
        col("messenger_dau").alias("messenger_users"),
        col("app_dau").alias("app_users"),
        when(is_complete, m.relative_change(col("app_dau"), previous_users)).alias(
            "app_users_change"
        ),
    )


def segment_cube(activity: DataFrame) -> DataFrame:
    """Compute daily metrics by OS and source, with 'all' subtotals that count each user and post once.

    A ``cube`` with two distinct counts would shuffle twelve copies of the rows. Instead, each user
    and post gets a daily bitmask of the segments it appears in, and only the counts per bitmask are
    replicated to the subtotals.
    """
    segments = list(product((*m.SYSTEMS, m.OTHER), (*m.CHANNELS, m.OTHER)))
    segment_index = _category_index("os", m.SYSTEMS) * (
        len(m.CHANNELS) + 1
    ) + _category_index("source", m.CHANNELS)
    segment_bit = call_function("shiftleft", lit(1), segment_index)
    events = activity.filter(m.all_not_null("event_date"))
    segment_mask = bit_or(segment_bit).alias("seen_in")

    def count_distinct(df: DataFrame, column: str, alias: str) -> DataFrame:
        entity_masks = df.groupBy("event_date", column).agg(segment_mask)
        return entity_masks.groupBy("event_date", "seen_in").agg(
            count(column).alias(alias)
        )

    counts = (
        events.groupBy("event_date", segment_bit.alias("seen_in"))
        .agg(m.count_views(), m.count_likes(), m.messages())
        .unionByName(
            count_distinct(events.filter(m.in_feed()), "post_id", "posts"),
            allowMissingColumns=True,
        )
        .unionByName(
            count_distinct(events, "user_id", "app_dau"), allowMissingColumns=True
        )
    )

    def build_cell(os_group: str, source_group: str) -> Column:
        matches = (
            os_group in (os, m.ALL) and source_group in (source, m.ALL)
            for os, source in segments
        )
        cell_mask = sum(is_match << index for index, is_match in enumerate(matches))
        return struct(lit(os_group), lit(source_group), lit(cell_mask))

    cells = [
        build_cell(*groups)
        for groups in product(
            (*m.SYSTEMS, m.OTHER, m.ALL), (*m.CHANNELS, m.OTHER, m.ALL)
        )
    ]
    keys = ["event_date", "os_group", "source_group"]
    return (
        counts.fillna(0)
        .select("*", inline(array(*cells)).alias("os_group", "source_group", "covered"))
        .filter(col("seen_in").bitwiseAND(col("covered")) != 0)
        .groupBy(*keys)
        .agg(*m.sum_columns("views", "likes", "messages", "posts", "app_dau"))
        .select(
            *keys,
            "views",
            "likes",
            "messages",
            m.ctr().alias("ctr"),
            "posts",
            "app_dau",
        )
    )


def _aggregate_by_calendars(
    activity: DataFrame,
    calendars: Mapping[str, Column],
    calendar_col: str,
    date_col: str,
    num_partitions: int,
) -> DataFrame:
    """Compute ``activity_totals`` for each named date expression in ``calendars``.

    Events are pre-aggregated by user and combination of dates, so those totals are exploded per calendar instead of
    the raw events. The totals are repartitioned by user first, so the exploded rows are not shuffled.
    """
    columns = {f"date_{index}": expr for index, expr in enumerate(calendars.values())}
    date_by_calendar = map_from_arrays(lit(list(calendars)), array(*columns))
    partial_totals = user_totals(activity.withColumns(columns), *columns).repartition(
        num_partitions, "user_id"
    )
    exploded = partial_totals.select(
        "*", explode(date_by_calendar).alias(calendar_col, date_col)
    )
    return aggregate_user_totals(
        merge_user_totals(exploded, calendar_col, date_col), calendar_col, date_col
    )


def _category_index(column: str, categories: Sequence[str]) -> Column:
    """Return the index of the column's value in ``categories``, or ``len(categories)`` for any other value."""
    matches = (
        when(col(column) == value, index) for index, value in enumerate(categories)
    )
    return coalesce(*matches, lit(len(categories)))
