"""Daily metric tables for the feed report and the app report.

Each table covers the last complete days before the run date ``as_of``. Missing dates are not filled in.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    lag,
    sequence,
    when,
)

from daybrief.functions import measures as m
from daybrief.operators.activity import NEW_USER_KEYS, activity_totals, post_totals
from daybrief.operators.series import join_daily, filter_to_day, with_changes
from daybrief.periods import Period, report_day

# Report windows, in days. The app report needs eight for the week-over-week comparison.
FEED_REPORT_DAYS = 7
APP_REPORT_DAYS = 8
LOOKBACK_DAYS = 30

FEED_COLUMNS = ("likes", "views", "ctr", "feed_dau", "posts")
MESSENGER_COLUMNS = ("messenger_dau", "messages")
AUDIENCE_COLUMNS = ("app_dau", "android_dau", "ios_dau")
NEW_USER_COLUMNS = ("new_users", "new_organic", "new_ads")
APP_COLUMNS = (*FEED_COLUMNS, *MESSENGER_COLUMNS, *AUDIENCE_COLUMNS, *NEW_USER_COLUMNS)
AUDIENCES = ("app_dau", "feed_dau", "messenger_dau")


def feed_user_days(feed: DataFrame) -> DataFrame:
    """Count likes and views per user and day. Rows with a null user ID are grouped into one row per day."""
    return feed.groupBy("event_date", "user_id").agg(m.count_likes(), m.count_views())


def feed_kpis_from_user_days(user_days: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`feed_user_days` into daily likes, views, CTR and active users."""
    totals = user_days.groupBy("event_date").agg(
        *m.sum_columns("likes", "views"), count("user_id").alias("feed_dau")
    )
    return totals.select(
        "event_date", "likes", "views", m.ctr().alias("ctr"), "feed_dau"
    )


def feed_kpis(feed: DataFrame, as_of: date, days: int = FEED_REPORT_DAYS) -> DataFrame:
    """Build the feed report table: likes, views, CTR and active users per day."""
    return feed_kpis_from_user_days(
        feed_user_days(feed.filter(Period.before(as_of, days).covers()))
    )


def feed_daily(feed: DataFrame, as_of: date, days: int = APP_REPORT_DAYS) -> DataFrame:
    """Compute the app report's feed metrics: :func:`feed_kpis` plus the count of distinct posts with activity."""
    posts = post_totals(feed.filter(Period.before(as_of, days).covers()), "event_date")
    return join_daily(feed_kpis(feed, as_of, days), posts)


def messenger_daily(
    messages: DataFrame, as_of: date, days: int = APP_REPORT_DAYS
) -> DataFrame:
    """Count distinct senders and messages per day. Receiving a message does not count as activity."""
    recent_messages = messages.filter(Period.before(as_of, days).covers())
    return recent_messages.groupBy("event_date").agg(
        count_distinct("user_id").alias("messenger_dau"), m.messages()
    )


def audience_daily(
    activity: DataFrame,
    as_of: date,
    days: int = APP_REPORT_DAYS,
    segments: m.Segments = m.Segments(),
) -> DataFrame:
    """Count daily active users across feed and messenger, in total and on Android and iOS."""
    recent_activity = activity.filter(Period.before(as_of, days).covers())
    return activity_totals(recent_activity, "event_date", segments=segments).select(
        "event_date", *AUDIENCE_COLUMNS
    )


def new_users_daily(
    activity: DataFrame,
    as_of: date,
    days: int = APP_REPORT_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
    per_source: bool = True,
    segments: m.Segments = m.Segments(),
) -> DataFrame:
    """Count new users per day, in total and from organic and paid traffic.

    A user is new on their first active day in the lookback window, so one who returns after a longer absence counts
    as new again. With ``per_source``, which the report uses, a user also counts as new under each different source.
    """
    lookback_activity = activity.filter(Period.before(as_of, lookback_days).covers())
    first_seen = lookback_activity.groupBy(*NEW_USER_KEYS).agg(
        F.min("event_date").alias("event_date")
    )
    channel_flags = (
        bool_or(col("source") == getattr(segments, channel)).alias(channel)
        for channel in m.CHANNELS
    )
    new_users = first_seen.groupBy("event_date", "user_id").agg(*channel_flags)
    if not per_source:
        first_day = F.min("event_date").over(Window.partitionBy("user_id"))
        new_users = new_users.withColumn(
            "is_first", col("event_date") == first_day
        ).filter("is_first")
    new_users = new_users.filter(Period.before(as_of, days).covers())
    return new_users.groupBy("event_date").agg(
        count("user_id").alias("new_users"),
        *(
            m.count_users_where(col(channel)).alias(f"new_{channel}")
            for channel in m.CHANNELS
        ),
    )


def app_daily(
    activity: DataFrame,
    as_of: date,
    days: int = APP_REPORT_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
    keep_partial_days: bool = False,
    segments: m.Segments = m.Segments(),
) -> DataFrame:
    """Build the app report table: feed, messenger, audience and new-user metrics per day.

    A day is dropped unless it has feed rows, messenger rows and at least one new user. With
    ``keep_partial_days``, the day is kept and the missing metrics are null.
    """
    recent_activity = activity.filter(Period.before(as_of, days).covers())
    totals = activity_totals(recent_activity, "event_date", segments=segments)
    posts = post_totals(recent_activity, "event_date")
    new_users = new_users_daily(activity, as_of, days, lookback_days, segments=segments)
    return join_app_daily(totals, posts, new_users, keep_partial_days)


def join_app_daily(
    totals: DataFrame,
    posts: DataFrame,
    new_users: DataFrame,
    keep_partial_days: bool = False,
) -> DataFrame:
    """Join aggregates into the :func:`app_daily` table. ``totals`` supplies feed, messenger and audience metrics."""
    usage = nullify_missing_log_metrics(totals).withColumn("ctr", m.ctr())
    if keep_partial_days:
        joined = join_daily(usage, posts, new_users, how="full")
    else:
        joined = join_daily(
            usage.filter(m.all_not_null("feed_dau", "messenger_dau")), posts, new_users
        )
    keys = [name for name in new_users.columns if name not in NEW_USER_COLUMNS]
    return joined.select(*keys, *APP_COLUMNS)


def nullify_missing_log_metrics(totals: DataFrame) -> DataFrame:
    """Set a product's metrics in ``activity_totals`` to null instead of 0 where its log has no rows."""
    return totals.withColumns(
        {
            name: when(col("feed_rows") > 0, col(name))
            for name in ("likes", "views", "feed_dau")
        }
        | {name: when(col("message_rows") > 0, col(name)) for name in MESSENGER_COLUMNS}
    )


def app_scorecard(daily: DataFrame, as_of: date) -> DataFrame:
    """Return the :func:`app_daily` row for the report day, with day-over-day and week-over-week DAU changes."""
    return filter_to_day(with_changes(daily, AUDIENCES), report_day(as_of))


def app_daily_by_run_date(
    activity: DataFrame,
    run_dates: Period,
    days: int = APP_REPORT_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute :func:`app_daily` for every ``as_of`` in ``run_dates``, at the cost of one run over the full range.

    Only the new-user metrics depend on the run date. A user's active day counts as new starting from the first
    run date whose lookback window excludes the previous active day for the same user and source.
    """
    last_day = report_day(run_dates.last)
    report_period = Period(Period.before(run_dates.first, days).first, last_day)
    lookback_period = Period(
        Period.before(run_dates.first, lookback_days).first, last_day
    )

    active_days = (
        activity.filter(lookback_period.covers())
        .select(*NEW_USER_KEYS, "event_date")
        .distinct()
    )
    previous_day = lag("event_date").over(
        Window.partitionBy(*NEW_USER_KEYS).orderBy("event_date")
    )
    first_run = date_add("event_date", 1)
    last_run = date_add("event_date", min(days, lookback_days))
    new_from = col("new_from")
    new_user_days = (
        active_days.withColumn(
            "new_from", greatest(first_run, date_add(previous_day, lookback_days + 1))
        )
        .filter(report_period.covers() & (new_from <= last_run))
        .groupBy("event_date", "user_id")
        .agg(
            F.min(new_from).alias("new_from"),
            *(
                F.min(when(col("source") == channel, new_from)).alias(channel)
                for channel in m.CHANNELS
            ),
        )
    )
    new_users = (
        new_user_days.withColumn("as_of", explode(sequence(new_from, last_run)))
        .filter(run_dates.covers("as_of"))
        .groupBy("as_of", "event_date")
        .agg(
            count("user_id").alias("new_users"),
            *(
                m.count_users_where(col(name) <= col("as_of")).alias(f"new_{name}")
                for name in m.CHANNELS
            ),
        )
    )
    recent_activity = activity.filter(report_period.covers())
    return join_app_daily(
        activity_totals(recent_activity, "event_date"),
        post_totals(recent_activity, "event_date"),
        new_users,
    )
