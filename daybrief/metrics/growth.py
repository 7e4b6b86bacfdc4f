"""User acquisition, onboarding and retention metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from daybrief.functions import measures as m
from daybrief.functions.clock import MICROSECOND, slot_number
from daybrief.metrics.daily import APP_REPORT_DAYS, LOOKBACK_DAYS
from daybrief.operators.activity import (
    NEW_USER_KEYS,
    filter_identified_activity,
    visits,
)
from daybrief.operators.asof import join_asof
from daybrief.operators.graph import find_roots
from daybrief.operators.series import build_date_spine, with_baselines
from daybrief.operators.skew import SkewProfile
from daybrief.periods import Period, report_day
from daybrief.storage.scratch import durable, durable_table

ONBOARDING_DAYS = 7
# Sources are free text, so their cardinality is unbounded for a shared account. Aggregate them in hash buckets.
SOURCE_BUCKETS = 2**12

_COHORT_KEYS = ["cohort_date", "channel"]


def cohort_retention(activity: DataFrame, period: Period) -> DataFrame:
    """Compute day-N retention for each daily cohort and channel through the end of the period."""
    age = datediff("event_date", "cohort_date").alias("age_days")
    counts = (
        _aggregate_cohort_user_days(filter_identified_activity(activity, period))
        .groupBy(*_COHORT_KEYS, age)
        .count()
    )
    curves = counts.groupBy(*_COHORT_KEYS).agg(
        map_from_entries(collect_list(struct("age_days", "count"))).alias(
            "users_by_age"
        )
    )
    age_range = sequence(lit(0), datediff(lit(period.last), "cohort_date"))
    users_by_age = col("users_by_age")
    cohort_size = users_by_age[0]
    retained = zeroifnull(users_by_age[col("age_days")])
    return curves.withColumn("age_days", explode(age_range)).select(
        *_COHORT_KEYS,
        "age_days",
        cohort_size.alias("cohort_users"),
        retained.alias("retained_users"),
        (retained / cohort_size).alias("retention"),
    )


def onboarding_funnel(
    activity: DataFrame, period: Period, days: int = ONBOARDING_DAYS
) -> DataFrame:
    """Count users per cohort who view a post, then like one, then send a message in their first ``days`` days."""
    events = filter_identified_activity(activity, period)
    last_day = date_add("cohort_date", days - 1)
    first_view = F.min(when(m.is_view(), col("time"))).alias("first_view")
    last_message = F.max(when(m.is_message(), col("time"))).alias("last_message")
    new_users = durable_table(
        _aggregate_cohort_user_days(events, first_view, last_message)
        .filter(col("event_date") <= last_day)
        .groupBy("user_id", *_COHORT_KEYS)
        .agg(
            F.min("first_view").alias("time"),
            F.max("last_message").alias("last_message"),
        )
    )

    likes = durable_table(
        events.filter(m.is_like()).select("user_id", "time").distinct()
    )
    journeys = join_asof(
        new_users, likes, SkewProfile.measure(likes, "user_id"), "next_like", later=True
    )
    has_viewed = col("time").isNotNull()
    has_liked = has_viewed & (col("next_like").cast("date") <= last_day)
    return journeys.groupBy(
        *_COHORT_KEYS, (last_day <= period.last).alias("complete")
    ).agg(
        count("*").alias("cohort_users"),
        count_if(has_viewed).alias("viewed"),
        count_if(has_liked).alias("liked"),
        count_if(has_liked & (col("last_message") >= col("next_like"))).alias(
            "messaged"
        ),
    )


def weekly_growth_accounting(activity: DataFrame, period: Period) -> DataFrame:
    """Count active, first-time, retained, resurrected and churned users for each complete week."""
    weeks = period.whole_weeks()
    weekly_activity = filter_identified_activity(activity, weeks).withColumn(
        "event_date", trunc("event_date", "week")
    )
    previous_date = col("previous_date")
    counts = (
        visits(weekly_activity)
        .groupBy("event_date")
        .agg(
            count("*").alias("active_users"),
            count_if(previous_date.isNull()).alias("first_time"),
            count_if(previous_date == date_sub("event_date", 7)).alias("retained"),
            count_if(previous_date < date_sub("event_date", 7)).alias("resurrected"),
        )
    )
    with_prior_week = with_baselines(counts, ["active_users"], {"before": 7})
    all_weeks = build_date_spine(activity.sparkSession, weeks, step_days=7).join(
        with_prior_week, "event_date", "left"
    )
    return all_weeks.fillna(0).select(
        col("event_date").alias("week_start"),
        *counts.columns[1:],
        (col("active_users_before") - col("retained")).alias("churned"),
    )


def new_user_breakdown(
    activity: DataFrame,
    as_of: date,
    history_start: date,
    days: int = APP_REPORT_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Break down the report's new users into users who changed source, returning users and first-time users."""
    in_lookback = Period.before(as_of, lookback_days).covers()
    first_seen = (
        filter_identified_activity(activity, Period(history_start, report_day(as_of)))
        .groupBy(*NEW_USER_KEYS)
        .agg(
            F.min(when(in_lookback, col("event_date"))).alias("arrival"),
            F.min("event_date").alias("ever"),
        )
        .groupBy("user_id", col("arrival").alias("event_date"))
        .agg(F.min("ever").alias("ever"))
    )
    user_window = Window.partitionBy("user_id")
    event_date = col("event_date")
    kind = (
        when(F.min(event_date).over(user_window) < event_date, "changed_source")
        .when(F.min("ever").over(user_window) < event_date, "came_back")
        .otherwise("first_time")
    )
    kinds = ("changed_source", "came_back", "first_time")
    return (
        first_seen.withColumn("kind", kind)
        .filter(Period.before(as_of, days).covers())
        .groupBy("event_date")
        .agg(
            count("*").alias("new_users"),
            *(count_if(col("kind") == k).alias(k) for k in kinds),
        )
    )


def source_attribution(activity: DataFrame, period: Period) -> DataFrame:
    """Attribute users to sources using any-touch, first-touch, last-touch and equal-weight models.

    Timestamp ties go to the source that sorts first in byte order.
    """
    touches = (
        filter_identified_activity(activity, period)
        .filter(m.all_not_null("source"))
        .groupBy("user_id", "source")
        .agg(
            struct(F.min("time"), "source").alias("first"),
            struct(-slot_number(F.max("time"), MICROSECOND), "source").alias("last"),
        )
        .withColumn("part", F.hash("source").bitwiseAND(SOURCE_BUCKETS - 1))
    )
    user_window = Window.partitionBy("user_id")
    user_stats = touches.groupBy("user_id", "part").agg(
        F.sum(count("*")).over(user_window).alias("sources"),
        F.min(F.min("first")).over(user_window).alias("very_first"),
        F.min(F.min("last")).over(user_window).alias("very_last"),
    )
    return (
        touches.join(user_stats, ["user_id", "part"])
        .groupBy("source")
        .agg(
            count("*").alias("any_touch"),
            count_if(col("first") == col("very_first")).alias("first_touch"),
            count_if(col("last") == col("very_last")).alias("last_touch"),
            F.sum(1 / col("sources")).alias("split_credit"),
        )
    )


def invitation_chains(activity: DataFrame, period: Period) -> DataFrame:
    """Find each user's inviter, and the root user and source of their invitation chain.

    The inviter is the sender of the first message the user received, provided it precedes the user's first action.
    """
    events = filter_identified_activity(activity, period)
    source = col("source")
    first_seen = (
        events.groupBy("user_id", "source")
        .agg(F.min("time").alias("time"))
        .groupBy("user_id")
        .agg(F.min(struct("time", source.isNull(), source)).alias("arrival"))
    )
    invitations = (
        events.filter(m.in_messenger() & m.all_not_null("receiver_id"))
        .groupBy("receiver_id")
        .agg(F.min(struct("time", "user_id")).alias("invitation"))
        .withColumnRenamed("receiver_id", "user_id")
    )
    inviter = when(
        col("invitation.time") < col("arrival.time"), col("invitation.user_id")
    )
    users = durable(
        first_seen.join(invitations, "user_id", "left").select(
            col("user_id").alias("vertex"),
            inviter.alias("parent"),
            col("arrival.source").alias("value"),
        )
    )
    return find_roots(users).select(
        col("vertex").alias("user_id"),
        col("parent").alias("inviter_id"),
        col("root").alias("root_id"),
        "depth",
        col("root_value").alias("root_source"),
    )


def _aggregate_cohort_user_days(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per user and active day, adding the user's first day and its channel (ads before organic)."""
    channel = (
        when(bool_or(col("source") == m.ADS), m.ADS)
        .when(bool_or(col("source") == m.ORGANIC), m.ORGANIC)
        .otherwise(m.OTHER)
    )
    user_days = events.groupBy("user_id", "event_date").agg(
        channel.alias("channel"), *aggregates
    )
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    return user_days.withColumns(
        {
            "cohort_date": first("event_date").over(user_window),
            "channel": first("channel").over(user_window),
        }
    )
