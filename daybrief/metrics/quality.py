"""Data quality checks for the event logs: invalid rows, late-arriving data and outages."""

import math
import string
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    levenshtein,
    lit,
    pmod,
    size,
    sort_array,
    translate,
    when,
)

from daybrief.functions import measures as m
from daybrief.functions.clock import HOUR, event_day, loaded_before_report, slot_start
from daybrief.operators.activity import hourly_audience
from daybrief.operators.spread import repartition_with_counts, estimate_partition_count
from daybrief.periods import Period
from daybrief.sources.schemas import LOGS

ALERT_BASELINE_DAYS = 14
# An hourly count is an outlier if it is more than this many interquartile ranges below Q1 or above Q3.
ALERT_IQR_MULTIPLIER = 1.5


def log_quality_audit(activity: DataFrame) -> DataFrame:
    """Count the rows that the reports skip, exclude from segments or double-count, per log and load date."""
    checks = {
        "null_user": col("user_id").isNull(),
        "null_time": col("time").isNull(),
        "null_target": coalesce("post_id", "receiver_id").isNull(),
        "future_time": col("time") > col("loaded_at"),
        "other_action": m.in_feed()
        & (m.known_or_other("action", m.ACTIONS) == m.OTHER),
        "other_os": m.known_or_other("os", m.SYSTEMS) == m.OTHER,
        "other_source": m.known_or_other("source", m.CHANNELS) == m.OTHER,
    }
    events = activity.drop("event_date")
    distinct_events = (
        repartition_with_counts(
            events, estimate_partition_count(events), *events.columns
        )
        .groupBy(*events.columns)
        .agg(*m.sum_columns("count"))
    )
    return distinct_events.groupBy(
        "log_name", event_day("loaded_at").alias("load_date")
    ).agg(
        F.sum("count").alias("row_count"),
        *(
            m.sum_where(condition, "count").alias(name)
            for name, condition in checks.items()
        ),
        F.sum(col("count") - 1).alias("repeated_rows"),
    )


def unrecognized_values(activity: DataFrame) -> DataFrame:
    """List unrecognized action, OS and source values with their row count, user count and first load time.

    Null counts as unrecognized. ``likely_meant`` is the known value within an edit distance of one, ignoring case and
    surrounding whitespace, which catches errors such as a homoglyph from another alphabet. A client that starts to
    misspell a value shows up here as a recent entry with many users.
    """
    known_values = {"action": m.ACTIONS, "os": m.SYSTEMS, "source": m.CHANNELS}
    field = col("field")
    normalized = translate(
        btrim("value", lit(string.whitespace)),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    fuzzy_matches = (
        when(
            (field == name) & (levenshtein(normalized, lit(value.lower()), 1) >= 0),
            value,
        )
        for name, values in known_values.items()
        for value in values
    )
    is_recognized = coalesce(
        *(
            when(field == name, col("value").isin(*values))
            for name, values in known_values.items()
        )
    )
    return (
        activity.unpivot(
            ["log_name", "user_id", "loaded_at"], list(known_values), "field", "value"
        )
        .filter(~is_recognized.eqNullSafe(True) & (m.in_feed() | (field != "action")))
        .groupBy("field", "value")
        .agg(
            coalesce(*fuzzy_matches).alias("likely_meant"),
            count("*").alias("row_count"),
            count_distinct("user_id").alias("users"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )


def report_restatement(activity: DataFrame, period: Period) -> DataFrame:
    """Compare each day's final metrics with the values available to the next morning's report."""
    volume_filters = {
        "views": m.is_view(),
        "likes": m.is_like(),
        "messages": m.is_message(),
        "rows": lit(True),
    }
    all_filters = volume_filters | {
        f"reported_{name}": condition & col("in_time")
        for name, condition in volume_filters.items()
    }
    user_days = (
        activity.filter(period.covers())
        .withColumn("in_time", loaded_before_report())
        .groupBy("event_date", "user_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in all_filters.items()
            )
        )
    )
    return user_days.groupBy("event_date").agg(
        *m.sum_columns("views", "likes", "messages"),
        count("user_id").alias("app_dau"),
        *m.sum_columns("reported_views", "reported_likes", "reported_messages"),
        m.count_users_where(col("reported_rows") > 0).alias("reported_app_dau"),
        (F.sum("reported_rows") / F.sum("rows")).alias("completeness"),
    )


def intraday_alerts(
    activity: DataFrame,
    period: Period,
    baseline_days: int = ALERT_BASELINE_DAYS,
    iqr_multiplier: float = ALERT_IQR_MULTIPLIER,
) -> DataFrame:
    """Return active users per log and OS for every hour of the period, flagging outliers for that time of day.

    The baseline is the same hour on each of the previous ``baseline_days`` days, including hours with no activity.
    """
    lookback_period = Period(period.first - timedelta(days=baseline_days), period.last)
    hourly_counts = hourly_audience(
        activity, lookback_period, log_name=[log.name for log in LOGS], os=m.SYSTEMS
    )
    same_hour_window = Window.partitionBy(
        "log_name", "os", pmod("hour", lit(24))
    ).orderBy("hour")
    baseline = sort_array(
        collect_list("active_users").over(
            same_hour_window.rowsBetween(-baseline_days, -1)
        )
    )

    def get_quantile(probability: float) -> Column:
        return element_at("baseline", math.ceil(probability * baseline_days))

    q1 = get_quantile(0.25)
    q3 = get_quantile(0.75)
    users = col("active_users")
    margin = iqr_multiplier * (q3 - q1)
    alert = (
        when(users < q1 - margin, "low")
        .when(users > q3 + margin, "high")
        .otherwise("none")
    )
    return (
        hourly_counts.withColumns(
            {"baseline": baseline, "hour_start": slot_start("hour", HOUR)}
        )
        .filter(size("baseline") == baseline_days)
        .select(
            "log_name",
            "os",
            "hour_start",
            users,
            q1.alias("q1"),
            q3.alias("q3"),
            alert.alias("alert"),
        )
    )
