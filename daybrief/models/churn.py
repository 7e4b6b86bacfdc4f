"""Weekly churn model: predict which active users will be inactive the following week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from daybrief.functions import measures as m
from daybrief.models.logistic import FEATURE_DECIMALS, fit_logistic_regression
from daybrief.operators.activity import filter_identified_activity
from daybrief.periods import Period
from daybrief.storage.scratch import durable

DAYS_PER_WEEK = 7
HISTORY_DAYS = 28


def churn_prediction(
    activity: DataFrame,
    cutoff: date,
    training_weeks: int = 3,
    history_days: int = HISTORY_DAYS,
    feature_decimals: int = FEATURE_DECIMALS,
) -> DataFrame:
    """Predict churn probability in the week starting at ``cutoff`` for each user active in the previous week.

    The model is trained on snapshots from one to ``training_weeks`` weeks earlier, so no data on or after
    ``cutoff`` leaks into its features or training labels. Features cover each user's last ``history_days``.
    ``churned`` is the outcome observed in the logs so far.
    """
    examples = durable(_build_examples(activity, cutoff, training_weeks, history_days))
    probability = fit_logistic_regression(
        examples.filter(col("weeks_back") > 0),
        _build_features(),
        "churned",
        feature_decimals,
    )
    scoring_examples = examples.filter(col("weeks_back") == 0)
    return scoring_examples.select(
        "user_id", "churned", probability.alias("churn_probability")
    )


def _build_examples(
    activity: DataFrame, cutoff: date, training_weeks: int, history_days: int
) -> DataFrame:
    """Build labelled snapshots as of ``weeks_back`` weeks before the cutoff, for users active the preceding week."""
    first_day = cutoff - timedelta(days=history_days + DAYS_PER_WEEK * training_weeks)
    user_days = (
        filter_identified_activity(
            activity, Period(first_day, cutoff + timedelta(days=DAYS_PER_WEEK - 1))
        )
        .groupBy("user_id", "event_date")
        .agg(
            count("*").alias("rows"),
            m.messages(),
            count_if(col("source") == m.ADS).alias("ad_rows"),
        )
    )
    days_ago = datediff(lit(cutoff), "event_date") - col("weeks_back") * DAYS_PER_WEEK
    in_lookback = days_ago.between(1, history_days)
    return (
        user_days.withColumn(
            "weeks_back", explode(lit(list(range(training_weeks + 1))))
        )
        .groupBy("user_id", "weeks_back")
        .agg(
            count_if(days_ago.between(1, DAYS_PER_WEEK)).alias("recent_days"),
            count_if(in_lookback).alias("active_days"),
            F.min(when(in_lookback, days_ago)).alias("days_since_last"),
            F.max(when(in_lookback, days_ago)).alias("days_since_first"),
            *(
                m.sum_where(in_lookback, name).alias(name)
                for name in ("rows", "messages", "ad_rows")
            ),
            (count_if(days_ago.between(1 - DAYS_PER_WEEK, 0)) == 0).alias("churned"),
        )
        .filter(col("recent_days") > 0)
    )


def _build_features() -> dict[str, Column]:
    visit_rate = col("active_days") / (
        col("days_since_first") - col("days_since_last") + 2
    )
    return {
        "recent_days": log("recent_days"),
        "active_days": log("active_days"),
        "days_since_last": log("days_since_last"),
        "days_since_first": log("days_since_first"),
        "missed_visits": log1p(visit_rate * (col("days_since_last") - 1)),
        "rows_per_day": log(col("rows") / col("active_days")),
        "writes_messages": col("messages") > 0,
        "from_ads": col("ad_rows") > 0,
    }
