"""Audience forecasts: hourly active users for a week, and users by engagement state for a month."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    hour,
    lag,
    lit,
    median,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from daybrief.functions import measures as m
from daybrief.functions.clock import HOUR, event_day, slot_start
from daybrief.operators.activity import hourly_audience, idle_days
from daybrief.periods import Period

# Fraction of the historical trend that is expected to continue.
TREND_DAMPING = 0.8

STATES = ("new", "active", "idle", "dormant")
DORMANT_AFTER_DAYS = 7


def hourly_audience_forecast(
    activity: DataFrame, history_start: date, horizon: Period
) -> DataFrame:
    """Return forecast and actual active users on Android and iOS for every hour of ``horizon``.

    The model multiplies a damped linear trend in daily volume by a weekday factor and the hour's share of the
    day. It is fitted per OS on hourly counts from ``history_start`` up to the horizon. Level, slope and weekday
    factors are medians over days, which makes them robust to outliers such as outages or campaigns.
    """
    hourly = hourly_audience(
        activity, Period(history_start, horizon.last), os=m.SYSTEMS
    )
    hourly = hourly.withColumn("hour_start", slot_start("hour", HOUR))
    hourly = hourly.withColumn(
        "day", datediff(event_day("hour_start"), lit(horizon.first))
    )

    day = col("day")
    volume = col("volume")
    slope = col("slope")
    history = when(day < 0, col("active_users"))
    os_window = Window.partitionBy("os")
    hour_window = Window.partitionBy("os", hour("hour_start"))
    weekday_window = Window.partitionBy("os", pmod(day, lit(7)))
    rolling_window = os_window.orderBy(day).rangeBetween(-3, 3)
    weekly_change = volume - lag(volume, 7 * 24).over(os_window.orderBy("hour"))
    recent_level = when(day >= -7, try_divide(volume, "weekday_factor") - slope * day)
    forecast = (col("level") + slope * day) * col("weekday_factor") * col("hour_share")
    return (
        hourly.withColumn(
            "hour_share",
            try_divide(
                F.sum(history).over(hour_window), F.sum(history).over(os_window)
            ),
        )
        .withColumn("volume", F.sum(history).over(Window.partitionBy("os", "day")))
        .withColumns(
            {
                "gain": weekly_change,
                "relative": try_divide(volume, avg(volume).over(rolling_window)),
            }
        )
        .withColumn(
            "slope", zeroifnull(median("gain").over(os_window)) / 7 * TREND_DAMPING
        )
        .withColumn("weekday_factor", median("relative").over(weekday_window))
        .withColumn("level", median(recent_level).over(os_window))
        .withColumn("forecast", greatest(forecast, lit(0.0)))
        .filter(day >= 0)
        .select("os", "hour_start", "active_users", "forecast")
    )


def audience_state_projection(
    activity: DataFrame, period: Period, training_days: int = 28, horizon_days: int = 30
) -> DataFrame:
    """Project the number of new, active, idle and dormant users for each of the ``horizon_days`` after the period.

    State changes are modelled as a Markov chain, with transition rates estimated from the period's last
    ``training_days``. New users arrive at the mean daily rate over those days.
    """
    days_idle = col("idle_days")
    days_left = datediff(lit(period.last), "event_date")
    state = when((days_idle == 0) & col("first_visit"), "new").otherwise(
        _state_from_idle_days(days_idle)
    )
    next_state = _state_from_idle_days(
        when(col("next_date") == date_add("event_date", 1), 0).otherwise(days_idle + 1)
    )
    state_counts = idle_days(activity, period).withColumns(
        {"state": state, "next_state": next_state}
    )

    def count_users(src: str, condition: Column) -> Column:
        return zeroifnull(m.sum_where((col("state") == src) & condition, "users")).cast(
            "double"
        )

    def estimate_transition_rate(src: str, dst: str) -> Column:
        in_training = days_left.between(1, training_days)
        rate = try_divide(
            count_users(src, in_training & (col("next_state") == dst)),
            count_users(src, in_training),
        )
        return coalesce(rate, lit(float(src == dst))).alias(f"{src}_to_{dst}")

    markov_chain = state_counts.agg(
        struct(
            *(count_users(name, days_left == 0).alias(name) for name in STATES)
        ).alias("start"),
        (count_users("new", days_left < training_days) / training_days).alias("new"),
        *(estimate_transition_rate(src, dst) for src in STATES for dst in STATES[1:]),
    )

    def apply_transitions(previous_counts: Column, _: Column) -> Column:
        inflows = {
            dst: sum(previous_counts[src] * col(f"{src}_to_{dst}") for src in STATES)
            for dst in STATES[1:]
        }
        return struct("new", *(inflow.alias(name) for name, inflow in inflows.items()))

    return (
        markov_chain.withColumn("step", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn(
            "expected", aggregate(sequence(lit(1), "step"), "start", apply_transitions)
        )
        .select(date_add(lit(period.last), "step").alias("forecast_date"), "expected.*")
        .unpivot("forecast_date", None, "state", "expected_users")
    )


def _state_from_idle_days(days_idle: Column) -> Column:
    return (
        when(days_idle == 0, "active")
        .when(days_idle < DORMANT_AFTER_DAYS, "idle")
        .otherwise("dormant")
    )
