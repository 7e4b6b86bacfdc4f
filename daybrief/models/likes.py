"""Like propensity model for viewed posts, which gives an expected CTR to compare with the reported CTR."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    log,
    unix_date,
    zeroifnull,
)

from daybrief.functions import measures as m
from daybrief.models.logistic import FEATURE_DECIMALS, fit_logistic_regression
from daybrief.operators.activity import filter_identified_activity
from daybrief.operators.skew import SkewProfile
from daybrief.periods import Period
from daybrief.storage.scratch import durable_table

HISTORY_DAYS = 28
# User and post like rates are smoothed with this many pseudo-views at the overall rate.
PRIOR_VIEWS = 15

_ENTITY_KEYS = {"user": "user_id", "post": "post_id"}


def like_propensity(
    feed: DataFrame,
    period: Period,
    training_days: int = 7,
    history_days: int = HISTORY_DAYS,
    feature_decimals: int = FEATURE_DECIMALS,
) -> DataFrame:
    """Return the like probability and observed outcome for each viewed user-post pair on each day of the period.

    The features are the pair's OS and source, and the user and post like rates over the preceding
    ``history_days``. The model is fitted on the ``training_days`` before the period.
    """
    train_period = Period.before(period.first, training_days)
    pairs = durable_table(
        _get_viewed_pairs(
            feed, Period(train_period.first - timedelta(days=history_days), period.last)
        )
    )
    views, likes = (
        pairs.filter(train_period.covers()).agg(count("*"), count_if("liked")).first()
    )
    overall_rate = (likes + 1) / (views + 2)

    examples = recent_pairs = pairs.filter(col("event_date") >= train_period.first)
    for entity, key in _ENTITY_KEYS.items():
        entity_history = _aggregate_entity_history(pairs, entity, key, history_days)
        examples = SkewProfile.measure(recent_pairs, key, "event_date").join(
            examples, entity_history
        )
    examples = durable_table(examples)

    features = {
        f"{entity}_odds": _log_odds(entity, overall_rate) for entity in _ENTITY_KEYS
    }
    features |= {name: col(name) for name in ("on_ios", "from_ads")}
    probability = fit_logistic_regression(
        examples.filter(train_period.covers()), features, "liked", feature_decimals
    )
    scoring_examples = examples.filter(period.covers())
    return scoring_examples.select(
        "event_date",
        "user_id",
        "post_id",
        "liked",
        probability.alias("like_probability"),
    )


def _get_viewed_pairs(feed: DataFrame, period: Period) -> DataFrame:
    """Return viewed user-post pairs per day. OS and source come from views only, to avoid label leakage."""
    return (
        filter_identified_activity(feed, period)
        .filter(m.all_not_null("post_id") & col("action").isin(*m.ACTIONS))
        .groupBy("event_date", "user_id", "post_id")
        .agg(
            bool_or(m.is_view()).alias("viewed"),
            bool_or(m.is_like()).alias("liked"),
            bool_or(m.is_view() & col("os").eqNullSafe(m.IOS)).alias("on_ios"),
            bool_or(m.is_view() & col("source").eqNullSafe(m.ADS)).alias("from_ads"),
        )
        .filter("viewed")
        .drop("viewed")
    )


def _aggregate_entity_history(
    pairs: DataFrame, entity: str, key: str, history_days: int
) -> DataFrame:
    """Count viewed and liked pairs over the preceding ``history_days`` for each entity (user or post) and day."""
    lookback = (
        Window.partitionBy(key)
        .orderBy(unix_date("event_date"))
        .rangeBetween(-history_days, -1)
    )
    daily_counts = pairs.groupBy(key, "event_date").agg(
        count("*").alias("views"), count_if("liked").alias("likes")
    )
    totals = (
        zeroifnull(F.sum(name).over(lookback)).alias(f"{entity}_{name}")
        for name in ("views", "likes")
    )
    return daily_counts.select(key, "event_date", *totals)


def _log_odds(entity: str, overall_rate: float) -> Column:
    smoothed_rate = (col(f"{entity}_likes") + PRIOR_VIEWS * overall_rate) / (
        col(f"{entity}_views") + PRIOR_VIEWS
    )
    return log(smoothed_rate / (1 - smoothed_rate))
