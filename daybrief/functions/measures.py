"""Definitions of views, likes, messages and segments shared by all metrics."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from daybrief.sources.schemas import FEED, MESSAGES

# Values recognised by the reports. Matching is byte-exact, so 'View' and ' ads' do not match.
VIEW, LIKE = ACTIONS = ("view", "like")
ANDROID, IOS = SYSTEMS = ("Android", "iOS")
ORGANIC, ADS = CHANNELS = ("organic", "ads")

OTHER = "other"
ALL = "all"


class Segments(NamedTuple):
    """Log values for the two operating systems and two channels that the app report segments by."""

    android: str = ANDROID
    ios: str = IOS
    organic: str = ORGANIC
    ads: str = ADS


def is_view() -> Column:
    return col("action") == VIEW


def is_like() -> Column:
    return col("action") == LIKE


def in_feed() -> Column:
    return col("log_name") == FEED.name


def in_messenger() -> Column:
    return col("log_name") == MESSAGES.name


def is_message() -> Column:
    """Check whether a row is a messenger event with a non-null sender."""
    return in_messenger() & col("user_id").isNotNull()


def all_not_null(*columns: str) -> Column:
    """Build a predicate requiring all ``columns`` to be non-null. Unlike ``dropna``, it is pushed down to the scan."""
    condition = lit(True)
    for name in columns:
        condition &= col(name).isNotNull()
    return condition


def count_views() -> Column:
    return count_if(is_view()).alias("views")


def count_likes() -> Column:
    return count_if(is_like()).alias("likes")


def messages() -> Column:
    return count_if(is_message()).alias("messages")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to roll up partial counts."""
    return [F.sum(name).alias(name) for name in columns]


def sum_where(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def count_users_where(condition: Column) -> Column:
    """Count non-null user ids matching ``condition``. Assumes one row per user and group."""
    return count(when(condition, col("user_id")))


def ctr(likes_column: str = "likes", views_column: str = "views") -> Column:
    """Return likes per view. The result is null when there are no views and can exceed 1."""
    return try_divide(likes_column, views_column)


def relative_change(value: Column, baseline: Column) -> Column:
    """Return the relative change from ``baseline`` to ``value``, or null if ``baseline`` is 0 or null."""
    return try_divide(value - baseline, baseline)


def known_or_other(column: str, known_values: Sequence[str]) -> Column:
    """Keep values in ``known_values`` and map everything else, including null, to 'other'."""
    return when(col(column).isin(*known_values), col(column)).otherwise(OTHER)
