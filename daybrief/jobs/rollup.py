"""An incremental rollup of the logs, so the daily report does not have to rescan thirty days of events."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from daybrief.functions import measures as m
from daybrief.jobs.concurrency import run_concurrently
from daybrief.jobs.mirror import mirror
from daybrief.metrics import daily
from daybrief.operators.activity import (
    USER_COUNTS,
    merge_user_totals,
    aggregate_user_totals,
    user_totals,
)
from daybrief.periods import Period
from daybrief.sources.schemas import Log
from daybrief.storage.table import Batch, Table

_USER_SCHEMA = "event_date date, user_id bigint, source string, " + ", ".join(
    f"{n} bigint" for n in USER_COUNTS
)
_POST_SCHEMA = "event_date date, post_id bigint"


class ActivityRollup:
    """Counts by date, user and source, plus distinct posts by date, from which the app report is computed exactly.

    Each event is read once, when its batch is added. Late-arriving rows count toward their event date.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.users = Table(
            spark,
            f"{folder}/users",
            _USER_SCHEMA,
            "event_date",
            fold=_merge_user_counts,
        )
        self.posts = Table(
            spark,
            f"{folder}/posts",
            _POST_SCHEMA,
            "event_date",
            fold=lambda df: df.distinct(),
        )
        self._parts = {self.users: _user_counts, self.posts: _daily_posts}

    def add(self, activity: DataFrame, batch_id: str) -> None:
        """Append a batch of newly loaded rows, unless ``batch_id`` has already been applied."""
        appends = (
            partial(table.append, agg_fn(activity), Batch(batch_id))
            for table, agg_fn in self._parts.items()
        )
        run_concurrently(self.spark, *appends)

    def mirror(self, logs: Mapping[Log, str]) -> None:
        """Sync the rollup with two growing Parquet logs, as an alternative to adding batches by id."""
        run_concurrently(
            self.spark,
            *(
                partial(mirror, table, logs, agg_fn)
                for table, agg_fn in self._parts.items()
            ),
        )

    def app_daily(self, as_of: date) -> DataFrame:
        """Return the same result as ``metrics.daily.app_daily`` over all rows added so far."""
        report_dates, lookback_dates = (
            Period.before(as_of, days).days()
            for days in (daily.APP_REPORT_DAYS, daily.LOOKBACK_DAYS)
        )
        return daily.join_app_daily(
            totals=aggregate_user_totals(
                merge_user_totals(self.users.read(report_dates), "event_date"),
                "event_date",
            ),
            posts=self.posts.read(report_dates)
            .groupBy("event_date")
            .agg(count_distinct("post_id").alias("posts")),
            new_users=daily.new_users_daily(self.users.read(lookback_dates), as_of),
        )


def _user_counts(activity: DataFrame) -> DataFrame:
    return user_totals(
        activity.filter(m.all_not_null("event_date")), "event_date", "source"
    )


def _daily_posts(activity: DataFrame) -> DataFrame:
    return (
        activity.filter(m.all_not_null("event_date") & m.in_feed())
        .select("event_date", "post_id")
        .distinct()
    )


def _merge_user_counts(counts: DataFrame) -> DataFrame:
    return merge_user_totals(counts, "event_date", "source")
