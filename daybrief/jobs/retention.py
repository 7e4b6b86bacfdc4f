"""Log store retention: replace partitions older than the reports' lookback window with daily aggregates."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    when,
)

from daybrief.functions import measures as m
from daybrief.jobs.concurrency import run_concurrently
from daybrief.jobs.ledger import Ledger
from daybrief.jobs.log_store import LogStore
from daybrief.metrics.daily import LOOKBACK_DAYS
from daybrief.periods import Period
from daybrief.storage.table import NULL_PARTITION

_COUNT_COLUMNS = ("row_count", "views", "likes")


class RetentionManager:
    """Applies retention and compaction to a log store, and archives the totals of expired partitions."""

    def __init__(self, store: LogStore) -> None:
        self.store = store
        self.archive = Ledger(store, "archive", (*_COUNT_COLUMNS, "active_users"))

    def run(self, as_of: date, keep_days: int = LOOKBACK_DAYS) -> list[str]:
        """Archive and delete partitions older than ``keep_days`` days, and compact the rest.

        Rows with a null date never expire. Superseded files written by an earlier process are no longer read but
        are not deleted; their folders are returned for the store's owner to clean up.
        """
        cutoff = Period.before(as_of, keep_days).first
        run_concurrently(
            self.store.spark,
            *(partial(self._tidy, log_name, cutoff) for log_name in self.store.tables),
        )
        return self.store.remove_superseded()

    def read(self) -> DataFrame:
        """Return the totals for every log and date that ever had rows, with a ``tier`` of 'raw' or 'archived'.

        Late-arriving rows are added to an archived day's counts. Their users can no longer be deduplicated against
        the deleted rows, so ``active_users`` keeps its first archived value.
        """
        totals = self.archive.read().unionByName(
            _aggregate_daily_totals(self.store.read()), allowMissingColumns=True
        )
        first_archived_users = min_by("active_users", "change_no")
        return totals.groupBy("log_name", "event_date").agg(
            when(count("change_no") > 0, "archived").otherwise("raw").alias("tier"),
            *m.sum_columns(*_COUNT_COLUMNS),
            coalesce(first_archived_users, F.max("active_users")).alias("active_users"),
        )

    def archived_days(self) -> set[str]:
        """Return the archived dates, for which the store no longer has complete raw data."""
        return {
            str(day)
            for (day,) in self.archive.read().select("event_date").distinct().collect()
        }

    def _tidy(self, log_name: str, cutoff: date) -> None:
        table = self.store.tables[log_name]
        days = (
            day
            for day, version in table.partitions().items()
            if version and day != NULL_PARTITION
        )
        if expired_days := [day for day in days if date.fromisoformat(day) < cutoff]:
            expired_df = table.read(expired_days).withColumn("log_name", lit(log_name))
            self.archive.change(
                log_name,
                expired_days,
                expired_df.limit(0),
                _aggregate_daily_totals(expired_df),
            )
        table.compact()


def _aggregate_daily_totals(activity: DataFrame) -> DataFrame:
    return activity.groupBy("log_name", "event_date").agg(
        count("*").alias("row_count"),
        count_if(m.in_feed() & m.is_view()).alias("views"),
        count_if(m.in_feed() & m.is_like()).alias("likes"),
        count_distinct("user_id").alias("active_users"),
    )
