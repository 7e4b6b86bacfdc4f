"""Snapshots of the reports' daily metrics, partitioned by run date.

Late-arriving rows and the sliding lookback window change a day's metrics between runs, so the values a report
showed can only be looked up by its run date.
"""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybrief.metrics import daily
from daybrief.periods import Period
from daybrief.storage.table import Table

_FEED_SCHEMA = "as_of date, event_date date, likes bigint, views bigint, ctr double, feed_dau bigint"
_APP_SCHEMA = f"""
    {_FEED_SCHEMA}, posts bigint, messenger_dau bigint, messages bigint, app_dau bigint,
    android_dau bigint, ios_dau bigint, new_users bigint, new_organic bigint, new_ads bigint"""


class FeedSnapshots:
    """Snapshots of the feed report's seven-day window, one per run date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(spark, folder, _FEED_SCHEMA, partition_by="as_of")

    def take(self, feed: DataFrame, as_of: date) -> None:
        """Overwrite the snapshot for a run date. The snapshot is left empty if the run finds no rows."""
        self.table.replace(
            daily.feed_kpis(feed, as_of).withColumn("as_of", lit(as_of)), [as_of]
        )

    def read(self) -> DataFrame:
        return self.table.read()


class AppSnapshots:
    """Snapshots of the app report's eight-day window, one per run date, each with its own new-user lookback."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(spark, folder, _APP_SCHEMA, partition_by="as_of")

    def backfill(
        self, activity: DataFrame, run_dates: Period, runs_per_pass: int = 92
    ) -> None:
        """Build snapshots for the run dates that are not stored yet.

        Up to ``runs_per_pass`` dates share one scan of the logs and are committed together, so an
        interruption loses at most one batch of work.
        """
        existing_partitions = self.table.partitions()
        missing_dates = [
            as_of for as_of in run_dates.days() if str(as_of) not in existing_partitions
        ]
        for batch_dates in batched(missing_dates, runs_per_pass):
            snapshots = daily.app_daily_by_run_date(
                activity, Period(batch_dates[0], batch_dates[-1])
            )
            self.table.replace(
                snapshots.filter(col("as_of").isin(*batch_dates)), batch_dates
            )

    def read(self) -> DataFrame:
        return self.table.read()
