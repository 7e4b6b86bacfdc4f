"""Daily cardinality sketches for estimating active users over any trailing window without scanning the logs."""

from pyspark.sql import DataFrame, SparkSession

from daybrief.metrics.sketches import audience_sketches, estimate_active_users
from daybrief.periods import Period
from daybrief.storage.table import Table


class AudienceSketches:
    """A table with one sketch per day and OS, each at most 16 KB regardless of the number of users."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(
            spark, folder, "event_date date, os_group string, sketch binary"
        )

    def summarize(self, activity_df: DataFrame, period: Period) -> None:
        """Compute the daily sketches for the period and upsert them by event date."""
        self.table.upsert(audience_sketches(activity_df, period), ["event_date"])

    def active_users(self, period: Period) -> DataFrame:
        """Estimate DAU, WAU and MAU per OS for each day in the period."""
        return estimate_active_users(self.table.read(), period)
