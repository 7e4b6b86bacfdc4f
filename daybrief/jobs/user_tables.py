"""Per-user tables that are updated incrementally, without reprocessing earlier batches.

Merges are idempotent: replaying a batch with the same id is a no-op.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from daybrief.functions import measures as m
from daybrief.metrics.users import count_daily_os_usage, build_primary_os_history
from daybrief.operators.activity import merge_user_totals, user_totals
from daybrief.periods import Period
from daybrief.storage.scratch import durable_table
from daybrief.storage.table import NULL_PARTITION, Batch, Table

_USER_DAY_SCHEMA = """
    event_date date, user_id bigint, feed_rows bigint, views bigint, likes bigint, messages bigint,
    first_time timestamp_ntz, last_time timestamp_ntz"""
_SYSTEM_DAY_SCHEMA = "event_date date, user_id bigint, android_rows bigint, ios_rows bigint, delivery string"
_VERSION_SCHEMA = (
    "user_id bigint, valid_from date, valid_to date, os string, active_days bigint"
)


class UserDays:
    """Daily activity totals per user. A merge rewrites only the date partitions present in its batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(spark, folder, _USER_DAY_SCHEMA, partition_by="event_date")

    def merge(self, activity: DataFrame, batch_id: str) -> None:
        """Merge a batch of newly loaded rows, regardless of how old their event dates are."""
        totals = user_totals(
            activity.filter(m.all_not_null("user_id", "event_date")), "event_date"
        )
        self.table.merge(totals, _merge_user_days, Batch(batch_id))

    def read(self) -> DataFrame:
        return self.table.read()


class SystemHistory:
    """SCD Type 2 history of each user's primary operating system.

    A late-arriving row can change a past day's primary OS and so split or merge versions. The underlying daily
    counts are therefore stored too. Counts are partitioned by ``event_date`` and versions by ``valid_to``, with
    current versions in the null partition. A merge reads no partitions before its batch's earliest date.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.days = Table(
            spark, f"{folder}/days", _SYSTEM_DAY_SCHEMA, partition_by="event_date"
        )
        self.versions = Table(
            spark, f"{folder}/versions", _VERSION_SCHEMA, partition_by="valid_to"
        )

    def merge(self, activity: DataFrame, period: Period, batch_id: str) -> None:
        """Merge the newly loaded rows dated within ``period`` and rebuild the affected users' versions."""
        batch = Batch(batch_id)
        if self.versions.includes(batch):
            return
        new_counts = durable_table(
            count_daily_os_usage(activity, period).withColumn("delivery", lit(batch_id))
        )
        if not (affected_days := self.days.append(new_counts, batch)):
            return

        days = [day for day in self.days.partitions() if day >= min(affected_days)]
        # The versions do not yet include this batch, or any other that was interrupted between the two writes.
        pending_batches = self.days.batches().keys() - self.versions.batches().keys()
        applied_counts = self.days.read(days).filter(
            ~col("delivery").isin(pending_batches)
        )
        partitions = [*days, NULL_PARTITION]
        self.versions.replace(
            _rebuild_versions(
                self.versions.read(partitions), applied_counts, new_counts
            ),
            partitions,
            batch,
        )

    def read(self) -> DataFrame:
        return self.versions.read()


def _rebuild_versions(
    versions: DataFrame, applied_counts: DataFrame, added: DataFrame
) -> DataFrame:
    """Recompute each user's versions starting from that user's earliest date in ``added``.

    The version in effect on that date is truncated to the preceding days and included as a single row.
    """
    since = col("since")
    valid_to = coalesce("valid_to", lit(date.max))
    affected_users = added.groupBy("user_id").agg(F.min("event_date").alias("since"))
    applied_counts = (
        applied_counts.join(affected_users, "user_id")
        .filter(col("event_date") >= since)
        .drop("since")
    )
    versions = versions.join(affected_users, "user_id", "left")

    removed_days = count_distinct(when(col("event_date") < valid_to, col("event_date")))
    truncated_versions = (
        versions.filter((col("valid_from") < since) & (valid_to >= since))
        .join(applied_counts, "user_id", "left")
        .groupBy("user_id", col("valid_from").alias("first_day"), "os", "active_days")
        .agg((col("active_days") - removed_days).alias("days"))
        .select(
            "user_id",
            "first_day",
            *((col("os") == os_name).cast("long") for os_name in m.SYSTEMS),
            "days",
        )
    )
    counts = applied_counts.unionByName(added).select(
        "user_id", "event_date", "android_rows", "ios_rows"
    )
    rebuilt_versions = build_primary_os_history(
        counts.withColumn("days", lit(1)).union(truncated_versions)
    )
    return (
        versions.filter(since.isNull() | (valid_to < since))
        .drop("since")
        .unionByName(rebuilt_versions)
    )


def _merge_user_days(stored: DataFrame, added: DataFrame) -> DataFrame:
    return merge_user_totals(stored.unionByName(added), "event_date")
