"""Daily totals for a log store, recomputed incrementally for dates that receive new rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, map_from_arrays

from daybrief.functions import measures as m
from daybrief.jobs.log_store import LogStore
from daybrief.jobs.retention import RetentionManager
from daybrief.storage.table import Table

_SCHEMA = """
    event_date date, views bigint, likes bigint, messages bigint, app_dau bigint, added_rows bigint,
    stamp string"""


class DailyTotals:
    """Daily counts of views, likes, messages, active users and rows ingested from collector lines."""

    def __init__(self, store: LogStore) -> None:
        self.store = store
        self.table = Table(store.spark, f"{store.folder}/daily_totals", _SCHEMA)

    def refresh(self) -> list[str]:
        """Recompute totals for dates whose partitions changed since the last refresh, and return those dates.

        Each row records the version of its source partitions. No state is passed from the ingestion job, so an
        interruption between the two jobs is safe. Archived dates keep their existing totals.
        """
        processed_versions = {
            str(day): version
            for day, version in self.table.read()
            .select("event_date", "stamp")
            .collect()
        }
        current_versions = self.store.day_stamps()
        archived_days = RetentionManager(self.store).archived_days()
        changed_versions = {
            day: version
            for day, version in current_versions.items()
            if processed_versions.get(day) != version and day not in archived_days
        }
        if changed_versions:
            version_map = map_from_arrays(
                lit(list(changed_versions)).cast("array<date>"),
                lit(list(changed_versions.values())),
            )
            grouped_by_date = self.store.read(changed_versions).groupBy("event_date")
            totals_df = grouped_by_date.agg(
                m.count_views(),
                m.count_likes(),
                m.messages(),
                count_distinct("user_id").alias("app_dau"),
                count("line_id").alias("added_rows"),
            )
            self.table.upsert(
                totals_df.withColumn("stamp", version_map[col("event_date")]),
                ["event_date"],
            )
        return sorted(changed_versions)

    def read(self) -> DataFrame:
        return self.table.read().drop("stamp")
