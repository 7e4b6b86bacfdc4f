"""Date-partitioned storage for the feed and messenger logs, populated by bulk loads and raw collector lines."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from daybrief.functions.clock import event_day
from daybrief.jobs.concurrency import run_concurrently
from daybrief.jobs.mirror import mirror
from daybrief.operators.activity import union_activity
from daybrief.sources.landing import ACCEPTED, EVENT_FIELDS, parse_lines
from daybrief.sources.schemas import FEED, LOGS, MESSAGES, Log
from daybrief.storage.events import event_table
from daybrief.storage.scratch import cached
from daybrief.storage.table import NULL_PARTITION, Batch, Table

_QUARANTINE_SCHEMA = """
    load_date date, line_id bigint, log_name string, status string, loaded_at timestamp_ntz, payload string"""


class LogStore:
    """One table per log, partitioned by event date, plus a quarantine table for rejected lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = {
            log.name: event_table(spark, f"{folder}/{log.table}") for log in LOGS
        }
        self.quarantine = Table(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, partition_by="load_date"
        )

    def load(self, feed: DataFrame, messages: DataFrame, delivery: str) -> None:
        """Append a delivery idempotently. Each log is committed only if its written row count matches the input."""

        def append_log(log: Log, df: DataFrame) -> None:
            self.tables[log.name].append(df, Batch(delivery), expected_rows=df.count())

        run_concurrently(
            self.spark,
            partial(append_log, FEED, feed),
            partial(append_log, MESSAGES, messages),
        )

    def mirror(self, log_paths: Mapping[Log, str]) -> None:
        """Incrementally sync the store with two Parquet logs, preserving events ingested from collector lines."""

        def sync_log(log: Log) -> None:
            table = self.tables[log.name]
            mirror(
                table,
                {log: log_paths[log]},
                own_rows=table.read().filter(col("line_id").isNotNull()),
            )

        run_concurrently(self.spark, *(partial(sync_log, log) for log in log_paths))

    def ingest(self, lines_df: DataFrame) -> None:
        """Append valid lines to their log and invalid lines to the quarantine table, deduplicating by ``line_id``.

        Duplicates of a line map to the same table and partition, so only those partitions are checked for its id.
        """
        is_accepted = col("status") == ACCEPTED
        storage_columns = {
            "event_date": event_day(),
            "load_date": event_day("loaded_at"),
            "payload": when(~is_accepted, col("payload")),
        }
        with cached(
            parse_lines(lines_df)
            .withColumns(storage_columns)
            .dropDuplicates(["line_id"])
        ) as parsed_df:
            # Materialize the cache first, or each concurrent write would parse the lines again.
            parsed_df.count()
            table_filters = {
                table: is_accepted & (col("log_name") == name)
                for name, table in self.tables.items()
            }
            table_filters[self.quarantine] = ~is_accepted
            writes = (
                partial(table.append_missing, parsed_df.filter(condition), "line_id")
                for table, condition in table_filters.items()
            )
            run_concurrently(self.spark, *writes)

    def day_stamps(self) -> dict[str, str]:
        """Map each non-empty date to a version string that changes when either log receives rows for that date."""
        log_versions = [table.partitions() for table in self.tables.values()]
        days = {
            day
            for versions in log_versions
            for day, version in versions.items()
            if version
        } - {NULL_PARTITION}
        return {
            day: " ".join(versions.get(day, "") for versions in log_versions)
            for day in days
        }

    def read(self, days: Collection[date | str] | None = None) -> DataFrame:
        """Read activity from both logs, including ``line_id``. If ``days`` is given, scan only those partitions."""
        log_dfs = (
            self.tables[log.name]
            .read(days)
            .select(*log.schema.names, "event_date", "line_id", _log_name_column(log))
            for log in LOGS
        )
        return union_activity(*log_dfs)

    def ingested_lines(self) -> DataFrame:
        """Return the ingestion status of each collector line, with event fields for accepted lines."""
        event_dfs = (
            self.tables[log.name]
            .read()
            .select("*", _log_name_column(log), lit(ACCEPTED).alias("status"))
            for log in LOGS
        )
        lines_df = union_activity(*event_dfs, self.quarantine.read()).filter(
            col("line_id").isNotNull()
        )
        return lines_df.select(
            "line_id", "log_name", "status", *EVENT_FIELDS, "loaded_at"
        )

    def remove_superseded(self) -> list[str]:
        """Remove superseded log files written by this process, and return the remaining superseded folders."""
        return [
            folder for table in self.tables.values() for folder in table.remove_unused()
        ]


def _log_name_column(log: Log) -> Column:
    return lit(log.name).alias("log_name")
