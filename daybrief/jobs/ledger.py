"""Audit counts for the rows that a job removes from a log store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daybrief.jobs.log_store import LogStore
from daybrief.operators.activity import union_activity
from daybrief.storage.table import Batch, Table


class Ledger:
    """Daily counts of the rows removed from each log by successive changes.

    Counts are written first under the next change number, and the log records that number in the commit that deletes
    the rows. Counts become visible only after that commit, and a retry overwrites them. If the job is interrupted at
    any point, every row is therefore either still in the log or counted in the ledger.
    """

    def __init__(self, store: LogStore, name: str, counts: Sequence[str]) -> None:
        self.store = store
        self.name = name
        schema = "change_no int, event_date date, " + ", ".join(
            f"{column} bigint" for column in counts
        )
        self.tables = {
            log_name: Table(store.spark, f"{store.folder}/{name}/{log_name}", schema)
            for log_name in store.tables
        }

    def change(
        self,
        log_name: str,
        days: Sequence[str],
        remaining_df: DataFrame,
        counts: DataFrame,
    ) -> None:
        """Record the daily ``counts``, then overwrite the log's partitions for ``days`` with ``remaining_df``."""
        change_no = self._last_change(log_name) + 1
        self.tables[log_name].upsert(
            counts.withColumn("change_no", lit(change_no)), ["change_no"]
        )
        self.store.tables[log_name].replace(
            remaining_df, days, Batch(self.name, change_no)
        )

    def read(self) -> DataFrame:
        """Return the counts for all committed changes, by ``log_name``, ``change_no`` and date."""
        committed_dfs = (
            table.read()
            .filter(col("change_no") <= self._last_change(log_name))
            .withColumn("log_name", lit(log_name))
            for log_name, table in self.tables.items()
        )
        return union_activity(*committed_dfs)

    def _last_change(self, log_name: str) -> int:
        return self.store.tables[log_name].batches().get(self.name, 0)
