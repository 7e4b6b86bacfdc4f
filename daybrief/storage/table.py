"""Parquet tables with atomic commits, so that a job can fail at any point and be rerun safely.

Overwriting Parquet in place is not atomic: the old files are deleted before the new ones exist.
Instead, each change is written to a new folder and committed by publishing a small manifest that
lists the table's active folders::

    <table>/write=<id>/event_date=2024-03-09/part-....parquet
    <table>/_versions/00000007.json

Files are immutable, and concurrent writers are not supported. The jobs use little more than append, replace
and merge, so migrating to Delta Lake or Iceberg only requires changing the Table class.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybrief.storage.files import Location
from daybrief.storage.scratch import cached

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Sentinel partition value for an unpartitioned table.
_WHOLE_TABLE = ""
# A partition is compacted once it consists of more than this many writes.
MAX_WRITES_PER_PARTITION = 32

Partition = date | int | str


class Batch(NamedTuple):
    """Idempotency token for a write. Batch numbers must increase for a given name."""

    name: str
    number: int = 0


class RowCountError(RuntimeError):
    """Raised when the written files do not contain the expected number of rows."""


@dataclass
class _Version:
    """Table manifest: the write IDs per partition, the last committed batch per name, and the ingested files."""

    number: int = 0
    writes: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    inputs: list[str] = field(default_factory=list)

    def includes(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.name, -1) >= batch.number


class Table:
    """A versioned Parquet table with a declared schema, optionally partitioned by one date or integer column.

    Columns are matched to the schema by name: extra columns are dropped and missing ones are filled with null.
    A table of partial aggregates can provide a ``fold`` function that combines them during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self.fold = fold

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the whole table or the given partitions. Later commits do not affect the result."""
        return self._read(self._current(), partitions)

    def partitions(self) -> dict[str, str]:
        """Map each written partition to its latest write ID (blank if it is empty), for change detection."""
        return {
            partition: "".join(write_ids[-1:])
            for partition, write_ids in self._current().writes.items()
        }

    def includes(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been committed."""
        return self._current().includes(batch)

    def batches(self) -> dict[str, int]:
        """Return the last committed batch number for each batch name."""
        return self._current().batches

    def inputs(self) -> set[str]:
        """Return the fingerprints of the input files recorded by earlier writes."""
        return set(self._current().inputs)

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        expected_rows: int | None = None,
        inputs: Iterable[str] = (),
    ) -> list[str]:
        """Append ``rows`` unless ``batch`` is already committed. Return the partitions the rows belong to."""
        version = self._current()
        if version.includes(batch):
            return self._partitions_of(rows)
        version.inputs += inputs
        return self._commit(
            version, rows, replaced=(), batch=batch, expected_rows=expected_rows
        )

    def append_missing(self, rows: DataFrame, key: str) -> None:
        """Append the rows whose ``key`` is not in the table yet. A key must always map to the same partition."""
        version = self._current()
        if version.writes:
            rows = rows.join(
                self._read(version, self._partitions_of(rows)), key, "left_anti"
            )
        self._commit(version, rows, replaced=())

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition],
        batch: Batch | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows`` and record ``batch``. Partitions with no new rows are left empty."""
        self._commit(
            self._current(), rows, [str(partition) for partition in partitions], batch
        )

    def overwrite(
        self,
        rows: DataFrame,
        expected_rows: int | None = None,
        inputs: Iterable[str] = (),
    ) -> None:
        """Overwrite the whole table with ``rows`` and reset its batch history."""
        empty_version = _Version(self._current().number, inputs=list(inputs))
        self._commit(empty_version, rows, replaced=(), expected_rows=expected_rows)

    def compact(self) -> None:
        """Compact each partition that consists of multiple writes into a single write."""
        self._compact(self._current(), max_writes=1)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        The first write to an empty table bypasses ``merge_fn``. This is a no-op if ``batch``
        is already committed.
        """
        version = self._current()
        if version.includes(batch):
            return
        if not version.writes:
            self._commit(version, updates_df, replaced=(), batch=batch)
            return
        with cached(updates_df.to(self.schema)) as source_df:
            affected_partitions = self._partitions_of(source_df)
            self._commit(
                version,
                merge_fn(self._read(version, affected_partitions), source_df),
                affected_partitions,
                batch,
            )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``updates_df``, replacing all existing rows that match on ``keys``. Null keys never match."""
        self.merge(
            updates_df,
            lambda target, source: target.join(
                source, list(keys), "left_anti"
            ).unionByName(source),
        )

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders, which a retention policy can delete while no job is running."""
        active_writes, unused = self._current().writes, []
        for write_id in self._values_in(self.path, "write"):
            partitions = self._partitions_in(write_id)
            stale = [
                self._folder(write_id, value)
                for value in partitions
                if write_id not in active_writes.get(value, ())
            ]
            unused += (
                stale if len(stale) < len(partitions) else [self._folder(write_id)]
            )
        return unused

    def remove_unused(self) -> list[str]:
        """Delete the unreferenced folders written by this process, and return those left by earlier runs."""
        return [
            folder
            for folder in self.unused_folders()
            if not Location(self.spark, folder).remove_if_own()
        ]

    def _read(
        self, version: _Version, partitions: Iterable[Partition] | None
    ) -> DataFrame:
        selected = (
            version.writes
            if partitions is None
            else sorted({str(value) for value in partitions})
        )
        folders = [
            self._folder(write_id, value)
            for value in selected
            for write_id in version.writes.get(value, ())
        ]
        if not folders:
            return self._empty()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def _empty(self) -> DataFrame:
        return self.spark.sql("SELECT 1 WHERE false").to(self.schema)

    def _commit(
        self,
        base: _Version,
        rows: DataFrame,
        replaced: Sequence[str],
        batch: Batch | None = None,
        expected_rows: int | None = None,
    ) -> list[str]:
        write_id = f"v{base.number + 1}-{uuid4().hex[:12]}"
        Location(self.spark, self._folder(write_id)).claim()
        self._write(rows, self._folder(write_id), expected_rows)
        written_partitions = self._partitions_in(write_id)
        if replaced and (
            unexpected_partitions := set(written_partitions) - set(replaced)
        ):
            raise ValueError(
                f"Rows for {sorted(unexpected_partitions)} lie outside the partitions being replaced"
            )

        writes = base.writes | {partition: [] for partition in replaced}
        writes |= {
            partition: [*writes.get(partition, ()), write_id]
            for partition in written_partitions
        }
        version = _Version(
            base.number + 1,
            writes,
            base.batches | dict([batch] if batch else []),
            base.inputs,
        )
        self._version_file(version.number).publish(json.dumps(asdict(version)).encode())
        self._compact(version, MAX_WRITES_PER_PARTITION)
        return written_partitions

    def _compact(self, version: _Version, max_writes: int) -> None:
        if fragmented := [
            partition
            for partition, write_ids in version.writes.items()
            if len(write_ids) > max_writes
        ]:
            self._commit(
                version, self.fold(self._read(version, fragmented)), replaced=fragmented
            )

    def _write(self, rows: DataFrame, folder: str, expected_rows: int | None) -> None:
        partition_cols = [self.partition_by] if self.partition_by else []
        # Rebalancing writes one file per small partition and splits large ones across tasks. A streaming query's
        # SparkSession cannot rebalance, so the union rebinds the rows to the table's session.
        rebalanced_df = (
            self._empty().union(rows.to(self.schema)).hint("rebalance", *partition_cols)
        )
        rebalanced_df.write.parquet(folder, partitionBy=partition_cols)
        if expected_rows is not None:
            actual_rows = self.spark.read.schema(self.schema).parquet(folder).count()
            if actual_rows != expected_rows:
                raise RowCountError(
                    f"{folder} holds {actual_rows} rows instead of {expected_rows}"
                )

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        if not self.partition_by:
            return [_WHOLE_TABLE]
        partitions_df = (
            rows.select(self.partition_by)
            .distinct()
            .selectExpr(f"CAST({self.partition_by} AS STRING)")
        )
        return [value or NULL_PARTITION for (value,) in partitions_df.collect()]

    def _partitions_in(self, write_id: str) -> list[str]:
        if not self.partition_by:
            return [_WHOLE_TABLE]
        return self._values_in(self._folder(write_id), self.partition_by)

    def _values_in(self, folder: str, column: str) -> list[str]:
        entries = (name.partition("=") for name in Location(self.spark, folder).names())
        return sorted(value for name, _, value in entries if name == column)

    def _folder(self, write_id: str, partition: str = _WHOLE_TABLE) -> str:
        folder = f"{self.path}/write={write_id}"
        return (
            folder
            if partition == _WHOLE_TABLE
            else f"{folder}/{self.partition_by}={partition}"
        )

    def _version_file(self, version_number: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{version_number:08d}.json")

    def _current(self) -> _Version:
        # Version numbers are contiguous, so an exponential search finds the latest without listing every manifest.
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self._version_file(n).exists(),
        )
        return (
            _Version(**json.loads(self._version_file(latest).read_text()))
            if latest
            else _Version()
        )
