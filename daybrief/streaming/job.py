"""Base class and helpers for starting and restarting streaming jobs and reading their results."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daybrief.functions.measures import sum_columns
from daybrief.storage.files import Location
from daybrief.storage.table import Batch, Table

BatchHandler = Callable[[DataFrame, Batch], object]

# Defaults applied at query start, unless already set on the session.
_STATE_SETTINGS = {
    # Keep state off-heap, and checkpoint only the changelog for each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid an extra lookup on every state store write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No result depends on the watermark advancing, so state eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Pre-aggregate a high-volume user's rows into sessions before they are shuffled to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_SETTINGS_LOCK = Lock()


class OutOfOrderError(RuntimeError):
    """Raised when files arrive so far out of ``loaded_at`` order that a watermark drops valid rows."""


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in one folder and resumes from it on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, fully configured except for trigger and checkpoint location."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all input processed so far."""

    def checkpoint_folder(self, query_name: str) -> str:
        return f"{self.folder}/checkpoints/{query_name}"

    def last_batch(self, query_name: str) -> int:
        """Return the ID of the query's last committed batch, or -1 if there is none."""
        commits = Location(
            self.spark, f"{self.checkpoint_folder(query_name)}/commits"
        ).names()
        return max((int(name) for name in commits if name.isdigit()), default=-1)

    def run(self, *streams: DataFrame, interval: str | None = None) -> DataFrame:
        """Process all available input and return the result, or run indefinitely if a trigger ``interval`` is given.

        If one of the job's queries fails, the others are stopped and its error is raised. Once a
        watermark has dropped rows, this run and all later runs raise :class:`OutOfOrderError`.
        """
        self._refuse_after_loss()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        queries: list[StreamingQuery] = []
        try:
            with _SETTINGS_LOCK, _apply_state_settings(self.spark):
                for name, writer in self.writers(*streams).items():
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=self.checkpoint_folder(name)
                        )
                    )
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=5)
                ]
                self._record_loss(queries)
                self._refuse_after_loss()
        finally:
            for query in queries:
                query.stop()
            self._record_loss(queries)
        return self.read()

    def _loss_note(self) -> Location:
        return Location(self.spark, f"{self.folder}/ROWS_WERE_LOST")

    def _record_loss(self, queries: list[StreamingQuery]) -> None:
        """Persist a data loss marker for retries, since Spark reports dropped rows only in memory and never replays them."""
        for progress in (
            progress for query in queries for progress in query.recentProgress
        ):
            has_dropped_rows = any(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if has_dropped_rows and not self._loss_note().exists():
                self._loss_note().publish(
                    f"Batch {progress.batchId} lost rows; rebuild in a new folder".encode()
                )

    def _refuse_after_loss(self) -> None:
        if self._loss_note().exists():
            raise OutOfOrderError(self._loss_note().read_text())


def foreach_batch(stream_df: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Pass each micro-batch to ``handler``, with an idempotency token that lets a table detect replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, Batch("stream", batch_id))

    return stream_df.writeStream.foreachBatch(process_batch)


def foreach_new_batch(
    stream_df: DataFrame, table: Table, handler: BatchHandler
) -> DataStreamWriter:
    """Like :func:`foreach_batch`, for a stateful stream that ``handler`` writes to ``table``.

    A replayed batch that is already in the table goes to a no-op sink, since it must be fully consumed to commit state.
    """

    def write_or_drain(batch_df: DataFrame, batch: Batch) -> None:
        if table.includes(batch):
            batch_df.write.save(format="noop", mode="append")
        else:
            handler(batch_df, batch)

    return foreach_batch(stream_df, write_or_drain)


def add_counts(table: Table, gains: DataFrame, batch: Batch) -> None:
    """Idempotently add the deltas in ``gains`` to a small table that has one key column followed by count columns."""
    key, *count_cols = table.schema.names

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(*sum_columns(*count_cols)).fillna(0)

    table.merge(
        sum_by_key(gains),
        lambda target, source: sum_by_key(target.unionByName(source)),
        batch,
    )


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state defaults. Queries copy the session config at startup, so it can be restored afterwards."""
    missing_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
