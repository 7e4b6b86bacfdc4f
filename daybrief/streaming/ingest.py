"""Streaming ingestion jobs that parse collector lines and deduplicate redelivered events."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    floor,
    lit,
    pmod,
    when,
    window,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from daybrief.functions.clock import (
    HOUR,
    to_timestamp_ntz,
    event_day,
    loaded_within,
    slot_number,
    slot_start,
)
from daybrief.jobs.log_store import LogStore
from daybrief.operators.skew import MAX_BROADCAST_ROWS, SkewProfile
from daybrief.operators.spread import repartition_with_counts, estimate_partition_count
from daybrief.sources.landing import ACCEPTED
from daybrief.sources.schemas import FEED, LOGS
from daybrief.storage.files import Location
from daybrief.storage.scratch import cached
from daybrief.storage.table import Batch, Table
from daybrief.streaming.job import StreamJob, foreach_batch, foreach_new_batch
from daybrief.streaming.state import (
    filter_and_watermark,
    format_duration,
    deduplicate_stream,
)

# How long after the event time duplicates are still detected.
DEDUP_HORIZON = timedelta(days=7)
# Each hour's events are sharded by user ID hash into this many slices.
SLICES_PER_HOUR = 64

_EVENT_KEYS = ("user_id", "post_id", "action", "time", "os", "source")
_CLEAN_SCHEMA = """
    user_id bigint, post_id bigint, action string, time timestamp_ntz, os string, source string,
    event_date date"""
_REJECTED_SCHEMA = """
    user_id bigint, post_id bigint, action string, time timestamp_ntz, os string, source string,
    loaded_at timestamp_ntz, load_date date"""


class LineIngest(StreamJob):
    """Parses a stream of collector lines into a log store, dropping duplicates no matter how late they arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = LogStore(spark, folder)

    def writers(self, lines_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "lines": foreach_batch(
                lines_df, lambda batch_df, _: self.store.ingest(batch_df)
            )
        }

    def read(self) -> DataFrame:
        """Return the number of accepted events per log and of rejected lines for each load hour."""
        is_accepted = col("status") == ACCEPTED
        load_hour = slot_start(slot_number("loaded_at", HOUR), HOUR).alias("load_hour")
        counts = (
            count_if(is_accepted & (col("log_name") == log.name)).alias(
                f"{log.name}_events"
            )
            for log in LOGS
        )
        by_hour = self.store.ingested_lines().groupBy(load_hour)
        return by_hour.agg(*counts, count_if(~is_accepted).alias("rejected_lines"))


class FeedDeduplicator(StreamJob):
    """Writes the feed stream to a deduplicated event log.

    State size is independent of event volume: it tracks only which recent slices (hour, user shard) have had events.
    Events in a new slice can only have duplicates within their batch; others are also checked against the stored log.

    Rows whose event time is null, after their load time or older than the deduplication horizon are quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = Table(
            spark, f"{folder}/events", _CLEAN_SCHEMA, partition_by="event_date"
        )
        self.refused = Table(
            spark, f"{folder}/set_aside", _REJECTED_SCHEMA, partition_by="load_date"
        )

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        on_time_df = filter_and_watermark(feed_df, DEDUP_HORIZON)
        slices_df = deduplicate_stream(
            on_time_df.select(
                window("instant", format_duration(HOUR)), _user_shard().alias("shard")
            )
        )
        new_slices_df = slices_df.select(
            _slice_id(to_timestamp_ntz("window.start"), col("shard")).alias("new_slice")
        )
        events_df = feed_df.select(
            *FEED.schema.names, (~loaded_within(DEDUP_HORIZON)).alias("refused")
        )
        combined_df = events_df.unionByName(new_slices_df, allowMissingColumns=True)
        return {
            "events": foreach_new_batch(
                combined_df, self.events, self._store
            ).outputMode("update")
        }

    def read(self) -> DataFrame:
        """Return the deduplicated event log."""
        return self.events.read().select(*_EVENT_KEYS)

    def set_aside(self) -> DataFrame:
        """Return the unmodified rejected rows, including any that a file sink wrote to the same folder."""
        rejected_df = self.refused.read().select(*FEED.schema.names)
        if Location(self.spark, f"{self.refused.path}/_spark_metadata").exists():
            return rejected_df.union(
                self.spark.read.schema(FEED.schema).parquet(self.refused.path)
            )
        return rejected_df

    def _store(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write a batch in which each row is a valid event, a rejected event (``refused``) or a ``new_slice`` marker."""
        with cached(batch_df):
            # Commit the event log last, because a replayed batch is skipped once that table includes it.
            self.refused.append(
                batch_df.filter("refused").withColumn(
                    "load_date", event_day("loaded_at")
                ),
                batch,
            )
            events_df = batch_df.filter(~col("refused")).select(*_EVENT_KEYS)
            slices_df = _summarize_slices(batch_df)
            event_count, max_slice_size, lookup_dates = slices_df.agg(
                coalesce(F.sum("size"), lit(0)),
                coalesce(F.max("size"), lit(0)),
                collect_set(when(col("revisited"), col("event_date"))),
            ).first()
            candidates_df, max_candidates = self._possible_originals(
                events_df, event_count, slices_df, lookup_dates
            )
            combined_df = events_df.withColumn("stored", lit(False)).unionByName(
                candidates_df.withColumn("stored", lit(True))
            )
            # All duplicates of an event fall in one slice of the batch, apart from at most one stored copy.
            skew = SkewProfile.measure(
                events_df, *_EVENT_KEYS, row_count=max_slice_size
            )
            new_df = _deduplicate_new_events(
                combined_df,
                estimate_partition_count(combined_df, event_count + max_candidates),
                skew,
            )
            self.events.append(new_df.withColumn("event_date", event_day()), batch)

    def _possible_originals(
        self,
        events_df: DataFrame,
        event_count: int,
        slices_df: DataFrame,
        lookup_dates: list[date],
    ) -> tuple[DataFrame, int]:
        """Return the stored events on ``lookup_dates`` that the batch may duplicate, and an upper bound on their count.

        Candidates are matched by event hash if the batch is small enough to broadcast, and by slice ID otherwise.
        """
        existing_df = self.events.read(lookup_dates).select(*_EVENT_KEYS)
        if not lookup_dates:
            return existing_df, 0
        if event_count <= MAX_BROADCAST_ROWS:
            join_key = xxhash64(*_EVENT_KEYS)
            keys_df = events_df.select(xxhash64(*_EVENT_KEYS).alias("mark"))
            max_candidates = event_count
        else:
            join_key = _row_slice_id()
            keys_df = slices_df.filter("revisited").select("mark")
            max_candidates = existing_df.count()
        return (
            existing_df.join(broadcast(keys_df), join_key == col("mark"), "left_semi"),
            max_candidates,
        )


def _summarize_slices(batch_df: DataFrame) -> DataFrame:
    """Return each slice's ID (``mark``), date and event count, and whether it appeared in an earlier batch."""
    is_event = ~col("refused")
    return (
        batch_df.filter(is_event | col("new_slice").isNotNull())
        .groupBy(coalesce("new_slice", _row_slice_id()).alias("mark"))
        .agg(
            count_if(is_event).alias("size"),
            bool_and(col("new_slice").isNull()).alias("revisited"),
        )
        .withColumn(
            "event_date",
            event_day(slot_start(floor(col("mark") / SLICES_PER_HOUR), HOUR)),
        )
    )


def _deduplicate_new_events(
    df: DataFrame, num_partitions: int, skew: SkewProfile
) -> DataFrame:
    """Deduplicate events, excluding any that have a row flagged as ``stored``."""
    deduped_df = (
        repartition_with_counts(df, num_partitions, *_EVENT_KEYS, skew=skew)
        .groupBy(*_EVENT_KEYS)
        .agg(F.max("stored").alias("stored"))
    )
    return deduped_df.filter(~col("stored")).drop("stored")


def _user_shard() -> Column:
    return pmod(xxhash64("user_id"), lit(SLICES_PER_HOUR))


def _slice_id(event_time: Column, shard: Column) -> Column:
    return slot_number(event_time, HOUR) * SLICES_PER_HOUR + shard


def _row_slice_id() -> Column:
    return _slice_id(col("time"), _user_shard())
