"""Watermarking and deduplication helpers for stateful streaming jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, explode, getbit, lit, when

from daybrief.functions.clock import MICROSECOND, to_zoned_timestamp, loaded_within

# Spark drops rows whose event time equals the watermark, so this margin is added to the delay threshold.
_WATERMARK_MARGIN = timedelta(seconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def filter_and_watermark(stream_df: DataFrame, delay: timedelta) -> DataFrame:
    """Keep the rows loaded within ``delay`` of their event time, and add that time as the watermarked column ``instant``.

    The filter depends only on each row's own columns and stops future-dated events from advancing the watermark.
    As long as batches arrive in ``loaded_at`` order, the watermark never drops a row that passes the filter.
    """
    on_time_df = stream_df.filter(loaded_within(delay)).withColumn(
        "instant", to_zoned_timestamp("time")
    )
    return on_time_df.withWatermark(
        "instant", format_duration(delay + _WATERMARK_MARGIN)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires output mode 'update'.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines them
    map-side. All rows in a batch share one processing time, so a row is new if its min and max batch times are equal.
    """
    batch_time = col("batch_time")
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def deduplicate_stream_by_case(
    stream_df: DataFrame, keys: Sequence[str], conditions: Sequence[Column]
) -> DataFrame:
    """Emit ``keys`` and a condition's index (``case``) in the micro-batch where the key first matches that condition.

    Like :func:`deduplicate_stream`, for a small fixed set of conditions that share one state row per key.
    """
    now = current_timestamp()
    batch_times = {
        f"case_{index}": when(condition, now)
        for index, condition in enumerate(conditions)
    }
    single_batch_times = (
        when(F.min(name) == F.max(name), F.min(name)).alias(name)
        for name in batch_times
    )
    new_case_mask = sum(
        when(col(name) == now, 1 << index).otherwise(0)
        for index, name in enumerate(batch_times)
    )
    return (
        stream_df.withColumns(batch_times)
        .groupBy(*keys)
        .agg(*single_batch_times)
        .withColumn("case", explode(lit(list(range(len(conditions))))))
        .filter(getbit(new_case_mask, "case") == 1)
        .select(*keys, "case")
    )
