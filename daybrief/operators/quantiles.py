"""Exact quantiles from histograms: DataFrames of group keys, a value, and the ``count`` of that value.

A histogram with few distinct values per group is ranked directly. One with unbounded cardinality, such as the
view times of a viral post, is first split into range buckets (the ``band`` column). The buckets are ranked,
and individual values are then ranked only within buckets that contain a target rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_ranks(histogram: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``rank``, the group's cumulative count up to and including each value, and the group's ``total``."""
    return histogram.withColumns(
        {
            "rank": F.sum("count").over(_cumulative_window(keys, value_col)),
            "total": F.sum("count").over(Window.partitionBy(*keys)),
        }
    )


def quantile(value_col: str, percent: int, total_col: str = "total") -> Column:
    """Return an aggregate for the smallest value whose ``rank`` is at least ``percent`` of the group total."""
    return F.min(when(col("rank") * 100 >= col(total_col) * percent, col(value_col)))


def rank_buckets(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one ranked row per group and bucket, with the bucket's ``low`` and ``high`` values.

    The histogram's ``band`` column must be monotonically non-decreasing in ``value_col``.
    """
    buckets = histogram.groupBy(*keys, "band").agg(
        F.sum("count").alias("count"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    return with_ranks(buckets, keys, "band").withColumn(
        "below", col("rank") - col("count")
    )


def contains_quantile(percent: int, total_col: str = "total") -> Column:
    """Return a predicate matching the ranked bucket that contains the quantile."""
    scaled_target_rank = col(total_col) * percent
    return (col("below") * 100 < scaled_target_rank) & (
        scaled_target_rank <= col("rank") * 100
    )


def rank_within_buckets(
    buckets: DataFrame, histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the values in the ranked ``buckets``, each with its own ``rank`` and its bucket's other columns."""
    bucket_values = histogram.join(buckets.drop("count", "rank"), [*keys, "band"])
    return bucket_values.withColumn(
        "rank",
        col("below")
        + F.sum("count").over(_cumulative_window([*keys, "band"], value_col)),
    )


def _cumulative_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
