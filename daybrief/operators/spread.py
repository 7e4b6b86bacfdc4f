"""Repartitioning helpers that keep the number of rows per task bounded as the logs grow.

By default, Spark partially aggregates a whole file split in memory before the shuffle, and coalesces shuffle
partitions by compressed size. Log rows compress so well that both put many millions of nearly distinct keys into
one task. Calling ``repartition`` with an explicit partition count before the aggregation prevents both.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from daybrief.operators.skew import SkewProfile

# Target number of log rows per task.
TASK_ROWS = 1_000_000


def estimate_partition_count(rows: DataFrame, row_count: int | None = None) -> int:
    """Estimate the number of partitions needed for ``rows``.

    Triggers a count, which reads no columns for an unfiltered Parquet log. Pass a known ``row_count``, or an
    upper bound, to skip the scan.
    """
    row_count = rows.count() if row_count is None else row_count
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / TASK_ROWS),
    )


def repartition_with_counts(
    rows: DataFrame,
    tasks: int,
    *keys: str,
    skew: SkewProfile | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, adding the ``count`` of identical rows each row represents.

    If a row has too many duplicates for one task, they are first salted and pre-aggregated; some duplicates may
    remain. Detecting this takes one eager scan, unless a ``skew`` profile of some of the columns is provided.

    Pre-aggregation sends all rows through a second shuffle. ``in_parts`` skips it for callers that merge the partial
    results for hot keys themselves; if there are hot keys, the result then includes the salt column.
    """
    skew = skew or SkewProfile.measure(rows, *rows.columns)
    salted = skew.scatter(rows, by=spark_partition_id())
    if in_parts or not skew.parts:
        salt_cols = [name for name in salted.columns if name not in rows.columns]
        return salted.repartition(tasks, *keys, *salt_cols).withColumn(
            "count", lit(1).cast("long")
        )
    partial_counts = (
        salted.repartition(tasks, *salted.columns).groupBy(*salted.columns).count()
    )
    return partial_counts.select(*rows.columns, "count").repartition(tasks, *keys)
