"""A mergeable quantile sketch for non-negative values, represented as a table of bucket counts.

Values are counted in logarithmic buckets, so a quantile's relative error is at most about one percent, and a group has
a few hundred buckets regardless of its row count (Masson et al., "DDSketch", 2019). Sketches are merged by summing
counts. Merging is exact, so unlike a sampling sketch, the result is independent of partitioning and row order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, log1p, rint

RELATIVE_ERROR = 0.01
# Below this value, buckets stop getting narrower.
RESOLUTION = 0.001

_LOG_GROWTH = 2 * math.log1p(RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch per group, returning the ``keys`` and the ``count`` of each ``bucket``."""
    bucket = rint(log1p(col(value_col) / RESOLUTION) / _LOG_GROWTH).cast("int")
    return df.groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, to roll up finer groups or combine multiple batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each sketch's ``total`` value count and one column per named entry in ``percentiles``."""
    bucket_center = RESOLUTION * expm1(col("bucket") * _LOG_GROWTH)
    estimates = F.percentile(
        bucket_center,
        [percentile / 100 for percentile in percentiles.values()],
        col("count"),
    )
    quantile_cols = (estimates[i].alias(name) for i, name in enumerate(percentiles))
    return sketches.groupBy(*keys).agg(F.sum("count").alias("total"), *quantile_cols)
