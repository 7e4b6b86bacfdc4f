"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Rows are counted per hash bucket of the key, which bounds the data shuffled and collected to measure skew.
BUCKETS = 8192
# Buckets with at most this many rows are never salted.
MIN_PART_ROWS = 250_000
# Narrow lookup tables with at most this many rows are broadcast.
MAX_BROADCAST_ROWS = 1_000_000

_SALT = "_salt"


@dataclass(frozen=True)
class SkewProfile:
    """The number of salt values needed for each hot hash bucket of ``keys``.

    Each salt value covers about twice the rows of an average bucket. The other side of a join is replicated once
    per salt value, and only within hot buckets, so it grows by a small factor regardless of the skew.
    """

    keys: tuple[str, ...]
    parts: Mapping[int, int]

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        *keys: str,
        row_count: int | None = None,
        weight: str | None = None,
    ) -> Self:
        """Measure key skew with one eager scan of ``rows``, skipped if ``row_count`` is too small to need salting.

        For pre-aggregated input, ``weight`` names the column with the number of rows that each row represents.
        """
        if row_count is not None and row_count <= MIN_PART_ROWS:
            return cls(keys, {})
        size_expr = (F.sum(weight) if weight else count("*")).alias("size")
        bucket_sizes = dict(
            rows.groupBy(_hash_bucket(keys))
            .agg(size_expr)
            .filter(col("size") > MIN_PART_ROWS)
            .collect()
        )
        rows_per_salt = max(MIN_PART_ROWS, 2 * sum(bucket_sizes.values()) / BUCKETS)
        return cls(
            keys,
            {
                bucket: math.ceil(size / rows_per_salt)
                for bucket, size in bucket_sizes.items()
                if size > rows_per_salt
            },
        )

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt column if any bucket is hot."""
        return [*self.keys, _SALT] if self.parts else [*self.keys]

    def is_hot(self) -> Column:
        """Return a predicate matching rows whose key hashes to a hot bucket."""
        return _hash_bucket(self.keys).isin(*self.parts) if self.parts else lit(False)

    def scatter(self, rows: DataFrame, by: Column | None = None) -> DataFrame:
        """Salt each row by its content hash, or by the integer ``by``, which must be stable across task retries."""
        if not self.parts:
            return rows
        return rows.withColumn(
            _SALT, pmod(F.hash(*rows.columns) if by is None else by, self._parts())
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row of ``lookup`` once per salt value of its key."""
        if not self.parts:
            return lookup
        return lookup.withColumn(_SALT, explode(sequence(lit(0), self._parts() - 1)))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        by: Column | None = None,
    ) -> DataFrame:
        """Perform a salted inner, left or anti join of skewed ``rows`` with a ``lookup`` that has one row per key."""
        return (
            self.scatter(rows, by)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop(_SALT)
        )

    def _parts(self) -> Column:
        salt_counts = map_from_arrays(
            lit(list(self.parts)), lit(list(self.parts.values()))
        )
        return when(self.is_hot(), salt_counts[_hash_bucket(self.keys)]).otherwise(1)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a log to a materialized ``lookup`` with one narrow row per key: broadcast if small, salted otherwise."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)
    return SkewProfile.measure(rows, key).join(
        rows, lookup, how, by=spark_partition_id()
    )


def _hash_bucket(keys: tuple[str, ...]) -> Column:
    return pmod(xxhash64(*keys), lit(BUCKETS)).cast("int")
