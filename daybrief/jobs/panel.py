"""A deterministic sample of users with all their rows, for cheap test runs of the reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from daybrief.sources.schemas import Log
from daybrief.storage.editions import VersionedDirectory

_HASH_BUCKETS = 2**32


def in_panel(rate: float, seed: int = 0) -> Column:
    """Return a predicate that is true for rows whose user is in the sample.

    Each user id is hashed to a bucket that depends only on the id and the seed. Membership is therefore
    consistent across logs and runs, and a lower rate selects a subset of the same users.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"The rate must lie between 0 and 1, not {rate}")
    bucket = pmod(xxhash64(lit(seed), "user_id"), lit(_HASH_BUCKETS))
    return col("user_id").isNotNull() & (bucket < rate * _HASH_BUCKETS)


def write_panel(
    panels: VersionedDirectory,
    logs: Mapping[Log, DataFrame],
    rate: float = 0.1,
    seed: int = 0,
) -> str:
    """Write each log's sampled rows, with that log's columns, to a new data folder and return its path."""
    with panels.new() as folder:
        for log, df in logs.items():
            df.filter(in_panel(rate, seed)).select(*log.schema.names).write.parquet(
                f"{folder}/{log.table}.parquet"
            )
    return folder
