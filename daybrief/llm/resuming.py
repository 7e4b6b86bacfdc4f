"""Checkpointing for expensive stages, so that later runs recompute only those whose inputs have changed."""

from collections.abc import Callable, Iterable
from contextlib import suppress
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from daybrief.storage.editions import VersionedDirectory
from daybrief.storage.files import Location


def get_file_signatures(df: DataFrame) -> list[str]:
    """Return a signature for each input file of ``df``, based on its path, size and modification time."""
    return [
        Location(df.sparkSession, unquote(path)).stamp() for path in df.inputFiles()
    ]


def load_or_compute(
    spark: SparkSession,
    cache_dir: str,
    inputs: Iterable[str],
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Load the result for ``inputs`` from ``cache_dir``, calling ``compute`` and saving its output on a cache miss.

    ``inputs`` must identify everything the result depends on, in any order. Partial output from an interrupted run is
    never read, and nothing is deleted.
    """
    cache_key = sha256(repr(sorted(inputs)).encode()).hexdigest()[:24]
    versions = VersionedDirectory(spark, f"{cache_dir}/{cache_key}")
    with suppress(FileNotFoundError):
        return spark.read.parquet(versions.latest())
    with versions.new() as path:
        compute().write.parquet(path)
    return spark.read.parquet(path)
