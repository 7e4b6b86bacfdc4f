"""Scratch storage for intermediate results that is shared by all executors and survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from daybrief.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def durable(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def durable_table(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` like :func:`durable`, but as Parquet: much smaller at scale, with accurate size statistics.

    A checkpoint inherits its plan's size estimate. In an iterative self-join, that estimate
    is squared on every iteration until query planning stalls.

    ``options`` are passed to the Parquet writer. The output directory is deleted on application exit.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.options(**options).parquet(path)
    Location(rows.sparkSession, path).remove_on_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return TemporaryDirectory(prefix="daybrief-", ignore_cleanup_errors=True)
