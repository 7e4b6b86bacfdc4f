"""Helpers for running NumPy and Arrow code inside Spark tasks, a few megabytes of text at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from io import BytesIO
from pathlib import Path
from typing import Any
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import daybrief
from daybrief.storage.files import Location
from daybrief.storage.scratch import new_scratch_path

CHUNK_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]

_shipped_applications: set[str] = set()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield the columns of ``schema`` as arrays or lists."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but call ``func`` once per chunk from :func:`iter_chunks`, sized by ``text``."""
    return map_batches(df, lambda batches: map(func, iter_chunks(batches)), schema)


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[Any], Any],
    return_type: DataType,
) -> Column:
    """Apply ``func`` to each value of a column using a batched Arrow UDF. Other columns never leave the JVM."""
    _prepare_workers(spark)

    def run(values: pa.Array) -> pa.Array:
        return pa.array(list(map(func, values.to_pylist())), to_arrow_type(return_type))

    return arrow_udf(run, return_type)(column)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``limit`` bytes in ``column``. An oversized row gets its own chunk."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering ``sizes``, each with a sum of at most ``limit`` or a single element."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def batch_by_size[Item](
    sized_items: Iterable[tuple[Item, int]], limit: int
) -> Iterator[list[Item]]:
    """Batch a stream of ``(item, size)`` pairs using the same rule as :func:`bounded_slices`."""
    batch, total_size = [], 0
    for item, size in sized_items:
        if batch and total_size + size > limit:
            yield batch
            batch, total_size = [], 0
        batch.append(item)
        total_size += size
    if batch:
        yield batch


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two parallel arrays: each element's range index and its value."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: Iterable[bytes]) -> pa.ListArray:
    """Split each text on ASCII whitespace into a list of byte strings. Empty or blank texts map to null."""
    trimmed = pa.array([text.strip() or None for text in texts], pa.binary())
    return pc.ascii_split_whitespace(trimmed.view(pa.string())).cast(
        pa.list_(pa.binary())
    )


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on current and future executors, however the application was launched."""
    if spark.sparkContext.applicationId in _shipped_applications:
        return
    package_dir = Path(daybrief.__file__).parent
    zip_buffer = BytesIO()
    # If the package is not a directory, it was imported from an archive that Spark already distributes.
    if package_dir.is_dir():
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        zip_location = Location(spark, new_scratch_path(spark, "library") + ".zip")
        zip_location.publish(zip_buffer.getvalue())
        zip_location.remove_on_exit()
        spark.sparkContext.addPyFile(zip_location.uri())
    _shipped_applications.add(spark.sparkContext.applicationId)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the library and set an Arrow batch size limit if none is configured.

    The limit bounds memory use, since an executor and its Python workers both hold copies of each batch.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, CHUNK_BYTES * 15 // 16)
