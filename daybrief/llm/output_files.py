"""Write files directly from tasks, for formats that have no Spark writer.

Each task attempt writes uniquely named files and returns their metadata. Spark keeps the output of only one attempt
per task, and these rows are committed together as the directory's *manifest*. Readers use the manifest, so they never
see files from failed, duplicate or earlier runs. The directory can be on any file system that Arrow supports.
"""

from collections.abc import Callable, Iterator
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from daybrief.llm.batches import Columns
from daybrief.llm.documents import shuffle_partitions
from daybrief.storage.table import Table

FILE_BYTES = 256 << 20

# Sorting files by ``task`` and ``part`` restores the original row order.
FILE_SCHEMA = "file string, task int, part int"


def manifest_table(spark: SparkSession, folder: str, schema: str) -> Table:
    return Table(spark, f"{folder}/manifest", schema)


def write_files[Row](
    rows: Iterator[Row],
    write_fn: Callable[[pa.NativeFile, Iterator[Row]], dict[str, Any]],
    folder_uri: str,
    suffix: str,
    target_bytes: int,
) -> Iterator[Columns]:
    """Write a task's rows to files of roughly ``target_bytes`` and yield one manifest row per file.

    ``write_fn`` writes a single file and returns any additional manifest columns.
    """
    fs, folder = FileSystem.from_uri(folder_uri)
    for part, first_row in enumerate(rows):
        partition_id = TaskContext.get().partitionId()
        filename = f"{partition_id:06d}-{part:04d}-{uuid4().hex[:16]}{suffix}"
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/{filename}", compression=None, buffer_size=1 << 20
        ) as stream:
            metadata = write_fn(
                stream, _take_until_file_full(first_row, rows, stream, target_bytes)
            )
        yield {
            column: [value]
            for column, value in {
                "file": filename,
                "task": partition_id,
                "part": part,
                **metadata,
            }.items()
        }


def open_file(folder_uri: str, filename: str) -> pa.NativeFile:
    fs, folder = FileSystem.from_uri(folder_uri)
    return fs.open_input_file(f"{folder}/{filename}")


def repartition_manifest(manifest_df: DataFrame) -> DataFrame:
    """Distribute manifest rows across tasks; the manifest is so small that Spark would otherwise use only one."""
    return manifest_df.repartition(
        max(1, min(manifest_df.count(), 4 * shuffle_partitions(manifest_df)))
    )


def _take_until_file_full[Row](
    first_row: Row, rows: Iterator[Row], stream: pa.NativeFile, target_bytes: int
) -> Iterator[Row]:
    yield first_row
    while stream.tell() < target_bytes and (row := next(rows, None)) is not None:
        yield row
