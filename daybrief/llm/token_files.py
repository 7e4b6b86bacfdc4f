"""Storage for a tokenized corpus, in files that support random access to individual documents.

Each file uses the Zstandard seekable format with one frame per document: its token ids followed by the EOS id, as
little-endian integers. A metadata frame precedes the seek table. It stores the token id width (one byte), then each
frame's ``doc_id`` (eight bytes) and null flag (one byte, 1 if the ``doc_id`` is null).
"""

import struct
from collections.abc import Collection, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    format_string,
    input_file_block_start,
    input_file_name,
    lit,
    spark_partition_id,
    xxhash64,
)

from daybrief.llm import documents
from daybrief.llm.batches import (
    CHUNK_BYTES,
    Columns,
    bounded_slices,
    iter_chunks,
    map_batches,
    lengths_to_offsets,
)
from daybrief.llm.output_files import (
    FILE_BYTES,
    FILE_SCHEMA,
    repartition_manifest,
    manifest_table,
    open_file,
    write_files,
)
from daybrief.llm.seekable import SeekableReader, SeekableWriter
from daybrief.llm.tokenizing import shared_encoder
from daybrief.storage.files import Location

# When input order is preserved, ``origin`` identifies the input split that a file was written from.
_MANIFEST_SCHEMA = f"""
    {FILE_SCHEMA}, origin string, n_documents bigint, n_tokens bigint, min_doc_id bigint, max_doc_id bigint"""
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
_METADATA_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


def write_tokens(
    docs: DataFrame,
    token_dir: str,
    tokenizer_json: str,
    eos_id: int,
    keep_order: bool = False,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Encode each row with the tokenizer defined by ``tokenizer_json``, write the token ids and return the manifest.

    Rows are sorted by ``doc_id`` (nulls first), then by text hash. With ``keep_order``, rows are not shuffled and
    retain the order of their input files, such as those of a saved source mix.

    Null or empty text is encoded as just the EOS id, and each text is one frame regardless of length. Duplicate rows
    are all written. Empty input produces no files. Writing to the same directory again replaces what readers see.
    """
    spark = docs.sparkSession
    encoder = shared_encoder(tokenizer_json)
    if not 0 <= eos_id < encoder.id_count:
        raise ValueError(
            f"The end id must be one of the tokenizer's {encoder.id_count} ids"
        )
    eos_bytes = np.array([eos_id], encoder.id_type).tobytes()
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    dir_uri = Location(spark, token_dir).uri()

    def encode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, int | None, bytes]]:
        for chunk in iter_chunks(batches):
            token_ids = shared_encoder(tokenizer_broadcast.value).encode(
                chunk["text"].to_pylist()
            )
            yield from zip(
                chunk["origin"].to_pylist(),
                chunk["doc_id"].to_pylist(),
                token_ids,
                strict=True,
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for origin, rows in groupby(encode(batches), itemgetter(0)):
            for entry in write_files(
                rows, partial(_write_file, eos_bytes), dir_uri, ".ids.zst", file_bytes
            ):
                yield {**entry, "origin": [origin]}

    rows = docs.select(documents.doc_id(), documents.text_bytes())
    if keep_order:
        rows = rows.withColumn(
            "origin",
            format_string("%s %019d", input_file_name(), input_file_block_start()),
        )
    else:
        # Break ties by partition id so that heavily duplicated rows do not skew a single range partition.
        rows = rows.orderBy(
            "doc_id", xxhash64("text"), spark_partition_id()
        ).withColumn("origin", lit(""))
    manifest = manifest_table(spark, token_dir, _MANIFEST_SCHEMA)
    manifest.overwrite(map_batches(rows, write_partition, _MANIFEST_SCHEMA))
    return manifest.read()


def read_tokens(
    spark: SparkSession, token_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents in ``token_dir``, or only those in ``doc_ids`` without decompressing other frames.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``token_ids`` as
    little-endian unsigned 32-bit integers. A frame checksum mismatch fails the read.
    """
    dir_uri = Location(spark, token_dir).uri()
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    # The manifest has one row per file, so this unpartitioned window stays small.
    running_total = F.sum("n_tokens").over(Window.orderBy("origin", "task", "part"))
    manifest = (
        manifest_table(spark, token_dir, _MANIFEST_SCHEMA)
        .read()
        .withColumn("start", running_total - col("n_tokens"))
    )
    if requested_ids is not None:
        manifest = manifest.filter(
            exists(
                lit(requested_ids),
                lambda doc_id: doc_id.between(col("min_doc_id"), col("max_doc_id")),
            )
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(dir_uri, entry["file"]) as file:
                yield from _read_file(file, entry["start"], requested_ids)

    return map_batches(
        repartition_manifest(manifest.select("file", "start")),
        read_partition,
        _DOCUMENT_SCHEMA,
    )


def _write_file(
    end: bytes, stream: pa.NativeFile, rows: Iterator[tuple]
) -> dict[str, int | None]:
    writer = SeekableWriter(stream)
    entry_bytes = bytearray()
    total_bytes = 0
    for _, doc_id, token_ids in rows:
        writer.add(token_ids + end)
        entry_bytes += struct.pack("<q?", doc_id or 0, doc_id is None)
        total_bytes += len(token_ids) + len(end)
    writer.add_note(bytes([len(end)]) + entry_bytes)
    writer.finish()

    entries = np.frombuffer(entry_bytes, _METADATA_DTYPE)
    non_null_ids = entries["doc_id"][~entries["is_null"]].tolist()
    return {
        "n_documents": len(entries),
        "n_tokens": total_bytes // len(end),
        "min_doc_id": min(non_null_ids, default=None),
        "max_doc_id": max(non_null_ids, default=None),
    }


def _read_file(
    file: pa.NativeFile, start_offset: int, requested_ids: np.ndarray | None
) -> Iterator[Columns]:
    reader = SeekableReader(file)
    metadata = reader.note(len(reader) - 1)
    id_width = metadata[0]
    entries = np.frombuffer(metadata, _METADATA_DTYPE, offset=1)
    n_tokens = reader.content_sizes // id_width
    token_offsets = start_offset + lengths_to_offsets(n_tokens)

    frame_indices = np.arange(len(entries))
    if requested_ids is not None:
        frame_indices = frame_indices[
            np.isin(entries["doc_id"], requested_ids) & ~entries["is_null"]
        ]
    for chunk_slice in bounded_slices(reader.content_sizes[frame_indices], CHUNK_BYTES):
        chunk_indices = frame_indices[chunk_slice]
        yield {
            "doc_id": pa.array(
                entries["doc_id"][chunk_indices], mask=entries["is_null"][chunk_indices]
            ),
            "start": token_offsets[chunk_indices],
            "n_tokens": n_tokens[chunk_indices],
            "token_ids": [
                np.frombuffer(ids, f"<u{id_width}").astype("<u4").tobytes()
                for ids in reader.contents(chunk_indices)
            ],
        }
