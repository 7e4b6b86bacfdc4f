"""Remove boilerplate lines shared by many documents, such as menus, notices and footers.

Bloom filters select candidate duplicate lines. Only their hashes are counted, and only lines with frequent hashes are
shuffled and counted by exact text, so a false positive adds a little work but never removes a line.
Document text is not shuffled as long as the lines to drop are small enough to broadcast.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType
from xxhash import xxh3_64_intdigest

from daybrief.llm import documents
from daybrief.llm.batches import Columns, map_chunks, map_column
from daybrief.llm.bloom import DuplicateBloomFilter
from daybrief.storage.scratch import durable_table

MIN_DOCUMENTS = 10
# Bloom filters and lists of hashes or lines are broadcast up to this size; larger ones are joined.
MAX_BROADCAST_BYTES = 64 << 20
# Approximate overhead per broadcast line, excluding its text.
_ENTRY_BYTES = 200


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    *,
    min_length: int = 1,
    keep_first: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop repeated lines and return each row's ``doc_id``, remaining ``text``, original ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and compared by a normalized key: ASCII whitespace is trimmed and A-Z is lowercased.
    If a key has at least ``min_length`` characters and occurs in at least ``min_documents`` documents, all its lines
    are dropped. ``keep_first`` retains the first occurrence in the document with the smallest id (nulls last).

    Blank lines are always kept, and null or empty text is one blank line. Text becomes empty if every line is dropped.
    Duplicate rows count as one document and each gets its result; an empty input returns no rows.
    """
    df = docs.select(documents.key(), documents.text())
    return _remove_marked_lines(
        _mark_repeated_lines(
            docs, df, min_documents, min_length, keep_first, max_broadcast_bytes
        )
    )


def strip_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    *,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Clean ``text`` as :func:`drop_repeated_lines` does, preserving all other columns of ``docs``."""
    df = documents.pack_rows(docs, documents.key(), documents.text())
    marked = _mark_repeated_lines(
        docs, df, min_documents, min_length, keep_first, MAX_BROADCAST_BYTES
    )
    stripped = _remove_marked_lines(marked, "row")
    return stripped.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def find_repeated_line_candidates(
    docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES, min_lines: int = 2
) -> DataFrame:
    """Return ``(doc, line_no, key)`` for each line whose key hash occurs at least ``min_lines`` times.

    Hash collisions can produce false positives.
    """
    texts = docs.select(documents.key(), documents.text_bytes())
    id_schema = f"doc {documents.KEY_TYPE}, line_no int"
    hashed = durable_table(map_chunks(texts, _split_lines, f"{id_schema}, hash bigint"))
    bloom_filter = DuplicateBloomFilter.build(hashed, hashed.count())
    can_broadcast = bloom_filter.size <= max_broadcast_bytes
    candidates = (
        bloom_filter.suspects_in_place(hashed)
        if can_broadcast
        else bloom_filter.suspects_by_shard(hashed)
    )
    hash_counts = candidates.groupBy("hash").agg(count("*").alias("weight"))
    frequent = durable_table(hash_counts.filter(col("weight") >= min_lines))

    if 8 * frequent.count() <= max_broadcast_bytes:
        hashes = docs.sparkSession.sparkContext.broadcast(
            np.sort(frequent.select("hash").toArrow()["hash"].to_numpy())
        )
        lines = map_chunks(
            texts,
            lambda chunk: _filter_lines_by_hash(chunk, hashes.value),
            f"{id_schema}, key binary",
        )
    else:
        matched = documents.join_groups(candidates, frequent, "hash")
        line_numbers = matched.groupBy("doc").agg(
            collect_set("line_no").alias("wanted")
        )
        lines = map_chunks(
            texts.join(line_numbers, "doc"), _split_lines, f"{id_schema}, key binary"
        )
    return lines.withColumn("key", col("key").cast("string"))


def _mark_repeated_lines(
    docs: DataFrame,
    df: DataFrame,
    min_documents: int,
    min_length: int,
    keep_first: bool,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Add ``dropped`` (line numbers to remove, or null) to ``df``, which holds the ``doc`` and ``text`` of ``docs``."""
    if min_documents < 2 or min_length < 1:
        raise ValueError(
            "A repeated line has at least one character and is found in at least two documents"
        )
    lines = find_repeated_line_candidates(
        docs, max_broadcast_bytes, min_lines=min_documents
    )
    candidates = durable_table(lines.filter(length("key") >= min_length))

    per_document = candidates.groupBy("key", "doc").agg(
        F.min("line_no").alias("line_no"), count("*").alias("lines")
    )
    repeated_keys = durable_table(
        per_document.groupBy("key")
        .agg(
            count("*").alias("documents"),
            F.sum("lines").alias("weight"),
            F.min(_line_sort_key()).alias("first"),
        )
        .filter(col("documents") >= min_documents)
    )
    if (
        repeated_keys.agg(F.sum(octet_length("key") + _ENTRY_BYTES)).first()[0] or 0
    ) <= max_broadcast_bytes:
        return df.withColumn("dropped", _match_line_numbers(repeated_keys, keep_first))

    lines_to_drop = documents.join_groups(candidates, repeated_keys, "key")
    if keep_first:
        lines_to_drop = lines_to_drop.filter(_line_sort_key() != col("first"))
    dropped = durable_table(
        lines_to_drop.groupBy("doc").agg(collect_set("line_no").alias("dropped"))
    )
    return df.join(dropped, "doc", "left")


def _match_line_numbers(repeated_keys: DataFrame, keep_first: bool) -> Column:
    """Return each row's line numbers to drop. This broadcasts ``repeated_keys``, so check its size first."""
    spark = repeated_keys.sparkSession
    rows = repeated_keys.select(
        col("key").cast("binary"), "first.doc.*", "first.line_no"
    ).collect()
    lookup = spark.sparkContext.broadcast(
        {bytes(key): tuple(first) if keep_first else None for key, *first in rows}
    )

    def find_lines_to_drop(row: dict) -> list[int] | None:
        first_by_key = lookup.value
        doc = (row["doc_id"], row["text_hash"])
        keys = enumerate(_line_keys(row["text"]))
        return [
            line_no
            for line_no, key in keys
            if key in first_by_key and first_by_key[key] != (*doc, line_no)
        ] or None

    row = struct("doc.doc_id", "doc.text_hash", documents.text_bytes())
    return map_column(spark, row, find_lines_to_drop, ArrayType(IntegerType()))


def _line_keys(text: bytes) -> list[bytes]:
    return [line.strip() for line in text.lower().split(b"\n")]


def _split_lines(chunk: pa.RecordBatch) -> Columns:
    """Split texts into non-blank lines, limited to the line numbers in ``wanted`` if the chunk has that column."""
    selected = chunk["wanted"].to_pylist() if "wanted" in chunk.column_names else None
    rows, line_numbers, keys = [], [], []
    for row, text in enumerate(chunk["text"].to_pylist()):
        lines = _line_keys(text)
        for line_no in selected[row] if selected else range(len(lines)):
            if key := lines[line_no]:
                rows.append(row)
                line_numbers.append(line_no)
                keys.append(key)
    hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64).view(np.int64)
    return {
        "doc": chunk["doc"].take(np.array(rows, np.int64)),
        "line_no": line_numbers,
        "key": keys,
        "hash": hashes,
    }


def _filter_lines_by_hash(chunk: pa.RecordBatch, hashes: np.ndarray) -> Columns:
    """Return the lines whose hash is in ``hashes``, which must be sorted."""
    lines = _split_lines(chunk)
    matches = np.flatnonzero(
        hashes.searchsorted(lines["hash"]) < hashes.searchsorted(lines["hash"], "right")
    )
    return {"doc": lines["doc"].take(matches)} | {
        name: [lines[name][i] for i in matches] for name in ("line_no", "key")
    }


def _line_sort_key() -> Column:
    """Return a sort key that orders a line's occurrences by document (null ids last), then line number."""
    return struct(col("doc.doc_id").isNull().alias("unnamed"), "doc", "line_no")


def _remove_marked_lines(marked: DataFrame, *passthrough_cols: str) -> DataFrame:
    lines, dropped = col("lines"), col("dropped")
    remaining_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), dropped), lambda i: lines[i]
    )
    return marked.withColumn("lines", split("text", "\n")).select(
        "doc.doc_id",
        when(dropped.isNull(), col("text"))
        .otherwise(array_join(remaining_lines, "\n"))
        .alias("text"),
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(dropped), lit(0)).cast("long").alias("n_dropped"),
        *passthrough_cols,
    )
