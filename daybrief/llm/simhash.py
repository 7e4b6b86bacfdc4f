"""Near-duplicate detection with SimHash: texts that share most shingles get fingerprints that share most bits."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from daybrief.llm import documents
from daybrief.llm.batches import Columns, map_chunks
from daybrief.llm.covering import link_fingerprints
from daybrief.operators.graph import connected_components
from daybrief.storage.scratch import durable_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc``, its ``fingerprint`` and its group's ``first`` document (smallest id) for each row.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. Fingerprints are
    deduplicated before comparison, so exact duplicates add no comparison cost.

    Null and blank texts have fingerprint zero and form one group. Null ids sort last, and ties on id are broken by the
    smaller text hash. Duplicate rows each produce an output row; empty input returns no rows.
    """
    fingerprints = durable_table(compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("doc.doc_id").isNull().alias("unnamed"), "doc")
    distinct = durable_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), count("*").alias("weight")
        )
    )

    labels = connected_components(link_fingerprints(distinct, max_distance)).toDF(
        "fingerprint", "label"
    )
    labeled = durable_table(distinct.join(labels, "fingerprint"))
    groups = labeled.groupBy("label").agg(
        F.min("rank")["doc"].alias("first"), count("*").alias("weight")
    )
    near_duplicates = documents.join_groups(labeled, groups, "label").select(
        "fingerprint", "first", "weight"
    )
    exact_duplicates = distinct.filter(col("weight") > 1).join(
        labeled, "fingerprint", "left_anti"
    )
    duplicates = near_duplicates.union(
        exact_duplicates.select("fingerprint", "rank.doc", "weight")
    )

    joined = documents.join_groups(fingerprints, duplicates, "fingerprint", "left")
    return joined.select("doc", "fingerprint", coalesce("first", "doc").alias("first"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the first document's row, unchanged, for each group from :func:`find_near_duplicate_groups`.

    If that document has duplicate rows, one is kept. Deduplicating them sorts all texts before the shuffle, so that
    step only runs if the table contains duplicate rows.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    is_not_first = col("is_later")
    has_duplicate_rows = col("count") > 1
    doc_counts = groups.groupBy(
        "doc", (col("doc") != col("first")).alias("is_later")
    ).count()
    duplicates = durable_table(doc_counts.filter(is_not_first | has_duplicate_rows))

    rows = documents.pack_rows(docs, documents.key())
    if not duplicates.filter(has_duplicate_rows).isEmpty():
        rows = rows.dropDuplicates(["doc"])
    return rows.join(duplicates.filter(is_not_first), "doc", "left_anti").select(
        "row.*"
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc`` and its ``fingerprint``, a signed 64-bit integer, for each row."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"].to_pylist()
        return {
            "doc": chunk["doc"],
            "fingerprint": [_compute_simhash(text, shingle_words) for text in texts],
        }

    texts = docs.select(documents.key(), documents.text_bytes())
    return map_chunks(
        texts, fingerprint_chunk, f"doc {documents.KEY_TYPE}, fingerprint bigint"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise strict majority of the shingle hashes. Text shorter than a shingle counts as one shingle."""
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
