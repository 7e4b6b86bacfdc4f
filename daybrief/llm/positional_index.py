"""Build a positional inverted index over a corpus and run phrase queries against it.

The index is a Parquet table of *segments*. Each segment covers a few megabytes of complete documents and stores the
sorted positions of every term. Because the index is partitioned by document rather than by term, building and searching
it require no shuffle, and the postings of even the most frequent term are distributed as evenly as the corpus.
"""

import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    concat_ws,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    translate,
    xxhash64,
)

from daybrief.llm import documents
from daybrief.llm.batches import (
    Columns,
    bounded_slices,
    map_batches,
    map_chunks,
    lengths_to_offsets,
    split_words,
    expand_ranges,
)
from daybrief.storage.scratch import durable_table

# A term is a run of digits, letters and non-ASCII characters, with A-Z lowercased.
_TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# Phrases are broadcast in blocks of roughly this size, and the index is scanned once per block.
BLOCK_BYTES = 32 << 20
# Limit on the number of candidate positions a task holds in memory at once.
_MAX_CANDIDATES = 1 << 20

# ``gaps`` stores all positions, grouped by term and delta-encoded as 32-bit integers.
_SEGMENT_SCHEMA = f"""
    docs array<{documents.KEY_TYPE}>, doc_lengths array<bigint>, terms array<binary>, term_counts array<int>,
    gaps binary"""
_MATCH_SCHEMA = f"doc {documents.KEY_TYPE}, query_id string, start bigint, end bigint, exact boolean"
# Segment rows are very large, so the writer must check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def terms(text: Column) -> Column:
    """Tokenize ``text`` using the same rules as the index."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_TERM), 0)


def build_index(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Index all terms in ``docs``, writing to a new ``folder`` or, by default, to application-scoped scratch storage.

    An index saved to a folder can be reloaded with ``spark.read.parquet``.
    """
    segments_df = map_chunks(
        docs.select(documents.key(), documents.text_bytes()),
        _build_index_segment,
        _SEGMENT_SCHEMA,
    )
    if folder is None:
        return durable_table(segments_df, **_PARQUET_OPTIONS)
    segments_df.write.options(**_PARQUET_OPTIONS).parquet(folder)
    return docs.sparkSession.read.schema(_SEGMENT_SCHEMA).parquet(folder)


def get_indexed_documents(index_df: DataFrame) -> DataFrame:
    """Return ``doc`` and ``n_words`` for every indexed row, including rows with no terms."""
    return index_df.select(inline(arrays_zip("docs", "doc_lengths"))).toDF(
        "doc", "n_words"
    )


def search(
    index_df: DataFrame,
    phrases_df: DataFrame,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search all documents for the phrases in ``phrases_df``, each a ``query_id`` and a non-empty ``terms`` array.

    A phrase matches when its terms occur in order with at most ``slop`` intervening words in total, and is ``exact``
    if there are none. Returns ``doc``, ``query_id``, ``exact`` and the word offsets ``start`` (inclusive) and ``end``
    (exclusive). Overlapping matches for the same query within a phrase block are merged into one span.
    """
    if slop < 0:
        raise ValueError("The slop cannot be negative")
    phrases_df = durable_table(phrases_df.select("query_id", "terms").distinct())
    phrase_bytes = octet_length(concat_ws(" ", "query_id", "terms")) + 8 * size("terms")
    n_blocks = (phrases_df.agg(F.sum(phrase_bytes)).first()[0] or 0) // block_bytes + 1
    block_id = pmod(xxhash64("query_id", "terms"), n_blocks)
    return reduce(
        DataFrame.union,
        [
            _search_block(index_df, phrases_df.filter(block_id == i), slop)
            for i in range(n_blocks)
        ],
    )


class _PhraseBlock(NamedTuple):
    """Dictionary-encoded phrases. ``terms`` has one row of ``vocabulary`` indices per phrase, padded with -1."""

    vocabulary: pa.BinaryArray
    terms: np.ndarray
    lengths: np.ndarray
    queries: pa.DictionaryArray


def _search_block(index_df: DataFrame, phrases_df: DataFrame, slop: int) -> DataFrame:
    broadcast_block = index_df.sparkSession.sparkContext.broadcast(
        _pack_phrases(phrases_df.toArrow())
    )

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from _Segment(row).search(broadcast_block.value, slop)

    matches_df = durable_table(map_batches(index_df, search_segments, _MATCH_SCHEMA))
    broadcast_block.destroy()
    return matches_df


def _pack_phrases(phrases: pa.Table) -> _PhraseBlock:
    term_lists = phrases["terms"].combine_chunks()
    encoded = term_lists.flatten().cast(pa.binary()).dictionary_encode()
    lengths = term_lists.value_lengths().to_numpy()
    term_ids = np.full((len(term_lists), lengths.max(initial=1)), -1, np.int32)
    term_ids[expand_ranges(np.zeros_like(lengths), lengths)] = (
        encoded.indices.to_numpy()
    )
    return _PhraseBlock(
        encoded.dictionary,
        term_ids,
        lengths,
        phrases["query_id"].combine_chunks().dictionary_encode("encode"),
    )


def _build_index_segment(chunk: pa.RecordBatch) -> Columns:
    words = split_words(
        text.translate(_TERM_TRANSLATION_TABLE) for text in chunk["text"].to_pylist()
    )
    encoded = words.flatten().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    array_columns = {
        "docs": chunk["doc"],
        "doc_lengths": words.value_lengths().fill_null(0),
        "terms": encoded.dictionary,
        "term_counts": pa.array(np.bincount(term_ids)),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in array_columns.items()
    }
    return {**row, "gaps": [np.diff(positions, prepend=np.uint32(0)).tobytes()]}


class _Segment:
    """A decoded index row. Postings are packed as ``term_id << 32 | position``, so they form a single sorted array."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.docs = row["docs"].values
        self.terms = row["terms"].values
        self.doc_starts = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
        self.counts = row["term_counts"].values.to_numpy().astype(np.int64)
        self.term_starts = lengths_to_offsets(self.counts)
        self.positions = (
            np.frombuffer(row["gaps"].as_buffer(), "<u4")
            .cumsum(dtype=np.uint32)
            .astype(np.int64)
        )
        postings = (
            np.arange(len(self.counts)).repeat(self.counts) << 32 | self.positions
        )
        self.postings = np.append(postings, len(self.counts) << 32)

    def search(self, phrases: _PhraseBlock, slop: int) -> Iterator[Columns]:
        # Map the vocabulary to segment-local term IDs. The extra last entry is a sentinel for the -1 padding.
        local_ids = np.full(len(phrases.vocabulary) + 1, -1)
        vocab_idx = pc.index_in(self.terms, phrases.vocabulary).fill_null(-1).to_numpy()
        local_ids[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)

        candidate_idx = np.flatnonzero(
            (local_ids >= 0)[phrases.terms].sum(axis=1) == phrases.lengths
        )
        phrase_terms = local_ids[phrases.terms[candidate_idx]]
        lengths = phrases.lengths[candidate_idx]
        term_counts = np.append(self.counts, len(self.postings))[phrase_terms]
        for batch_slice in bounded_slices(
            term_counts.min(axis=1) * (slop + 1), _MAX_CANDIDATES
        ):
            phrase_idx, start = self._intersect(
                phrase_terms[batch_slice], np.argsort(term_counts[batch_slice]), slop
            )
            length = lengths[batch_slice][phrase_idx]
            end = (
                self._follow(phrase_terms[batch_slice], phrase_idx, start)
                if slop
                else start + length
            )
            doc_end = self.doc_starts[
                np.searchsorted(self.doc_starts, start, side="right")
            ]
            is_match = end <= np.minimum(doc_end, start + length + slop)
            queries = phrases.queries.take(
                candidate_idx[batch_slice][phrase_idx[is_match]]
            )
            yield self._spans(
                queries,
                start[is_match],
                end[is_match],
                (end - start == length)[is_match],
            )

    def _intersect(
        self, phrase_terms: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase indices and start positions where each term occurs at its offset or up to ``slop`` words later."""
        rarest_terms = phrase_terms[np.arange(len(phrase_terms)), rarest_first[:, 0]]
        phrase_idx, posting_idx = expand_ranges(
            self.term_starts[rarest_terms], self.counts[rarest_terms]
        )
        starts = (self.positions[posting_idx] - rarest_first[phrase_idx, 0])[
            :, None
        ] - np.arange(slop + 1)
        phrase_idx, start = np.divmod(
            np.unique((phrase_idx[:, None] << 32 | starts)[starts >= 0]), 1 << 32
        )
        for offsets in rarest_first.T[1:]:
            offset = offsets[phrase_idx]
            term_ids = phrase_terms[phrase_idx, offset]
            within_slop = (term_ids < 0) | (
                self._next(term_ids, start + offset) <= start + offset + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        first_term_matches = self._next(phrase_terms[phrase_idx, 0], start) == start
        return phrase_idx[first_term_matches], start[first_term_matches]

    def _follow(
        self, phrase_terms: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Return each phrase's end position by greedily matching its terms in order from ``start``."""
        end = start
        for column in phrase_terms.T:
            term_ids = column[phrase_idx]
            end = np.where(
                term_ids < 0,
                end,
                np.minimum(self._next(term_ids, end), len(self.positions)) + 1,
            )
        return end

    def _next(self, term_ids: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after ``position``, or a value far past the segment end if none."""
        return self.postings[
            np.searchsorted(self.postings, term_ids << 32 | position)
        ] - (term_ids << 32)

    def _spans(
        self,
        queries: pa.DictionaryArray,
        start: np.ndarray,
        end: np.ndarray,
        exact: np.ndarray,
    ) -> Columns:
        """Merge overlapping matches per query and ``exact`` flag, and convert positions to document-relative offsets."""
        group_key = (queries.indices.to_numpy().astype(np.int64) * 2 + exact) << 32
        order = np.argsort(group_key + start)
        running_max_end = np.maximum.accumulate((group_key + end)[order])
        span_boundaries = np.flatnonzero(
            (group_key + start)[order] >= np.append(0, running_max_end)[:-1]
        )
        first_match_idx = order[span_boundaries]
        doc_idx = (
            np.searchsorted(self.doc_starts, start[first_match_idx], side="right") - 1
        )
        return {
            "doc": self.docs.take(doc_idx),
            "query_id": queries.take(first_match_idx).dictionary_decode(),
            "start": start[first_match_idx] - self.doc_starts[doc_idx],
            "end": np.maximum.reduceat(end[order], span_boundaries)
            - self.doc_starts[doc_idx],
            "exact": exact[first_match_idx],
        }
