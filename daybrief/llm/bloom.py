"""A pair of Bloom filters for finding candidate duplicate hashes.

Adding a hash sets its bits in the seen-once filter; any that were already set are also set in the seen-twice filter.
Filter pairs can be merged in any order: a bit is seen twice if it was seen twice in either pair, or once in both.
Each task therefore builds partial filters and shuffles only their non-zero words for merging.

The filters grow with the input, so they are split into shards that are built and stored independently. All bits of
a hash fall in one 64-bit word of one shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, getbit, shiftright, spark_partition_id

from daybrief.llm.batches import Columns, map_batches
from daybrief.operators.skew import SkewProfile
from daybrief.storage.scratch import durable_table

HASHES_PER_WORD = 2
# A hash's lowest 24 bits select four bits of a word, the next 12 the word within a shard, and the rest the shard.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24
_SHARD_BITS = 12
# A shard's seen-twice filter is folded in half while it averages fewer set bits per word than this.
_SPARSE_BITS = 8


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """The seen-twice filter: one ``(shard, words)`` row per non-empty shard, and their total ``size`` in bytes."""

    shards: DataFrame
    shard_count: int
    size: int

    @classmethod
    def build(cls, df: DataFrame, expected_count: int) -> Self:
        """Build the filter from the 64-bit ``hash`` column of ``df``.

        Far more rows than ``expected_count`` raise the false positive rate, but never cause false negatives.
        """
        shard_count = (
            1 << (expected_count // HASHES_PER_WORD >> _SHARD_BITS).bit_length()
        )

        def build_partial(batch: pa.RecordBatch) -> Columns:
            hashes = batch["hash"].to_numpy()
            masks = np.bitwise_or.reduce(
                [1 << (hashes >> shift & 63) for shift in _BIT_SHIFTS]
            )
            return _merge_filter_words(
                hashes >> _WORD_SHIFT & (shard_count << _SHARD_BITS) - 1,
                masks,
                np.zeros_like(masks),
            )

        schema = "word bigint, once bigint, twice bigint"
        partial_filters = map_batches(
            df.select("hash"), lambda batches: map(build_partial, batches), schema
        )
        by_shard = partial_filters.withColumn(
            "shard", shiftright("word", _SHARD_BITS)
        ).groupBy("shard")
        shards = durable_table(
            by_shard.applyInArrow(_finalize_shard, "shard bigint, words array<bigint>")
        )
        return cls(
            shards,
            shard_count,
            8 * (shards.agg(F.sum(F.size("words") + 8)).first()[0] or 0),
        )

    def suspects_in_place(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``hash`` may be a duplicate. The filter is broadcast, so check its ``size`` first."""
        return self._passing(self._with_shard(df).join(broadcast(self.shards), "shard"))

    def suspects_by_shard(self, df: DataFrame) -> DataFrame:
        """Return candidate duplicates for a filter of any size. Rows are shuffled by shard, so keep them narrow."""
        probes = durable_table(self._with_shard(df))
        return self._passing(
            SkewProfile.measure(probes, "shard").join(
                probes, self.shards, by=spark_partition_id()
            )
        )

    def _with_shard(self, df: DataFrame) -> DataFrame:
        shard = shiftright("hash", _WORD_SHIFT + _SHARD_BITS).bitwiseAND(
            self.shard_count - 1
        )
        return df.withColumn("shard", shard)

    @staticmethod
    def _passing(joined: DataFrame) -> DataFrame:
        word = col("words")[
            shiftright("hash", _WORD_SHIFT).bitwiseAND(F.size("words") - 1).cast("int")
        ]
        checks = (
            getbit(word, shiftright("hash", shift).bitwiseAND(63).cast("int")) == 1
            for shift in _BIT_SHIFTS
        )
        return joined.filter(reduce(Column.__and__, checks)).drop("shard", "words")


def _merge_filter_words(
    word_ids: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> Columns:
    """Merge the filter entries that share a word index."""
    order = np.argsort(word_ids)
    word_ids = word_ids[order]
    once = once[order]
    twice = twice[order]
    starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
    # Compute an exclusive prefix OR over each word's entries, doubling the stride on every pass.
    prefix_bits, stride = np.zeros_like(once), 1
    while (same_word := word_ids[stride:] == word_ids[:-stride]).any():
        prefix_bits[stride:] |= np.where(
            same_word, prefix_bits[:-stride] | once[:-stride], 0
        )
        stride *= 2
    seen_twice = np.bitwise_or.reduceat(twice | prefix_bits & once, starts)
    return {
        "word": word_ids[starts],
        "once": np.bitwise_or.reduceat(once, starts),
        "twice": seen_twice,
    }


def _finalize_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    once, twice = np.zeros((2, 1 << _SHARD_BITS), np.int64)
    for batch in batches:
        merged = _merge_filter_words(
            *(batch[name].to_numpy() for name in ("word", "once", "twice"))
        )
        word_ids = merged["word"] % len(once)
        twice[word_ids] |= merged["twice"] | once[word_ids] & merged["once"]
        once[word_ids] |= merged["once"]
    while (
        len(twice) > 1 and np.bitwise_count(twice.view(np.uint64)).mean() < _SPARSE_BITS
    ):
        twice = np.bitwise_or(*np.split(twice, 2))
    if twice.any():
        yield pa.record_batch({"shard": [key[0].as_py()], "words": [twice]})
