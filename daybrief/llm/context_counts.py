"""Per-context counts of zero and one bits, stored without collisions between contexts.

The bytes that follow a context form a binary tree. Each node occupies one *slot*, which holds a zero count and a one
count. The trees grow with the corpus, so only those of the most frequent contexts, which would be hot keys in a join,
are broadcast; the remaining contexts stay in a DataFrame.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    length,
    lit,
    log2,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from daybrief.storage.scratch import durable_table

# Approximate number of slots per broadcast block. Each block is built by a single task.
_BLOCK_SLOTS = 1 << 16
# Sentinel slot with zero counts. Unknown contexts and unseen bits map to it.
EMPTY = 0


class _ContextForest(NamedTuple):
    """Sorted ``contexts`` and their ``roots``, plus each slot's counts (``table``) and first child (``children``)."""

    contexts: np.ndarray
    roots: np.ndarray
    table: np.ndarray
    children: np.ndarray


@dataclass(frozen=True)
class BitCounts:
    """Trees of the frequent contexts, serialized as compressed ``blocks``. ``whole`` is true if all contexts fit."""

    slots: int
    blocks: list[tuple[bytes, bytes]]
    whole: bool

    @property
    def table(self) -> np.ndarray:
        return self._forest.table

    def roots(self, contexts: np.ndarray) -> np.ndarray:
        """Return the root slot of each context's tree, or ``EMPTY`` if the context is not found."""
        indices = np.searchsorted(self._forest.contexts, contexts.T, side="right").T - 1
        return np.where(
            self._forest.contexts[indices] == contexts,
            self._forest.roots[indices],
            EMPTY,
        )

    def seen(self, roots: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Return the zero and one counts for each byte, each of its eight ``bits`` and each of its ``roots``."""
        return _traverse_trees(self.table, self._forest.children, roots, bits)

    @cached_property
    def _forest(self) -> _ContextForest:
        table = np.zeros((self.slots + 1, 2), np.float32)
        children = np.zeros(self.slots + 1, np.int32)
        contexts, roots, start = [[0]], [[EMPTY]], 1
        for keys, counts in self.blocks:
            contexts.append(np.frombuffer(zstandard.decompress(keys), "<i8"))
            roots.append(start + np.arange(len(contexts[-1])))
            block = np.frombuffer(zstandard.decompress(counts), "<f4").reshape(-1, 2)
            span = slice(start, start + len(block))
            table[span], children[span] = block, start + _first_child_slots(
                block, len(contexts[-1])
            )
            start = span.stop
        contexts = np.concatenate(contexts)
        roots = np.concatenate(roots)
        order = np.argsort(contexts)
        return _ContextForest(contexts[order], roots[order], table, children)


def count_bits(events: DataFrame, max_slots: int) -> tuple[BitCounts, DataFrame | None]:
    """Aggregate bit counts from rows of a positive ``context``, the next ``byte`` and a ``count``.

    Returns the most frequent contexts that fit in ``max_slots``, and a materialized table of each remaining ``context``
    with its ``followers`` (None if all fit). Every context in that table is strictly rarer than every frequent one.
    """
    contexts = durable_table(
        events.groupBy("context", "byte")
        .agg(F.sum("count").alias("count"))
        .groupBy("context")
        .agg(
            sort_array(collect_list(struct("byte", "count"))).alias("followers"),
            floor(4 * log2(F.sum("count"))).alias("level"),
        )
    )
    histogram = (
        contexts.groupBy("level")
        .agg(F.sum(_count_tree_slots(col("followers.byte"))))
        .collect()
    )
    total_slots, slots, min_level = 0, 0, math.inf
    for level, level_slots in sorted(histogram, reverse=True):
        total_slots += level_slots
        if total_slots <= max_slots:
            slots, min_level = total_slots, level

    def compress_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("context")
        keys = block["context"].to_numpy().astype("<i8")
        counts = _build_trees(block["followers"].combine_chunks())
        return pa.table(
            {
                "keys": [zstandard.compress(keys)],
                "counts": [zstandard.compress(counts.tobytes())],
            }
        )

    blocks = (
        contexts.filter(col("level") >= min_level)
        .withColumn("block", pmod(xxhash64("context"), slots // _BLOCK_SLOTS + 1))
        .groupBy("block")
        .applyInArrow(compress_block, "keys binary, counts binary")
    )
    frequent = BitCounts(
        slots, sorted(map(tuple, blocks.collect())), whole=slots == total_slots
    )
    return frequent, (
        None
        if frequent.whole
        else contexts.filter(col("level") < min_level).drop("level")
    )


def count_follower_bits(followers: pa.ListArray, bits: np.ndarray) -> np.ndarray:
    """Return the zero and one counts for each byte's eight ``bits``, given the ``followers`` of its context."""
    counts = _build_trees(followers)
    table = np.pad(counts, ((1, 0), (0, 0)))
    children = np.pad(1 + _first_child_slots(counts, len(followers)), (1, 0))
    return _traverse_trees(
        table, children, 1 + np.arange(len(followers))[:, None], bits
    )[:, :, 0]


def _count_tree_slots(sorted_bytes: Column) -> Column:
    """Count a tree's slots. Each byte adds the nodes below the first bit where it differs from the previous byte."""
    previous, current = (
        F.slice(sorted_bytes, start, size(sorted_bytes) - 1) for start in (1, 2)
    )
    new_nodes = zip_with(
        previous, current, lambda left, right: length(F.bin(left.bitwiseXOR(right))) - 1
    )
    return aggregate(new_nodes, lit(8), lambda total, nodes: total + nodes)


def _build_trees(followers: pa.ListArray) -> np.ndarray:
    """Build one tree per sorted follower list and return the slots in level order, starting with all the roots."""
    values, counts = (column.to_numpy() for column in followers.flatten().flatten())
    paths = (
        np.arange(len(followers)).repeat(followers.value_lengths().to_numpy()) << 8
        | values
    )
    levels = []
    for depth in range(8):
        nodes = np.cumsum(np.diff(paths >> 8 - depth, prepend=-1) > 0) - 1
        levels.append(
            np.bincount(2 * nodes + (paths >> 7 - depth & 1), counts, 2 * nodes[-1] + 2)
        )
    return np.concatenate(levels).astype("<f4").reshape(-1, 2)


def _first_child_slots(counts: np.ndarray, num_trees: int) -> np.ndarray:
    """Return the index of each slot's first child. The roots are followed by one slot per nonzero count, in order."""
    num_children = (counts[:, 0] > 0).astype(np.int32) + (counts[:, 1] > 0)
    return num_trees + np.cumsum(num_children) - num_children


def _traverse_trees(
    table: np.ndarray, children: np.ndarray, slots: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    bit_counts = np.empty((len(slots), 8, slots.shape[1], 2), np.float32)
    for depth, bit in enumerate(bits.T[:, :, None] > 0):
        bit_counts[:, depth] = counts = table.take(slots, axis=0)
        has_zero = counts[..., 0] > 0
        has_one = counts[..., 1] > 0
        slots = np.where(
            bit & has_one | ~bit & has_zero,
            children.take(slots) + (bit & has_zero),
            EMPTY,
        )
    return bit_counts
