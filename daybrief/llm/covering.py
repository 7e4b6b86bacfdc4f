"""Hamming-distance similarity join for 64-bit fingerprints, using the anchors of a covering code as join keys.

The anchors are the codewords of a Hamming code, which has covering radius 1: every bit string is within one bit of
exactly one anchor, its *home anchor*. If two strings differ in at most t bits, each is within 1 + t bits of the other's
home anchor. Each string is therefore replicated to every anchor within that radius and compared with the strings whose
home anchor it is.

Over all 64 bits with t = 3, that would take ten thousand replicas. However, fingerprints within 3 bits differ in at
most 1 bit in one of their halves. Applying the code to each half with t = 1 takes 32 replicas in total, distributes
them over 2^27 anchors and still finds every pair. Other distances work the same way with more or fewer blocks
(Afrati et al., "Anchor-points algorithms for Hamming and edit distances using MapReduce", 2014).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from daybrief.llm.batches import Columns, bounded_slices, map_batches, expand_ranges
from daybrief.llm.documents import join_groups

# Anchors with more fingerprints than this are split into parts, and each pair of parts is compared in its own tile.
PART_SIZE = 1024
# Limit on the comparisons that a task holds in memory at once.
_MAX_COMPARISONS = 1 << 20


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, part_size: int = PART_SIZE
) -> DataFrame:
    """Return ``(src, dst)`` edges that link distinct fingerprints into near-duplicate clusters.

    The connected components are the same as those formed by all pairs within ``max_distance`` bits. Each task reduces
    its pairs to a spanning forest, so the number of edges for a dense cluster is linear in its size.
    """
    replicas = replicate_to_anchors(fingerprints, max_distance)
    hot_anchors = (
        replicas.groupBy("anchor")
        .agg(count("*").alias("weight"))
        .filter(col("weight") > part_size)
        .withColumn("parts", ceil(col("weight") / part_size))
    )
    num_parts = coalesce("parts", lit(1))
    part_id = pmod(xxhash64("fingerprint"), num_parts)
    tiles = (
        join_groups(replicas, hot_anchors, "anchor", "left")
        .withColumn("partner", explode(sequence(lit(0), num_parts - 1)))
        .withColumn(
            "tile", least(part_id, "partner") * num_parts + greatest(part_id, "partner")
        )
        .repartition("anchor", "tile")
        .groupBy("anchor", "tile")
        .agg(
            collect_list(when(col("at_home"), col("fingerprint"))).alias("residents"),
            collect_list("fingerprint").alias("members"),
        )
        .filter((size("residents") > 0) & (size("members") > 1))
        .select("residents", "members")
    )
    return map_batches(
        tiles,
        lambda batches: _compare_tiles(batches, max_distance),
        "src bigint, dst bigint",
    )


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``anchor`` within two bits of one of its blocks.

    ``at_home`` flags each block's home anchor.
    """
    if not 0 <= max_distance <= 17:
        raise ValueError("The distance must lie from 0 to 17 bits")
    num_blocks = max_distance // 2 + 1
    check_bits = (64 // num_blocks + 1).bit_length() - 1
    length = (1 << check_bits) - 1

    values = [
        shiftrightunsigned("fingerprint", n * length).bitwiseAND((1 << length) - 1)
        for n in range(num_blocks)
    ]
    # Flipping two bits yields an anchor if the XOR of their positions equals the syndrome; position 0 means no flip.
    pos = col("place")
    other_pos = col("place").bitwiseXOR(col("syndrome"))
    codeword = col("value").bitwiseXOR(_bit_mask(pos)).bitwiseXOR(_bit_mask(other_pos))
    return (
        fingerprints.select(
            "fingerprint", posexplode(array(*values)).alias("block", "value")
        )
        .withColumn("syndrome", _syndrome(col("value"), check_bits))
        .withColumn("place", explode(sequence(lit(0), lit(length))))
        .filter((pos == 0) | (pos < other_pos))
        .select(
            "fingerprint",
            (codeword * num_blocks + col("block")).alias("anchor"),
            (pos == 0).alias("at_home"),
        )
    )


def _bit_mask(pos: Column) -> Column:
    return shiftrightunsigned(call_function("shiftleft", lit(1).cast("long"), pos), 1)


def _syndrome(value: Column, check_bits: int) -> Column:
    """Compute the XOR of the 1-based positions of the set bits. It is zero if and only if ``value`` is a codeword."""
    syndrome = lit(0)
    for check_bit in range(check_bits):
        parity_mask = sum(
            1 << (pos - 1) for pos in range(1, 1 << check_bits) if pos >> check_bit & 1
        )
        syndrome += shiftleft(
            bit_count(value.bitwiseAND(parity_mask)).bitwiseAND(1), check_bit
        )
    return syndrome


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    for tiles in batches:
        home_members = tiles["residents"].flatten().to_numpy()
        members = tiles["members"].values.to_numpy()
        tile = tiles["residents"].value_parent_indices().to_numpy()
        starts = tiles["members"].offsets.to_numpy()[tile]
        sizes = tiles["members"].value_lengths().to_numpy()[tile]
        for chunk in bounded_slices(sizes, _MAX_COMPARISONS):
            home_indices, member_indices = expand_ranges(starts[chunk], sizes[chunk])
            left = home_members[chunk][home_indices]
            right = members[member_indices]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left != right)
            yield _spanning_forest(left[is_match], right[is_match])


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> Columns:
    """Link each vertex to the smallest vertex in its connected component."""
    vertices, edges = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(vertices))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    has_parent = vertices != vertices[root]
    return {"src": vertices[has_parent], "dst": vertices[root[has_parent]]}
