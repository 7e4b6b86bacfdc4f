"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its current size. Each document's copy count is drawn from a
Poisson distribution with that mean. The same rule therefore downsamples large sources and upsamples small ones, and
copy counts are independent of row order.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    least,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from daybrief.llm import documents
from daybrief.llm.batches import ship_library
from daybrief.storage.scratch import durable_table

# Documents with more copies than this are replicated across multiple tasks.
COPIES_PER_TASK = 1024

ADDED_COLUMNS = ("rate", "copy", "shuffle_key")


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, ``target_share`` of the mix and required sampling ``rate`` for each ``source``.

    A document's size is its byte length plus one, so a source with only empty texts has a nonzero size. The mix is
    ``epochs`` times the corpus size. ``weights`` are normalized over the sources present in the data, and unlisted
    sources get zero weight. If ``weights`` is omitted, each source is weighted by its size raised to ``exponent``.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("Weights and epochs must be finite and not negative")
    size = col("size")
    sizes_df = durable_table(
        docs.groupBy(_source_column()).agg(
            F.sum(octet_length(documents.text()) + 1).alias("size")
        )
    )
    weight = F.pow(size, exponent) if weights is None else _configured_weight(weights)
    total_size, total_weight = sizes_df.agg(F.sum(size), F.sum(weight)).first()
    share = weight / total_weight if total_weight else lit(0.0)
    return sizes_df.withColumns(
        {
            "target_share": share,
            "rate": share * float(epochs * (total_size or 0)) / size,
        }
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample ``docs`` at the rates from :func:`compute_source_rates` and return the rows in a global random order.

    ``annotate`` adds ``rate``, ``copy`` (zero-based) and the sort key ``shuffle_key``, overwriting any existing columns
    with those names. The result is deterministic for a given seed, regardless of partitioning. Null is treated as a
    separate source, null and empty texts are sampled like any other, and duplicate rows get the same copy count.
    Empty input produces empty output.
    """
    ship_library(docs.sparkSession)
    rates_df = compute_source_rates(docs, weights, exponent=exponent, epochs=epochs)
    weight = (col("size") / documents.ROW_BYTES).alias("weight")
    packed_df = documents.pack_rows(
        docs, documents.key(), struct(_source_column()).alias("group")
    )
    joined_df = documents.join_groups(
        packed_df,
        rates_df.select(struct("source").alias("group"), "rate", weight),
        "group",
    )

    copy_count_udf = arrow_udf(_sample_copy_counts, "bigint")
    counts_df = joined_df.withColumn(
        "count",
        copy_count_udf(documents.deterministic_uniform(lit(seed), "doc"), "rate"),
    )
    copies_df = _explode_copies(
        counts_df, spread=not rates_df.filter(col("rate") > COPIES_PER_TASK).isEmpty()
    )

    keyed_df = copies_df.select(
        "row", "rate", "copy", xxhash64(lit(seed), "doc", "copy").alias("shuffle_key")
    )
    # Duplicate rows share a sort key. Break ties by input partition ID so they don't skew a single range partition.
    shuffled_df = keyed_df.orderBy("shuffle_key", spark_partition_id())
    if not annotate:
        return shuffled_df.select("row.*")
    return shuffled_df.withColumn("row", col("row").dropFields(*ADDED_COLUMNS)).select(
        "row.*", *ADDED_COLUMNS
    )


def poisson_quantiles(levels: np.ndarray, mean: float) -> np.ndarray:
    """Return the smallest count at which the Poisson CDF exceeds each value in ``levels``.

    The PMF is computed in log space from the ratios of consecutive terms, and tails too small to matter in double
    precision are truncated. This avoids both underflow and millions of steps when the mean is in the millions.
    """
    if mean == 0:
        return np.zeros(len(levels), np.int64)
    half_width = 10 * math.sqrt(mean) + 30
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
    log_mass = np.cumsum(np.log(mean / np.maximum(counts, 1)))
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], levels, side="right")]


def _sample_copy_counts(levels: pa.Array, rates: pa.Array) -> pa.Array:
    level_values = levels.to_numpy()
    rate_values = rates.to_numpy()
    counts = np.zeros(len(level_values), np.int64)
    rate_order = np.argsort(rate_values)
    means, group_starts = np.unique(rate_values[rate_order], return_index=True)
    for mean, row_indices in zip(
        means, np.split(rate_order, group_starts)[1:], strict=True
    ):
        counts[row_indices] = poisson_quantiles(level_values[row_indices], mean)
    return pa.array(counts)


def _explode_copies(counted: DataFrame, spread: bool) -> DataFrame:
    count = col("count")
    block_start = col("first")
    block_starts = sequence(lit(0), count - 1, lit(COPIES_PER_TASK))
    blocks_df = counted.withColumn("first", explode(when(count > 0, block_starts)))
    if spread:
        blocks_df = blocks_df.repartition(
            documents.shuffle_partitions(counted), "doc", "first"
        )
    return blocks_df.withColumn(
        "copy",
        explode(sequence(block_start, least(block_start + COPIES_PER_TASK, count) - 1)),
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    source_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    } or {"": 0.0}
    weight_map = map_from_arrays(
        lit(list(source_weights)), lit(list(source_weights.values()))
    )
    weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        weight_map[col("source")]
    )
    return coalesce(weight, lit(0.0))
