"""An exact unigram language model, used as a baseline for stronger models.

The vocabulary grows with the corpus, so it is kept as a DataFrame. The most frequent tokens would be hot join keys
and are looked up in a broadcast table instead; only the remaining tokens go through a shuffle join.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    log10,
    log2,
    zeroifnull,
)

from daybrief.llm.batches import Columns, lengths_to_offsets
from daybrief.operators.skew import SkewProfile

SMOOTHING = 0.5
# Broadcast limits: maximum number of tokens, and maximum token size in bytes.
FREQUENT_TOKENS = 1 << 18
_FREQUENT_TOKEN_BYTES = 48

PARTIAL_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, rare array<binary>"
)


@dataclass(frozen=True)
class UnigramModel:
    """A ``(token, count)`` vocabulary, its broadcast ``frequent`` subset, and its total and distinct token counts."""

    vocabulary: DataFrame
    frequent: Broadcast
    total: int
    distinct: int

    @classmethod
    def of(
        cls, vocabulary: DataFrame, max_broadcast_tokens: int = FREQUENT_TOKENS
    ) -> Self:
        """Build a model from a materialized vocabulary, using a small histogram to choose the broadcast cutoff."""
        bucket_expr = floor(4 * log2("count"))
        histogram = (
            vocabulary.groupBy(bucket_expr).agg(count("*"), F.sum("count")).collect()
        )
        n_distinct, n_total, min_bucket = 0, 0, math.inf
        for bucket, n_tokens, n_occurrences in sorted(histogram, reverse=True):
            n_distinct = n_distinct + n_tokens
            n_total = n_total + n_occurrences
            if n_distinct <= max_broadcast_tokens:
                min_bucket = bucket
        frequent_tokens = vocabulary.filter(
            (bucket_expr >= min_bucket) & (length("token") <= _FREQUENT_TOKEN_BYTES)
        )
        sc = vocabulary.sparkSession.sparkContext
        return cls(
            vocabulary,
            sc.broadcast(frequent_tokens.toArrow().combine_chunks()),
            n_total,
            n_distinct,
        )

    def finish(self, partial_scores: DataFrame) -> DataFrame:
        """Compute final ``n_tokens``, ``n_known`` and ``base_score`` from :func:`score_frequent_tokens` output.

        The score is the log10 probability of the tokens; all out-of-vocabulary tokens share one smoothed count. The
        input must be materialized and have a unique ``row_id``.
        """
        rare_tokens = partial_scores.select("row_id", explode("rare").alias("token"))
        gain = log10(col("count") / SMOOTHING + 1)
        rare_scores = (
            SkewProfile.measure(rare_tokens, "token")
            .join(rare_tokens, self.vocabulary)
            .groupBy("row_id")
            .agg(count("*").alias("found"), F.sum(gain).alias("gain"))
        )
        log_total = math.log10(self.total + SMOOTHING * (self.distinct + 1))
        return (
            partial_scores.join(rare_scores, "row_id", "left")
            .withColumn("n_known", col("n_known") + zeroifnull("found"))
            .withColumn(
                "base_score",
                col("log_counts") + zeroifnull("gain") - col("n_tokens") * log_total,
            )
            .drop("log_counts", "rare", "found", "gain")
        )


def score_frequent_tokens(tokens: pa.ListArray, frequent: pa.Table) -> Columns:
    """Sum the smoothed log counts per text, treating ``rare`` tokens (those not in ``frequent``) as unknown."""
    row_indices = tokens.value_parent_indices().to_numpy()
    flat_tokens = tokens.flatten()
    counts = (
        frequent["count"]
        .take(pc.index_in(flat_tokens, frequent["token"]))
        .fill_null(0)
        .to_numpy()
    )
    n_tokens = tokens.value_lengths().to_numpy()
    n_rare = np.bincount(row_indices[counts == 0], minlength=len(tokens))
    return {
        "n_tokens": n_tokens,
        "n_known": n_tokens - n_rare,
        "log_counts": np.bincount(
            row_indices, np.log10(counts + SMOOTHING), len(tokens)
        ),
        "rare": pa.ListArray.from_arrays(
            lengths_to_offsets(n_rare), flat_tokens.filter(counts == 0)
        ),
    }
