"""Document likelihood scoring with a context-mixing model and a unigram baseline."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from daybrief.llm import documents
from daybrief.llm.batches import (
    Columns,
    iter_chunks,
    map_batches,
    map_chunks,
    split_words,
)
from daybrief.llm.context_mixing import (
    END,
    CodeLengthScorer,
    MixerConfig,
    fit_context_mixer,
)
from daybrief.llm.unigrams import (
    FREQUENT_TOKENS,
    PARTIAL_SCHEMA,
    UnigramModel,
    score_frequent_tokens,
)
from daybrief.storage.scratch import durable_table

# Limit memory use: scoring allocates several arrays, each with eight bytes per byte of text.
_SCORING_CHUNK_BYTES = 1 << 18


def score_documents(
    docs: DataFrame,
    train_docs: DataFrame,
    config: MixerConfig = MixerConfig(),
    frequent_tokens: int = FREQUENT_TOKENS,
) -> DataFrame:
    """Fit both models on all of ``train_docs`` and score every row of ``docs`` without updating the models.

    Text is normalized to ASCII-lowercased words joined by single spaces, plus an end token. Returns ``doc_id`` and:

    - ``score``: the log10 probability under the context-mixing model, also expressed as ``bits_per_byte``;
    - ``base_score``: the log10 probability under the unigram model;
    - ``n_tokens``, ``n_known`` (those seen in training) and ``train_tokens`` (the training set's token count).

    Null or empty text becomes just the end token. Duplicate rows count separately in both training and scoring. With no
    training rows, each byte costs eight bits and the base score is zero. Empty ``docs`` returns no rows.
    """
    unigrams = UnigramModel.of(count_tokens(train_docs), frequent_tokens)
    model = fit_context_mixer(count_windows(train_docs, config), config)
    task_model = model.for_tasks()
    frequent_broadcast = unigrams.frequent

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        scorer = CodeLengthScorer(task_model)
        for chunk in iter_chunks(batches):
            tokens = _tokenize(chunk)
            normalized = pa.record_batch({"text": _join_tokens(tokens)})
            parts = iter_chunks([normalized], limit=_SCORING_CHUNK_BYTES)
            bits, rare_windows = zip(
                *(scorer.partial_bits(part["text"].to_pylist()) for part in parts),
                strict=True,
            )
            yield {
                "doc_id": chunk["doc_id"],
                "bits": np.concatenate(bits),
                "windows": pa.concat_arrays(rare_windows),
                "n_bytes": pc.binary_length(normalized["text"]),
                **score_frequent_tokens(tokens, frequent_broadcast.value),
            }

    texts = docs.select(documents.doc_id(), documents.text_bytes())
    schema = f"doc_id bigint, bits double, windows array<bigint>, n_bytes int, {PARTIAL_SCHEMA}"
    partial_scores = durable_table(
        map_batches(texts, score_batches, schema).withColumn(
            "row_id", monotonically_increasing_id()
        )
    )
    scored, bits = unigrams.finish(partial_scores), col("bits")
    if model.rare is not None:
        costs = model.join_costs(
            partial_scores.select("row_id", explode("windows").alias("window"))
        )
        scored = scored.join(
            costs.groupBy("row_id").agg(F.sum("cost").alias("rare_bits")),
            "row_id",
            "left",
        )
        bits += zeroifnull("rare_bits")
    return scored.select(
        "doc_id",
        (-bits * math.log10(2)).alias("score"),
        (bits / col("n_bytes")).alias("bits_per_byte"),
        "n_tokens",
        "n_known",
        "base_score",
        lit(unigrams.total).cast("long").alias("train_tokens"),
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return a materialized table with the ``count`` of each distinct ``token``."""

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens, counts = _tokenize(chunk).flatten().value_counts().flatten()
        return {"token": tokens, "count": counts}

    return _merge_partial_counts(
        map_chunks(
            docs.select(documents.text_bytes()),
            count_chunk,
            "token binary, count bigint",
        ),
        "token",
    )


def count_windows(docs: DataFrame, config: MixerConfig) -> DataFrame:
    """Return a materialized table with the ``count`` of each distinct ``window`` (a byte and its context)."""

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        windows, counts = np.unique(
            config.windows(_join_tokens(_tokenize(chunk)).to_pylist()),
            return_counts=True,
        )
        return {"window": windows.view(np.int64), "count": counts}

    return _merge_partial_counts(
        map_chunks(
            docs.select(documents.text_bytes()),
            count_chunk,
            "window bigint, count bigint",
        ),
        "window",
    )


def _merge_partial_counts(partial_counts: DataFrame, key: str) -> DataFrame:
    return durable_table(partial_counts.groupBy(key).agg(F.sum("count").alias("count")))


def _tokenize(chunk: pa.RecordBatch) -> pa.ListArray:
    return split_words(text.lower() + b" " + END for text in chunk["text"].to_pylist())


def _join_tokens(tokens: pa.ListArray) -> pa.BinaryArray:
    return pc.binary_join(tokens, b" ")
