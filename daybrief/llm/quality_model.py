"""A weakly supervised quality classifier that requires no labeled documents.

Overlapping heuristics vote on every document, and a label model weights the votes by estimated accuracy. Its posteriors
train a linear scorer on hashed words and text metrics, which also covers documents where the heuristics abstain.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import DoubleType

from daybrief.llm import documents
from daybrief.llm.batches import Columns, map_chunks, map_column
from daybrief.llm.linear import FEATURES_SCHEMA, Features, LinearScorer
from daybrief.llm.weak_labels import (
    ABSTAIN,
    AGAINST,
    FOR,
    LabelerPrior,
    generate_weak_labels,
)
from daybrief.storage.scratch import durable_table

SAMPLE_ROWS = 10_000

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""the of and to a in is that it for was on with as
    der die das und den von zu mit ist des nicht ein für
    de la le et les un une du en que dans pour est
    el y los las del se por con para no""".encode().split())
_PROSE_BYTES = (string.ascii_letters + ".,;:'\"()-?").encode() + bytes(
    range(0x80, 0x100)
)

# Low-quality text usually fails only a few checks, so a negative vote is more informative than a positive one.
_PRIOR_VOTE_RATES = LabelerPrior(
    on_negative=(0.4, 0.2, 0.4), on_positive=(0.02, 0.2, 0.78), silence_tells=False
)


class Labeler(NamedTuple):
    """A labeling function that votes positive if a metric is within ``typical`` and negative if outside ``tolerable``."""

    typical: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int

    def vote(self, metric: float, n_words: int) -> int:
        if n_words < self.min_words:
            return ABSTAIN
        if self.typical[0] <= metric <= self.typical[1]:
            return FOR
        return ABSTAIN if self.tolerable[0] <= metric <= self.tolerable[1] else AGAINST


LABELERS = {
    "prose_characters": Labeler(typical=(0.9, 1), tolerable=(0.85, 1), min_words=1),
    "symbols": Labeler(typical=(0, 0.01), tolerable=(0, 0.05), min_words=1),
    "capitals": Labeler(typical=(0, 0.15), tolerable=(0, 0.4), min_words=3),
    "exclamations": Labeler(typical=(0, 0.05), tolerable=(0, 0.3), min_words=3),
    "word_length": Labeler(typical=(3.5, 7), tolerable=(3, 8), min_words=20),
    "stop_words": Labeler(typical=(0.1, 0.6), tolerable=(0.03, 0.8), min_words=30),
    "commonest_word": Labeler(typical=(0, 0.2), tolerable=(0, 0.3), min_words=20),
    "distinct_words": Labeler(typical=(0.35, 1), tolerable=(0.15, 1), min_words=20),
    "distinct_pairs": Labeler(typical=(0.7, 1), tolerable=(0.5, 1), min_words=10),
    "sentence_ends": Labeler(typical=(0.02, 0.3), tolerable=(0.005, 0.6), min_words=50),
}


@dataclass(frozen=True)
class QualityModel:
    """A trained quality scorer with each labeler's estimated accuracy."""

    scorer: LinearScorer
    accuracies: dict[str, float]

    def score(self, text: bytes) -> float:
        """Return the probability that ``text`` is high quality, or zero if it has no words."""
        profile = _Profile.of(text)
        return self.scorer.chance(profile.features()) if profile.n_words else 0.0


def fit_quality_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Estimate labeler accuracies from all of ``docs`` and train the scorer on at most ``sample_rows`` documents.

    Duplicate rows all contribute votes but are deduplicated in the training sample. Empty input produces a scorer
    that always predicts 0.5.
    """
    texts_df = docs.select(documents.key(), documents.text_bytes())
    votes_df = durable_table(
        map_chunks(
            texts_df, _apply_labelers, f"doc {documents.KEY_TYPE}, votes array<tinyint>"
        )
    )
    label_input_df = votes_df.withColumns(
        {"kind": lit("document"), "draw": documents.deterministic_uniform("doc")}
    )
    label_models, sample_df = generate_weak_labels(
        label_input_df, _PRIOR_VOTE_RATES, sample_rows
    )

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        indices, values = zip(
            *(_Profile.of(text).features() for text in chunk["text"].to_pylist()),
            strict=True,
        )
        return {
            "slots": indices,
            "values": values,
            "label": chunk["label"],
            "draw": chunk["draw"],
        }

    labeled_df = texts_df.join(
        broadcast(sample_df.select("doc", "label", "draw")), "doc"
    )
    train_df = map_chunks(
        labeled_df, extract_features, f"{FEATURES_SCHEMA}, label double, draw double"
    ).dropDuplicates(["draw"])
    accuracies = (
        dict(zip(LABELERS, label_models["document"].accuracies().tolist(), strict=True))
        if label_models
        else {}
    )
    return QualityModel(LinearScorer.fit(train_df), accuracies)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of high quality) and a ``kept`` flag for each row.

    Rows scoring at or above ``threshold`` are flagged as kept. Texts are not truncated, and those that are null or
    have no words score zero. Duplicate rows are preserved, and empty input produces empty output.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "score": list(map(model.score, chunk["text"].to_pylist())),
        }

    scored_df = map_chunks(
        docs.select(documents.doc_id(), documents.text_bytes()),
        score_chunk,
        "doc_id bigint, score double",
    )
    return scored_df.withColumn("kept", col("score") >= threshold)


def drop_low_scores(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_quality` flags as kept, without modifying or shuffling them."""
    return docs.filter(
        map_column(docs.sparkSession, documents.text_bytes(), model.score, DoubleType())
        >= threshold
    )


class _Profile(NamedTuple):
    """A text's lowercased word counts and the metric evaluated by each labeler."""

    n_words: int
    counts: Counter[bytes]
    measures: dict[str, float]

    @classmethod
    def of(cls, text: bytes) -> "_Profile":
        words = text.lower().split()
        counts = Counter(words)

        def count_bytes(charset: bytes) -> int:
            return len(text) - len(text.translate(None, charset))

        n_words = max(len(words), 1)
        n_bytes = max(len(text) - count_bytes(string.whitespace.encode()), 1)
        metrics = {
            "prose_characters": count_bytes(_PROSE_BYTES) / n_bytes,
            "symbols": count_bytes(b"#*$%&|<>{}=~^") / n_bytes,
            "capitals": count_bytes(string.ascii_uppercase.encode()) / n_bytes,
            "exclamations": text.count(b"!") / n_words,
            "word_length": n_bytes / n_words,
            "stop_words": sum(counts[word] for word in STOP_WORDS if word in counts)
            / n_words,
            "commonest_word": max(counts.values(), default=0) / n_words,
            "distinct_words": len(counts) / n_words,
            "distinct_pairs": len(set(pairwise(words))) / max(n_words - 1, 1),
            "sentence_ends": count_bytes(b".?!") / n_words,
        }
        return cls(len(words), counts, metrics)

    def votes(self) -> list[int]:
        return [
            labeler.vote(self.measures[name], self.n_words)
            for name, labeler in LABELERS.items()
        ]

    def features(self) -> Features:
        """Build hashed features: an L2-normalized bag of words, plus a bucket for each metric whose ``min_words`` is met."""
        metric_buckets = [
            f"{name} {round(6 * math.sqrt(min(metric, 20)))}".encode()
            for name, metric in self.measures.items()
            if self.n_words >= LABELERS[name].min_words
        ]
        word_weights = np.sqrt(
            np.fromiter(self.counts.values(), np.float64) / max(self.n_words, 1)
        )
        return Features.hashed(
            [*self.counts, *metric_buckets, b"any text"],
            np.append(word_weights, np.ones(len(metric_buckets) + 1)),
        )


def _apply_labelers(chunk: pa.RecordBatch) -> Columns:
    return {
        "doc": chunk["doc"],
        "votes": [_Profile.of(text).votes() for text in chunk["text"].to_pylist()],
    }
