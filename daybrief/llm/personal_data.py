"""Detect and mask personal data (PII) using weak supervision.

Spans that can be identified by format alone are always reported. Labelers vote on all other candidates, and
expectation-maximisation estimates each labeler's accuracy per entity kind from the votes across the corpus. The
resulting weak labels train a span classifier, which makes the final prediction.
"""

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from daybrief.llm import documents
from daybrief.llm.batches import Columns, map_chunks, map_column
from daybrief.llm.linear import FEATURES_SCHEMA, LinearScorer
from daybrief.llm.personal_labelers import (
    ENTITY_KINDS,
    LABELERS,
    Gazetteers,
    find_candidates,
    features,
    votes,
)
from daybrief.llm.personal_patterns import find_certain_spans
from daybrief.llm.weak_labels import LabelerPrior, generate_weak_labels
from daybrief.storage.scratch import durable_table

SAMPLE_ROWS = 20_000
# Tie-break order for spans with the same start offset.
KIND_ORDER = tuple(dict.fromkeys(("email", "ip", "card", "phone", *ENTITY_KINDS)))

# Most labelers abstain on most candidates, but are rarely wrong when they do vote.
_PRIOR_VOTE_RATES = LabelerPrior(
    on_negative=(0.2, 0.78, 0.02), on_positive=(0.02, 0.78, 0.2), silence_tells=True
)
_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint, certain: boolean, score: double>>"


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool
    score: float


@dataclass(frozen=True)
class Detector:
    """A trained span classifier with its gazetteers and each labeler's estimated accuracy per entity kind."""

    classifier: LinearScorer
    gazetteers: Gazetteers
    reliabilities: dict[str, dict[str, float]]

    def spans(self, text: str, threshold: float) -> list[Finding]:
        """Return the PII spans in ``text``, sorted by start offset and then by kind."""
        certain_spans = find_certain_spans(text)
        findings = [Finding(*span, certain=True, score=1.0) for span in certain_spans]
        for candidate in find_candidates(text, certain_spans, self.gazetteers):
            score = self.classifier.chance(
                features(candidate, votes(candidate, self.gazetteers))
            )
            if score > threshold:
                findings.append(Finding(*candidate.span, certain=False, score=score))
        return sorted(
            findings, key=lambda span: (span.start, KIND_ORDER.index(span.kind))
        )


def fit_detector(
    docs: DataFrame,
    gazetteers: Gazetteers = Gazetteers(),
    sample_rows: int = SAMPLE_ROWS,
) -> Detector:
    """Estimate labeler accuracies from all candidates in ``docs`` and train the classifier on at most ``sample_rows``.

    Duplicate rows all contribute votes but are deduplicated in the training sample. Entity kinds with no candidates in
    ``docs`` are not learned, so their candidates score 0.5 at inference time.
    """

    def label_candidates(chunk: pa.RecordBatch) -> Columns:
        columns = {
            name: [] for name in ("doc", "kind", "start", "votes", "slots", "values")
        }
        for doc_key, text in zip(
            chunk["doc"].to_pylist(), _decode_texts(chunk), strict=True
        ):
            for candidate in find_candidates(
                text, find_certain_spans(text), gazetteers
            ):
                labeler_votes = votes(candidate, gazetteers)
                row = (
                    doc_key,
                    candidate.span.kind,
                    candidate.span.start,
                    labeler_votes,
                    *features(candidate, labeler_votes),
                )
                for column, value in zip(columns.values(), row, strict=True):
                    column.append(value)
        return columns

    schema = f"doc {documents.KEY_TYPE}, kind string, start bigint, votes array<tinyint>, {FEATURES_SCHEMA}"
    votes_df = durable_table(
        map_chunks(
            docs.select(documents.key(), documents.text_bytes()),
            label_candidates,
            schema,
        )
    )
    label_input_df = votes_df.withColumn(
        "draw", documents.deterministic_uniform("doc", "kind", "start")
    )
    label_models, sample_df = generate_weak_labels(
        label_input_df, _PRIOR_VOTE_RATES, sample_rows
    )
    accuracies = {
        kind: dict(zip(LABELERS, label_models[kind].accuracies().tolist(), strict=True))
        for kind in label_models
    }
    return Detector(LinearScorer.fit(sample_df), gazetteers, accuracies)


def find_personal_data(
    docs: DataFrame, detector: Detector, threshold: float = 0.5, *, mask: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each row, plus the masked ``text`` if ``mask`` is set.

    Each span has a ``kind`` and ``start``/``end`` offsets in code points. Spans identified by format alone are marked
    ``certain`` and have a ``score`` of 1; all others score above ``threshold``. Masking replaces each span with its
    kind, and overlapping spans are masked together using the first span's kind.

    Texts are not truncated. Null text is treated as empty and has no spans. Duplicate rows are preserved, and empty
    input produces empty output.
    """

    def detect_spans(chunk: pa.RecordBatch) -> Columns:
        texts = _decode_texts(chunk)
        findings = [detector.spans(text, threshold) for text in texts]
        columns = {"doc_id": chunk["doc_id"], "spans": findings}
        if mask:
            columns["text"] = list(map(_mask_spans, texts, findings))
        return columns

    schema = f"doc_id bigint, {_SPANS_SCHEMA}" + (", text string" if mask else "")
    return map_chunks(
        docs.select(documents.doc_id(), documents.text_bytes()), detect_spans, schema
    )


def mask_personal_data(
    docs: DataFrame, detector: Detector, threshold: float = 0.5
) -> DataFrame:
    """Mask PII in the ``text`` column as in :func:`find_personal_data`, preserving all rows and other columns."""

    def mask_text(text_bytes: bytes) -> str:
        text = text_bytes.decode(errors="replace")
        return _mask_spans(text, detector.spans(text, threshold))

    return docs.withColumn(
        "text",
        map_column(docs.sparkSession, documents.text_bytes(), mask_text, StringType()),
    )


def _decode_texts(chunk: pa.RecordBatch) -> list[str]:
    return [text.decode(errors="replace") for text in chunk["text"].to_pylist()]


def _mask_spans(text: str, spans: list[Finding]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += (text[cursor : span.start], f"<{span.kind.upper()}>")
        cursor = max(cursor, span.end)
    return "".join((*parts, text[cursor:]))
