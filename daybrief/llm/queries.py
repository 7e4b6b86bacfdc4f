"""Queries that run each corpus operator on the full tables in a data directory and summarize the results per row.

A data directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``benchmark`` (``item_id``,
``text``) and ``pages`` (``page_id``, ``url``, ``html``), each as ``<table>.parquet``. Texts, spans and ids are reported
as digests to make runs easy to compare; the operators themselves return the full values.

Each ``_SQL`` constant is the DuckDB equivalent of the query below it, limited to the columns defined by a fixed rule.
"""

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from daybrief.llm.capture_index import build_capture_index
from daybrief.llm.decontamination import NEAR_SLOP, measure_exact_and_near
from daybrief.llm.lines import drop_repeated_lines
from daybrief.llm.mixing import mix_sources
from daybrief.llm.personal_data import find_personal_data, fit_detector
from daybrief.llm.positional_index import build_index
from daybrief.llm.quality_model import fit_quality_model, score_quality
from daybrief.llm.quality_rules import evaluate_documents
from daybrief.llm.scoring import score_documents
from daybrief.llm.simhash import find_near_duplicate_groups
from daybrief.llm.token_files import read_tokens, write_tokens
from daybrief.llm.warc import write_archives
from daybrief.storage.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

_TO_LOWER = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same size in random order, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


LINE_DEDUP_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_TO_LOWER}) AS key
    FROM lines),
shared AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(shared.key) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (shared.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN shared ON keyed.key = shared.key
GROUP BY doc_id"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every line that occurs in at least ten documents and summarize the result per document."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on an 80% split of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return score_documents(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), *metric_cols
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, item_id,
        regexp_extract_all(translate(coalesce(text, ''), {_TO_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
places AS (SELECT *, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT item_id::VARCHAR AS item, words[place : place + 12] AS phrase
    FROM places WHERE item_id IS NOT NULL AND place <= greatest(len(words) - 12, 1)),
runs AS (
    SELECT doc_id, place, words[place : place + width - 1] AS phrase
    FROM places, (SELECT DISTINCT len(phrase) AS width FROM windows) WHERE place + width - 1 <= len(words)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + len(phrase))) AS hit FROM runs JOIN windows USING (phrase))
    GROUP BY doc_id),
stretches AS (
    SELECT doc_id, place, words[place : place + 12 + {NEAR_SLOP}] AS nearby FROM places WHERE doc_id IS NOT NULL),
openings AS (SELECT *, unnest(list_distinct(list_append(nearby[2 : 2 + {NEAR_SLOP}], ''))) AS follower FROM stretches),
walks AS (
    SELECT doc_id, item, place, phrase, nearby, 1 AS n_matched, 1 AS width
    FROM openings JOIN windows ON nearby[1] = phrase[1] AND follower = coalesce(phrase[2], '')
    UNION ALL
    SELECT doc_id, item, place, phrase, nearby, n_matched + (nearby[width + 1] = phrase[n_matched + 1])::INT, width + 1
    FROM walks WHERE n_matched < len(phrase) AND width < len(nearby) AND width - n_matched <= {NEAR_SLOP}),
near AS (
    SELECT doc_id, count(DISTINCT hit) AS n_near_hit, count(DISTINCT item) AS n_near_items
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS hit FROM walks WHERE n_matched = len(phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated,
    coalesce(n_near_hit, 0) AS n_near_hit, coalesce(n_near_items, 0) AS n_near_items
FROM texts LEFT JOIN hits USING (doc_id) LEFT JOIN near USING (doc_id) WHERE doc_id IS NOT NULL"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matched words and benchmark items per document, for both exact and near matches."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return measure_exact_and_near(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near_hit",
        "n_near_items",
    )


def token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token ids in ``doc_id`` order, then read them back and summarize each one."""
    return tokenize_and_verify(
        read_table(spark, data_dir, "documents"), out_dir, tokenizer_dir
    )


WEB_ARCHIVE_INDEX_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referring AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads)
SELECT * EXCLUDE (first), if(first IS NULL, 'response', 'revisit') AS record_type, first AS refers_to FROM referring"""


def web_archive_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and index them by URL and timestamp."""
    archive_dir = out_dir or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return build_capture_index(spark, archive_dir).select(
        *record_cols, "url_key", "position", "capture_no"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the spans flagged ``certain``, plus a list of all spans."""
    docs = read_table(spark, data_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(docs, fit_detector(docs)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality with a classifier trained on the corpus's weak labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the quality rules for its language and source."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_documents(read_table(spark, data_dir, "documents"))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc.doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )


def tokenize_and_verify(
    docs: DataFrame,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Write ``docs`` as token ids and read them back as ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Files are written to ``out_dir``, which defaults to a new directory in shared scratch storage. The tokenizer is
    loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    token_dir = out_dir or new_scratch_path(spark, "tokens")
    tokenizer_json = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).read_text(encoding="utf-8")
    write_tokens(docs, token_dir, tokenizer_json, END_ID, keep_order)
    return read_tokens(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )
