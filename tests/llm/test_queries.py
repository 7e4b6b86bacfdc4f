"""Integration tests that run the named queries and the pipeline against the tables in a data directory."""

from collections import Counter
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pytest

from corpus_pipeline import STAGES, run
from daybrief.llm import queries
from daybrief.storage.scratch import durable_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_corpus_df,
    create_df,
    make_edge_case_documents,
    generate_prose,
    to_sorted_tuples,
)
from tests.llm.test_personal_data import find_reference_spans
from tests.llm.test_quality_rules import (
    METRIC_COLUMNS,
    compute_reference_metrics,
    generate_prose_with_symbols,
)
from tests.llm.test_simhash import (
    find_connected_components,
    find_near_duplicate_pairs,
    compute_reference_fingerprint,
)
from tests.llm.test_token_files import compute_reference_token_ids


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    rows = queries.read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    return {row.doc_id: row.text or "" for row in rows}


def compute_token_summaries(rows):
    offset = 0
    for (doc_id, _), token_ids in zip(
        rows, compute_reference_token_ids(text for _, text in rows), strict=True
    ):
        yield doc_id, offset, len(token_ids) + 1, crc32(
            np.array([*token_ids, queries.END_ID], "<u4").tobytes()
        )
        offset += len(token_ids) + 1


def write_input_tables(spark, input_dir, rows):
    create_corpus_df(spark, rows).write.parquet(str(input_dir / "documents.parquet"))
    create_df(
        spark, [(1, generate_prose(700, 30))], "item_id bigint, text string"
    ).write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


@pytest.mark.parametrize(
    "query",
    [queries.line_dedup, queries.benchmark_contamination, queries.web_archive_index],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        expected = connection.sql(
            getattr(queries, f"{query.__name__.upper()}_SQL")
        ).to_arrow_table()
    assert_same_rows(query(spark, data_dir).select(*expected.column_names), expected)


def test_passages_with_inserted_words_are_reported_as_near_matches(spark, tmp_path):
    words = generate_prose(700, 13).split()
    rows = [
        (num_inserted, " ".join(words[:6] + ["extra"] * num_inserted + words[6:]))
        for num_inserted in range(4)
    ]
    result_df = queries.benchmark_contamination(
        spark, write_input_tables(spark, tmp_path, rows)
    )
    assert to_sorted_tuples(
        result_df.select(
            "doc_id", "n_hit", "n_items", "contaminated", "n_near_hit", "n_near_items"
        )
    ) == [
        (0, 13, 1, True, 13, 1),
        (1, 0, 0, False, 14, 1),
        (2, 0, 0, False, 15, 1),
        (3, 0, 0, False, 0, 0),
    ]


def test_simhash_groups(spark, data_dir, texts):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()), 3)
    )
    min_doc_ids = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in reversed(fingerprints.items())
    }
    expected = (
        (doc_id, f"{fingerprint % 2**64:016x}", min_doc_ids[components[fingerprint]])
        for doc_id, fingerprint in fingerprints.items()
    )
    assert to_sorted_tuples(
        queries.simhash_groups(spark, data_dir)
    ) == to_sorted_tuples(expected)


def test_language_model_scores(spark, data_dir, texts):
    rows = queries.language_model_scores(spark, data_dir).collect()
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 5 == 1}
    assert to_sorted_tuples(
        (row.doc_id, row.held_out) for row in rows
    ) == to_sorted_tuples((doc_id, doc_id in held_out_ids) for doc_id in texts)
    train_tokens = sum(
        len(texts[doc_id].encode().split()) + 1
        for doc_id in texts.keys() - held_out_ids
    )
    assert {row.train_tokens for row in rows} == {train_tokens}
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.5


def test_token_ids(spark, data_dir, texts):
    assert to_sorted_tuples(queries.token_ids(spark, data_dir)) == to_sorted_tuples(
        compute_token_summaries(texts.items())
    )


def test_personal_data_spans(spark, data_dir, texts):
    rows = queries.personal_data_spans(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        spans = sorted(
            find_reference_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert 0 < sum(bool(row.spans) for row in rows) < 0.1 * len(rows)


def test_quality_verdicts(spark, data_dir, texts):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    expected = (
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in texts.items()
    )
    assert to_sorted_tuples(
        verdicts_df.select("doc_id", *METRIC_COLUMNS)
    ) == to_sorted_tuples(expected)
    labeled_rows = (
        verdicts_df.filter("n_words >= 50")
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == bool(quality)
                    for row in labeled_rows
                    if row.quality == quality
                ]
            )
            > 0.97
        )


def test_every_stage_takes_effect(spark, tmp_path):
    clean_rows = [
        (n, generate_prose(n), "en", "large" if n % 9 else "small") for n in range(90)
    ]
    rows_to_drop = [
        (500, generate_prose_with_symbols(500), "en", "large"),
        (600, generate_prose(3), "en", "small"),
        (700, generate_prose(700), "en"),
    ]
    input_dir = write_input_tables(
        spark, tmp_path, [*clean_rows, *rows_to_drop, *make_edge_case_documents()]
    )
    docs_df, ids_by_stage = queries.read_table(spark, input_dir, "documents"), []
    for _, stage in STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, durable_table(
            stage(spark, docs_df, input_dir), maxRecordsPerFile="20"
        )
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append([row.doc_id for row in docs_df.collect()])

    assert [{500, 600, 700} & set(doc_ids) for doc_ids in ids_by_stage] == [
        {600, 700},
        {700},
        set(),
        set(),
    ]
    assert set(range(90)) <= set(ids_by_stage[2])
    assert (
        ids_by_stage[0].count(9009),
        ids_by_stage[1].count(9009),
        ids_by_stage[1].count(9010),
    ) == (2, 1, 2)
    assert len(set(ids_by_stage[3])) < len(ids_by_stage[3])

    mixed_rows = [
        row[:2]
        for file in sorted(docs_df.inputFiles())
        for row in spark.read.parquet(file).collect()
    ]
    assert to_sorted_tuples(
        run(spark, input_dir, str(tmp_path / "tokens"))
    ) == to_sorted_tuples(compute_token_summaries(mixed_rows))


def test_pipeline_on_an_empty_table(spark, tmp_path):
    assert run(spark, write_input_tables(spark, tmp_path, [])).count() == 0


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    input_dir = write_input_tables(spark, tmp_path, make_edge_case_documents())
    docs_df = queries.read_table(spark, input_dir, "documents")
    output_counts = {
        name: Counter(row.doc_id for row in stage(spark, docs_df, input_dir).collect())
        for name, stage in STAGES
    }
    input_counts = Counter(doc_id for doc_id, _ in make_edge_case_documents())

    assert output_counts["quality_rules"] == input_counts - Counter(
        [9001, 9002, 9003, 9004, 9005, 9006, 9008, None]
    )
    assert output_counts["simhash_near_dedup"] == input_counts - Counter(
        [9002, 9003, None, 9009]
    )
    assert (
        output_counts["benchmark_decontamination"]
        == output_counts["token_ids"]
        == input_counts
    )
    assert (
        output_counts["source_mixing"]
        and output_counts["source_mixing"].keys() <= input_counts.keys()
    )
