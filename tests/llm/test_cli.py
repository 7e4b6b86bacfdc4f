"""Tests for running pipeline steps through the CLI. The email address is synthetic."""

import os

import pytest

from daybrief.llm.cli import main
from daybrief.llm.warc import fetch_payloads
from tests.llm.corpora import create_corpus_df, generate_prose, to_sorted_tuples
from tests.llm.test_token_files import (
    END_ID,
    compute_reference_token_ids,
    read_tokenized_documents,
)
from tests.llm.test_warc import create_pages_df


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI step on directories under ``tmp_path`` and returns the output path."""

    def run_step(command, input_dir, output_dir, *options):
        main(
            [
                command,
                str(tmp_path / input_dir),
                str(tmp_path / output_dir),
                *map(str, options),
            ]
        )
        return str(tmp_path / output_dir)

    return run_step


def test_steps_can_be_chained_from_raw_documents_to_token_files(spark, tmp_path, run):
    clean_texts = {n: generate_prose(n) for n in range(30)}
    raw_texts = {n: f"{text}\nShared footer" for n, text in clean_texts.items()}
    raw_texts |= {
        30: f"{generate_prose(30)} a@example.org",
        40: "too short",
        41: raw_texts[3],
        42: generate_prose(42),
    }
    docs_df = create_corpus_df(
        spark, [(doc_id, text, "en", "web") for doc_id, text in raw_texts.items()]
    )
    docs_df.write.parquet(str(tmp_path / "raw"))
    spark.createDataFrame(
        [(1, generate_prose(42, 30))], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "items"))

    run("filter-by-rules", "raw", "ruled")
    run("filter-by-model", "ruled", "judged")
    run("dedup-documents", "judged", "distinct")
    run("dedup-lines", "distinct", "stripped")
    run("decontaminate", "stripped", "unseen", "--benchmark", tmp_path / "items")
    masked_df = spark.read.parquet(run("mask", "unseen", "masked"))
    clean_texts[30] = f"{generate_prose(30)} <EMAIL>"
    assert masked_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(masked_df.select("doc_id", "text")) == to_sorted_tuples(
        clean_texts.items()
    )

    mixed_df = spark.read.parquet(
        run("mix", "masked", "mixed", "--epochs", 3, "--weights", '{"web": 1}')
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens_dir = run(
        "tokenize",
        "mixed",
        "tokens",
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        END_ID,
        "--keep-order",
    )
    token_ids = dict(
        zip(clean_texts, compute_reference_token_ids(clean_texts.values()), strict=True)
    )
    expected = [
        (row.doc_id, [*token_ids[row.doc_id], END_ID]) for row in mixed_df.collect()
    ]
    assert 60 < len(expected) < 130
    assert to_sorted_tuples(
        row[1:] for row in read_tokenized_documents(spark, tokens_dir)
    ) == to_sorted_tuples(expected)


def test_score_accepts_separate_training_corpus(spark, tmp_path, run):
    create_corpus_df(spark, [(1, "one two")]).write.parquet(str(tmp_path / "training"))
    create_corpus_df(spark, [(2, "two three")]).write.parquet(str(tmp_path / "raw"))
    scores_df = spark.read.parquet(
        run("score", "raw", "scores", "--training", tmp_path / "training")
    )
    assert to_sorted_tuples(
        scores_df.select("doc_id", "n_tokens", "n_known", "train_tokens")
    ) == [(2, 3, 2, 3)]


def test_archive_writes_index_for_page_lookup(spark, tmp_path, run):
    create_pages_df(
        spark, [(n, f"http://example.org/{n}", f"page {n}") for n in range(3)]
    ).write.parquet(str(tmp_path / "raw"))
    archive_dir = run("archive", "raw", "archives")
    index_df = spark.read.parquet(f"{archive_dir}/index")
    assert (
        fetch_payloads(
            index_df.filter("url_key = 'org,example)/1'"), index_df, archive_dir
        )
        .first()
        .payload
        == b"page 1"
    )


def test_fails_fast_when_output_exists(tmp_path, run):
    (tmp_path / "taken").mkdir()
    with pytest.raises(SystemExit, match="exists already"):
        run("mix", "missing", "taken")
