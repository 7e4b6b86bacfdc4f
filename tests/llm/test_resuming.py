"""Tests for resuming pipeline runs from a shared work directory."""

import pytest

import corpus_pipeline
from daybrief.llm.resuming import load_or_compute
from daybrief.storage.files import Location
from tests.llm.corpora import create_df, to_sorted_tuples

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "benchmark": "item_id bigint, text string",
}


def test_result_is_reused_only_after_commit(spark, tmp_path, monkeypatch):
    def raise_error(*_):
        raise RuntimeError("stopped by the test")

    def load_or_compute_rows(compute):
        return to_sorted_tuples(
            load_or_compute(spark, str(tmp_path), ["input"], compute)
        )

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(Location, "publish", raise_error)
        load_or_compute_rows(lambda: spark.range(5))
    assert load_or_compute_rows(lambda: spark.range(0)) == []
    assert load_or_compute_rows(raise_error) == []


def test_rerun_resumes_from_first_stage_with_changed_input(
    spark, tmp_path, monkeypatch
):
    input_dir = f"{tmp_path}/the data"
    executed_stages = []

    def append_rows(table, *rows):
        create_df(spark, rows, SCHEMAS[table], partitions=1).write.parquet(
            f"{input_dir}/{table}.parquet", mode="append"
        )

    def make_stage_spy(name, stage):
        def record_call(spark, docs, sf_dir, *_, **settings):
            executed_stages.append(name)
            return (
                stage(spark, docs, sf_dir, **settings)
                if settings.get("weights")
                else docs
            )

        return name, record_call

    def run_pipeline(**settings):
        executed_stages.clear()
        return (
            corpus_pipeline.run(
                spark, input_dir, work_dir=f"{tmp_path}/work", **settings
            )
            .select("source")
            .distinct()
        )

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage_spy(*stage) for stage in corpus_pipeline.STAGES],
    )
    append_rows("documents", *((n, "text", "en", "web") for n in range(20)))
    append_rows("benchmark", (1, "a question"))
    assert (to_sorted_tuples(run_pipeline()), executed_stages) == (
        [("web",)],
        stage_names,
    )
    assert (to_sorted_tuples(run_pipeline()), executed_stages) == (
        [("web",)],
        stage_names[4:],
    )

    append_rows("benchmark", (2, "another question"))
    assert (to_sorted_tuples(run_pipeline()), executed_stages) == (
        [("web",)],
        stage_names[2:],
    )
    append_rows("documents", (20, "text", "en", "books"))
    assert (to_sorted_tuples(run_pipeline()), executed_stages) == (
        [("books",), ("web",)],
        stage_names,
    )
    assert (to_sorted_tuples(run_pipeline(weights={"books": 1})), executed_stages) == (
        [("books",)],
        stage_names[3:],
    )
