from daybrief.llm.quality_model import (
    LABELERS,
    drop_low_scores,
    fit_quality_model,
    score_quality,
)
from daybrief.llm.queries import read_table
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_prose,
    to_sorted_tuples,
)


def generate_corrupted_text(seed):
    """Generate deliberately corrupted text, using the seed to select one of four corruption types."""
    words = generate_prose(seed).split()
    return (
        "$$$ ".join(words),
        " | ".join(words[:40] * 3),
        "!! ".join(words).upper(),
        f"{words[0]} " * 90,
    )[seed % 4]


def test_learns_to_separate_corrupted_text_from_prose_without_labels(spark):
    training_rows = [
        *((n, generate_prose(n, 20 + n)) for n in range(300)),
        *((n, generate_corrupted_text(n)) for n in range(300, 360)),
        *make_edge_case_documents(),
    ]
    model = fit_quality_model(create_corpus_df(spark, training_rows), sample_rows=200)
    assert set(model.accuracies) == set(LABELERS)
    assert all(0.7 < accuracy < 1 for accuracy in model.accuracies.values())

    held_out_rows = [
        (n, generate_corrupted_text(n) if n < 1040 else generate_prose(n, n - 1030))
        for n in range(1000, 1140)
    ]
    scores_df = score_quality(create_corpus_df(spark, held_out_rows), model)
    assert to_sorted_tuples(scores_df.select("doc_id", "kept")) == [
        (n, n >= 1040) for n, _ in held_out_rows
    ]
    assert to_sorted_tuples(
        drop_low_scores(create_corpus_df(spark, held_out_rows), model)
    ) == to_sorted_tuples(create_corpus_df(spark, held_out_rows[40:]))

    edge_case_scores = score_quality(
        create_corpus_df(spark, make_edge_case_documents()), model
    ).collect()
    assert to_sorted_tuples(row[:1] for row in edge_case_scores) == to_sorted_tuples(
        row[:1] for row in make_edge_case_documents()
    )
    assert all(0 <= row.score <= 1 for row in edge_case_scores)
    assert [
        row.score for row in edge_case_scores if row.doc_id in (9001, 9002, 9003)
    ] == [0, 0, 0]
    filtered_df = drop_low_scores(
        create_corpus_df(spark, make_edge_case_documents()), model
    )
    assert to_sorted_tuples(filtered_df.select("doc_id")) == to_sorted_tuples(
        row[:1] for row in edge_case_scores if row.kept
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = create_corpus_df(
        spark, [(n, generate_prose(n, 5 + n)) for n in range(200)]
    )
    assert (
        score_quality(docs_df, fit_quality_model(docs_df)).filter("NOT kept").count()
        == 0
    )


def test_accuracy_on_held_out_labeled_documents(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    model = fit_quality_model(docs_df.join(labels_df, "doc_id", "left_anti"))
    predictions = score_quality(docs_df, model).join(labels_df, "doc_id").collect()
    for quality in (0, 1):
        is_correct = [
            row.kept == bool(quality) for row in predictions if row.quality == quality
        ]
        assert sum(is_correct) / len(is_correct) > 0.95


def test_empty_table(spark):
    model = fit_quality_model(create_corpus_df(spark))
    assert (
        score_quality(create_corpus_df(spark), model).count()
        == drop_low_scores(create_corpus_df(spark), model).count()
        == 0
    )
    assert to_sorted_tuples(
        score_quality(create_corpus_df(spark, [(1, "word")]), model)
    ) == [(1, 0.5, True)]
