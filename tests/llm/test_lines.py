import random
from collections import Counter, defaultdict

import pytest

from daybrief.llm.lines import (
    drop_repeated_lines,
    strip_repeated_lines,
    find_repeated_line_candidates,
)
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_prose,
    to_sorted_tuples,
)


def reference_deduplicate_lines(rows, min_documents, keep_first):
    occurrences = defaultdict(set)
    for doc_id, text in rows:
        for line_number, line in enumerate((text or "").split("\n")):
            occurrences[line.encode().strip().lower()].add(
                (doc_id is None, doc_id, text, line_number)
            )

    def should_keep_line(doc_id, text, line_number, line):
        key = line.encode().strip().lower()
        is_rare = (
            len({occurrence[:3] for occurrence in occurrences[key]}) < min_documents
        )
        return (
            not key
            or is_rare
            or (
                keep_first
                and min(occurrences[key]) == (doc_id is None, doc_id, text, line_number)
            )
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_number, line in enumerate(lines)
            if should_keep_line(doc_id, text, line_number, line)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_mixed_documents():
    rng = random.Random(0)
    shared_lines = [
        "Home | About",
        " home | ABOUT\r",
        "École",
        "école",
        "",
        "  ",
        "\u00a0",
    ]
    shared_lines += [f"notice {n}" for n in range(40)]
    rows = [
        (n, "\n".join([generate_prose(n, 6), *rng.choices(shared_lines, k=5)]))
        for n in range(40)
    ]
    return [
        *rows,
        rows[0],
        (None, "Home | About"),
        (41, "home | about\nhome | about"),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize("keep_first", [False, True])
def test_line_deduplication_matches_brute_force(spark, keep_first):
    result_df = drop_repeated_lines(
        create_corpus_df(spark, make_mixed_documents()), 4, keep_first=keep_first
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_deduplicate_lines(make_mixed_documents(), 4, keep_first)
    )


def test_result_is_unchanged_when_filter_exceeds_broadcast_limit(
    spark, large_scale_plans
):
    result_df = drop_repeated_lines(
        create_corpus_df(spark, make_mixed_documents()), 2, max_broadcast_bytes=0
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_deduplicate_lines(make_mixed_documents(), 2, keep_first=False)
    )


def test_strip_repeated_lines_preserves_other_columns(spark):
    stripped_df = strip_repeated_lines(
        create_corpus_df(spark, [(*row, "en") for row in make_mixed_documents()]), 4
    )
    expected_df = create_corpus_df(
        spark,
        [
            (*row[:2], "en")
            for row in reference_deduplicate_lines(
                make_mixed_documents(), 4, keep_first=False
            )
        ],
    )
    assert (stripped_df.dtypes, to_sorted_tuples(stripped_df)) == (
        expected_df.dtypes,
        to_sorted_tuples(expected_df),
    )


def test_default_threshold_is_ten_documents(spark):
    rows = [(n, f"in ten\nown {n}" + "\nin nine" * 3 * (n < 9)) for n in range(10)]
    actual = {
        row.doc_id: row[1:]
        for row in drop_repeated_lines(create_corpus_df(spark, rows)).collect()
    }
    assert actual[0] == ("own 0\nin nine\nin nine\nin nine", 5, 1)
    assert actual[9] == ("own 9", 2, 1)


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    rng = random.Random(1)
    lines = [f"line {n}" for n in (*range(40_000), *range(2000))]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::100])) for n in range(100)]
    candidate_counts = Counter(
        row.key
        for row in find_repeated_line_candidates(
            create_corpus_df(spark, rows, partitions=5)
        ).collect()
    )
    assert all(candidate_counts[f"line {n}"] == 2 for n in range(2000))
    assert len(candidate_counts) - 2000 < 0.01 * 38_000


def test_empty_table(spark):
    assert drop_repeated_lines(create_corpus_df(spark)).count() == 0


def test_only_blank_texts(spark):
    assert to_sorted_tuples(
        drop_repeated_lines(create_corpus_df(spark, [(1, None), (2, "\n")]))
    ) == [(1, "", 1, 0), (2, "\n", 2, 0)]


def test_avoids_shuffle_when_duplicate_lines_can_be_broadcast(spark, large_scale_plans):
    result_df = drop_repeated_lines(
        create_corpus_df(spark, make_mixed_documents()).localCheckpoint(), 4
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_deduplicate_lines(make_mixed_documents(), 4, keep_first=False)
    )


def test_join_fallback_keeps_first_occurrence(spark, large_scale_plans):
    result_df = drop_repeated_lines(
        create_corpus_df(spark, make_mixed_documents()),
        4,
        keep_first=True,
        max_broadcast_bytes=2000,
    )
    assert "Join" in get_physical_plan(result_df)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_deduplicate_lines(make_mixed_documents(), 4, keep_first=True)
    )


def test_candidates_exclude_lines_below_repeat_threshold(spark):
    rows = [(n, f"in all\nin two {n // 2}") for n in range(6)]
    assert [
        row.key
        for row in find_repeated_line_candidates(
            create_corpus_df(spark, rows), min_lines=3
        ).collect()
    ] == ["in all"] * 6
