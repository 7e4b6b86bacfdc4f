import random
import re

import pytest

from daybrief.llm.decontamination import drop_contaminated, measure_contamination
from daybrief.llm.positional_index import build_index, search
from tests.llm.corpora import (
    create_corpus_df,
    create_df,
    make_edge_case_documents,
    generate_prose,
    to_sorted_tuples,
    with_conflicting_columns,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_reference_matches(words, phrase, slop):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        window = iter(enumerate(words[start : start + len(phrase) + slop], start + 1))
        ends = [
            next((end for end, word in window if word == term), None) for term in phrase
        ]
        if ends[-1]:
            yield start, ends[-1]


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, items, "item_id bigint, text string")
    )


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 1 << 20), (2, 600)])
def test_index_search_matches_full_scan(spark, tmp_path, slop, block_bytes):
    rng = random.Random(slop)
    rows = [
        (n, " ".join(rng.choices("aaabbcde", k=rng.randint(0, 40)))) for n in range(60)
    ]
    phrases = [(str(n), rng.choices("aabcdez", k=rng.randint(1, 5))) for n in range(40)]
    build_index(create_corpus_df(spark, rows), str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))

    matches = search(
        index_df,
        create_df(spark, phrases, "query_id string, terms array<string>"),
        slop,
        block_bytes,
    ).collect()
    expected = {
        (doc_id, query_id, end - start == len(phrase), position)
        for doc_id, text in rows
        for query_id, phrase in phrases
        for start, end in find_reference_matches(text.split(), phrase, slop)
        for position in range(start, end)
    }
    actual = [
        (row.doc.doc_id, row.query_id, row.exact, position)
        for row in matches
        for position in range(row.start, row.end)
    ]
    assert sorted(actual) == sorted(expected)
    assert {row.exact for row in matches} == {True, not slop}


def test_contamination_matches_brute_force(spark):
    items = [
        (9, generate_prose(1, 30)),
        (10, generate_prose(1, 20)),
        (10, generate_prose(2, 5)),
        (10, generate_prose(2, 5)),
    ]
    items += [(None, "two words"), (3, None), (4, "?!")]
    rows = [
        (1, f"{generate_prose(50)} {generate_prose(1, 30)} {generate_prose(51)}"),
        (2, generate_prose(1, 12)),
        (3, generate_prose(1, 13).replace(" ", " --\n").replace("t", "T")),
        (4, f"{generate_prose(2, 5)} {generate_prose(52, 95)}"),
        (5, f"{generate_prose(2, 5)} {generate_prose(52, 96)}"),
        (5, generate_prose(53)),
        *[(6, generate_prose(2, 5))] * 2,
        *make_edge_case_documents(),
    ]

    def compute_expected_row(doc_id, text):
        words = split_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for item_id, passage in (
            (item_id, split_words(passage))
            for item_id, passage in items
            if split_words(passage)
        ):
            for start in range(max(len(passage) - 12, 1)):
                for span in find_reference_matches(
                    words, passage[start : start + 13], 0
                ):
                    hit_positions.update(range(*span))
                    matched_item_ids.add("" if item_id is None else str(item_id))
        return (
            doc_id,
            len(words),
            len(hit_positions),
            sorted(matched_item_ids),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )

    contamination_df = measure_contamination(
        build_index(create_corpus_df(spark, rows)), benchmark(spark, items)
    )
    actual = to_sorted_tuples(
        contamination_df.select(
            "doc.doc_id", "n_words", "n_hit", "items", "contaminated"
        )
    )
    assert actual == to_sorted_tuples(compute_expected_row(*row) for row in rows)
    assert (1, 270, 30, ["10", "9"], True) in actual
    assert (4, 100, 5, ["10"], True) in actual
    assert (5, 101, 5, ["10"], False) in actual


def test_drops_only_contaminated_rows(spark):
    docs_df = create_corpus_df(
        spark,
        [
            (1, generate_prose(1, 20)),
            (1, generate_prose(2)),
            (None, generate_prose(1, 20)),
            (None, generate_prose(3)),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(1, generate_prose(1, 20))])
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(row[:2] for row in clean_df.collect()) == to_sorted_tuples(
        [(1, generate_prose(2)), (None, generate_prose(3)), (2, None)]
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(create_corpus_df(spark), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    assert (
        drop_contaminated(
            create_corpus_df(spark, [(1, "a"), (2, None)]), benchmark(spark, [])
        ).count()
        == 2
    )
