import random
import re
from collections import Counter

import numpy as np
import pytest

from daybrief.llm import quantile_sketch
from daybrief.llm.quality_rules import (
    drop_low_quality,
    evaluate_documents,
    measure_documents,
)
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    create_corpus_df,
    create_df,
    make_edge_case_documents,
    generate_prose,
    to_sorted_tuples,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            position + n
            for position, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        num_repeated_words,
        len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
    )


def generate_prose_with_symbols(seed):
    """Generate symbol-heavy prose, which counts as low quality unless it is typical of its source."""
    return generate_prose(seed).replace(" ", "# ")


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    distinct_words = [f"w{n}" for n in range(50)]
    rows = [
        *(
            (n, "".join(rng.choices(["a ", "b ", "A ", "#", "\n", "\r", " "], k=n)))
            for n in range(150)
        ),
        (200, " ".join(distinct_words)),
        (201, " ".join(distinct_words[:49])),
        (202, " ".join(distinct_words[:25] + ["x"] * 25)),
        (203, " ".join(distinct_words[:24] + ["x"] * 26)),
        *make_edge_case_documents(),
    ]
    metrics_df = measure_documents(create_corpus_df(spark, rows))
    actual = to_sorted_tuples(metrics_df.select("doc.doc_id", *METRIC_COLUMNS))
    assert actual == to_sorted_tuples(
        (doc_id, *compute_reference_metrics(text or "")) for doc_id, text in rows
    )
    assert [row[-1] for row in actual if row[0] in range(200, 204)] == [
        False,
        True,
        False,
        True,
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(metrics_df))


def test_thresholds_adapt_to_language_and_source(spark, large_scale_plans):
    inliers = [
        *((n, generate_prose(n), "en", "news") for n in range(200)),
        *((n, generate_prose_with_symbols(n), "en", "code") for n in range(200, 230)),
        *(
            (n, generate_prose(n).replace(" ", "heitung "), None, None)
            for n in range(230, 260)
        ),
        (260, generate_prose(260), "en", "tiny"),
    ]
    outliers = [
        (301, generate_prose_with_symbols(301), "en", "news"),
        (302, generate_prose_with_symbols(302), "en", "tiny"),
        (303, generate_prose(303).replace(" ", "heitung "), "en", "news"),
        (304, generate_prose(304), None, None),
        (305, generate_prose(305).upper(), "en", "news"),
        (306, "too short", "fr", "alone"),
    ]
    evaluated_rows = evaluate_documents(
        create_corpus_df(spark, inliers + outliers), min_group_documents=20
    ).collect()
    assert len(evaluated_rows) == len(inliers + outliers)
    assert {
        row.doc.doc_id: row.failed_rules for row in evaluated_rows if not row.kept
    } == {
        301: ["symbols"],
        302: ["symbols"],
        303: ["word_length"],
        304: ["word_length"],
        305: ["capitals"],
        306: [],
    }


def test_retained_rows_are_unchanged(spark):
    docs_df = create_corpus_df(spark, [*make_edge_case_documents(), (9010, "short")])
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text)
        for doc_id, text in make_edge_case_documents()
        if text and text.count(" ") > 50
    ]
    assert to_sorted_tuples(
        row[:2] for row in filtered_df.collect()
    ) == to_sorted_tuples(expected)


def test_merged_sketches_match_global_sketch_and_are_accurate(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 2, 3000), np.zeros(1000))
    df = create_df(
        spark,
        [(0, n % 7, value) for n, value in enumerate(values)],
        "whole int, part int, x double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(df, ["whole", "part"], "x"), ["whole"]
    )
    assert to_sorted_tuples(merged_df) == to_sorted_tuples(
        quantile_sketch.sketch(df, ["whole"], "x")
    )
    estimates = quantile_sketch.estimate_quantiles(
        merged_df, ["whole"], {"low": 10, "median": 50, "high": 99}
    ).first()
    assert estimates[1:] == pytest.approx(
        [4000, *np.percentile(values, [10, 50, 99], method="inverted_cdf")], rel=0.011
    )


def test_empty_table(spark):
    assert drop_low_quality(create_corpus_df(spark)).count() == 0
