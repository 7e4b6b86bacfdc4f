import math
from collections import Counter

import numpy as np
import pytest

from daybrief.llm import mixing
from daybrief.llm.mixing import mix_sources, poisson_quantiles, compute_source_rates
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    to_sorted_tuples,
)

SKEWED_DOCUMENTS = [
    (n, "nine byte", "en", "web" if n < 3000 else "books" if n < 3800 else None)
    for n in range(4000)
]


@pytest.mark.parametrize("mean", [0.01, 0.7, 3, 40])
def test_poisson_quantiles_invert_cdf(mean):
    cdf = np.cumsum(
        [math.exp(-mean) * mean**count / math.factorial(count) for count in range(150)]
    )
    probabilities = np.linspace(1e-9, 1 - 1e-9, 5001)
    assert (
        poisson_quantiles(probabilities, mean)
        == np.searchsorted(cdf, probabilities, side="right")
    ).all()


def test_poisson_quantiles_handle_extreme_means():
    probabilities = (np.arange(10_000) + 0.5) / 10_000
    assert not poisson_quantiles(probabilities, 0).any()
    assert poisson_quantiles(probabilities, 1e7).mean() == pytest.approx(1e7, rel=1e-6)
    assert poisson_quantiles(probabilities, 1e7).var() == pytest.approx(1e7, rel=1e-2)


def test_sampling_rates_achieve_target_shares(spark):
    rates_df = compute_source_rates(
        create_corpus_df(spark, SKEWED_DOCUMENTS),
        {"web": 3, None: 1, "absent": 9},
        epochs=2,
    )
    assert to_sorted_tuples(rates_df) == to_sorted_tuples(
        [
            ("web", 30_000, 0.75, 2.0),
            ("books", 8000, 0.0, 0.0),
            (None, 2000, 0.25, 10.0),
        ]
    )


def test_mix_matches_target_weights_in_random_order(spark):
    mixed_rows = mix_sources(
        create_corpus_df(spark, SKEWED_DOCUMENTS), {"web": 1, "books": 2, None: 1}
    ).collect()
    for source, share in {"web": 0.25, "books": 0.5, None: 0.25}.items():
        assert Counter(row.source for row in mixed_rows)[source] == pytest.approx(
            4000 * share, rel=0.1
        )
        assert Counter(row.source for row in mixed_rows[:800])[source] == pytest.approx(
            800 * share, rel=0.25
        )
    shuffle_keys = [row.shuffle_key for row in mixed_rows]
    assert shuffle_keys == sorted(set(shuffle_keys))
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert {(row.doc_id, row["copy"]) for row in mixed_rows} == {
        (doc_id, n) for doc_id in copy_counts for n in range(copy_counts[doc_id])
    }


def test_per_source_sampling_rates_with_many_sources(spark):
    docs_df = create_corpus_df(
        spark, [(n, "nine byte", "en", f"site {n % 100}") for n in range(500)]
    )
    mixed_df = mix_sources(docs_df, {f"site {n}": n for n in range(100)}, epochs=99)
    sample_counts = Counter(dict(mixed_df.groupBy("source").count().collect()))
    for n in range(100):
        assert sample_counts[f"site {n}"] == pytest.approx(
            10 * n, abs=4 * math.sqrt(10 * n)
        )


def test_mix_depends_on_seed_but_not_on_query_plan(spark, request, monkeypatch):
    def collect_mix_order(partitions, seed):
        return (
            mix_sources(
                create_corpus_df(spark, SKEWED_DOCUMENTS, partitions), seed=seed
            )
            .select("doc_id", "copy")
            .collect()
        )

    baseline = collect_mix_order(1, seed=5)
    assert collect_mix_order(1, seed=6) != baseline
    request.getfixturevalue("large_scale_plans")
    monkeypatch.setattr(mixing, "COPIES_PER_TASK", 2)
    assert collect_mix_order(4, seed=5) == baseline


def test_edge_case_rows_are_upsampled_unchanged(spark):
    docs_df = create_corpus_df(spark, make_edge_case_documents())
    mixed_df = mix_sources(docs_df, epochs=12, annotate=False)
    assert mixed_df.dtypes == docs_df.dtypes
    assert set(to_sorted_tuples(mixed_df.select("doc_id", "text"))) == set(
        make_edge_case_documents()
    )


def test_handles_empty_inputs_and_rejects_negative_weights(spark):
    assert mix_sources(create_corpus_df(spark)).count() == 0
    assert mix_sources(create_corpus_df(spark, SKEWED_DOCUMENTS), {}).count() == 0
    with pytest.raises(ValueError, match="negative"):
        mix_sources(create_corpus_df(spark), {"web": -1})
