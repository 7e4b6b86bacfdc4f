import math
import random
from collections import Counter

import numpy as np
import pytest

from daybrief.llm.context_mixing import (
    CodeLengthScorer,
    ContextMixer,
    MixerConfig,
    fit_context_mixer,
)
from daybrief.llm.scoring import count_windows, score_documents
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_prose,
    to_sorted_tuples,
)

MODEL_SHAPE = MixerConfig(order=4, table_bits=18)
TRAINING_DOCUMENTS = [(n, generate_prose(n, 200)) for n in range(150)]


def tokenize(text):
    return [*(text or "").encode().lower().split(), b"E"]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_mixer(
        count_windows(create_corpus_df(spark, TRAINING_DOCUMENTS), MODEL_SHAPE),
        MODEL_SHAPE,
    )


def test_windows_pack_target_byte_in_higher_bits_than_context():
    windows = MixerConfig(order=2).windows([b"abc", b"d"])
    assert [int(window).to_bytes(3, "little") for window in windows] == [
        b"SSa",
        b"Sab",
        b"abc",
        b"SSd",
    ]


@pytest.mark.parametrize("context", [b" the", b"tion", b"\0\1\2\3"])
def test_next_byte_probabilities_sum_to_one(model, context):
    windows = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)],
        np.uint64,
    )
    assert np.exp2(-model.costs(windows)).sum() == pytest.approx(1, abs=1e-4)


def test_online_learning_outperforms_averaging_on_unseen_text(model):
    texts = [b" ".join(tokenize(generate_prose(999, 3000)))]
    trained_bits, baseline_bits = (
        CodeLengthScorer(mixer).total_bits(texts)[0]
        for mixer in (model, ContextMixer.untrained(MODEL_SHAPE, model.counts))
    )
    # Each synthetic word has 9.66 bits of entropy, a lower bound for any model.
    entropy = 9.66 * 3000
    assert entropy < trained_bits < 1.06 * entropy < baseline_bits
    assert model.corrections.any()


def test_cached_costs_match_uncached_costs(model):
    scorer = CodeLengthScorer(model)
    texts = [generate_prose(500).encode(), b"\0" * 20, generate_prose(501).encode()]
    uncached_bits = [
        model.costs(MODEL_SHAPE.windows([text])).sum(dtype=float) for text in texts
    ]
    assert scorer.total_bits(texts) == pytest.approx(uncached_bits)
    assert scorer.total_bits(texts) == pytest.approx(uncached_bits)


def test_model_is_independent_of_partitioning(spark, model):
    single_partition_model = fit_context_mixer(
        count_windows(
            create_corpus_df(spark, TRAINING_DOCUMENTS[::-1], partitions=1), MODEL_SHAPE
        ),
        MODEL_SHAPE,
    )
    assert single_partition_model.counts.value == model.counts.value
    assert single_partition_model.parameters == pytest.approx(model.parameters)
    total_bits = 8 * sum(
        len(b" ".join(tokenize(text))) for _, text in TRAINING_DOCUMENTS
    )
    assert model.counts.value.table.sum(dtype=float) == total_bits * (
        MODEL_SHAPE.order + 1
    )


def test_scores_edge_case_and_scrambled_documents(spark, large_scale_plans):
    # Deliberately corrupt the text by shuffling its characters.
    scrambled = "".join(
        random.Random(0).sample(generate_prose(300), len(generate_prose(300)))
    )
    training_rows = [
        *TRAINING_DOCUMENTS,
        (200, None),
        (201, "x" * 20_000),
        TRAINING_DOCUMENTS[0],
    ]
    rows = [(300, generate_prose(300)), (301, scrambled), *make_edge_case_documents()]
    scored_rows = score_documents(
        create_corpus_df(spark, rows),
        create_corpus_df(spark, training_rows),
        MODEL_SHAPE,
        frequent_tokens=20,
    ).collect()

    training_counts = Counter(
        token for _, text in training_rows for token in tokenize(text)
    )
    denominator = training_counts.total() + 0.5 * (len(training_counts) + 1)

    def build_expected_row(doc_id, text):
        token_counts = [training_counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.5) / denominator) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            training_counts.total(),
            round(base_score, 4),
        )

    actual = (
        (
            row.doc_id,
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            round(row.base_score, 4),
        )
        for row in scored_rows
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        build_expected_row(*row) for row in rows
    )
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    assert rows_by_id[9001].score == rows_by_id[9002].score == rows_by_id[9003].score
    assert rows_by_id[301].bits_per_byte > 3 * rows_by_id[300].bits_per_byte


def test_scores_are_independent_of_broadcast_table_size(spark, low_skew_limit):
    # Synthetic noise with far more contexts than fit in the smaller broadcast table.
    noise_rows = [(400 + n, random.Random(n).randbytes(200).hex()) for n in range(20)]
    training_df = create_corpus_df(spark, [*TRAINING_DOCUMENTS, *noise_rows[:15]])
    docs_df = create_corpus_df(
        spark,
        [
            (300, generate_prose(300)),
            *noise_rows,
            *noise_rows[:2],
            *make_edge_case_documents(),
        ],
    )

    def compute_scores(table_bits):
        scored_df = score_documents(
            docs_df, training_df, MixerConfig(table_bits=table_bits)
        ).orderBy("doc_id", "score")
        return np.array(scored_df.select("score", "bits_per_byte").collect())

    assert compute_scores(14) == pytest.approx(compute_scores(23), rel=1e-6)


def test_context_counts_have_no_collisions(spark):
    config = MixerConfig(order=7, table_bits=14)
    texts = [b" ".join(tokenize(text)) for _, text in TRAINING_DOCUMENTS[:3]]
    windows_df = count_windows(create_corpus_df(spark, TRAINING_DOCUMENTS[:3]), config)
    model = fit_context_mixer(windows_df, config)
    assert 0 < model.counts.value.slots <= 1 << 14 and model.rare.count()

    def iter_context_bit_pairs(window):
        *context, byte = int(window).to_bytes(8, "little")
        for bit_index in range(8):
            for order in range(8):
                yield (
                    *context[7 - order :],
                    f"{byte:08b}"[:bit_index],
                ), byte >> 7 - bit_index & 1

    expected_counts = Counter(
        pair
        for window in config.windows(texts)
        for pair in iter_context_bit_pairs(window)
    )
    joined_table = model._join_counts(windows_df).toArrow()
    packed_windows = joined_table["window"].to_numpy().view(np.uint64)
    expected_odds = [
        (expected_counts[context, 1] + 0.2) / (expected_counts[context, 0] + 0.2)
        for window in packed_windows
        for context, _ in iter_context_bit_pairs(window)
    ]
    prediction = model._predict(
        packed_windows, joined_table["joined"].combine_chunks(), counted=False
    )
    np.testing.assert_allclose(
        prediction.inputs.ravel(), np.log(expected_odds), atol=1e-5
    )
    with pytest.raises(ValueError, match="not broadcast"):
        CodeLengthScorer(model).total_bits(texts)


def test_empty_training_corpus(spark):
    (row,) = score_documents(
        create_corpus_df(spark, [(1, "two words")]),
        create_corpus_df(spark),
        MODEL_SHAPE,
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert (row.base_score, row.bits_per_byte) == pytest.approx((0, 8))


def test_empty_input(spark):
    assert (
        score_documents(
            create_corpus_df(spark), create_corpus_df(spark), MODEL_SHAPE
        ).count()
        == 0
    )
