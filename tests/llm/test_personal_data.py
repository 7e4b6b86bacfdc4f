"""Tests for PII detection and masking. All names, numbers, addresses and keys are synthetic."""

import random
import re
import time

import pytest

from daybrief.llm.personal_data import (
    find_personal_data,
    fit_detector,
    mask_personal_data,
)
from daybrief.llm.personal_labelers import Gazetteers, find_candidates
from daybrief.llm.personal_patterns import find_certain_spans
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_prose,
    to_sorted_tuples,
)


def find_reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                extract_digits(value)[-1::-2]
                + [2 * d - 9 * (d > 4) for d in extract_digits(value)[-2::-2]]
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def generate_labeled_sentences(rng):
    """Return (kind, sentence template, value) tuples, where kind is None for non-PII values."""
    gazetteers = Gazetteers()
    name = f"{rng.choice(sorted(gazetteers.given_names))} {rng.choice(sorted(gazetteers.family_names))}".title()
    number = rng.randint(200, 599)
    date = f"{rng.randint(1950, 2005)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}"
    key = f"{rng.getrandbits(160):040x}"
    return [
        ("name", "Yesterday {} came by", name),
        ("phone", "please call {} today", f"({number}) 555-0{number}"),
        ("national_id", "her ssn is {} as filed", f"{number}-45-6{number}"),
        ("birth_date", "she was born on {} there", date),
        ("address", "he lives at {} now", f"{number} Maple Street"),
        ("secret", 'set token = "{}" first', key),
        ("email", "write to {} soon", f"user{number} [at] gmail [dot] com"),
        ("iban", "transfer to iban {} please", "DE89 3704 0044 0532 0130 00"),
        (None, "see the {} nearby", "North River Museum"),
        (None, "fixed in commit {} upstream", key),
        (None, "it was published {} online", date),
        (None, "your order {} has shipped", f"{number}{number}{number}"),
    ]


@pytest.fixture(scope="module")
def detector(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_prose(n, 20)} {template.format(value)}"
        for n in range(40)
        for _, template, value in generate_labeled_sentences(rng)
    ]
    return fit_detector(
        create_corpus_df(spark, [*enumerate(texts), *make_edge_case_documents()])
    )


def test_certain_spans_match_reference_patterns():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"..@@+- ()_aé",
        "1",
        "07",
        "255",
        "256",
        ".9",
        ".0.0",
        "4242",
        "4242 4242 ",
        "+1",
        "b.c",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        assert sorted(find_certain_spans(text)) == sorted(
            find_reference_spans(text)
        ), text
        seen_kinds.update(span.kind for span in find_certain_spans(text))
    assert seen_kinds == {"email", "ip", "card", "phone"}


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "@a.b ", "+1(", "Aa ", "a.1 (at)", "A1", "a-"]
)
def test_adversarial_inputs_are_scanned_in_linear_time(unit):
    text = unit * 100_000
    start_time = time.process_time()
    list(find_candidates(text, find_certain_spans(text), Gazetteers()))
    assert time.process_time() - start_time < 5


# Both keys are synthetic test values.
@pytest.mark.parametrize(
    "key",
    ["AKIA" + "QWERTYUIOPASDFGH", "ghp_" + "a1B2c3" * 500],
    ids=["no digit", "long"],
)
def test_secret_candidates_include_digit_free_and_long_keys(key):
    candidates = find_candidates(f"key = {key} here", [], Gazetteers())
    assert [(candidate.span.kind, candidate.text) for candidate in candidates] == [
        ("secret", key)
    ]


def test_classifier_detects_unseen_pii_without_false_positives(spark, detector):
    rng = random.Random(1)
    cases = [case for _ in range(10) for case in generate_labeled_sentences(rng)]
    texts = [template.format(value) for _, template, value in cases]
    for row in find_personal_data(
        create_corpus_df(spark, enumerate(texts)), detector
    ).collect():
        kind, _, value = cases[row.doc_id]
        actual = [
            (span.kind, texts[row.doc_id][span.start : span.end], span.certain)
            for span in row.spans
        ]
        assert actual == ([(kind, value, False)] if kind else [])
    assert (
        detector.reliabilities["secret"]["cue"]
        > detector.reliabilities["secret"]["valid_value"]
    )


def test_masking_uses_code_point_offsets_and_merges_overlapping_spans(spark, detector):
    text = "😀 a.b@example.org, 192.0.2.1 or +1 4242 4242 4241 but 256.1.1.1"
    (row,) = find_personal_data(
        create_corpus_df(spark, [(1, text)]), detector, mask=True
    ).collect()
    assert [span[:3] for span in row.spans] == sorted(
        find_reference_spans(text), key=lambda span: span[1]
    )
    assert [span.kind for span in row.spans] == ["email", "ip", "phone", "card"]
    assert row.text == "😀 <EMAIL>, <IP> or <PHONE> but 256.1.1.1"


def test_edge_case_rows_are_not_masked(spark, detector):
    result_df = find_personal_data(
        create_corpus_df(spark, make_edge_case_documents()), detector, mask=True
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (doc_id, [], text or "") for doc_id, text in make_edge_case_documents()
    )


def test_masking_preserves_other_columns(spark, detector):
    masked_df = mask_personal_data(
        create_corpus_df(
            spark, [(1, "ask a@example.org", "en", "web"), *make_edge_case_documents()]
        ),
        detector,
    )
    expected_df = create_corpus_df(
        spark,
        [
            (1, "ask <EMAIL>", "en", "web"),
            *((doc_id, text or "") for doc_id, text in make_edge_case_documents()),
        ],
    )
    assert (masked_df.dtypes, to_sorted_tuples(masked_df)) == (
        expected_df.dtypes,
        to_sorted_tuples(expected_df),
    )
    assert mask_personal_data(create_corpus_df(spark), detector).collect() == []


def test_untrained_detector_returns_only_certain_spans(spark):
    untrained_detector = fit_detector(create_corpus_df(spark))
    assert find_personal_data(create_corpus_df(spark), untrained_detector).count() == 0
    assert [
        span.kind for span in untrained_detector.spans("Mary Smith, a@example.org", 0.5)
    ] == ["email"]
