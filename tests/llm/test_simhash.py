import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from daybrief.llm.covering import replicate_to_anchors, link_fingerprints
from daybrief.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    create_corpus_df,
    create_df,
    make_edge_case_documents,
    generate_prose,
    to_sorted_tuples,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_connected_components(vertices, edges):
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]


def flip_random_bits(rng, value, num_bits, among=range(64)):
    return to_signed_int64(
        value % 2**64 ^ sum(1 << bit for bit in rng.sample(among, num_bits))
    )


def create_fingerprints_df(spark, fingerprints):
    return create_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )


@pytest.mark.parametrize("limit", [0, 1, 3, 4, 7])
def test_anchor_linking_matches_brute_force_components(spark, limit):
    rng = random.Random(limit)
    centers = [0, -1, *(to_signed_int64(rng.getrandbits(64)) for _ in range(300))]
    fingerprints = {
        flip_random_bits(rng, center, num_bits)
        for center in centers
        for num_bits in (0, limit, limit + 1)
    }
    edges = link_fingerprints(
        create_fingerprints_df(spark, fingerprints), limit
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, limit)
    )


def test_each_fingerprint_half_has_one_home_anchor_and_at_most_16_anchors(spark):
    fingerprints = [
        0,
        -1,
        *(to_signed_int64(random.Random(seed).getrandbits(64)) for seed in range(50)),
    ]
    replicated_rows = replicate_to_anchors(
        create_fingerprints_df(spark, fingerprints), 3
    ).collect()
    for fingerprint in fingerprints:
        replicas = [row for row in replicated_rows if row.fingerprint == fingerprint]
        assert sum(row.at_home for row in replicas) == 2
        assert len({row.anchor for row in replicas}) == len(replicas) <= 32


def test_tiling_skewed_anchor_preserves_components(spark, large_scale_plans):
    rng = random.Random(1)
    fingerprints = {
        flip_random_bits(rng, 12345, rng.randint(1, 7), among=range(36, 64))
        for _ in range(400)
    }
    edges = link_fingerprints(
        create_fingerprints_df(spark, fingerprints), 3, part_size=50
    ).collect()
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert find_connected_components(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints) - 50


def test_near_duplicate_groups_match_brute_force(spark, large_scale_plans):
    edited_rows = [
        (100 * seed + n, generate_prose(seed, 400) + f" edit {n}" * n)
        for seed in range(1, 6)
        for n in range(8)
    ]
    rows = [
        *make_edge_case_documents(),
        *edited_rows,
        *((n, generate_prose(77).upper()) for n in range(30, 60)),
        (None, generate_prose(77).upper()),
    ]
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 3)
    )
    assert max(map(len, components.values())) > 2

    def get_min_doc_id(fingerprint):
        member_ids = (
            doc_id
            for (doc_id, _), candidate in zip(rows, fingerprints, strict=True)
            if candidate in components[fingerprint]
        )
        return min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )

    actual_df = find_near_duplicate_groups(create_corpus_df(spark, rows)).select(
        "doc.doc_id", "fingerprint", "first.doc_id"
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [
        (5, generate_prose(1)),
        (7, generate_prose(2)),
        (None, generate_prose(3)),
        (1, None),
    ]
    docs_df = create_corpus_df(
        spark,
        [
            (5, generate_prose(1)),
            (7, generate_prose(1)),
            (None, generate_prose(1)),
            (2, ""),
            *expected,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(
        row[:2] for row in deduplicated_df.collect()
    ) == to_sorted_tuples(expected)


def test_skips_aggregation_without_exact_duplicate_rows(spark, capsys):
    deduplicated_df = drop_near_duplicates(
        create_corpus_df(
            spark,
            [(1, generate_prose(1)), (2, generate_prose(1)), (2, generate_prose(2))],
        )
    )
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (1, generate_prose(1)),
        (2, generate_prose(2)),
    ]
    deduplicated_df.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_empty_input(spark):
    assert drop_near_duplicates(create_corpus_df(spark)).count() == 0
