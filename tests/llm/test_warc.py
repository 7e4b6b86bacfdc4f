import gzip
import io
import random
from collections import Counter
from datetime import datetime, timedelta
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daybrief.llm.batches import bounded_slices, batch_by_size
from daybrief.llm.capture_index import build_capture_index, url_key
from daybrief.llm.loser_tree import merge_runs
from daybrief.llm.warc import fetch_payloads, read_archives, write_archives
from daybrief.llm.warc_records import ArchiveError, serialize_record, read_records
from tests.llm.corpora import (
    create_df,
    make_edge_case_documents,
    to_sorted_tuples,
    with_conflicting_columns,
)


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(
            spark,
            rows,
            "page_id bigint, url string, html string, fetched timestamp_ntz",
        )
    )


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/A?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("http://user@m.example.org:8080", "org,example,m:8080)/"),
        ("http://example.org.:80/", "org,example)/"),
        ("", ")/"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


@given(st.text("aw.:/?#@&1[\n"))
def test_url_key_handles_malformed_urls(url):
    assert ")" in url_key(url)


def test_round_trip_deduplicates_payloads(spark, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    embedded_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
    rows = [
        *(
            (page_id, f"http://example.org/{page_id}", html)
            for page_id, html in make_edge_case_documents()
        ),
        *((page_id, None, at_threshold) for page_id in (12, 11, 13, None)),
        *((page_id, "", below_threshold) for page_id in (21, 22)),
        *(
            (page_id, "http://example.org/a b\r\nWARC-Type: ü", embedded_headers)
            for page_id in (31, 32)
        ),
    ]
    archives = write_archives(
        create_pages_df(spark, rows), str(tmp_path), file_bytes=3000
    ).collect()
    actual = read_archives(spark, str(tmp_path)).collect()

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        canonical_id = {at_threshold: 11, embedded_headers: 31}.get(html, page_id)
        stored_fields = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        return page_id, len(payload), sha256(payload).hexdigest(), *stored_fields

    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert to_sorted_tuples(
        [row[name] for name in columns] for row in actual
    ) == to_sorted_tuples(build_expected_row(*row) for row in rows)
    urls = {row.page_id: row.url for row in actual}
    assert (urls[11], urls[31]) == (
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%BC",
    )
    assert len(archives) > 2
    decompressed = gzip.decompress((tmp_path / archives[0].file).read_bytes())
    assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")

    def read_header_fields(page_id):
        row = next(row for row in actual if row.page_id == page_id)
        (record,) = read_records(
            io.BytesIO((tmp_path / row.file).read_bytes()[row.offset :][: row.length])
        )
        return record.fields

    assert (
        read_header_fields(32)["WARC-Refers-To"]
        == read_header_fields(31)["WARC-Record-ID"]
    )
    assert build_capture_index(spark, str(tmp_path), range_captures=1).count() == len(
        rows
    )


def test_capture_index_is_sorted_across_runs_and_ranges(
    spark, tmp_path, large_scale_plans
):
    rng = random.Random(0)
    urls = ["https://www.hot.example.org/"] * 20 + [
        f"http://site{n}.example.net/p" for n in range(20)
    ]
    timestamps = [
        datetime(2024, 3, 10, 1) + timedelta(minutes=30 * n, microseconds=n)
        for n in range(9)
    ]
    rows = [
        (page_id, rng.choice(urls), "same " * 30, rng.choice(timestamps))
        for page_id in range(400)
    ]
    write_archives(
        create_pages_df(spark, rows),
        str(tmp_path),
        time_column="fetched",
        file_bytes=20_000,
    )
    index_df = build_capture_index(
        spark, str(tmp_path), run_captures=17, range_captures=45
    )

    capture_counts, expected = Counter(), []
    for position, (key, captured_at, page_id) in enumerate(
        sorted(
            (url_key(url), captured_at, page_id)
            for page_id, url, _, captured_at in rows
        )
    ):
        capture_counts[key] += 1
        expected.append(
            (
                position,
                key,
                capture_counts[key],
                captured_at,
                page_id,
                0 if page_id else None,
            )
        )
    columns = (
        "position",
        "url_key",
        "capture_no",
        "captured_at",
        "page_id",
        "refers_to",
    )
    assert to_sorted_tuples(index_df.select(*columns)) == to_sorted_tuples(expected)


def test_indexed_fetch_decompresses_only_required_records(
    spark, tmp_path, large_scale_plans
):
    html_by_id = {
        0: "unwanted " * 20,
        1: None,
        2: "short",
        3: "short",
        **dict.fromkeys(range(4, 20), "shared é" * 20),
    }
    write_archives(
        create_pages_df(
            spark,
            [
                (page_id, "http://example.org/", html)
                for page_id, html in html_by_id.items()
            ],
        ),
        str(tmp_path),
    )
    index_df = build_capture_index(spark, str(tmp_path))
    # Deliberately corrupt the record for page 0.
    excluded_row = index_df.filter("page_id = 0").first()
    with open(tmp_path / excluded_row.file, "r+b") as archive:
        archive.seek(excluded_row.offset)
        archive.write(bytes(excluded_row.length))

    payloads_df = fetch_payloads(
        index_df.filter("page_id NOT IN (0, 4)"), index_df, str(tmp_path)
    )
    expected = (
        (page_id, (html or "").encode())
        for page_id, html in html_by_id.items()
        if page_id not in (0, 4)
    )
    assert to_sorted_tuples(
        payloads_df.select("page_id", "payload")
    ) == to_sorted_tuples(expected)
    assert (
        fetch_payloads(index_df.filter("page_id < 0"), index_df, str(tmp_path)).count()
        == 0
    )


@given(st.lists(st.integers(0, 30)))
def test_batch_by_size_respects_limit_and_isolates_oversized_payloads(sizes):
    indices = list(range(len(sizes)))
    batches = list(batch_by_size(enumerate(sizes), 20))
    assert batches == [
        indices[batch_slice] for batch_slice in bounded_slices(np.array(sizes), 20)
    ]
    assert all(
        len(batch) == 1 or sum(sizes[index] for index in batch) <= 20
        for batch in batches
    )


def test_rejects_corrupt_archives():
    record = serialize_record({"WARC-Type": "resource"}, b"block" * 100)
    for corrupt_record in (
        record[:-3],
        record[:20] + b"damage" + record[26:],
        gzip.compress(b"other text"),
    ):
        with pytest.raises(ArchiveError):
            list(read_records(io.BytesIO(record + corrupt_record)))


def test_empty_input(spark, tmp_path):
    assert write_archives(create_pages_df(spark, []), str(tmp_path)).count() == 0
    assert build_capture_index(spark, str(tmp_path)).count() == 0
