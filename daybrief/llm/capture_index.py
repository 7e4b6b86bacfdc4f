"""An index of web archive captures, ordered by URL and time and built with an external merge sort.

1. The tasks that read the archives sort their captures into *runs* of bounded length, which are materialized.
2. The runs are sampled to choose bounds that partition the sort keys into ranges of roughly equal size.
3. Each run is sliced at the range bounds, and one task per range merges its slices with a loser tree.

The sort key ends with the record's file and offset, so it is unique, and the captures of a single URL can span as
many ranges as needed.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import batched, groupby, pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, max_by, min_by, when

from daybrief.llm import documents
from daybrief.llm.batches import Columns, map_batches, lengths_to_offsets
from daybrief.llm.loser_tree import merge_runs
from daybrief.llm.warc import CAPTURE_SCHEMA, Capture, map_archives
from daybrief.storage.scratch import durable_table

RUN_CAPTURES = 20_000
# Approximate maximum number of captures per range, since each range is merged in memory by a single task.
RANGE_CAPTURES = 250_000
# Number of captures sampled per range to choose the range bounds.
_SAMPLES_PER_RANGE = 32
# Number of sort keys decoded from a slice at a time during a merge.
_READ_AHEAD = 128

_SORT_COLUMNS = ("url_key", "captured_at", "tie_breaker", "file", "offset")
_ENTRY_SCHEMA = f"url_key string, tie_breaker bigint, {CAPTURE_SCHEMA}"
_RUN_SCHEMA = f"entries array<struct<{_ENTRY_SCHEMA}>>"
_MERGED_SCHEMA = f"{_ENTRY_SCHEMA}, range int, position bigint, capture_no bigint"
# Each run is one very large row, so the Parquet writer must check the row group size after every row.
_RUN_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_URL = re.compile(
    r"""(?:[a-z][a-z0-9+.-]*://)? (?:[^/?\#]*@)? (?:www\d*\.)?
    (?P<host>[^/?\#]*?) (?::(?P<port>\d+))? (?P<path>/[^?\#]*)? (?:\?(?P<query>[^\#]*))? (?:\#.*)?""",
    re.VERBOSE | re.DOTALL,
)


def url_key(url: str) -> str:
    """Canonicalize a URL into a SURT-style key, so that pages of the same site sort together.

    ``https://www.Example.org/A?y=1&x=2#top`` becomes ``org,example)/a?x=2&y=1``.
    """
    host, port, path, query = _URL.fullmatch(url.lower()).groups()
    site = ",".join(reversed(host.rstrip(".").split("."))) + (
        "" if port in (None, "80", "443") else f":{port}"
    )
    return f"{site}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def build_capture_index(
    spark: SparkSession,
    folder: str,
    run_captures: int = RUN_CAPTURES,
    range_captures: int = RANGE_CAPTURES,
) -> DataFrame:
    """Return every capture in the archives with its ``url_key``, index ``position`` and ``capture_no``.

    ``position`` is zero-based and ordered by URL key, capture time and ``page_id`` (nulls first), with ties in
    unspecified order. ``capture_no`` is the one-based row number within each URL key.
    The result is empty if there are no archives.
    """

    def sort_runs(
        captures: Iterator[tuple[Capture, bytes | None]],
    ) -> Iterator[Columns]:
        for run in batched(
            (_build_index_entry(capture) for capture, _ in captures), run_captures
        ):
            yield {
                "entries": [
                    sorted(
                        run, key=lambda entry: [entry[name] for name in _SORT_COLUMNS]
                    )
                ]
            }

    runs = durable_table(
        map_archives(spark, folder, sort_runs, _RUN_SCHEMA), **_RUN_OPTIONS
    )
    num_captures = runs.agg(F.sum(F.size("entries.offset"))).first()[0] or 1
    num_ranges = max(
        documents.shuffle_partitions(runs), math.ceil(num_captures / range_captures)
    )
    slices = _slice_runs(runs, _sample_range_bounds(runs, num_captures, num_ranges))
    merged = (
        slices.repartitionById(num_ranges, "range")
        .groupBy("range")
        .applyInArrow(_merge_range, _MERGED_SCHEMA)
    )
    return _apply_range_offsets(durable_table(merged)).select(
        "position", "url_key", "capture_no", *Capture._fields
    )


def _build_index_entry(capture: Capture) -> dict[str, Any]:
    tie_breaker = -(1 << 63) if capture.page_id is None else capture.page_id
    return {
        "url_key": url_key(capture.url),
        "tie_breaker": tie_breaker,
        **capture._asdict(),
    }


def _sort_keys(entries: pa.StructArray) -> Iterator[tuple]:
    for start in range(0, len(entries), _READ_AHEAD):
        chunk = entries[start : start + _READ_AHEAD]
        yield from zip(
            *(chunk.field(name).to_pylist() for name in _SORT_COLUMNS), strict=True
        )


def _sample_range_bounds(
    runs: DataFrame, num_captures: int, num_ranges: int
) -> list[tuple]:
    is_sampled = (
        documents.deterministic_uniform("file", "offset")
        < num_ranges * _SAMPLES_PER_RANGE / num_captures
    )
    sample = sorted(
        map(
            tuple,
            runs.select(inline("entries"))
            .select(*_SORT_COLUMNS)
            .filter(is_sampled)
            .collect(),
        )
    )
    return (
        [sample[len(sample) * n // num_ranges] for n in range(1, num_ranges)]
        if sample
        else []
    )


def _slice_runs(runs: DataFrame, range_bounds: list[tuple]) -> DataFrame:
    def split_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entries in (run.values for batch in batches for run in batch["entries"]):
            range_ids, offsets = [], [0]
            for range_id, keys in groupby(
                _sort_keys(entries), lambda key: bisect_right(range_bounds, key)
            ):
                range_ids.append(range_id)
                offsets.append(offsets[-1] + sum(1 for _ in keys))
            yield {
                "range": range_ids,
                "entries": pa.ListArray.from_arrays(offsets, entries),
            }

    return map_batches(runs, split_by_range, f"range int, {_RUN_SCHEMA}")


def _merge_range(key: tuple[pa.Scalar, ...], slices: pa.Table) -> pa.Table:
    """Merge the sorted slices of one range and assign range-local ``position`` and ``capture_no`` values."""
    lists = slices["entries"].combine_chunks()
    entries = lists.flatten()
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy()).tolist()
    runs = [
        zip(_sort_keys(entries[start:end]), range(start, end), strict=True)
        for start, end in pairwise(offsets)
    ]

    sorted_indices, capture_numbers = [], []
    for _, url_captures in groupby(merge_runs(runs), lambda item: item[0][0]):
        for capture_no, (_, row_index) in enumerate(url_captures, 1):
            sorted_indices.append(row_index)
            capture_numbers.append(capture_no)
    return (
        pa.Table.from_struct_array(entries.take(sorted_indices))
        .append_column("range", pa.repeat(key[0], len(sorted_indices)))
        .append_column("position", pa.array(range(len(sorted_indices))))
        .append_column("capture_no", pa.array(capture_numbers))
    )


def _apply_range_offsets(merged: DataFrame) -> DataFrame:
    """Convert range-local numbering to global numbering. Collects one summary row per range to the driver."""
    position = col("position")
    boundary_aggs = (
        min_by("url_key", position),
        max_by("url_key", position),
        max_by("capture_no", position),
    )
    summaries = {
        range_id: stats
        for range_id, *stats in merged.groupBy("range")
        .agg(count("*"), *boundary_aggs)
        .collect()
    }

    position_offsets, capture_no_offsets = [], []
    total, prev_key, prev_key_count = 0, None, 0
    for range_id in range(max(summaries, default=0) + 1):
        size, first_key, last_key, last_key_count = summaries.get(
            range_id, (0, prev_key, prev_key, 0)
        )
        position_offsets.append(total)
        capture_no_offsets.append(prev_key_count if first_key == prev_key else 0)
        prev_key_count = last_key_count + (
            prev_key_count if last_key == prev_key else 0
        )
        total, prev_key = total + size, last_key

    is_first_key = col("capture_no") == position + 1
    offset = when(is_first_key, lit(capture_no_offsets)[col("range")]).otherwise(0)
    return merged.withColumns(
        {
            "capture_no": col("capture_no") + offset,
            "position": position + lit(position_offsets)[col("range")],
        }
    )
