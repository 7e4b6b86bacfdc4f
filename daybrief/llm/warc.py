"""Write web pages to WARC archives with payload deduplication, and read the archives back."""

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha256
from io import BufferedReader
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct

from daybrief.llm import documents
from daybrief.llm.batches import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_batches,
    batch_by_size,
)
from daybrief.llm.output_files import (
    FILE_BYTES,
    FILE_SCHEMA,
    repartition_manifest,
    manifest_table,
    open_file,
    write_files,
)
from daybrief.llm.warc_records import (
    ArchiveError,
    Record,
    format_head,
    serialize_record,
    read_records,
    parse_head,
)
from daybrief.storage.files import Location

# Smaller payloads are not worth the overhead of a revisit record.
MIN_REVISIT_BYTES = 100
UNKNOWN_TIME = datetime(1970, 1, 1)
UNKNOWN_URL = "about:blank"

# Standard WARC profile for a revisit record whose payload is identical to that of another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE_SCHEMA = """
    page_id bigint, url string, captured_at timestamp_ntz, record_type string, refers_to bigint,
    payload_bytes bigint, payload_digest string, file string, offset bigint, length bigint"""
_MANIFEST_SCHEMA = f"{FILE_SCHEMA}, n_records bigint"
_PAYLOAD_TYPE = "text/html; charset=utf-8"
_NOT_IN_URIS = re.compile(r"[^!-~]+")


class Capture(NamedTuple):
    """Page metadata from a WARC record. The size and digest describe the full payload, even for a revisit."""

    page_id: int | None
    url: str
    captured_at: datetime
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    file: str
    offset: int
    length: int

    def size(self) -> int:
        """Estimate the row size in bytes. The URL is the only field of unbounded length."""
        return documents.ROW_BYTES + len(self.url)


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row and return the archive manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response record
    and the rest become revisit records. Null ids sort last, and ties are broken by URL, then time; rows still tied for
    first are all written as responses. ``time_column`` names the column holding the UTC capture time.

    Null html becomes an empty payload, a null or empty URL ``about:blank``, and a missing time 1970-01-01. Whitespace
    and non-ASCII characters in URLs are percent-encoded. Pages are never split across records, and empty input
    produces no archives. Writing to the same folder again overwrites the manifest, so readers see only the new data.
    """
    spark = pages.sparkSession
    folder_uri = Location(spark, folder).uri()
    capture_time = (
        (col(time_column) if time_column else lit(None))
        .cast("timestamp_ntz")
        .alias("time")
    )
    page_id = col("page_id").cast("long")
    page = struct(
        page_id.isNull().alias("unnamed"),
        page_id.alias("page_id"),
        documents.text("url"),
        capture_time,
    )
    hashed = pages.select(page.alias("page"), documents.text_bytes("html")).withColumn(
        "digest", sha2("html", 256)
    )

    payload_size = F.length("html")
    originals = (
        hashed.filter(payload_size >= min_revisit_bytes)
        .select(
            "digest", "page", (1 + payload_size / documents.ROW_BYTES).alias("weight")
        )
        .groupBy("digest")
        .agg(
            F.min("page").alias("original"),
            F.sum("weight").alias("weight"),
            F.count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .drop("copies")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            _build_page_record(**row)
            for chunk in iter_chunks(batches, "html")
            for row in chunk.to_pylist()
        )
        return write_files(records, _write_archive, folder_uri, ".warc.gz", file_bytes)

    manifest = manifest_table(spark, folder, _MANIFEST_SCHEMA)
    manifest.overwrite(
        map_batches(
            documents.join_groups(hashed, originals, "digest", "left"),
            write,
            _MANIFEST_SCHEMA,
        )
    )
    return manifest.read()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the :class:`Capture` fields and ``payload`` of every archived page. The payload is null for revisits."""

    def to_columns(
        captures: Iterator[tuple[Capture, bytes | None]],
    ) -> Iterator[Columns]:
        sized_rows = (
            ((*capture, payload), capture.size() + len(payload or b""))
            for capture, payload in captures
        )
        for rows in batch_by_size(sized_rows, CHUNK_BYTES):
            yield dict(
                zip((*Capture._fields, "payload"), zip(*rows, strict=True), strict=True)
            )

    return map_archives(spark, folder, to_columns, f"{CAPTURE_SCHEMA}, payload binary")


def fetch_payloads(selected: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Add the full ``payload`` to the ``selected`` rows of an ``index`` of the archives in ``folder``.

    Revisits resolve to the payload of their response. Each distinct payload is read once by seeking to its offset, and
    no other record is decompressed. Duplicate rows are preserved, and an empty selection returns no rows.
    """
    folder_uri = Location(index.sparkSession, folder).uri()
    key = "payload_digest"
    weights = selected.groupBy(key).agg(
        F.sum(1 + col("payload_bytes") / documents.ROW_BYTES).alias("weight")
    )
    responses = index.filter(col("record_type") == "response")
    locations = (
        responses.groupBy(key)
        .agg(F.min(struct("file", "offset")).alias("place"))
        .select(key, "place.*")
    )

    def iter_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int]]:
        for name, entries in groupby(
            (entry for batch in batches for entry in batch.to_pylist()),
            itemgetter("file"),
        ):
            with open_file(folder_uri, name) as stream:
                for entry in entries:
                    stream.seek(entry["offset"])
                    capture, payload = _read_capture(next(read_records(stream)), name)
                    yield (
                        capture.payload_digest,
                        entry["weight"],
                        payload,
                    ), capture.size() + len(payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in batch_by_size(iter_payloads(batches), CHUNK_BYTES):
            yield dict(
                zip((key, "weight", "payload"), zip(*rows, strict=True), strict=True)
            )

    lookups = weights.join(locations, key).repartition(
        documents.shuffle_partitions(index), "file"
    )
    schema = f"{key} string, weight double, payload binary"
    return documents.join_groups(
        selected,
        map_batches(lookups.sortWithinPartitions("file", "offset"), read, schema),
        key,
    )


def map_archives(
    spark: SparkSession,
    folder: str,
    func: Callable[[Iterator[tuple[Capture, bytes | None]]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's ``(capture, payload)`` pairs. A digest mismatch fails the read."""
    folder_uri = Location(spark, folder).uri()

    def iter_captures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Capture, bytes | None]]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with BufferedReader(open_file(folder_uri, name), 1 << 20) as stream:
                page_records = (
                    record
                    for record in read_records(stream)
                    if record.fields["WARC-Type"] != "warcinfo"
                )
                yield from (_read_capture(record, name) for record in page_records)

    archives = repartition_manifest(
        manifest_table(spark, folder, _MANIFEST_SCHEMA).read().select("file")
    )
    return map_batches(archives, lambda batches: func(iter_captures(batches)), schema)


def _write_archive(stream: pa.NativeFile, records: Iterator[bytes]) -> dict[str, int]:
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "Content-Type": "application/warc-fields",
    }
    stream.write(
        serialize_record(
            warcinfo_fields, b"software: daybrief\r\nformat: WARC File Format 1.1\r\n"
        )
    )
    count = 0
    for record in records:
        stream.write(record)
        count += 1
    return {"n_records": count}


def _build_page_record(
    digest: str, page: dict[str, Any], html: bytes, original: dict[str, Any] | None
) -> bytes:
    record_id, uri, date = _get_record_identity(page, digest)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = format_head(
        "HTTP/1.1 200 OK", {"Content-Type": _PAYLOAD_TYPE, "Content-Length": len(html)}
    )
    if original in (None, page):
        return serialize_record(fields, http_header + html)

    record_id, uri, date = _get_record_identity(original, digest)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return serialize_record(fields | revisit_fields, http_header)


def _get_record_identity(page: dict[str, Any], digest: str) -> tuple[str, str, str]:
    """Derive a deterministic record id, URI and date, so a revisit can reference a record written by another task."""
    uri = _NOT_IN_URIS.sub(lambda match: quote(match[0]), page["url"]) or UNKNOWN_URL
    date = f"{(page['time'] or UNKNOWN_TIME).isoformat()}Z"
    return (
        f"<{uuid5(NAMESPACE_URL, f'{uri} {date} {page["page_id"]} {digest}').urn}>",
        uri,
        date,
    )


def _read_capture(record: Record, file: str) -> tuple[Capture, bytes | None]:
    fields = record.fields
    _, http_fields, payload = parse_head(record.block)
    size = int(http_fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), sha256(payload).hexdigest()) != (size, digest):
        raise ArchiveError(
            f"The payload at {record.offset} in {file} does not match its size and digest"
        )

    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    time = datetime.fromisoformat(fields["WARC-Date"].removesuffix("Z"))
    location = (file, record.offset, record.length)
    capture = Capture(
        page_id,
        fields["WARC-Target-URI"],
        time,
        fields["WARC-Type"],
        refers_to,
        size,
        digest,
        *location,
    )
    return capture, payload if is_response else None
