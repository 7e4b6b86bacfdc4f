"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"

_GZIP = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 14


class ArchiveError(ValueError):
    """Raised when an archive is truncated or corrupt."""


class Record(NamedTuple):
    """A WARC record, with the ``offset`` and ``length`` of its compressed bytes."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int


def format_head(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize the header of a WARC record or HTTP message, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((start_line, *lines)).encode() + BLANK_LINE


def parse_head(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a message into its start line, header fields and body."""
    header, _, body = message.partition(BLANK_LINE)
    start_line, *lines = header.decode().split("\r\n")
    return start_line, dict(line.split(": ", 1) for line in lines), body


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = format_head(VERSION, {**fields, "Content-Length": len(block)})
    return zlib.compress(header + block + BLANK_LINE, _COMPRESSION_LEVEL, _GZIP)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from the current stream position to EOF, holding one in memory at a time."""
    offset, buffer = stream.tell(), b""
    while buffer or (buffer := stream.read(_READ_BYTES)):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer or (buffer := stream.read(_READ_BYTES))):
                raise ArchiveError(f"The record at {offset} is cut off")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ArchiveError(f"The record at {offset} is damaged") from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data

        version, fields, body = parse_head(b"".join(chunks))
        content_length = int(fields.get("Content-Length", -1))
        if version != VERSION or body[content_length:] != BLANK_LINE:
            raise ArchiveError(
                f"The record at {offset} is not a whole {VERSION} record"
            )
        yield Record(fields, body[:content_length], offset, length)
        offset += length
