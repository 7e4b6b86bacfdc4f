"""The Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard tool decompresses the file to its concatenated contents.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from daybrief.llm.batches import bounded_slices, lengths_to_offsets

# Magic numbers and the seek table checksum flag, as defined by the format.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
# Reads of adjacent frames are coalesced, up to this many bytes.
_READ_BYTES = 4 << 20


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame does not match its seek table entry."""


class SeekableWriter:
    def __init__(self, stream: BinaryIO, level: int = 1) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        """Append a compressed frame."""
        self._append(self._compressor.compress(content), content)

    def add_note(self, metadata: bytes) -> None:
        """Append a skippable metadata frame. Its seek table entry covers no content, so it embeds its own checksum."""
        self._append(
            _build_skippable_frame(
                SKIPPABLE_MAGIC, metadata + _checksum(metadata).to_bytes(4, "little")
            ),
            b"",
        )

    def finish(self) -> None:
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, CHECKSUM_FLAG, FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))


class SeekableReader:
    """Random-access reader that loads a file's seek table up front and reads frames on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        table_end = file.size() - _FOOTER.size
        n_frames, flags, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
            if table_end > 0
            else (0, 0, 0)
        )
        table_start = table_end - n_frames * _ENTRY.size
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC) or table_start < 0:
            raise CorruptFileError(
                "The file does not end in a seek table with checksums"
            )
        entries = np.frombuffer(
            file.read_at(table_end - table_start, table_start), "<u4"
        ).reshape(-1, 3)
        self._sizes, self.content_sizes, self._checksums = entries.astype(np.int64).T
        self._offsets = lengths_to_offsets(self._sizes)
        if self._offsets[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise CorruptFileError("The seek table does not add up to the file")

    def __len__(self) -> int:
        return len(self._sizes)

    def contents(self, indices: np.ndarray) -> Iterator[bytes]:
        """Decompress, verify and yield the frames at ``indices``, which must be in ascending order."""
        decompressor = zstandard.ZstdDecompressor()
        for index, frame in self._frames(indices):
            try:
                is_valid = (
                    zstandard.frame_content_size(frame) == self.content_sizes[index]
                )
                is_valid = (
                    is_valid
                    and _checksum(content := decompressor.decompress(frame))
                    == self._checksums[index]
                )
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"Frame {index} cannot be decompressed"
                ) from error
            if not is_valid:
                raise CorruptFileError(
                    f"Frame {index} does not match its size and checksum"
                )
            yield content

    def note(self, index: int) -> bytes:
        ((_, frame),) = self._frames(np.array([index]))
        metadata = frame[_SKIPPABLE_HEADER.size : -4]
        if _checksum(metadata) != int.from_bytes(frame[-4:], "little"):
            raise CorruptFileError(f"Frame {index} does not match its checksum")
        return metadata

    def _frames(self, indices: np.ndarray) -> Iterator[tuple[int, bytes]]:
        for adjacent_indices in np.split(
            indices, np.flatnonzero(np.diff(indices) > 1) + 1
        ):
            for read_slice in bounded_slices(
                self._sizes[adjacent_indices], _READ_BYTES
            ):
                offsets = lengths_to_offsets(self._sizes[adjacent_indices[read_slice]])
                buffer = self._file.read_at(
                    offsets[-1], self._offsets[adjacent_indices[read_slice.start]]
                )
                for index, start, end in zip(
                    adjacent_indices[read_slice], offsets, offsets[1:], strict=False
                ):
                    yield index, buffer[start:end]


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
