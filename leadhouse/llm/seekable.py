"""Read and write the Zstandard seekable format: independent frames followed by a seek table with per-frame checksums.

The caller's directory is stored in a skippable frame before the seek table, so standard Zstandard tools ignore it
and decompress only the content.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from leadhouse.errors import DataError

# The format's magic numbers, and the footer flag indicating that the seek table includes checksums.
DIRECTORY_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class DamagedFileError(DataError):
    """Raised when a file is malformed or fails checksum verification."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _decompress(frame: bytes) -> bytes:
    try:
        return zstandard.decompress(frame)
    except zstandard.ZstdError as error:
        raise DamagedFileError("a frame cannot be decompressed") from error


class SeekableWriter:
    """Compresses a byte stream in frames of `frame_bytes` uncompressed bytes. The file is valid only after `finish`."""

    def __init__(self, stream: BinaryIO, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor()
        self._pending, self._entries = bytearray(), []

    def write(self, content: bytes) -> None:
        """Buffer `content` and flush any complete frames."""
        self._pending += content
        while len(self._pending) >= self._frame_bytes:
            self._flush_frame()

    def finish(self, directory: bytes) -> None:
        """Write the last frame, the directory and the seek table."""
        if self._pending:
            self._flush_frame()
        self._add(
            _build_skippable_frame(
                DIRECTORY_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(directory),
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self._entries), HAS_CHECKSUMS, FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _flush_frame(self) -> None:
        content = bytes(self._pending[: self._frame_bytes])
        del self._pending[: self._frame_bytes]
        self._add(self._compressor.compress(content), content)

    def _add(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Reads byte ranges of the decompressed content, fetching and verifying only the frames they overlap."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        n_frames, flags, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, footer_offset))
            if footer_offset > 0
            else (0, 0, 0)
        )
        if (flags, magic) != (
            HAS_CHECKSUMS,
            FOOTER_MAGIC,
        ) or not 0 < n_frames * _ENTRY.size < footer_offset:
            raise DamagedFileError("the file does not end in a seek table")
        seek_table = file.read_at(
            n_frames * _ENTRY.size, footer_offset - n_frames * _ENTRY.size
        )
        frame_sizes, content_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").astype(np.int64).reshape(-1, 3).T
        )
        self._file_offsets = np.append(0, frame_sizes.cumsum())
        self._content_offsets = np.append(0, content_sizes.cumsum())
        self._last_frame = (-1, b"")

    def directory(self) -> bytes:
        """Return the directory that was passed to `SeekableWriter.finish`."""
        return _decompress(
            self._fetch(len(self._checksums) - 1)[_SKIPPABLE_HEADER.size :]
        )

    def read(self, begin: int, end: int) -> bytes:
        """Return the decompressed bytes in the range `[begin, end)`."""
        first, last = self._content_offsets.searchsorted([begin, end - 1], "right") - 1
        offsets = self._content_offsets
        return b"".join(
            self._frame(i)[max(begin - offsets[i], 0) : end - offsets[i]]
            for i in range(first, last + 1)
        )

    def _fetch(self, frame_index: int) -> bytes:
        begin, end = self._file_offsets[frame_index : frame_index + 2].tolist()
        return self._file.read_at(end - begin, begin)

    def _frame(self, frame_index: int) -> bytes:
        if self._last_frame[0] != frame_index:
            content = _decompress(self._fetch(frame_index))
            if _checksum(content) != self._checksums[frame_index]:
                raise DamagedFileError(f"frame {frame_index} fails its checksum")
            self._last_frame = frame_index, content
        return self._last_frame[1]
