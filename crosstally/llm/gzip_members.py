"""Read a gzip member of any size one page at a time, recovering as much as can be decompressed."""

from __future__ import annotations

import bisect
import contextlib
import io
import zlib
from typing import Any, BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 31

# Approximate decompressed bytes held in memory at once. Each additional page costs about 40 KB of inflater state.
PAGE_BYTES = 8 << 20

_READ_BYTES = 1 << 14


class GzipMember(NamedTuple):
    """A member's recoverable ``content``, its ``end`` offset in the file, and the error message (``fault``), if any."""

    content: BinaryIO
    size: int
    end: int
    fault: str | None


class _PageCheckpoint(NamedTuple):
    """The decompressed offset, file position and inflater state at the start of a page."""

    offset: int
    position: int
    inflater: Any


def open_member(stream: BinaryIO, start: int, limit: int) -> GzipMember:
    """Validate the member at ``start`` without reading past ``limit``, and expose its content as a seekable file."""
    inflater = zlib.decompressobj(GZIP_FORMAT)
    checkpoints, size, end, error = [], 0, start, None
    while not (inflater.eof or error):
        checkpoints.append(_PageCheckpoint(size, end, inflater.copy()))
        page, end, error = _inflate_page(stream, end, limit, inflater)
        size += len(page)
    content = (
        io.BytesIO(page)
        if len(checkpoints) == 1
        else io.BufferedReader(_PagedReader(stream, limit, checkpoints, size))
    )
    return GzipMember(content, size, end, error)


def _inflate_page(
    stream: BinaryIO, position: int, limit: int, inflater: Any
) -> tuple[bytearray, int, str | None]:
    """Decompress one page. Return its content, the next file position, and the error that truncated it, if any."""
    page = bytearray()
    stream.seek(position)
    while len(page) < PAGE_BYTES and not inflater.eof:
        compressed = stream.read(min(_READ_BYTES, limit - position))
        snapshot = inflater.copy()
        if not compressed:
            return page, position, "gzip member is cut short"
        try:
            page += inflater.decompress(compressed)
        except zlib.error:
            # A failed call returns no output, so retry byte by byte to recover the data before the corruption.
            with contextlib.suppress(zlib.error):
                for byte in compressed:
                    page += snapshot.decompress(byte.to_bytes())
            return page, position, "gzip member is corrupt"
        position += len(compressed)
    return page, position - len(inflater.unused_data), None


class _PagedReader(io.RawIOBase):
    """A seekable reader for a large member that decompresses each page on demand from its checkpoint."""

    def __init__(
        self,
        stream: BinaryIO,
        limit: int,
        checkpoints: list[_PageCheckpoint],
        size: int,
    ) -> None:
        self._stream = stream
        self._limit = limit
        self._marks = checkpoints
        self._size = size
        self._at = 0
        self._page_offset = 0
        self._page = bytearray()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._at = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._at, io.SEEK_END: self._size}[whence]
        )
        return self._at

    def readinto(self, buffer: memoryview) -> int:
        if self._at >= self._size:
            return 0
        if not 0 <= self._at - self._page_offset < len(self._page):
            checkpoint = self._marks[
                bisect.bisect(
                    self._marks, self._at, key=lambda checkpoint: checkpoint.offset
                )
                - 1
            ]
            self._page, _, _ = _inflate_page(
                self._stream,
                checkpoint.position,
                self._limit,
                checkpoint.inflater.copy(),
            )
            self._page_offset = checkpoint.offset
        chunk = memoryview(self._page)[self._at - self._page_offset :][: len(buffer)]
        buffer[: len(chunk)] = chunk
        self._at += len(chunk)
        return len(chunk)
