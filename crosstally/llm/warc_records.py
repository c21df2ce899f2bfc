"""Serialize WARC records (ISO 28500) and recover the valid records from a corrupt byte stream."""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from crosstally.llm.gzip_members import GZIP_FORMAT, GZIP_MAGIC, open_member

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = 10
_RESYNC_PATTERN = re.compile(GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_HEADER_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)\r\n")
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


class Entry(NamedTuple):
    """The byte range from ``start`` to ``end`` of a file: a valid record, or a corrupt gap if ``fault`` is set."""

    start: int
    end: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    fault: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def serialize_record(
    headers: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record, as its own gzip member if ``compress`` is set. Headers with a ``None`` value are omitted."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, 1, GZIP_FORMAT) if compress else record


def recover_records(stream: BinaryIO) -> Iterator[Entry]:
    """Yield the records of a plain or compressed archive and the gaps between them, which together cover every byte.

    When a record fails validation, scanning resumes one byte after its start, since its declared length cannot be
    trusted. Each subsequent gzip header or version line is tried until one passes all checks. A gap reports the first
    error in its range. Entries inside a gzip member are reported with the member's offsets.

    A corrupt member containing several records, such as an archive compressed as a whole, is also a gap. Any of its
    records that still decompress and have a matching block digest are yielded after the gap, with the gap's offsets.
    """
    size, offset, gap, corrupt_member_starts = stream.seek(0, io.SEEK_END), 0, None, []
    while offset < size:
        stream.seek(offset)
        try:
            if stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC:
                member = open_member(stream, offset, size)
                if member.fault:
                    corrupt_member_starts += [offset] if member.size else []
                    raise _CorruptRecordError(member.fault)
                entries, end = recover_records(member.content), member.end
            else:
                record = _read_record(stream, offset, size)
                entries, end = [record], record.end
        except _CorruptRecordError as error:
            gap = gap or Entry(offset, size, fault=str(error))
            offset = _find_resync_offset(stream, offset + 1, size)
            continue
        if gap:
            yield from _recover_gap(
                stream, gap._replace(end=offset), corrupt_member_starts
            )
        yield from (entry._replace(start=offset, end=end) for entry in entries)
        offset, gap, corrupt_member_starts = end, None, []
    if gap:
        yield from _recover_gap(stream, gap, corrupt_member_starts)


def _recover_gap(
    stream: BinaryIO, gap: Entry, member_starts: list[int]
) -> Iterator[Entry]:
    """Yield a gap, followed by the records that can be recovered from its gzip members.

    A member with only one verified record is skipped, since the corruption may be in that record.
    """
    yield gap
    for start in member_starts:
        entries = recover_records(open_member(stream, start, gap.end).content)
        verified = (
            entry for entry in entries if entry.headers and _block_digest(entry.headers)
        )
        first_two = list(itertools.islice(verified, 2))
        if len(first_two) == 2:
            yield from (
                entry._replace(start=gap.start, end=gap.end)
                for entry in itertools.chain(first_two, verified)
            )


def _find_resync_offset(stream: BinaryIO, start: int, size: int) -> int:
    for offset in range(start, size, _READ_BYTES):
        stream.seek(offset)
        match = _RESYNC_PATTERN.search(stream.read(_READ_BYTES + _VERSION_BYTES))
        if match:
            return offset + match.start()
    return size


def _read_record(stream: BinaryIO, start: int, size: int) -> Entry:
    stream.seek(start)
    if not _VERSION_LINE.match(stream.read(_VERSION_BYTES)):
        raise _CorruptRecordError("no version line")
    headers = _read_headers(stream)
    if not all(name in headers for name in _REQUIRED_HEADERS) or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise _CorruptRecordError("mandatory header is missing or unreadable")
    block_start = stream.tell()
    length = int(headers["content-length"])
    # Check the record terminator first, so that a block with an invalid length is never loaded into memory.
    stream.seek(min(block_start + length, size))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("block does not end where its length says")
    stream.seek(block_start)
    payload = block = stream.read(length)
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if (expected_digest := _block_digest(headers)) and not _digest_matches(
        *expected_digest, block
    ):
        raise _CorruptRecordError("block digest differs")
    return Entry(start, stream.seek(len(_BLANK_LINE), io.SEEK_CUR), headers, payload)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers keyed by lowercase name, unfolding continuation lines and joining repeated fields with commas."""
    headers, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if field := _HEADER_FIELD_PATTERN.fullmatch(line):
            name = field[1].lower()
            value = field[2].strip(" \t")
            if name in headers and name in _REQUIRED_HEADERS:
                raise _CorruptRecordError("header runs into another record")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        elif name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
        else:
            raise _CorruptRecordError("header line is malformed")
    return headers


def _block_digest(headers: Mapping[str, str]) -> tuple[str, str] | None:
    """Return the block digest's algorithm and value, or ``None`` if it is missing or the algorithm is unsupported."""
    algorithm, _, value = headers.get("warc-block-digest", "").lower().partition(":")
    return (
        (algorithm, value) if algorithm in ("md5", "sha1", "sha256", "sha512") else None
    )


def _digest_matches(algorithm: str, expected: str, content: bytes) -> bool:
    """Check ``content`` against a hex- or Base32-encoded digest."""
    digest = hashlib.new(algorithm, content).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
