"""Binary file I/O for Python code running on executors."""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import NativeFile, fs

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_file_systems: dict[str, tuple[fs.FileSystem, str]] = {}


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path, treating ``%`` and ``#`` as literals."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(/.*)", uri
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root not in _file_systems:
        _file_systems[root] = fs.FileSystem.from_uri(root)
    file_system, prefix = _file_systems[root]
    return file_system, prefix.rstrip("/") + path


def read_bytes(uri: str) -> bytes:
    file_system, path = locate(uri)
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def open_seekable(uri: str) -> NativeFile:
    file_system, path = locate(uri)
    return file_system.open_input_file(path)


def extract_file_metadata(entries: Sequence[fs.FileInfo]) -> dict[str, pa.Array]:
    """Return ``size_bytes`` (null for non-files) and ``modified_at`` (UTC, millisecond precision) for each entry."""
    return {
        "size_bytes": pa.array(
            [entry.size if entry.is_file else None for entry in entries], pa.int64()
        ),
        "modified_at": pa.array(
            [entry.mtime for entry in entries], pa.timestamp("ms")
        ).cast(pa.timestamp("us")),
    }


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the `extract_file_metadata` columns for each ``uri``. Runs on executors."""
    for batch in batches:
        entries = [
            file_system.get_file_info(path)
            for file_system, path in map(locate, batch["uri"].to_pylist())
        ]
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns))
            | extract_file_metadata(entries)
        )


def digests(uris: pa.Array) -> pa.Array:
    """Return each file's SHA-256 checksum, or null for a null URI or missing file. Runs on executors."""

    def compute_sha256(uri: str) -> str | None:
        try:
            return hashlib.sha256(read_bytes(uri)).hexdigest()
        except FileNotFoundError:
            return None

    return pa.array(
        [uri and compute_sha256(uri) for uri in uris.to_pylist()], pa.string()
    )


@contextmanager
def create(uri: str) -> Iterator[NativeFile]:
    """Write to a temporary file and rename it on success, so that failed or retried tasks are safe."""
    file_system, path = locate(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = posixpath.join(parent_dir, f".{uuid.uuid4().hex}.partial")
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)
