"""Streaming, bounded-memory I/O for WARC files (ISO 28500) within a Spark task."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

RECORD_TERMINATOR = b"\r\n\r\n"

_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI as Spark reports it (not percent-encoded) to a filesystem and path."""
    return fs.FileSystem.from_uri(
        quote(uri if ":/" in uri else f"file://{uri}", safe="/:@")
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def publish_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` on success.

    A failed task leaves at most a hidden temporary file, which readers skip.
    """
    filesystem, path = _resolve_uri(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as sink:
        yield sink
    filesystem.move(temp_path, f"{path}/{name}")


def read_header(
    stream: BinaryIO, max_bytes: int = _MAX_HEADER_BYTES
) -> tuple[bytes, dict[str, str]]:
    """Read through the next blank line and return the raw bytes and fields by lowercase name."""
    raw, fields = bytearray(), {}
    while line := stream.readline(min(max_bytes, _MAX_HEADER_BYTES) - len(raw)):
        raw += line
        if not line.strip():
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return bytes(raw), fields


def read_next_record_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Read the next record's header, leaving ``stream`` at its block. Return None at EOF."""
    raw, fields = read_header(stream)
    while raw and not fields:
        raw, fields = read_header(stream)
    if raw and not (
        raw.startswith(b"WARC/") and fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not the start of a WARC record: {raw[:40]!r}")
    return (raw, fields) if raw else None


def read_chunks(stream: BinaryIO, size: int) -> Iterator[bytes]:
    """Yield exactly the next ``size`` bytes in chunks of bounded size."""
    while size:
        chunk = stream.read(min(size, _CHUNK_BYTES))
        if not chunk:
            raise ValueError(f"a record ends {size} bytes early")
        size -= len(chunk)
        yield chunk
