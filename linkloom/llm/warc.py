"""Make gzipped WARC files seekable and read their records in parallel.

A file compressed as a single gzip stream is not splittable: one task must read it from the start.
Storing each record as its own gzip member and indexing its offset lets any task read any record.

Tasks open files through Arrow, so the files must be on a filesystem it supports: a shared mount,
HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linkloom.llm.warc_files import (
    RECORD_TERMINATOR,
    read_next_record_header,
    open_file,
    publish_file,
    read_header,
    read_chunks,
)
from linkloom.runtime import scratch_table
from linkloom.sources.files import make_folder, require_paths_absent

INDEX_SUFFIX = ".idx"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BYTES_PER_TASK = 64 << 20
_BYTES_PER_BATCH = 8 << 20

_INDEX_SCHEMA = (
    "offset bigint, length bigint, record_id string, record_type string, url string"
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def normalise_archives(
    spark: SparkSession, source: str, folder: str, compression_level: int = 6
) -> DataFrame:
    """Recompress the WARC files in ``source`` into a new ``folder``, one gzip member per record.

    Each file is decompressed in a single streaming pass, preserving record bytes and order. Each
    archive gets a sidecar index with one JSON line per record. An empty file produces an empty
    archive; a corrupt file fails the job with an error naming it. Returns ``source``, ``archive``,
    ``records`` and ``bytes`` per file. Task retries are idempotent: they write the same bytes to
    the same file names.
    """
    require_paths_absent(spark, folder)
    output_folder = make_folder(spark, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                _normalise_file(path, output_folder, compression_level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(summaries, _SUMMARY_SCHEMA)

    files = spark.read.format("binaryFile").load(source).select("path")
    return scratch_table(
        files.mapInArrow(normalise_partition, from_arrow_schema(_SUMMARY_SCHEMA)),
        "archives",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(offset, length, record_id, record_type, url, archive)`` per record in a folder."""
    index = spark.read.json(
        folder, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return index.withColumn("archive", F.left(path, F.length(path) - len(INDEX_SUFFIX)))


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records for any subset of :func:`read_index` rows, optionally with ``payload``.

    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) are computed from the bytes read, and a
    digest that does not match the header fails the job. Revisit records store no payload, so both
    values come from their headers. ``page_id`` and ``refers_to`` are null in third-party archives.
    """
    locations = scratch_table(index.select("archive", "offset", "length"), "index")
    min_partitions = math.ceil(
        (locations.agg(F.sum("length")).first()[0] or 0) / _BYTES_PER_TASK
    )
    num_partitions = max(
        min_partitions, index.sparkSession.sparkContext.defaultParallelism
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        return _to_record_batches(_fetch_records(rows, payloads))

    partitioned = locations.repartitionByRange(num_partitions, "archive", "offset")
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _normalise_file(source: str, folder: str, compression_level: int) -> dict:
    stem = source.rpartition("/")[2].partition(".")[0]
    name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}.warc.gz"
    record_count = offset = 0
    try:
        # The index is published last, so it never references a missing archive.
        with (
            open_file(source) as compressed,
            publish_file(folder, name + INDEX_SUFFIX) as index,
            publish_file(folder, name) as archive,
        ):
            stream = io.BufferedReader(
                gzip.GzipFile(fileobj=compressed, mode="rb"), 1 << 20
            )
            while record := read_next_record_header(stream):
                header, fields = record
                block = read_chunks(stream, int(fields["content-length"]))
                length = _write_gzip_member(
                    archive,
                    chain([header], block, [RECORD_TERMINATOR]),
                    compression_level,
                )
                entry = {
                    "offset": offset,
                    "length": length,
                    **_extract_index_fields(fields),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                record_count, offset = record_count + 1, offset + length
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(
            f"{source} is damaged after {record_count} records: {error}"
        ) from error
    return {
        "source": source,
        "archive": f"{folder}/{name}",
        "records": record_count,
        "bytes": offset,
    }


def _write_gzip_member(
    sink: pa.NativeFile, chunks: Iterable[bytes], compression_level: int
) -> int:
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    bytes_written = sum(sink.write(compressor.compress(chunk)) for chunk in chunks)
    return bytes_written + sink.write(compressor.flush())


def _extract_index_fields(fields: dict[str, str]) -> dict:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
    }


def _fetch_records(locations: Iterable[dict], payloads: bool) -> Iterator[dict]:
    for archive, archive_locations in groupby(locations, itemgetter("archive")):
        with open_file(archive) as file:
            for location in archive_locations:
                member = file.get_stream(location["offset"], location["length"])
                stream = io.BufferedReader(gzip.GzipFile(fileobj=member, mode="rb"))
                yield location | _parse_record(stream, payloads)


def _parse_record(stream: BinaryIO, payloads: bool) -> dict:
    _, fields = read_next_record_header(stream)
    size = int(fields["content-length"])
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        header, http_fields = read_header(stream, size)
        size -= len(header)
    sha1, payload_chunks = hashlib.sha1(), []
    for chunk in read_chunks(stream, size):
        sha1.update(chunk)
        if payloads:
            payload_chunks.append(chunk)
    digest = base64.b32encode(sha1.digest()).decode()
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if is_revisit := fields.get("warc-type") == "revisit":
        size = _parse_optional_int(http_fields.get("content-length"))
        digest = declared_digest or None
    elif algorithm == "SHA1" and declared_digest not in (
        digest,
        sha1.hexdigest().upper(),
    ):
        raise ValueError(
            f"the payload of {fields.get('warc-record-id')} does not match its digest"
        )
    return _extract_index_fields(fields) | {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": b"".join(payload_chunks) if payloads and not is_revisit else None,
    }


def _parse_optional_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += record["length"] + len(record["payload"] or b"")
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
