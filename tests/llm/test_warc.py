"""Test writing, normalising and reading WARC archives. All corrupt files are synthetic."""

import gzip
import zlib

import pytest
from pyspark.errors import PySparkException

from linkloom.llm import queries
from linkloom.llm.warc import normalise_archives, read_index, read_records
from linkloom.llm.warc_writer import write_archives
from tests.llm import brute_force
from tests.llm.support import SCHEMAS, generate_text, records, read_corpus_table
from tests.support import create_df

NESTED_WARC_PAYLOAD = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"


def record(block: bytes, *fields: str) -> bytes:
    header_lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        *fields,
        f"content-length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def run_normalisation(spark, tmp_path, files):
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    output_dir = str(tmp_path / "out 100%+")
    return normalise_archives(spark, str(tmp_path / "in"), output_dir), read_index(
        spark, output_dir
    )


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_round_trip_preserves_pages(spark, tmp_path, min_bytes):
    contents = ["same"] * 40 + [
        None,
        "",
        NESTED_WARC_PAYLOAD,
        generate_text(1, 300_000),
    ]
    pages = [(n, f"http://example.org/{n}", html) for n, html in enumerate(contents)]
    pages += [
        (None, None, "same"),
        (-5, "http://example.org/a b\r\nX: y", "odd"),
        pages[39],
    ]
    streams_dir = str(tmp_path / "streams")
    archives_dir = str(tmp_path / "archives")
    write_archives(
        create_df(spark, pages, SCHEMAS["pages"]),
        streams_dir,
        min_revisit_bytes=min_bytes,
    )
    normalise_archives(spark, streams_dir, archives_dir)
    rows = records(read_records(read_index(spark, archives_dir)), "page_id")
    pages.sort(key=lambda page: (page[0] is not None, page[0]))
    for row, (page_id, _, html) in zip(rows, pages, strict=True):
        payload = (html or "").encode()
        canonical_id = {b"same": 39, b"": page_id if min_bytes else 41}.get(
            payload, page_id
        )
        response_fields = ("response", None, payload)
        expected = (
            response_fields
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        assert (row["record_type"], row["refers_to"], row["payload"]) == expected
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == brute_force.payload_digest(payload)
    assert rows[0]["url"] == "about:blank"
    assert len({row["record_id"] for row in rows}) == len(set(pages)) < len(pages)
    assert rows[1]["url"] == "http://example.org/a%20b%0D%0AX:%20y"


def test_each_record_is_one_gzip_member_at_indexed_offset(spark, tmp_path):
    blocks = [bytes(range(256)) * 9000, b"", NESTED_WARC_PAYLOAD.encode()]
    warc_bytes = b"".join(map(record, blocks))
    # The boundary between the input's gzip members falls in the middle of a record.
    files = {
        "a.warc.gz": gzip.compress(warc_bytes[:999]) + gzip.compress(warc_bytes[999:])
    }
    summary_df, index_df = run_normalisation(
        spark, tmp_path, files | {"b.warc.gz": gzip.compress(b"")}
    )
    assert [row["records"] for row in records(summary_df, "source")] == [3, 0]
    archive = next(tmp_path.glob("out*/a-*.warc.gz")).read_bytes()
    assert gzip.decompress(archive) == warc_bytes
    for entry, block in zip(records(index_df, "offset"), blocks, strict=True):
        member = archive[entry["offset"] : entry["offset"] + entry["length"]]
        assert zlib.decompress(member, wbits=31) == record(block)
    rows_after_first = records(read_records(index_df.filter("offset > 0")), "offset")
    assert [row["payload"] for row in rows_after_first] == blocks[1:]
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out 100%+"))


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(record(b"x" * 99)[:-20]),
        gzip.compress(record(b"x"))[:-9],
        gzip.compress(b"?"),
    ],
    ids=["short record", "short stream", "no record"],
)
def test_corrupt_file_raises_with_filename_and_writes_no_output(
    spark, tmp_path, content
):
    with pytest.raises(PySparkException, match="bad.warc.gz is damaged"):
        run_normalisation(spark, tmp_path, {"bad.warc.gz": content})
    assert not list(tmp_path.glob("out*/bad*"))


def test_payload_digest_mismatch_raises(spark, tmp_path):
    tampered_record = record(
        b"changed", f"WARC-Payload-Digest: sha1:{brute_force.payload_digest(b'true')}"
    )
    _, index_df = run_normalisation(
        spark, tmp_path, {"a.warc.gz": gzip.compress(tampered_record)}
    )
    with pytest.raises(PySparkException, match="does not match its digest"):
        read_records(index_df).collect()


def test_query_returns_record_metadata_for_every_page(spark, sample_dir):
    pages = read_corpus_table(sample_dir, "pages")
    latest_id_by_html = {page["html"]: page["page_id"] for page in pages}
    rows = records(queries.warc_round_trip(spark, sample_dir), "page_id")
    for row, page in zip(rows, pages, strict=True):
        payload = page["html"].encode()
        canonical_id = latest_id_by_html[page["html"]]
        type_and_reference = (
            ("response", None)
            if canonical_id == page["page_id"]
            else ("revisit", canonical_id)
        )
        expected = (
            page["page_id"],
            len(payload),
            brute_force.payload_digest(payload),
            *type_and_reference,
        )
        assert tuple(row.values())[:5] == expected
