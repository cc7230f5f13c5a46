"""Write pages as WARC records, deduplicating identical payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.documents import text_or_empty
from linkloom.llm.warc_files import RECORD_TERMINATOR
from linkloom.operators.skew import SkewProfile
from linkloom.runtime import scratch_table

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Translation table from radix-32 digits to the Base32 alphabet (RFC 4648).
_RADIX_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per ``(page_id, url, html)`` row into a new ``folder``.

    Each file is one gzip stream; :func:`linkloom.llm.warc.normalise_archives` makes it seekable.
    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes the
    ``response`` and the others become ``revisit`` records. Rows tied for the largest ID are all
    responses, and a null ID sorts lowest.

    A null URL is written as ``about:blank``. Payloads are never truncated, other columns are
    ignored, and empty input produces an archive with no records. Record IDs are derived from the
    page ID, URL and payload, so exact duplicate rows share an ID.
    """
    records = _with_revisit_targets(pages, min_revisit_bytes).select(
        _format_record(captured_at)
    )
    # These files are later recompressed per record, so a higher compression level would be wasted.
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep=RECORD_TERMINATOR.decode())


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``: the ID and URL of the page a revisit refers to, or null for responses."""
    payloads = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        text_or_empty("html").alias("payload"),
        F.sha1(text_or_empty("html")).alias("digest"),
    )
    digest_groups = (
        payloads.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
    )
    duplicates = scratch_table(digest_groups.filter(F.col("copies") > 1), "payloads")
    skew = SkewProfile.from_loads(duplicates, "digest", "copies")
    joined = skew.join(payloads, duplicates, "digest", "left")
    is_original = F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return joined.withColumn("original", F.when(~is_original, F.col("original")))


def _format_record(captured_at: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    payload = F.when(is_revisit, "").otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.struct("page_id", "url")),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _escape_url(F.col("url")),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), _hex_to_base32(F.col("digest"))
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        "WARC-Refers-To-Target-URI": _escape_url(F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("original.page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length(payload),
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header, payload)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _escape_url(url: Column) -> Column:
    """Percent-encode the characters that would break a header line."""
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def _record_id(page: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same IDs."""
    name = F.concat_ws(" ", page["page_id"].cast("string"), page["url"], "digest")
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to Base32, ten digits at a time."""
    parts = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.translate(F.concat(*parts), _RADIX_32, _BASE_32)
