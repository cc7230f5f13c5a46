"""Parse and format the ``source: entry entry ...`` lines of link dumps.

A line is split on colons, and the first two fields are trimmed. The first must be an integer,
the second one or more integers separated by single spaces. Additional fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trim all characters from U+0000 through U+0020 (space).
TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def _get_field(line: Column, index: int) -> Column:
    return F.btrim(F.get(F.split(line, ":", 3), index), F.lit(TRIM_CHARS))


def parse_source_id(line: Column) -> Column:
    """Parse the source id, returning null if it is not a 64-bit integer."""
    # A cast alone would also accept forms such as "1.0".
    field = _get_field(line, 0)
    return F.when(~field.rlike("[^0-9+-]"), field.try_cast("bigint"))


def parse_entries(line: Column) -> Column:
    """Parse the entries in input order. An invalid list yields null or an array containing null."""
    field = _get_field(line, 1)
    return F.when(
        ~field.rlike("[^0-9 +-]"), F.split(field, " ").try_cast("array<bigint>")
    )


def malformed_reason(line: Column, source: Column, entries: Column) -> Column:
    """Return a line's first validation error given its parsed fields, or null if it is valid."""
    return (
        F.when(source.isNotNull() & F.forall(entries, F.isnotnull), F.lit(None))
        .when(F.btrim(line, F.lit(TRIM_CHARS)) == "", "blank")
        .when(~line.contains(":"), "no_colon")
        .when(source.isNull(), "bad_source")
        .when(_get_field(line, 1) == "", "empty_list")
        .otherwise("bad_destination")
    )


def format_link_line(source: Column, entries: Column) -> Column:
    """Format a source and its entries as a line, returning null if either is null."""
    return F.concat(
        source.cast("string"),
        F.lit(": "),
        F.array_join(entries.cast("array<string>"), " "),
    )
