"""Parse and format ``(title,score)`` report lines. Titles are unescaped and may contain commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkloom.functions.numbers import plain_decimal

MISSING_TITLE = "null"
_LINE_PATTERN = r"(?s)\A\((.*),([0-9]+(?:\.[0-9]+)?)\)\z"


def report_line(title: Column, score: Column) -> Column:
    """Format a title and score as a report line."""
    return F.concat(
        F.lit("("),
        F.coalesce(title, F.lit(MISSING_TITLE)),
        F.lit(","),
        plain_decimal(score),
        F.lit(")"),
    )


def line_title(line: Column) -> Column:
    """Extract the raw title up to the last comma, returning null for a malformed line."""
    return F.when(line.rlike(_LINE_PATTERN), F.regexp_extract(line, _LINE_PATTERN, 1))


def line_score(line: Column) -> Column:
    """Extract the score, returning null for a malformed line."""
    return F.regexp_extract(line, _LINE_PATTERN, 2).try_cast("double")
