"""Match and normalize page titles."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_ANCHORS = (r"\A(?:", r")\z")


def _java_regex_matches(pattern: Column, text: Column) -> Column:
    """Call Java's ``Pattern.matches``, which recompiles per row; null for an invalid pattern."""
    match_result = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("matches"), pattern, text
    )
    return match_result.cast("boolean")


def classify_pattern(pattern: Column) -> Column:
    """Classify a Java regex by how it can be matched: ``anchored``, ``open`` or ``invalid``.

    An open pattern ends inside a quoted section or comment, which would consume a closing anchor.
    """
    anchored_pattern = F.concat(F.lit(_ANCHORS[0]), pattern, F.lit(_ANCHORS[1]))
    return (
        F.when(_java_regex_matches(pattern, F.lit("")).isNull(), "invalid")
        .when(_java_regex_matches(anchored_pattern, F.lit("")).isNull(), "open")
        .otherwise("anchored")
    )


def is_full_match(title: Column, pattern: str, pattern_type: str) -> Column:
    """Check if ``title`` fully matches ``pattern``, given its :func:`classify_pattern` result."""
    if pattern_type == "anchored":
        return title.rlike(pattern.join(_ANCHORS))
    if pattern_type == "open":
        return title.isNotNull() & _java_regex_matches(F.lit(pattern), title)
    return F.lit(False)


def find_keywords(title: Column, keywords: Sequence[str]) -> Column:
    """Return an array of the ``keywords`` found in ``title`` as literal, case-sensitive substrings."""
    return F.array_compact(
        F.array(*[F.when(title.contains(keyword), keyword) for keyword in keywords])
    )


def title_key(title: Column) -> Column:
    """Normalize a title to its canonical key: NFC, lowercase, words joined by single underscores."""

    @F.pandas_udf("string")
    def normalize_nfc(titles: pd.Series) -> pd.Series:
        return titles.str.normalize("NFC")

    # Spark has no Unicode normalization. ASCII titles do not need it and are not sent to Python.
    nfc_title = normalize_nfc(F.when(title.rlike(r"[^\x00-\x7F]"), title))
    normalized_title = F.regexp_replace(
        F.lower(F.coalesce(nfc_title, title)), "[ _]+", "_"
    )
    return F.btrim(normalized_title, F.lit("_"))
