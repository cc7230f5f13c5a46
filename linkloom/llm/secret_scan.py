"""Detect credentials in text using fixed regex patterns and formats learned from labelled examples.

The patterns match secrets with an explicit marker, such as ``token = ...``. Those matches can serve
as the labelled examples, so that the same formats are also detected where there is no marker.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from linkloom.functions.numbers import deterministic_uniform
from linkloom.llm.credential_formats import SEPARATOR_BYTE, NON_SECRET_KIND, FormatModel
from linkloom.llm.documents import text_or_empty
from linkloom.operators.ordering import top_n_per_group
from linkloom.operators.skew import SkewProfile
from linkloom.runtime import scratch_table

# (kind, regex, minimum secret length). The secret is the regex's last capture group.
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)

# The kind assigned to spans detected by an inferred format.
INFERRED_KIND = "inferred"

# Tokens used as negative examples. Shorter tokens are treated as words and numbers anyway.
_NON_SECRET_PATTERN = (
    NON_SECRET_KIND,
    r"([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2})",
    0,
)

_BYTES_PER_BATCH = 1 << 20

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "format": pa.string(),
            "log_odds": pa.float64(),
            "lead": pa.int64(),
        }
    )
)
_EXAMPLES_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    format: str | None = None
    log_odds: float | None = None
    lead: int = 0


def extract_labelled_tokens(documents: DataFrame) -> DataFrame:
    """Return ``(kind, value)`` for :data:`SECRET_PATTERNS` matches and long non-secret tokens."""

    @F.arrow_udf(from_arrow_type(_EXAMPLES_TYPE))
    def tokens_udf(texts: pa.Array) -> pa.Array:
        tokens = [
            list({(span.kind, text[span.start : span.end].decode()) for span in spans})
            for text, spans in _find_pattern_matches(texts, _NON_SECRET_PATTERN)
        ]
        return pa.array(tokens, _EXAMPLES_TYPE)

    return documents.select(F.inline(tokens_udf(text_or_empty())))


def learn_formats(
    examples: DataFrame,
    known: Mapping[str, Sequence[str]] | None = None,
    per_kind: int = 500,
    chars_per_kind: int = 250_000,
) -> FormatModel:
    """Infer formats from ``(kind, value)`` rows and from the ``known`` values of additional kinds.

    At most ``per_kind`` distinct values per kind are sampled by hash. They are taken shortest first
    until they total ``chars_per_kind`` characters, so formats of any length can be learned, though
    very long ones use fewer examples. Nulls are ignored.
    """
    non_null = examples.select("kind", "value").dropna()
    tokens = scratch_table(
        non_null.distinct().withColumn("draw", deterministic_uniform("value")), "tokens"
    )
    counts = scratch_table(tokens.groupBy("kind").count(), "kinds")
    # Pre-filter with a loose threshold to find each kind's lowest hashes without shuffling all of
    # its rows to one task.
    is_candidate = F.col("draw") * F.col("count") < 2 * per_kind + 20
    candidates = (
        SkewProfile.from_loads(counts, "kind", "count")
        .join(tokens, counts, "kind")
        .where(is_candidate)
    )
    length = F.length("value")
    preceding_chars = (
        F.sum(length).over(Window.partitionBy("kind").orderBy(length, "place")) - length
    )
    sample = top_n_per_group(
        candidates, ["kind"], ["draw", "value"], per_kind
    ).withColumn("spent", preceding_chars)
    values_by_kind = {kind: list(values) for kind, values in (known or {}).items()}
    for row in sample.where(F.col("spent") < chars_per_kind).collect():
        values_by_kind.setdefault(row.kind, []).append(row.value)
    return FormatModel.infer(values_by_kind)


def scan_secrets(
    documents: DataFrame, model: FormatModel, min_log_odds: float = 12.0
) -> DataFrame:
    """Add ``secrets``, the spans detected in each full text, sorted by start.

    Every match of :data:`SECRET_PATTERNS` is a span of that ``kind``. Kinds may overlap, and ties
    follow pattern order. Every other substring between word boundaries is scored, regardless of its
    length or characters. It becomes an ``inferred`` span if its ``log_odds`` of matching a
    ``format`` rather than ordinary text is at least ``min_log_odds``. Overlapping inferred spans
    are resolved leftmost-longest. A null or empty text has no spans. Each row, including
    duplicates, is scanned independently, so empty input gives empty output. Other columns pass
    through, but an existing ``secrets`` is overwritten.

    Offsets are in code points, with ``end`` exclusive. ``start`` points at the secret itself. The
    full match begins ``lead`` code points earlier and includes a prefix such as ``token = ``.
    """

    def scan_batch(
        texts: list[bytes], spans: list[list[_Span]]
    ) -> Iterator[list[_Span]]:
        offsets = list(accumulate((len(text) + 1 for text in texts), initial=0))
        inferred = [[] for _ in texts]
        for start, end, *prediction in model.find(
            SEPARATOR_BYTE.join([*texts, b""]), min_log_odds
        ):
            offset = offsets[row := bisect_right(offsets, start) - 1]
            inferred[row].append(
                _Span(INFERRED_KIND, start - offset, end - offset, *prediction)
            )
        for text, pattern_spans, inferred_spans in zip(texts, spans, inferred):
            yield _to_code_point_offsets(
                text, _add_non_overlapping_spans(text, pattern_spans, inferred_spans)
            )

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def secrets_udf(texts: pa.Array) -> pa.Array:
        batch_ids = pc.binary_length(texts).to_numpy().cumsum() // _BYTES_PER_BATCH
        _, starts, sizes = np.unique(batch_ids, return_index=True, return_counts=True)
        batches = (
            zip(*_find_pattern_matches(texts.slice(*extent)))
            for extent in zip(starts, sizes)
        )
        return pa.array(
            [spans for batch in batches for spans in scan_batch(*batch)], _SPANS_TYPE
        )

    return documents.withColumn("secrets", secrets_udf(text_or_empty()))


def _find_pattern_matches(
    texts: pa.Array, *extra_patterns: tuple
) -> Iterator[tuple[bytes, list[_Span]]]:
    """Yield each UTF-8 text with its secret matches and non-overlapping ``extra_patterns`` matches."""
    matchers = [
        (
            kind,
            re.compile(pattern.encode()),
            min_length,
            pc.match_substring_regex(texts, pattern),
        )
        for kind, pattern, min_length in (*SECRET_PATTERNS, *extra_patterns)
    ]
    for row, scalar in enumerate(texts.cast(pa.large_binary())):
        text = scalar.as_py()
        secret_spans = []
        non_secret_spans = []
        for kind, pattern, min_length, has_match in matchers:
            for match in pattern.finditer(text) if has_match[row].as_py() else ():
                start, end = match.span(pattern.groups)
                if end - start >= min_length:
                    # The prefix before a secret is ASCII, so its byte and code point lengths are equal.
                    span = _Span(kind, start, end, lead=start - match.start())
                    (
                        non_secret_spans if kind == NON_SECRET_KIND else secret_spans
                    ).append(span)
        yield text, _add_non_overlapping_spans(text, secret_spans, non_secret_spans)


def _add_non_overlapping_spans(
    text: bytes, spans: list[_Span], candidates: list[_Span]
) -> list[_Span]:
    """Keep all ``spans``, greedily add non-overlapping ``candidates``, and sort by start."""
    covered, selected = bytearray(len(text)), []
    for i, span in enumerate(spans + candidates):
        if i < len(spans) or covered.find(1, span.start, span.end) < 0:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(span)
    return sorted(selected, key=lambda span: span.start)


def _to_code_point_offsets(text: bytes, spans: list[_Span]) -> list[_Span]:
    byte_offsets = sorted(
        {0, *[offset for span in spans for offset in (span.start, span.end)]}
    )
    segment_lengths = (
        len(text[start:end].decode()) for start, end in pairwise(byte_offsets)
    )
    offset_map = dict(zip(byte_offsets, accumulate(segment_lengths, initial=0)))
    return [
        span._replace(start=offset_map[span.start], end=offset_map[span.end])
        for span in spans
    ]
