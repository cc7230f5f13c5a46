"""Line-level cleaning: remove non-prose lines, then accept or reject by the fraction removed.

Everything here is a row-level column expression, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import array_sum, ngram_hashes, let
from linkloom.llm.documents import (
    WORD_PATTERN,
    count_matches,
    split_words,
    text_or_empty,
    with_struct_fields,
)

RULE_NAMES = ("navigation", "boilerplate", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]?(?!\S)|[。！？]"""
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&<>=~^]{2,}"
_MENU_SEPARATOR_PATTERN = r"[|¦]| [>»›·•/] "
_REPEATED_WORD_PATTERN = r"(?<!\S)(\S++)(?: \1){3}(?!\S)"
_NON_ALNUM_PATTERN = r"[^\p{L}\p{N}]*"

# Common English link and button labels.
MENU_LABEL_PATTERNS = (
    r"home|menu|search|about( us)?|contact( us)?|(log|sign) ?(in|out|up)|register|share",
    r"(next|previous)( page)?|back to top|read more|skip to (main )?content|page \d+ of \d+",
)

# Common English phrases in legal notices, consent banners and placeholder text.
BOILERPLATE_PATTERNS = (
    r"all rights reserved|©|copyright (\(c\)|\d{4})|licen[sc]ed under|spdx-license-identifier",
    r"(privacy|cookie) policy|terms of (use|service)|uses? cookies|enable javascript",
    r"subscribe to our|lorem ipsum",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds and patterns for removing lines. Rates are relative to the line's word count.

    - ``navigation``: the line is only one of the ``menu_labels``, or has multiple separators at a
      rate above ``separator_rate``.
    - ``boilerplate``: it matches one of the ``notices`` and has at most ``notice_words`` words, or
      more than ``filler_rate`` of its words are in runs of four identical words.
    - ``punctuation``: it has no sentence terminator, or runs such as ``!!`` exceed ``loud_rate``.

    Labels and notices are case-insensitive Java regexes. Extend them for other languages.
    """

    separator_rate: float = 0.15
    notice_words: int = 30
    filler_rate: float = 0.4
    loud_rate: float = 0.3
    menu_labels: tuple[str, ...] = MENU_LABEL_PATTERNS
    notices: tuple[str, ...] = BOILERPLATE_PATTERNS

    def failure(self, line: Column, word_count: Column) -> Column:
        """Return the name of the first rule that ``line`` fails, or null if it is valid or blank."""
        separator_count = count_matches(line, _MENU_SEPARATOR_PATTERN)
        is_menu = separator_count > F.greatest(
            word_count * self.separator_rate, F.lit(1)
        )
        is_short = word_count <= self.notice_words
        is_filler = (
            4 * count_matches(line, _REPEATED_WORD_PATTERN)
            > word_count * self.filler_rate
        )
        has_excess_punctuation = (
            count_matches(line, _PUNCTUATION_RUN_PATTERN) > word_count * self.loud_rate
        )
        is_label = line.rlike(
            f"^{_NON_ALNUM_PATTERN}{_build_alternation(self.menu_labels)}{_NON_ALNUM_PATTERN}$"
        )
        return (
            F.when(word_count == 0, None)
            .when(is_menu | (is_short & is_label), "navigation")
            .when(
                (is_short & line.rlike(_build_alternation(self.notices))) | is_filler,
                "boilerplate",
            )
            .when(
                ~line.rlike(_SENTENCE_END_PATTERN) | has_excess_punctuation,
                "punctuation",
            )
        )


def _build_alternation(patterns: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(patterns) or '(?!)'})"


def clean_lines(
    documents: DataFrame, rules: LineRules = LineRules(), max_lost_share: float = 0.5
) -> DataFrame:
    """Remove lines that fail ``rules`` and mark documents that lose too much text as rejected.

    Adds ``clean_text``, ``n_<rule>_lines`` for each rule, ``lost_share`` (the fraction of
    characters removed, counting only lines with a word) and ``accepted``. ``max_lost_share`` is
    inclusive. A null, empty or blank text has ``lost_share`` 1. Each row, including duplicates, is
    evaluated independently and in full, so empty input gives empty output. Other columns pass
    through unless an output column has the same name.
    """

    def evaluate_line(line: Column) -> Column:
        return let(
            count_matches(line, WORD_PATTERN),
            lambda word_count: F.struct(
                line.alias("line"),
                F.when(word_count > 0, F.length(line)).otherwise(0).alias("chars"),
                rules.failure(line, word_count).alias("failure"),
            ),
        )

    def summarize(lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            count = F.size(F.filter(lines, lambda line: line["failure"] == rule))
            return count.cast("long").alias(f"n_{rule}_lines")

        valid_lines = F.filter(lines, lambda line: line["failure"].isNull())
        total_chars = array_sum(lines["chars"])
        lost_share = F.try_divide(
            total_chars - array_sum(valid_lines["chars"]), total_chars
        )
        return F.struct(
            F.array_join(valid_lines["line"], "\n").alias("clean_text"),
            *map(count_failures, RULE_NAMES),
            F.coalesce(lost_share, F.lit(1.0)).alias("lost_share"),
        )

    evaluated_lines = F.transform(F.split(text_or_empty(), "\n"), evaluate_line)
    cleaned = with_struct_fields(documents, let(evaluated_lines, summarize))
    return cleaned.withColumn("accepted", F.col("lost_share") <= max_lost_share)


def with_text_metrics(documents: DataFrame, window: int = 8) -> DataFrame:
    """Add metrics computed on the raw text, all zero for a null or empty text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that duplicate an earlier line) and ``n_repeat_words`` (words
    in any n-gram of ``window`` words that occurs more than once, compared by 64-bit hash).
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches(text, _SYMBOL_PATTERN),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(
                ngram_hashes(words, window), lambda h: _count_repeated_words(h, window)
            ),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    return with_struct_fields(documents, let(split_words(text), compute_metrics))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(hashes: Column, window: int) -> Column:
    """Count the words covered by repeated n-grams. Sorting by hash makes duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(window)),
            )
        )

    ngrams = F.transform(
        hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    starts = let(F.sort_array(ngrams), find_duplicate_starts)
    return F.when(
        _count_duplicates(hashes) > 0, let(starts, count_covered_words)
    ).otherwise(0)
