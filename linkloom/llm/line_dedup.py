"""Deduplicate runs of lines across a corpus by winnowing line hashes.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum hash of every window as a
fingerprint. Here a window is the shortest qualifying run (see :class:`RunThreshold`) that starts at
a line, so two copies of a qualifying run always share a fingerprint. Positions with a shared
fingerprint are extended in both directions, and each extension is compared only with its earliest
occurrence. There is no pairwise comparison of positions, so a line that appears in a third of all
documents costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import (
    array_sum,
    covered_positions,
    index_range,
    let,
    positions_to_spans,
    span,
)
from linkloom.llm.bloom import with_bloom_match
from linkloom.llm.documents import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    count_matches,
    document_key,
    packed,
    unpack_rows,
    text_or_empty,
)
from linkloom.operators.skew import SkewProfile
from linkloom.runtime import scratch_table


@dataclass(frozen=True)
class RunThreshold:
    """A run qualifies for removal if it has at least ``lines`` lines or ``words`` words."""

    lines: int = 3
    words: int = 50

    def __post_init__(self) -> None:
        if self.lines < 1 or self.words < 1:
            raise ValueError("a run needs at least one line and one word")

    @property
    def reach(self) -> int:
        """Maximum lines compared at once: enough for a run to qualify and for two to overlap."""
        return max(self.lines, 2)

    def starting_at(self, lines: Column, start: Column) -> Column:
        """Return the qualifying runs from ``start`` of up to :attr:`reach` lines, shortest first."""
        end_indices = F.sequence(start, F.least(start + self.reach, F.size(lines)) - 1)
        runs = F.transform(
            end_indices,
            lambda end: F.transform(F.sequence(start, end), lambda i: lines[i]),
        )
        return F.filter(
            runs,
            lambda run: (F.size(run) >= self.lines)
            | (array_sum(run["words"]) >= self.words),
        )


def find_repeated_runs(
    documents: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return ``doc``, ``removed`` and ``origins`` for each document that repeats a qualifying run.

    ``removed`` holds the 0-based numbers of the repeated lines, and ``origins`` the ids of the
    documents where they first occurred.
    """
    lines = scratch_table(documents.select(document_key(), _hashed_lines()), "lines")
    fingerprints = _winnow(lines, threshold)
    matches = _filter_duplicate_keys(fingerprints, ["fingerprint"])
    anchors = matches.groupBy("doc").agg(F.collect_set("index").alias("anchors"))
    runs = scratch_table(_extend_anchors(lines.join(anchors, "doc"), threshold), "runs")
    position = F.struct("doc", "span")
    duplicate_runs = _filter_duplicate_keys(
        runs, ["run_hash", "words"], F.min(position).alias("earliest")
    )
    later_occurrences = duplicate_runs.filter(position > F.col("earliest"))
    return later_occurrences.groupBy("doc").agg(
        covered_positions(F.collect_set("span")).alias("removed"),
        F.sort_array(F.collect_set("earliest.doc.doc_id")).alias("origins"),
    )


def remove_repeated_runs(
    documents: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove from ``text`` every qualifying run of lines that occurred earlier in any document.

    Occurrences are ordered by ``doc_id``, then text hash, then line number. Lines are trimmed before
    comparison, and blank lines do not break a run. The first occurrence of every line is kept.
    Texts without repeats, including nulls, are unchanged. Exact duplicate rows count as one
    document, not as copies of each other.

    Adds ``n_removed_lines``, ``removed_runs`` (0-based line spans, end exclusive) and
    ``origin_doc_ids``, replacing existing columns with those names. Every row is returned regardless
    of length, and empty input gives empty output. A null id sorts first and is not listed as an
    origin.
    """
    removed = F.coalesce("removed", F.array())
    return unpack_rows(
        _with_repeated_runs(documents, threshold),
        text=_remaining_text(),
        n_removed_lines=F.size(removed).cast("long"),
        removed_runs=positions_to_spans(removed),
        origin_doc_ids=F.coalesce("origins", F.array()),
    )


def drop_repeated_runs(
    documents: DataFrame,
    threshold: RunThreshold = RunThreshold(),
    drop_percent: int = 100,
) -> DataFrame:
    """Remove runs as in :func:`remove_repeated_runs`, and drop rows that are mostly duplicated.

    No report columns are added. A row is dropped if it loses at least ``drop_percent`` percent of
    its words. Otherwise the few edited lines left of a near-duplicate would no longer resemble the
    original, and downstream deduplication would miss them.
    """
    remaining_array = F.array(F.struct(_remaining_text().alias("remaining")))
    # Use a generator so that the filter below does not recompute each text.
    rows = _with_repeated_runs(documents, threshold).select(
        "row", "removed", F.inline(remaining_array)
    )
    words_before, words_after = (
        count_matches(F.col(name), WORD_PATTERN) for name in ("row.text", "remaining")
    )
    has_enough_words = 100 * words_after > (100 - drop_percent) * words_before
    retained_rows = rows.filter(F.col("removed").isNull() | has_enough_words)
    return unpack_rows(retained_rows, text=F.col("remaining"))


def _with_repeated_runs(documents: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Left-join packed rows to their repeated runs, shuffling only the Bloom filter matches."""
    repeats = scratch_table(find_repeated_runs(documents, threshold), "repeats")
    rows = with_bloom_match(packed(documents), repeats, F.xxhash64("doc"))
    # Use a shuffle hash join: repeats grow with the corpus, so they must not be broadcast, and
    # the texts do not need sorting.
    candidates = rows.filter("maybe").join(repeats.hint("shuffle_hash"), "doc", "left")
    return candidates.unionByName(rows.filter("NOT maybe"), allowMissingColumns=True)


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(index_range(F.size(lines)), "removed")
        return F.array_join(
            F.transform(line_numbers, lambda number: lines[number]), "\n"
        )

    text = F.col("row.text")
    return F.when(F.col("removed").isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _hashed_lines() -> Column:
    """Hash the non-blank ``lines``, with their ``index`` among those and original ``number``."""
    numbered_lines = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line, number: F.struct(
            F.btrim(line, F.lit(WHITESPACE_CHARS)).alias("content"),
            number.alias("number"),
        ),
    )
    return F.transform(
        F.filter(numbered_lines, lambda line: line["content"] != ""),
        lambda line, index: F.struct(
            F.xxhash64(line["content"]).alias("hash"),
            index.alias("index"),
            line["number"].alias("number"),
            count_matches(line["content"], WORD_PATTERN).alias("words"),
        ),
    ).alias("lines")


def _winnow(df: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return ``(doc, fingerprint, index)`` for the leftmost minimum hash of every window."""
    lines = F.col("lines")
    min_indices = F.transform(
        index_range(F.size(lines)),
        lambda start: F.array_min(F.get(threshold.starting_at(lines, start), 0))[
            "index"
        ],
    )
    fingerprints = F.transform(
        F.array_distinct(F.array_compact(min_indices)),
        lambda index: F.struct(
            lines[index]["hash"].alias("fingerprint"), index.alias("index")
        ),
    )
    return df.select("doc", F.inline(fingerprints))


def _extend_anchors(anchored_docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Extend each anchor backwards and forwards into the qualifying runs around it.

    These runs need at most ``threshold.reach`` lines. A longer repeat has an anchor in each of its
    windows, and the overlapping extensions cover all of it.
    """
    start_ranges = F.transform(
        "anchors",
        lambda anchor: F.sequence(
            F.greatest(anchor - (threshold.reach - 1), F.lit(0)), anchor
        ),
    )
    starts = F.array_distinct(F.flatten(start_ranges))
    runs = F.flatten(
        F.transform(starts, lambda start: threshold.starting_at(F.col("lines"), start))
    )
    line_numbers = F.col("run.number")
    return anchored_docs.select("doc", F.explode(runs).alias("run")).select(
        "doc",
        F.xxhash64("run.hash").alias("run_hash"),
        array_sum(F.col("run.words")).alias("words"),
        span(line_numbers[0], F.array_max(line_numbers) + 1).alias("span"),
    )


def _filter_duplicate_keys(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Return the rows whose ``keys`` occur more than once, with ``aggregates`` for each group."""
    groups = df.groupBy(*keys).agg(F.count("*").alias("occurrences"), *aggregates)
    duplicate_keys = scratch_table(groups.filter(F.col("occurrences") > 1), "shared")
    return SkewProfile.from_loads(duplicate_keys, keys[0], "occurrences").join(
        df, duplicate_keys, keys
    )
