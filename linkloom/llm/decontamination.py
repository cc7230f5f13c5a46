"""Find benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding window,
so a shared span of window length always yields a shared fingerprint. Each hit is then extended to
its candidate benchmark windows, which are verified word for word. The result is exact.

Fingerprints are prefiltered with a Bloom filter of the benchmark's fingerprints before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import (
    covered_positions,
    ngram_hashes,
    index_range,
    positions_to_spans,
    span,
)
from linkloom.llm.bloom import with_bloom_match
from linkloom.llm.documents import (
    count_matches,
    document_key,
    packed,
    split_words,
    unpack_rows,
    text_or_empty,
)
from linkloom.operators.skew import salted_join_by_counts
from linkloom.runtime import scratch_table

# ASCII alphanumerics and all non-ASCII characters. Explicit character ranges are ten times slower.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return ``doc``, ``hit`` (matched word positions) and ``item_ids`` per contaminated document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item matches on any ``window``
    consecutive words, or in full if it is shorter. ASCII case and punctuation are ignored.
    ``gram`` is the number of words per hash and affects only performance.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    windows = scratch_table(
        _build_benchmark_windows(benchmark, window, gram), "benchmark"
    )
    tiers = [row.tier for row in windows.select("tier").distinct().collect()] or [
        window
    ]
    tokenized = documents.select(document_key(), _lowercase_words().alias("words"))
    fingerprints = with_bloom_match(
        _winnow(tokenized, sorted(tiers), gram), windows, F.col("fingerprint")
    )
    hits = _with_match_context(fingerprints.filter("maybe"), window)
    matches = scratch_table(
        _extend_matches(scratch_table(hits, "hits"), windows), "passages"
    )
    matched_items = salted_join_by_counts(
        matches.select("doc", "passage").distinct(),
        windows.select("passage", "item_id"),
        "passage",
    )
    return (
        matches.unionByName(matched_items, allowMissingColumns=True)
        .groupBy("doc")
        .agg(
            covered_positions(F.collect_set("span")).alias("hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def report_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each input row.

    ``spans`` are the maximal runs of matched words, 0-based and end exclusive. Null and empty
    texts have no words in either input, and an empty benchmark matches nothing. Duplicate items
    count once. An item with a null id still matches but is omitted from ``item_ids``. Rows with
    null or duplicate ids each get a result, other columns are ignored, and empty input gives empty
    output. Texts are never truncated; see :func:`find_contamination`.
    """
    contaminated = scratch_table(
        find_contamination(documents, benchmark, window, gram), "leaks"
    )
    word_counts = documents.select(
        document_key(), count_matches(text_or_empty(), WORD_PATTERN).alias("n_words")
    )
    hit_positions = F.coalesce("hit", F.array())
    return word_counts.join(contaminated, "doc", "left").select(
        "doc.doc_id",
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        positions_to_spans(hit_positions).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return the rows for which :func:`report_contamination` finds no match, unchanged.

    Contamination is rare, so only the texts flagged by a Bloom filter are shuffled.
    """
    contaminated = scratch_table(
        find_contamination(documents, benchmark, window, gram).select("doc"), "leaks"
    )
    rows = with_bloom_match(packed(documents), contaminated, F.col("doc.text_hash"))
    # Avoid an anti join: the optimizer would push it below the filter and shuffle every text.
    flags = contaminated.withColumn("leaked", F.lit(True)).hint("shuffle_hash")
    false_positives = (
        rows.filter("maybe")
        .join(flags, "doc", "left")
        .filter("leaked IS NULL")
        .drop("leaked")
    )
    return unpack_rows(rows.filter("NOT maybe").unionByName(false_positives))


def _lowercase_words() -> Column:
    return split_words(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase), WORD_PATTERN
    )


def _get_length_tiers(window: int) -> list[int]:
    """Return the match lengths that winnowing may need to guarantee, in descending order.

    Items shorter than a window need a lower guarantee threshold. They are bucketed by power of two,
    so documents are winnowed only a few times, and just once if there are no short items.
    """
    return sorted(
        {window, *(1 << power for power in range(window.bit_length()))}, reverse=True
    )


def _winnow(df: DataFrame, tiers: Sequence[int], gram: int) -> DataFrame:
    """Explode into one row per ``tier`` and selected ``fingerprint``, with its word ``position``.

    Each window selects its rightmost minimum hash. A row is emitted only when the selection
    changes: the hash has just entered the window, or a smaller one has just left it. ``start`` is
    the index of the window's first word.
    """
    words = F.col("words")
    grams = F.col("grams")
    tier = F.col("tier")
    start = F.col("start")
    tier_hashes = [
        F.struct(
            F.lit(size).alias("tier"),
            ngram_hashes(words, min(gram, size)).alias("grams"),
        )
        for size in tiers
    ]
    hashed = df.select("*", F.inline(F.array(*tier_hashes)))
    windowed = hashed.select(
        "*", F.explode(index_range(F.size(words) - tier + 1)).alias("start")
    )
    last = start + F.greatest(tier - gram, F.lit(0))
    min_hash = F.col("fingerprint")
    window_hashes = F.slice(grams, start + 1, last - start + 1)
    # Wrap the minimum in explode() so it is evaluated once. Inlining it into every downstream
    # filter would make the generated loop too large for the JVM to compile.
    minima = windowed.select(
        "*", F.explode(F.array(F.array_min(window_hashes))).alias("fingerprint")
    )
    is_new = (
        (start == 0) | (grams[last] == min_hash) | (F.get(grams, start - 1) < min_hash)
    )
    position = (
        last + 1 - F.array_position(F.reverse(window_hashes), min_hash).cast("int")
    )
    selected = minima.filter(is_new)
    return selected.select(
        *df.columns, tier, start, min_hash, position.alias("position")
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return each item's passages, with their ``length`` and one ``fingerprint`` at ``offset``."""
    words = F.col("words")
    tiers = _get_length_tiers(window)
    starts = index_range(F.greatest(F.size(words) - (window - 1), F.lit(1)))
    passages = (
        benchmark.select("item_id", _lowercase_words().alias("words"))
        .select("*", F.explode(starts).alias("start"))
        .select("item_id", F.slice(words, F.col("start") + 1, window).alias("words"))
        .distinct()
    )
    passage_tier = F.coalesce(*[F.when(F.size(words) >= size, size) for size in tiers])
    winnowed = _winnow(passages, tiers, gram)
    return winnowed.filter(
        (F.col("tier") == passage_tier) & (F.col("start") == 0)
    ).select(
        "item_id",
        F.array_join(words, " ").alias("passage"),
        F.size(words).alias("length"),
        "tier",
        "fingerprint",
        F.col("position").alias("offset"),
    )


def _with_match_context(fingerprints: DataFrame, window: int) -> DataFrame:
    """Replace ``words`` with the ``context`` needed to extend each hit, starting at ``first``."""
    context_start = F.greatest(F.col("position") - (window - 1), F.lit(0))
    context = F.slice("words", context_start + 1, 2 * window - 1)
    return fingerprints.select(
        "doc",
        "tier",
        "fingerprint",
        "position",
        context_start.alias("first"),
        context.alias("context"),
    )


def _extend_matches(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``(doc, passage, span)`` for each benchmark passage verified around a hit.

    Each hit is extended once per distinct ``(offset, length)`` alignment rather than once per
    passage, so a phrase shared by many items does not cause join fan-out.
    """
    join_keys = ["fingerprint", "tier"]
    alignments = windows.groupBy(*join_keys).agg(
        F.collect_set(F.struct("offset", "length")).alias("shapes")
    )
    start = F.col("position") - F.col("offset")
    words = F.slice(
        "context", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.col("length")
    )
    extended = (
        salted_join_by_counts(hits, scratch_table(alignments, "shapes"), join_keys)
        .select("*", F.inline("shapes"))
        .filter((start >= 0) & (F.size(words) == F.col("length")))
        .select(
            "doc",
            F.array_join(words, " ").alias("passage"),
            span(start, start + F.col("length")).alias("span"),
        )
    )
    candidates = scratch_table(extended, "extended")
    return salted_join_by_counts(
        candidates, windows.select("passage"), "passage", "left_semi"
    )
