"""Exact set overlaps on the most frequent items, computed with one bit per item.

Frequent items account for nearly all the cost of comparing sets, but there are few of them. Each
set stores its frequent items in a fixed-size bitmap, so two sets are compared within the join, and
a pair that cannot reach the top N is never emitted as a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import deterministic_uniform
from linkloom.operators.frames import empty_frame
from linkloom.operators.ordering import top_n_per_group
from linkloom.operators.skew import many_to_many_join
from linkloom.runtime import scratch_table

BITS = 256

# Approximate number of candidates per item in the first batch, and the growth factor per batch.
FIRST_PARTNERS = 64
PARTNER_GROWTH = 32

_WORDS = {f"word_{start // 64}": start for start in range(0, BITS, 64)}


def assign_item_bits(item_counts: DataFrame, bits: int = BITS) -> DataFrame:
    """Return ``(bit, item)`` for the top ``bits`` of ``(item, count)``, most frequent first."""
    if not 0 <= bits <= BITS:
        raise ValueError(f"a bitmap has 0 to {BITS} bits, not {bits}")
    top_items = item_counts.orderBy(F.desc("count"), "item").limit(bits)
    sorted_items = F.sort_array(F.collect_list(F.struct(-F.col("count"), "item")))[
        "item"
    ]
    return top_items.agg(sorted_items.alias("items")).select(
        F.posexplode("items").alias("bit", "item")
    )


def bitmap_aggregates() -> tuple[Column, Column]:
    """Return aggregates for a set's sorted ``bits`` and its ``bitmap``, ignoring null bits."""
    words = [
        F.bit_or(
            F.when(_is_bit_in_word(start), _shift_to_bit_position(1)).otherwise(0)
        ).alias(word)
        for word, start in _WORDS.items()
    ]
    return F.sort_array(F.collect_list("bit")).alias("bits"), F.struct(*words).alias(
        "bitmap"
    )


def count_common_bits(left: str, right: str) -> Column:
    """Count the bits that are set in both bitmap columns."""
    counts = (
        F.bit_count(F.col(left)[word].bitwiseAND(F.col(right)[word])) for word in _WORDS
    )
    return sum(counts).cast("bigint")


def find_top_overlaps(sets: DataFrame, count: int) -> DataFrame:
    """Return ``(a, b, shared, place)`` for the ``count`` sets b that overlap most with each a.

    ``sets`` is a materialized table of ``owner``, the :func:`bitmap_aggregates` columns, and
    ``bar``, the minimum overlap (at least 1) for a match. Self-matches are included, and ties are
    broken by the lower id.

    Candidates are processed in random order, in batches of increasing size. After each batch, a
    set's threshold rises to its ``count``-th best overlap, which about ``count * PARTNER_GROWTH``
    candidates in the next batch pass. The number of rows sorted and shuffled therefore scales with
    the number of sets rather than the number of pairs.
    """
    entries = sets.select(
        F.col("owner").alias("b"), "bitmap", F.explode("bits").alias("bit")
    )
    max_frequency = entries.groupBy("bit").count().agg(F.max("count")).first()[0] or 0
    batch_key = deterministic_uniform("b") * max_frequency
    top_matches = empty_frame(
        sets.sparkSession, "a bigint, b bigint, shared bigint, place bigint"
    )
    start, end = 0, FIRST_PARTNERS
    while start < max_frequency:
        searches = _build_probe_rows(sets, top_matches.filter(F.col("place") == count))
        new_matches = _challengers(
            searches, entries.filter((batch_key >= start) & (batch_key < end))
        )
        candidates = top_matches.drop("place").unionByName(new_matches)
        top_matches = scratch_table(
            top_n_per_group(candidates, ["a"], [F.desc("shared"), "b"], count), "best"
        )
        start, end = end, end * PARTNER_GROWTH
    return top_matches


def _build_probe_rows(sets: DataFrame, cutoff_matches: DataFrame) -> DataFrame:
    """Return a row for each ``bit`` that could be the rarest a set shares with a top-N match."""
    probe_sets = sets.select(
        F.col("owner").alias("a"), "bits", F.col("bitmap").alias("own"), "bar"
    )
    probes = probe_sets.join(cutoff_matches, "a", "left").select(
        "a",
        "own",
        F.coalesce("shared", "bar").alias("bar"),
        F.col("b").alias("rival"),
        F.posexplode("bits").alias("commoner", "bit"),
    )
    rarer_words = [
        F.when(
            _is_bit_in_word(start),
            F.col("own")[word].bitwiseAND(_shift_to_bit_position(-2)),
        )
        .when(F.col("bit") < start, F.col("own")[word])
        .otherwise(0)
        .alias(word)
        for word, start in _WORDS.items()
    ]
    return probes.filter("commoner + 1 >= bar").withColumn(
        "rarer", F.struct(*rarer_words)
    )


def _challengers(searches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``(a, b, shared)`` where b qualifies for a's current top N.

    Pairs are deduplicated by keeping only the match on their rarest common bit.
    """
    shared = count_common_bits("own", "bitmap")
    threshold = F.col("bar")
    cutoff_id = F.col("rival")
    min_overlap = F.when(F.col("b") > cutoff_id, threshold + 1).otherwise(threshold)
    joined = many_to_many_join(searches, entries, "bit")
    matches = joined.filter(
        (shared >= min_overlap) & (count_common_bits("rarer", "bitmap") == 0)
    )
    return matches.select("a", "b", shared.alias("shared"))


def _is_bit_in_word(word_start: int) -> Column:
    return F.col("bit").between(word_start, word_start + 63)


def _shift_to_bit_position(pattern: int) -> Column:
    return F.call_function(
        "shiftleft", F.lit(pattern).cast("bigint"), F.col("bit") % 64
    )
