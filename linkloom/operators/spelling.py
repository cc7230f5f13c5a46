"""Fuzzy title matching by edit distance, using blocking to avoid an all-pairs comparison.

If a title is split into ``d + 1`` segments, ``d`` edits leave at least one segment intact at nearly
the same position (Li, Deng, Wang and Feng, 2011). Each segment therefore serves as a blocking key,
stored in ``cell``. Titles that follow a pattern, like ``List_of_...``, produce oversized blocks.
Matching titles are still within ``d`` edits once the common segment is removed, so such blocks are
split recursively in the same way.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.frames import union_all
from linkloom.operators.skew import salted_join, many_to_many_join
from linkloom.runtime import scratch_table

# A block is split again if both sides have more titles than this. This affects only performance.
MAX_CELL_SIDE = 32


def find_nearest_titles(
    queries: DataFrame, references: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return ``(page_id, match, distance)`` with the nearest reference title for each query.

    Both inputs are ``(page_id, title)``. Queries with no match within ``max_distance`` are omitted.
    The Levenshtein distance counts insertions, deletions and substitutions of code points, and ties
    go to the lowest id. Null and empty titles match nothing.
    """
    if max_distance < 0:
        raise ValueError(f"max_distance must not be negative, got {max_distance}")
    has_title = F.col("title") != ""
    query_titles = queries.filter(has_title).select("page_id", "title")
    # Only reference titles have a non-null match, which distinguishes the two sides from here on.
    reference_titles = (
        references.filter(has_title)
        .groupBy("title")
        .agg(F.min("page_id").alias("match"))
    )
    blocks = _build_blocking_keys(
        union_all([query_titles.select("title").distinct(), reference_titles]),
        max_distance,
    )
    is_reference = F.col("match").isNotNull()
    pairs = many_to_many_join(
        blocks.filter(~is_reference).drop("match"),
        blocks.filter(is_reference).withColumnRenamed("title", "offer"),
        "cell",
    )
    with_distance = pairs.withColumn(
        "distance", F.levenshtein("title", "offer", max_distance)
    )
    best_match = F.min(F.struct("distance", "match")).alias("best")
    nearest = (
        with_distance.filter(F.col("distance") >= 0).groupBy("title").agg(best_match)
    )
    return salted_join(query_titles, nearest, "title").select(
        "page_id", "best.match", "best.distance"
    )


def _build_blocking_keys(titles: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(cell, title, match)``, where ``cell`` is a blocking key.

    Any query and reference title within ``max_distance`` of each other share at least one key.
    """
    is_reference = F.col("match").isNotNull()
    remainder = F.col("rest")
    pending = titles.withColumns({"cell": F.lit(0), "rest": F.col("title")})
    final_blocks = []
    while not final_blocks or not pending.isEmpty():
        keyed_titles = scratch_table(
            _extend_blocking_keys(pending, max_distance).distinct(), "cells"
        )
        block_stats = keyed_titles.groupBy("cell").agg(
            F.least(F.count_if(is_reference), F.count_if(~is_reference)).alias(
                "smaller_side"
            ),
            F.max(F.when(is_reference, F.length(remainder))).alias("length"),
        )
        blocks = salted_join(
            keyed_titles, block_stats.filter(F.col("smaller_side") > 0), "cell"
        )
        blocks = scratch_table(blocks, "cells")
        should_split = (F.col("smaller_side") > MAX_CELL_SIDE) & (
            F.col("length") > max_distance
        )
        final_blocks.append(
            blocks.filter(~should_split).select("cell", "title", "match")
        )
        pending = _strip_common_affixes(blocks.filter(should_split))
    return union_all(final_blocks)


def _extend_blocking_keys(titles: DataFrame, max_distance: int) -> DataFrame:
    """Emit one row per candidate segment, removed from ``rest`` and hashed into the ``cell`` key.

    Reference titles are split evenly. Query titles enumerate every possible length of a match and
    every ``shift`` allowed by the edits before and after a segment.
    """
    segments = range(max_distance + 1)
    offsets = range(-max_distance, max_distance + 1)
    reference_splits = [[segment, 0, 0] for segment in segments]
    query_splits = [
        [segment, length_diff, shift]
        for segment, length_diff, shift in product(segments, offsets, offsets)
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    splits = F.when(F.col("match").isNull(), F.lit(query_splits)).otherwise(
        F.lit(reference_splits)
    )
    (segment, length_diff, shift), remainder = (
        F.col("cut")[i] for i in range(3)
    ), F.col("rest")
    length = F.length(remainder) - length_diff
    start, end = (
        F.floor(boundary * length / len(segments)).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    return (
        titles.withColumn("cut", F.explode(splits))
        .filter((length >= 0) & (start >= 0) & (end <= F.length(remainder)))
        .select(
            F.xxhash64(
                "cell", length, segment, remainder.substr(start + 1, end - start)
            ).alias("cell"),
            F.concat(F.left(remainder, start), F.substr(remainder, end + 1)).alias(
                "rest"
            ),
            "title",
            "match",
        )
    )


def _strip_common_affixes(titles: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix from ``rest``; edit distances are unchanged."""

    def common_prefix_length(text: Column) -> Column:
        min_chars = F.split(F.min(text), "")
        max_chars = F.split(F.max(text), "")
        char_matches = F.zip_with(min_chars, max_chars, lambda a, b: a.eqNullSafe(b))
        return (
            F.array_position(F.array_append(char_matches, False), False).cast("int") - 1
        )

    remainder = F.col("rest")
    min_length = F.min(F.length(remainder))
    prefix_length = F.least(common_prefix_length(remainder), min_length)
    suffix_length = F.least(
        common_prefix_length(F.reverse(remainder)), min_length - prefix_length
    )
    affix_lengths = titles.groupBy("cell").agg(
        prefix_length.alias("head"), suffix_length.alias("tail")
    )
    stripped = remainder.substr(
        F.col("head") + 1, F.length(remainder) - F.col("head") - F.col("tail")
    )
    return salted_join(titles, affix_lengths, "cell").withColumn("rest", stripped)
