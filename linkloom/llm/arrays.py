"""Array expressions whose cost is linear in document length.

Inside a lambda, Spark re-evaluates outer expressions for every element, and ``slice`` copies its
whole input. These helpers avoid both by binding values with :func:`let` and indexing into arrays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count <= 0``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def ngram_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each n-gram of ``width`` consecutive ``words``, in order."""

    def hash_ngrams(tokens: Column) -> Column:
        starts = index_range(F.size(tokens) - (width - 1))
        return F.transform(
            starts, lambda start: F.xxhash64(*[tokens[start + i] for i in range(width)])
        )

    return let(words, hash_ngrams)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def covered_positions(spans: Column) -> Column:
    """Return the sorted distinct positions covered by ``spans``, each of which must be non-empty."""
    ranges = F.transform(
        spans, lambda interval: F.sequence(interval["start"], interval["end"] - 1)
    )
    return F.sort_array(F.array_distinct(F.flatten(ranges)))


def positions_to_spans(positions: Column) -> Column:
    """Merge sorted distinct ``positions`` into maximal contiguous spans."""

    def build_spans(values: Column) -> Column:
        run_starts = F.filter(
            values, lambda pos, i: ~F.get(values, i - 1).eqNullSafe(pos - 1)
        )
        run_ends = F.filter(
            values, lambda pos, i: ~F.get(values, i + 1).eqNullSafe(pos + 1)
        )
        return F.zip_with(
            run_starts, run_ends, lambda first, last: span(first, last + 1)
        )

    return let(positions, build_spans)
