"""Numeric expressions for comparison, formatting, sampling and summation."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report scores: plain notation, at most 20 decimals, no trailing zeros.
SCORE_PATTERN = "#.####################"

# At or above this value, Java before 19 may print more digits than a double needs to round-trip.
_LARGE_INTEGER_THRESHOLD = 1e16


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither infinite nor NaN, or null for null input."""
    return F.abs(value) < math.inf


def is_valid_score(value: Column) -> Column:
    """Return whether ``value`` is finite and non-negative, or null for null input."""
    return is_finite(value) & (value >= 0)


def significance_key(value: Column, digits: int = 9) -> Column:
    """Build a sort key under which non-negative values equal to ``digits`` significant digits tie.

    This keeps floating-point summation order from affecting rank positions. The key is the value's
    ordinal among numbers of that precision, which is much cheaper than formatting it as a string.
    """
    exponent = F.floor(F.log10(F.greatest(value, F.lit(sys.float_info.min))))
    mantissa_scale = 10.0 ** (digits - 1)
    return exponent * (9 * mantissa_scale) + F.rint(
        value / F.pow(10.0, exponent) * mantissa_scale
    )


def plain_decimal(value: Column) -> Column:
    """Format a non-negative double as its shortest decimal, with at most 20 decimal places."""
    return F.coalesce(
        F.when(value >= _LARGE_INTEGER_THRESHOLD, _format_large_integer(value)),
        F.when(value == 0, "0"),
        F.call_function("format_number", value, F.lit(SCORE_PATTERN)),
    )


def _format_large_integer(value: Column) -> Column:
    """Format ``value`` with the fewest digits that round-trip, zero-padded; null above 4e37."""
    # A direct cast to decimal would use Java's string conversion and inherit its excess digits.
    high = (value / 2.0**62).try_cast("bigint")
    low = (value % 2.0**62).try_cast("bigint")
    exact_value = high.cast("decimal(19,0)") * 2**62 + low
    digits = exact_value.cast("string")
    candidates = []
    for precision in (15, 16, 17):
        significand = F.overlay(digits, F.lit("."), precision + 1, 0).try_cast(
            "decimal(18,0)"
        )
        zeros = F.repeat(F.lit("0"), F.length(digits) - precision)
        formatted = F.concat(significand.cast("string"), zeros)
        candidates.append(F.when(formatted.try_cast("double") == value, formatted))
    return F.coalesce(*candidates)


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom number in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(*keys), 32) / 2.0**32


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    filtered_value = value if where is None else F.when(where, value)
    return F.coalesce(F.sum(filtered_value), F.lit(0))


def deterministic_sum(value: Column, fraction_bits: int = 32) -> Column:
    """Sum values rounded to fixed-point precision, so the result is independent of row order.

    This holds while partial sums stay below ``2 ** (53 - fraction_bits)``.
    """
    scale = 2.0**fraction_bits
    return F.sum(F.rint(value * scale)) / scale
