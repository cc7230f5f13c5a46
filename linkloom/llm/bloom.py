"""A Bloom filter stored as a bounded-size broadcast table, for filtering rows before a shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter. The false positive rate rises beyond roughly ten
# million keys, but there are never false negatives.
SLOTS = 1 << 20


def with_bloom_match(
    rows: DataFrame, members: DataFrame, key_hash: Column
) -> DataFrame:
    """Add ``maybe``, which is false only if no row of ``members`` has the same 64-bit hash."""
    slot = F.pmod(key_hash, F.lit(SLOTS)).alias("slot")
    bit_offsets = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (20, 26, 32)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = members.groupBy(slot).agg(F.bit_or(mask).alias("word"))
    might_contain = F.col("word").isNotNull() & (F.col("word").bitwiseAND(mask) == mask)
    probed = rows.select("*", slot).join(F.broadcast(bloom_filter), "slot", "left")
    return probed.select(*rows.columns, might_contain.alias("maybe"))
