"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

Each shingle is assigned to a bucket by its hash. A 16-bit register stores the bucket's minimum hash
in a floating-point style encoding: the leading zero count and the next few bits. The fraction of
matching registers approximates the Jaccard similarity of two sets, plus random collisions, which
the estimator corrects for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_BITS = 8
ZERO_COUNT_BITS = 5
MANTISSA_BITS = 10
NUM_BUCKETS = 1 << BUCKET_BITS

# Marks a register whose bucket is empty and whose value is copied from another bucket.
DENSIFIED_FLAG = 1 << (ZERO_COUNT_BITS + MANTISSA_BITS)

# Maximum false negative rate for a pair at the threshold. The largest band size within it is used.
MAX_MISS_RATE = 1e-5

# A pair is pruned if its estimate is this many standard deviations below the threshold.
PRUNING_MARGIN = 5

_REGISTER_DTYPE = np.dtype("<u2")
_NUM_LEVELS = 1 << ZERO_COUNT_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXTS_PER_BATCH = 1024


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word shingles.

    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = min(shingle_size, len(words))
    hashes = word_hashes[: len(words) - width + 1]
    for offset in range(1, width):
        mixed = hashes * _HASH_MULTIPLIER
        hashes = (mixed ^ (mixed >> 29)) + word_hashes[offset : offset + len(hashes)]
    hashes.sort()
    return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))


def compress(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compress each result of :func:`shingle_hashes` into one row of registers."""
    hashes = np.concatenate(shingle_sets)
    slots = np.repeat(
        np.arange(len(shingle_sets)) * NUM_BUCKETS, list(map(len, shingle_sets))
    )
    slots += (hashes >> (64 - BUCKET_BITS)).astype(np.intp)
    min_indices = np.flatnonzero(np.diff(slots, prepend=-1))
    normalized_minima = (hashes[min_indices] << BUCKET_BITS >> 11) * 2.0**-53
    fraction, exponent = np.frexp(normalized_minima.clip(min=2.0**-_NUM_LEVELS))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.intp)
    registers = np.full(
        (len(shingle_sets), NUM_BUCKETS), DENSIFIED_FLAG, _REGISTER_DTYPE
    )
    registers.ravel()[slots[min_indices]] = -exponent << MANTISSA_BITS | mantissa
    return _densify(registers)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its probe order (Shrivastava, 2017).

    Each bucket has its own fixed probe order. Without densification, short texts would all collide
    on their empty bands.
    """
    probe_order = (
        np.random.RandomState(0)
        .random_sample((NUM_BUCKETS, NUM_BUCKETS))
        .argsort(axis=0)
    )
    occupied = registers < DENSIFIED_FLAG
    rows, buckets = np.nonzero(~occupied & occupied.any(axis=1, keepdims=True))
    for probe in probe_order:
        probed = probe[buckets]
        found = occupied[rows, probed]
        registers[rows[found], buckets[found]] |= registers[rows[found], probed[found]]
        rows, buckets = rows[~found], buckets[~found]
    return registers


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for disjoint sets of the given sizes."""

    def zero_count_probs(sizes: np.ndarray) -> np.ndarray:
        boundaries = 2.0 ** -np.arange(_NUM_LEVELS + 1) / NUM_BUCKETS
        return np.diff(np.exp(sizes[:, None] * np.log1p(-boundaries)))

    same_count_prob = (
        zero_count_probs(left_sizes) * zero_count_probs(right_sizes)
    ).sum(axis=1)
    return NUM_BUCKETS * same_count_prob / (1 << MANTISSA_BITS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's collision-corrected Jaccard estimate and the number of buckets used."""
    occupied = (left < DENSIFIED_FLAG) | (right < DENSIFIED_FLAG)
    trials = occupied.sum(axis=1).clip(min=1)
    matches = (occupied & (left == right)).sum(axis=1)
    return (matches - expected_collisions(left_sizes, right_sizes)) / trials, trials


def sketch(text: Column, shingle_size: int) -> Column:
    """Sketch a non-null text's shingle set as ``size``, a 128-bit ``digest`` and ``registers``."""

    @F.arrow_udf("size long, digest binary, registers binary")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        sizes, digests, registers = [], [], []
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = texts.slice(start, _TEXTS_PER_BATCH)
            shingle_sets = [
                shingle_hashes(text.as_py(), shingle_size) for text in batch
            ]
            sizes += map(len, shingle_sets)
            digests += map(xxhash.xxh3_128_digest, shingle_sets)
            registers += map(bytes, compress(shingle_sets))
        fields = map(
            pa.array, (sizes, digests, registers), ("int64", "binary", "binary")
        )
        return pa.StructArray.from_arrays(list(fields), ["size", "digest", "registers"])

    return sketch_udf(text.cast("binary"))


def shingle_set(text: Column, shingle_size: int) -> Column:
    """Return the full shingle set that :func:`sketch` summarises, as an array of hashes."""

    @F.arrow_udf("array<long>")
    def shingle_set_udf(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            shingle_hashes(text.as_py(), shingle_size).view(np.int64) for text in texts
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    return shingle_set_udf(text.cast("binary"))


def choose_band_size(threshold: float) -> int:
    """Return the number of registers per LSH band for the given similarity threshold."""
    band_sizes = range(1, NUM_BUCKETS + 1)
    valid_sizes = [
        n
        for n in band_sizes
        if (1 - threshold**n) ** (NUM_BUCKETS // n) <= MAX_MISS_RATE
    ]
    return max(valid_sizes, default=1)


def bands(registers: Column, threshold: float) -> Column:
    """Return an array with one hash per LSH band of registers."""
    band_bytes = choose_band_size(threshold) * _REGISTER_DTYPE.itemsize
    starts = range(
        1, NUM_BUCKETS * _REGISTER_DTYPE.itemsize - band_bytes + 2, band_bytes
    )
    return F.array(
        *[
            F.xxhash64(F.lit(pos), F.substring(registers, pos, band_bytes))
            for pos in starts
        ]
    )


def may_reach_threshold(left: Column, right: Column, threshold: float) -> Column:
    """Check whether two sketches (``size`` and ``registers`` structs) could meet the threshold."""

    def to_matrix(registers: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(registers.to_pylist()), _REGISTER_DTYPE).reshape(
            -1, NUM_BUCKETS
        )

    @F.arrow_udf("boolean")
    def is_candidate_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        registers = [
            to_matrix(side.field("registers")) for side in (left_batch, right_batch)
        ]
        sizes = [side.field("size").to_numpy() for side in (left_batch, right_batch)]
        estimate, trials = estimate_jaccard(*registers, *sizes)
        # Allow one extra register, since the collision correction also applies to identical sets.
        margin = (
            PRUNING_MARGIN * np.sqrt(threshold * (1 - threshold) / trials) + 1 / trials
        )
        return pa.array(estimate >= threshold - margin)

    return is_candidate_udf(left, right)
