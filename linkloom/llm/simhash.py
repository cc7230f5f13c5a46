"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.components import (
    duplicate_group_aggregates,
    find_component_roots,
    deduplicate_by_component,
    with_components,
)
from linkloom.llm.documents import document_key, text_or_empty
from linkloom.llm.pivot_search import find_spanning_links
from linkloom.runtime import scratch_table

HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of a non-null text, as a signed integer.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. Shingles are n-grams
    of ``shingle_words`` words, with ASCII letters lower-cased and duplicates included. A shorter
    text is a single shingle, and a text without words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        values = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(values, np.int64))

    return fingerprint_udf(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Fingerprints that differ in at most ``max_distance`` bits are linked into connected components.
    A component's id is its smallest ``doc_id`` (null only if all are null), and its size includes
    duplicate rows. Null and empty texts have fingerprint zero and are linked like any other.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        "doc.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`group_near_duplicates` component, unchanged.

    Ties, such as duplicate rows, are broken by a hash of the row contents.
    """
    return deduplicate_by_component(
        documents, _assign_components(documents, shingle_words, max_distance)
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint``, component ``keeper`` and ``component_size``."""
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = scratch_table(
        documents.select(document_key(), fingerprint), "fingerprints"
    )
    groups = scratch_table(
        fingerprints.groupBy("fingerprint").agg(*duplicate_group_aggregates()),
        "classes",
    )
    roots = find_component_roots(
        find_spanning_links(groups.select("fingerprint"), max_distance)
    )
    nodes = groups.withColumn("node", F.col("fingerprint"))
    return with_components(fingerprints, nodes, roots, "fingerprint")
