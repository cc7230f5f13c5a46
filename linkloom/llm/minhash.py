"""Detect near-duplicate documents by the Jaccard similarity of their word shingle sets.

Each text is sketched once, and identical sets are deduplicated. Sets that share an LSH band of
HyperMinHash registers become candidate pairs. The collision-corrected estimate prunes unlikely
pairs, and the rest are verified against the full shingle sets, which are built only for candidates.
If a band still has too many unconnected sets, for example because of shared boilerplate, it is
searched exactly using its members' rarest shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm import hyperminhash
from linkloom.llm.bloom import with_bloom_match
from linkloom.llm.bucket_search import (
    MEMBER_COLUMNS,
    BucketSearch,
    drop_singleton_buckets,
    is_similar,
)
from linkloom.llm.components import (
    duplicate_group_aggregates,
    deduplicate_by_component,
    with_components,
)
from linkloom.llm.documents import document_key, text_or_empty
from linkloom.operators.skew import SkewProfile, join_endpoint_pages
from linkloom.runtime import scratch_table

# A band is oversized if more than this many members remain after the first round of comparisons.
# This only affects performance.
MAX_BAND = 32


def group_similar_documents(
    documents: DataFrame, shingle_size: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    A text's shingle set holds the 64-bit hashes of its distinct ``shingle_size``-word sequences,
    after ASCII lowercasing. A shorter text is a single shingle, and long texts are not truncated.
    Two sets are linked if their Jaccard similarity is at least ``min_percent`` percent. There are no
    false positives, and a pair exactly at the threshold is missed at most about once in 100,000.

    A component's id is its smallest ``doc_id``, and is null only if all its ids are null. Its size
    is its row count, including duplicates. A null or wordless text has an empty set and is not
    linked to any other document. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(documents, shingle_size, min_percent).select(
        "doc.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_similar_documents(
    documents: DataFrame, shingle_size: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`group_similar_documents`.

    Rows are returned unchanged. Ties, such as duplicate rows, are broken by a content hash.
    """
    return deduplicate_by_component(
        documents, _assign_components(documents, shingle_size, min_percent)
    )


def _assign_components(
    documents: DataFrame, shingle_size: int, min_percent: int
) -> DataFrame:
    if shingle_size < 1 or not 0 < min_percent <= 100:
        raise ValueError("need shingle_words >= 1 and 0 < min_percent <= 100")
    sketch = hyperminhash.sketch(text_or_empty(), shingle_size).alias("sketch")
    # Empty sets are not duplicates of each other, so derive their digest from the document key.
    digest = F.when(F.col("size") > 0, F.col("digest")).otherwise(
        F.unhex(F.md5(F.to_json("doc")))
    )
    sketched_docs = documents.select(document_key(), sketch).select("doc", "sketch.*")
    sketches = scratch_table(sketched_docs.withColumn("digest", digest), "sketches")
    distinct_sketches = sketches.groupBy("digest", "size", "registers").agg(
        *duplicate_group_aggregates()
    )
    groups = scratch_table(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id()), "classes"
    )
    roots = _link(
        documents, groups.filter(F.col("size") > 0), shingle_size, min_percent
    )
    return with_components(sketches.drop("registers"), groups, roots, "digest")


def _link(
    documents: DataFrame, groups: DataFrame, shingle_size: int, min_percent: int
) -> DataFrame:
    """Return ``(node, root)`` for the exact-duplicate groups that are connected by similarity."""
    threshold = min_percent / 100
    band = F.explode(hyperminhash.bands(F.col("registers"), threshold)).alias("bucket")
    band_members = scratch_table(
        drop_singleton_buckets(groups.select("node", "size", band)), "bands"
    )
    shingle_sets = _build_shingle_sets(
        documents, groups.join(band_members, "node", "left_semi"), shingle_size
    )
    sketches = shingle_sets.select("node", F.struct("size", "registers")).toDF(
        "page_id", "sketch"
    )
    items = shingle_sets.select("node", "items").toDF("page_id", "items")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        skew = SkewProfile.measure(pairs, "src", "dst")
        is_candidate = hyperminhash.may_reach_threshold(
            F.col("src_sketch"), F.col("dst_sketch"), threshold
        )
        size_sum = (F.col("src_sketch.size") + F.col("dst_sketch.size")).alias("sizes")
        candidates = join_endpoint_pages(pairs, sketches, skew=skew).filter(
            is_candidate
        )
        intersection_size = F.size(F.array_intersect("src_items", "dst_items"))
        pairs_with_items = join_endpoint_pages(
            candidates.select("src", "dst", size_sum), items, skew=skew
        )
        return pairs_with_items.filter(
            is_similar(intersection_size, F.col("sizes"), min_percent)
        )

    search = BucketSearch(documents.sparkSession, verify_pairs, min_percent)
    pending = search.take_turn(
        search.undecided(band_members.withColumn("rest", F.col("size")))
    )
    is_oversized = F.col("occupants") > MAX_BAND
    if not (oversized := pending.filter(is_oversized)).isEmpty():
        rare_shingle_members = search.rarest_items(
            shingle_sets.join(oversized, "node", "left_semi")
        )
        pending = search.undecided(
            pending.filter(~is_oversized)
            .select(*MEMBER_COLUMNS)
            .union(rare_shingle_members)
        )
    search.finish(pending)
    return search.roots


def _build_shingle_sets(
    documents: DataFrame, groups: DataFrame, shingle_size: int
) -> DataFrame:
    """Return ``(node, size, registers, items)`` for the given exact-duplicate groups.

    A Bloom filter keeps almost all other texts out of the shuffle.
    """
    candidates = scratch_table(
        groups.select("senior.doc", "node", "size", "registers"), "candidates"
    )
    texts = with_bloom_match(
        documents.select(document_key(), "text"), candidates, F.xxhash64("doc")
    )
    matched = (
        texts.filter("maybe")
        .dropDuplicates(["doc"])
        .join(candidates.hint("shuffle_hash"), "doc")
    )
    items = hyperminhash.shingle_set(text_or_empty(), shingle_size).alias("items")
    return scratch_table(matched.select("node", "size", "registers", items), "sets")
