"""Detect stored pages that appear under a different title in a new dump."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.editions import reconcile_pages
from linkloom.operators.frames import explode_records, union_all
from linkloom.operators.ordering import add_group_row_numbers
from linkloom.operators.sets import count_shared_items
from linkloom.operators.skew import (
    SkewProfile,
    join_endpoint_pages,
    salted_join,
    many_to_many_join,
    with_group_totals,
)
from linkloom.operators.spelling import find_nearest_titles
from linkloom.runtime import scratch_table


def detect_renamed_pages(
    dump_links: DataFrame,
    dump_titles: DataFrame,
    links: DataFrame,
    titles: DataFrame,
    min_similarity: Fraction = Fraction(1, 2),
    min_shared: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Match each stored page missing from the dump to the new page it was most likely renamed to.

    Returns two independent matches, each a dump id, or null if no new page is similar enough.
    ``link_match`` has the highest Jaccard ``similarity`` of neighbour sets. A neighbour is a page
    present in both editions, together with the link direction. ``title_match`` has the smallest
    edit distance, ``title_distance``. Ties go to the lowest id, and pages may share a match.
    """
    pages = scratch_table(reconcile_pages(dump_titles, titles, links), "pages")
    stored_pages, dump_pages = (
        pages.select(
            F.col(id_col).alias("page_id"), "status", "dump_id", "title"
        ).dropna(subset="page_id")
        for id_col in ("page_id", "dump_id")
    )
    neighbour_sets = _get_neighbour_sets(
        links.dropna(), stored_pages
    ), _get_neighbour_sets(dump_links, dump_pages)
    link_matches = find_most_similar_sets(*neighbour_sets, min_similarity, min_shared)
    is_unmatched = F.col("status") != "kept"
    title_matches = find_nearest_titles(
        stored_pages.filter(is_unmatched), dump_pages.filter(is_unmatched), max_distance
    )
    return (
        stored_pages.filter(is_unmatched)
        .select("page_id")
        .join(
            link_matches.toDF("page_id", "link_match", "similarity"), "page_id", "left"
        )
        .join(
            title_matches.toDF("page_id", "title_match", "title_distance"),
            "page_id",
            "left",
        )
    )


def _get_neighbour_sets(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(page_id, item)`` for the neighbours of an edition's unmatched pages.

    ``item`` is the neighbour's dump id, negated for an in-link.
    """
    edges = links.select("src", "dst")
    skew = SkewProfile.measure(edges, "src", "dst")
    enriched_edges = join_endpoint_pages(
        edges.distinct(), pages.drop("title"), skew=skew
    )
    neighbour_records = explode_records(
        {
            "page_id": F.col("src"),
            "item": F.col("dst_dump_id"),
            "other": F.col("dst_status"),
        },
        {
            "page_id": F.col("dst"),
            "item": -F.col("src_dump_id"),
            "other": F.col("src_status"),
        },
    )
    cross_status_edges = enriched_edges.filter(
        F.col("src_status") != F.col("dst_status")
    )
    return (
        cross_status_edges.select(neighbour_records)
        .filter(F.col("other") == "kept")
        .drop("other")
    )


def find_most_similar_sets(
    queries: DataFrame, references: DataFrame, threshold: Fraction, min_shared: int = 1
) -> DataFrame:
    """Return ``(page_id, match, similarity)`` with the most similar reference set for each query.

    Both inputs are distinct ``(page_id, item)`` rows. A match has a Jaccard similarity of at least
    ``threshold`` and shares at least ``min_shared`` items; ties go to the lowest id. The search is
    exact. It uses prefix filtering: an item generates candidate pairs only if it and the more
    frequent items of its set could satisfy both thresholds.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")

    def meets_thresholds(overlap: Column, size_sum: Column) -> Column:
        is_similar = (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )
        return is_similar & (overlap >= min_shared)

    classes, items = _get_common_items(queries, references)
    suffix_length = F.col("rest")
    size_sum = F.col("sizes")
    overlap = F.col("shared")
    prefix_items = items.filter(
        meets_thresholds(suffix_length, F.col("size") + suffix_length)
    )
    pairs = many_to_many_join(
        prefix_items.filter(~F.col("owner.is_offer")).toDF(
            "a", "item", "a_size", "a_rest"
        ),
        prefix_items.filter("owner.is_offer").toDF("b", "item", "b_size", "b_rest"),
        "item",
    ).withColumn("sizes", F.col("a_size") + F.col("b_size"))
    candidates = pairs.filter(
        meets_thresholds(F.least("a_rest", "b_rest"), size_sum)
    ).select("a", "b", size_sum)
    similarity = overlap / (size_sum - overlap)
    best_matches = (
        count_shared_items(candidates.distinct(), items)
        .filter(meets_thresholds(overlap, size_sum))
        .groupBy(F.col("a").alias("head"))
        .agg(F.min_by("b.page_id", F.struct(-similarity, "b")), F.max(similarity))
        .toDF("head", "match", "similarity")
    )
    return salted_join(classes, best_matches, "head").select(
        "owner.page_id", "match", "similarity"
    )


def _get_common_items(
    queries: DataFrame, references: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``(owner, head)`` for all sets and ``(owner, item, size, rest)`` for representatives.

    Items that occur on only one side count only towards a set's size. Sets on the same side with
    equal size and common items are deduplicated by a 128-bit fingerprint, and only their
    representative, ``head``, is searched. ``rest`` is the suffix length: the item itself plus the
    more frequent items of its set.
    """
    tagged_inputs = [
        df.select(
            F.struct(F.lit(is_reference).alias("is_offer"), "page_id").alias("owner"),
            "item",
        )
        for df, is_reference in ((queries, False), (references, True))
    ]
    members = scratch_table(union_all(tagged_inputs), "members")
    on_both_sides = F.min("owner.is_offer") != F.max("owner.is_offer")
    item_counts = members.groupBy("item").agg(
        F.when(on_both_sides, F.count("*")).alias("owners")
    )
    members_with_counts = scratch_table(
        salted_join(members, item_counts, "item"), "members"
    )
    is_common = F.col("owners").isNotNull()
    hashes = [
        F.bit_xor(F.when(is_common, F.xxhash64(F.lit(seed), "item"))) for seed in (1, 2)
    ]
    fingerprint = F.concat_ws(":", "owner.is_offer", F.count("*"), *hashes).alias(
        "fingerprint"
    )
    size = F.count("*").alias("size")
    representative_agg = {"head": F.min("owner")}
    sets = scratch_table(
        members_with_counts.groupBy("owner").agg(size, fingerprint), "sets"
    )
    classes = scratch_table(
        with_group_totals(sets, "fingerprint", representative_agg), "classes"
    )
    skew = SkewProfile.measure(members, "owner")
    representative_items = skew.join(
        members_with_counts.filter(is_common), classes.filter("owner = head"), "owner"
    )
    ranked = add_group_row_numbers(
        representative_items, "owner", [F.desc("owners"), "item"], skew
    )
    items = ranked.select("owner", "item", "size", F.col("position").alias("rest"))
    return classes.select("owner", "head"), scratch_table(items, "items")
