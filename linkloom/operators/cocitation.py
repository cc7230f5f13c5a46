"""Related pages by co-citation: pages that are most often linked from the same sources.

All sources are counted and the result is exact, but only short adjacency lists are expanded into
pairs, so each link yields a bounded number of pairs. For long lists, pages are grouped into
equivalence classes by the set of long lists they appear in. The overlap of two classes is added to
the short-list count. Among pages related only through long lists, only the lowest ids of a class
can reach the top N.

Class comparisons are pruned too. The short lists give each page a threshold that new candidates
must reach, and a class that needs k lists in common skips its k - 1 longest (prefix filtering). The
very longest lists are never expanded into pairs: they are stored as
:mod:`~linkloom.operators.bitmaps`. The bitmap search raises the threshold further and passes it to
the search over the remaining long lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.adjacency import to_simple_graph
from linkloom.operators.bitmaps import (
    BITS,
    find_top_overlaps,
    bitmap_aggregates,
    count_common_bits,
    assign_item_bits,
)
from linkloom.operators.frames import explode_records, union_all
from linkloom.operators.ordering import top_n_per_group
from linkloom.operators.sets import get_class_items, group_equal_sets
from linkloom.operators.skew import (
    SHARD,
    SkewProfile,
    join_endpoint_pages,
    salted_join,
    many_to_many_join,
)
from linkloom.runtime import materialize, scratch_table

MAX_SHORT_LIST_SIZE = 256


def related_by_cocitation(
    links: DataFrame,
    count: int = 5,
    min_shared: int = 2,
    short_list: int = MAX_SHORT_LIST_SIZE,
    bitmap_lists: int = BITS,
) -> DataFrame:
    """Find each page's top ``count`` co-cited pages with at least ``min_shared`` common sources.

    Returns ``(page_id, place, related_id, shared_sources)``. ``short_list`` is the maximum length
    of a list that is expanded into pairs, and the ``bitmap_lists`` longest lists are each assigned
    a bit. Both affect only performance.
    """
    # Model each page (owner) as the set of sources (items) that cite it.
    citations = to_simple_graph(links).select("dst", "src").toDF("owner", "item")
    citations = scratch_table(citations, "citations")
    skew = SkewProfile.measure(citations, "owner", "item")
    long_lists = materialize(
        citations.groupBy("item").count().filter(F.col("count") > short_list)
    )
    long_list_citations = materialize(
        skew.join(citations, long_lists, "item", "left_semi")
    )
    short_list_citations = skew.join(citations, long_lists, "item", "left_anti")

    classes = group_equal_sets(long_list_citations)
    pairs = _count_short_list_pairs(short_list_citations, classes, skew, min_shared)
    thresholds = _compute_class_thresholds(pairs, classes, count, min_shared)
    item_bits = materialize(assign_item_bits(long_lists, bitmap_lists))
    with_bits = long_list_citations.join(F.broadcast(item_bits), "item", "left")
    sets = scratch_table(
        with_bits.groupBy("owner").agg(*bitmap_aggregates()).join(thresholds, "owner"),
        "sets",
    )
    related_classes = find_top_overlaps(sets, count + 1)
    overlaps = _count_bitmap_overlaps(pairs, sets)
    if long_lists.count() > bitmap_lists:
        non_bitmap_items = get_class_items(
            with_bits.filter("bit IS NULL").drop("bit"), classes, skew
        )
        items = skew.join(
            non_bitmap_items,
            _compute_non_bitmap_thresholds(sets, related_classes, count),
            "owner",
        )
        overlaps = _count_class_overlaps(
            materialize(items), overlaps, count, min_shared
        )
        combined = union_all(
            [related_classes, overlaps.filter(F.col("shared") >= min_shared)]
        )
        related_classes = materialize(
            combined.groupBy("a", "b").agg(F.max("shared").alias("shared"))
        )
    related = (
        _add_long_list_counts(pairs, overlaps)
        .filter(F.col("shared_sources") >= min_shared)
        .unionByName(_top_related_by_long_lists(related_classes, classes, count))
        .groupBy("page_id", "related_id")
        .agg(F.max("shared_sources").alias("shared_sources"))
    )
    top_related = top_n_per_group(
        related, ["page_id"], [F.desc("shared_sources"), "related_id"], count
    )
    return top_related.select("page_id", "place", "related_id", "shared_sources")


def _count_short_list_pairs(
    citations: DataFrame, classes: DataFrame, skew: SkewProfile, min_shared: int
) -> DataFrame:
    """Count the short lists that contain both pages ``low`` and ``high``, with one row per pair.

    ``a`` and ``b`` are the pages' classes, the smaller set first, or null unless both pages appear
    in a long list. Pairs that can no longer reach ``min_shared`` are dropped.
    """
    entries = F.sort_array(F.collect_list(F.struct("size", "class_id", "owner")))
    lists = materialize(
        skew.join(citations, classes, "owner", "left")
        .repartition(skew.partitions, "item")
        .groupBy("item")
        .agg(entries["owner"].alias("pages"), entries["class_id"].alias("classes"))
    )
    exploded = lists.select("*", F.posexplode("pages").alias("index", "low"))
    pair_count = F.sum(F.size("pages") - F.col("index") - 1).alias("pairs")
    pair_skew = SkewProfile.from_work(
        materialize(exploded.groupBy("low").agg(pair_count)), "low", "pairs"
    )

    # Shuffle each page's list suffixes as arrays and count within the partition, which is several
    # times cheaper than shuffling the pairs. Pages with too many pairs are split across shards.
    low_class = F.get("classes", "index")
    suffix_range = (F.col("index") + 2, F.size("pages"))
    suffixes = exploded.select(
        "low",
        "item",
        low_class.alias("a"),
        F.slice("pages", *suffix_range).alias("pages"),
        F.when(low_class.isNotNull(), F.slice("classes", *suffix_range)).alias(
            "classes"
        ),
    )
    regular_rows, hot_rows = pair_skew.split(suffixes, "low")
    parts = [regular_rows.repartition(pair_skew.partitions, "low")]
    if hot_rows is not None:
        parts.append(
            pair_skew.scatter(hot_rows, "low").repartition(
                pair_skew.partitions, "low", SHARD
            )
        )
    pairs = union_all(
        part.select("low", "a", "classes", F.posexplode("pages").alias("index", "high"))
        .groupBy("low", "high", "a", F.get("classes", "index").alias("b"))
        .agg(F.count("*").alias("shared_sources"))
        for part in parts
    )
    may_qualify = (F.col("shared_sources") >= min_shared) | F.col("a").isNotNull()
    return materialize(pairs.filter(may_qualify))


def _compute_class_thresholds(
    pairs: DataFrame, classes: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Return ``(owner, bar)``: the lowest count that could reach the top N of a page in a class."""
    endpoints = pairs.filter(F.col("shared_sources") > min_shared).select(
        F.explode(F.array("low", "high")).alias("owner"), "shared_sources"
    )
    top_counts = top_n_per_group(
        endpoints, ["owner"], [F.desc("shared_sources")], count
    )
    threshold = F.min(F.coalesce("shared_sources", F.lit(min_shared))).alias("bar")
    pages = classes.join(top_counts.filter(F.col("place") == count), "owner", "left")
    return pages.groupBy(F.col("class_id").alias("owner")).agg(threshold)


def _count_bitmap_overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``(a, b, shared)`` for the classes in ``pairs``, counting only bitmap lists."""
    class_pairs = materialize(
        pairs.select("a", "b").dropna().distinct().toDF("src", "dst")
    )
    with_bitmaps = join_endpoint_pages(
        class_pairs, sets.select(F.col("owner").alias("page_id"), "bitmap")
    )
    shared = count_common_bits("src_bitmap", "dst_bitmap")
    return with_bitmaps.select("src", "dst", shared).toDF("a", "b", "shared")


def _compute_non_bitmap_thresholds(
    sets: DataFrame, top_matches: DataFrame, count: int
) -> DataFrame:
    """Return ``(owner, bitmap, bar)``; a top-N match must share ``bar`` non-bitmap lists."""
    cutoffs = top_matches.filter(F.col("place") == count + 1).select(
        F.col("a").alias("owner"), "shared"
    )
    threshold = F.greatest(F.coalesce("shared", "bar") - F.size("bits"), F.lit(1))
    return sets.join(cutoffs, "owner", "left").select(
        "owner", "bitmap", threshold.alias("bar")
    )


def _count_class_overlaps(
    items: DataFrame, bitmap_overlaps: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Return exact ``(a, b, shared)`` for the pairs in ``bitmap_overlaps`` and top-N candidates.

    Each class counts matches on the non-bitmap lists in its prefix. Its remaining, longer lists
    are looked up only for the required pairs and for candidates that could still reach the top N.
    """
    suffix_size = F.col("rest")
    threshold = F.col("bar")
    partial_count = F.col("found")
    probe_items = items.select(
        F.col("owner").alias("a"),
        "item",
        threshold,
        suffix_size,
        F.col("bitmap").alias("own"),
    )
    postings = items.select(F.col("owner").alias("b"), "item", "bitmap")
    prefix_items = probe_items.filter(suffix_size >= threshold).drop("rest")
    common_bits = count_common_bits("own", "bitmap").alias("shared")
    prefix_matches = many_to_many_join(prefix_items, postings, "item").select(
        "a", "b", threshold, common_bits
    )
    partial_count_agg = (F.count(threshold) + F.max("shared")).alias("found")
    partial_overlaps = materialize(
        union_all([prefix_matches, bitmap_overlaps.withColumn("wanted", F.lit(True))])
        .groupBy("a", "b")
        .agg(
            partial_count_agg,
            F.max(threshold).alias("bar"),
            F.max("wanted").alias("wanted"),
        )
    )
    # Keep count + 1 classes: none is empty, but one may contain only the page itself.
    top_counts = top_n_per_group(
        partial_overlaps.select("a", partial_count),
        ["a"],
        [partial_count.desc()],
        count + 1,
    )
    cutoffs = top_counts.filter(F.col("place") == count + 1).select(
        "a", partial_count.alias("floor")
    )
    candidates = materialize(
        salted_join(partial_overlaps, cutoffs, "a", "left")
        .filter(
            F.col("wanted")
            | (partial_count + threshold - 1 >= F.coalesce("floor", F.lit(min_shared)))
        )
        .select("a", "b", partial_count)
    )
    suffix_items = probe_items.filter(suffix_size < threshold).select("a", "item")
    lookups = many_to_many_join(candidates.drop("found"), suffix_items, "a")
    suffix_matches = salted_join(lookups, postings, ["b", "item"], "left_semi")
    counts = candidates.union(suffix_matches.select("a", "b", F.lit(1)))
    return materialize(
        counts.groupBy("a", "b").agg(F.sum(partial_count).alias("shared"))
    )


def _add_long_list_counts(pairs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Add the long-list overlaps to the counts in ``pairs`` and emit each pair both ways."""
    total_shared = F.col("shared_sources") + F.coalesce("shared", F.lit(0))
    low, high = F.col("low"), F.col("high")
    both_directions = explode_records(
        {"page_id": low, "related_id": high}, {"page_id": high, "related_id": low}
    )
    return (
        salted_join(pairs.filter(F.col("a").isNotNull()), overlaps, ["a", "b"], "left")
        .withColumn("shared_sources", total_shared)
        .drop("shared")
        .unionByName(pairs.filter(F.col("a").isNull()))
        .select(both_directions, "shared_sources")
    )


def _top_related_by_long_lists(
    related_classes: DataFrame, classes: DataFrame, count: int
) -> DataFrame:
    """Return each page's top matches by long lists only, with one extra to cover a self-match."""
    members = classes.select("class_id", "owner")
    lowest_ids = top_n_per_group(members, ["class_id"], ["owner"], count + 1).drop(
        "place"
    )
    candidates = salted_join(related_classes, lowest_ids.toDF("b", "related_id"), "b")
    top_matches = top_n_per_group(
        candidates, ["a"], [F.desc("shared"), "related_id"], count + 1
    )
    return (
        salted_join(members.toDF("a", "page_id"), top_matches, "a")
        .filter(F.col("page_id") != F.col("related_id"))
        .select("page_id", "related_id", F.col("shared").alias("shared_sources"))
    )
