"""Detect pages with duplicate or near-duplicate link lists: mirrors, templates and link farms."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.components import weak_components
from linkloom.operators.sets import (
    get_class_items,
    count_shared_items,
    group_equal_sets,
    join_on_shared_item,
)
from linkloom.operators.skew import (
    SkewProfile,
    salted_join,
    many_to_many_join,
    with_group_totals,
)
from linkloom.runtime import materialize, scratch_table


def _get_target_sets(links: DataFrame) -> DataFrame:
    return links.select("src", "dst").distinct().toDF("owner", "item")


def group_identical_link_lists(links: DataFrame, min_size: int = 5) -> DataFrame:
    """Group pages with identical target sets into ``(page_id, group_id, group_size, targets)``."""
    classes = group_equal_sets(_get_target_sets(links)).filter(
        F.col("size") >= min_size
    )
    return (
        with_group_totals(classes, "class_id", {"group_size": F.count("*")})
        .filter(F.col("group_size") > 1)
        .select("owner", "class_id", "group_size", "size")
        .toDF("page_id", "group_id", "group_size", "targets")
    )


def find_similar_link_lists(
    links: DataFrame, threshold: Fraction = Fraction(4, 5), min_size: int = 5
) -> DataFrame:
    """Find all page pairs whose target sets have a Jaccard similarity of at least ``threshold``.

    Returns ``(page_a, page_b, shared, similarity)`` with ``page_a < page_b``. A group of k
    duplicates is compared once but yields k (k - 1) / 2 rows; :func:`group_similar_link_lists`
    represents it in k rows.
    """
    classes, similar_pairs = _find_similar_classes(links, threshold, min_size)
    duplicates = classes.filter(F.col("owner") != F.col("class_id"))
    identical_pairs = duplicates.select(
        "class_id", "class_id", "size", F.lit(1.0)
    ).distinct()
    return _expand_to_page_pairs(
        materialize(similar_pairs.union(identical_pairs)), classes
    )


def group_similar_link_lists(
    links: DataFrame, threshold: Fraction = Fraction(4, 5), min_size: int = 5
) -> DataFrame:
    """Group transitively similar pages into ``(page_id, set_size, group_id, group_size)``.

    The groups are the connected components of :func:`find_similar_link_lists`, computed without
    enumerating page pairs.
    """
    classes, similar_pairs = _find_similar_classes(links, threshold, min_size)
    representatives = (
        classes.filter(F.col("owner") == F.col("class_id"))
        .select("owner")
        .toDF("page_id")
    )
    groups = weak_components(
        similar_pairs.select("a", "b").toDF("src", "dst"), representatives, "group"
    )
    class_groups = groups.select("page_id", "group_id").toDF("class_id", "group_id")
    pages = materialize(salted_join(classes, class_groups, "class_id"))
    return (
        with_group_totals(pages, "group_id", {"group_size": F.count("*")})
        .select("owner", "size", "group_id", "group_size")
        .toDF("page_id", "set_size", "group_id", "group_size")
    )


def _find_similar_classes(
    links: DataFrame, threshold: Fraction, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the classes of equal sets, and ``(a, b, shared, similarity)`` for similar classes."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")

    def meets_threshold(shared: Column, size_sum: Column) -> Column:
        """Check the Jaccard threshold in integer arithmetic, given the sum of both set sizes."""
        return (
            shared * threshold.denominator >= (size_sum - shared) * threshold.numerator
        )

    members = scratch_table(_get_target_sets(links), "members")
    classes = group_equal_sets(members).filter(F.col("size") >= min_size)
    items = get_class_items(
        members, classes, SkewProfile.measure(members, "owner", "item")
    )

    # Prefix filter: at best, a larger match has the same size and a smaller one equals the suffix.
    size, suffix_size = F.col("size"), F.col("rest")
    smaller_prefixes = items.filter(meets_threshold(suffix_size, size + size))
    larger_prefixes = items.filter(meets_threshold(suffix_size, size + suffix_size))
    size_sum, shared = F.col("sizes"), F.col("shared")
    candidates = (
        join_on_shared_item(smaller_prefixes, larger_prefixes)
        .withColumn("sizes", F.col("a_size") + F.col("b_size"))
        .filter(
            (F.col("a") != F.col("b"))
            & meets_threshold(F.least("a_rest", "b_rest"), size_sum)
        )
        .select("a", "b", size_sum)
        .distinct()
    )
    similar_pairs = (
        count_shared_items(candidates, items)
        .filter(meets_threshold(shared, size_sum))
        .select("a", "b", shared, (shared / (size_sum - shared)).alias("similarity"))
    )
    return classes, similar_pairs


def _expand_to_page_pairs(class_pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Expand pairs of classes into pairs of their member pages."""
    pages = classes.select("class_id", "owner")
    left_expanded = materialize(
        many_to_many_join(class_pairs, pages.toDF("a", "first"), "a")
    )
    return (
        many_to_many_join(left_expanded, pages.toDF("b", "second"), "b")
        .filter((F.col("a") != F.col("b")) | (F.col("first") < F.col("second")))
        .select(
            F.least("first", "second").alias("page_a"),
            F.greatest("first", "second").alias("page_b"),
            "shared",
            "similarity",
        )
    )
