"""Detect rings of editors who promote the same targets, using closed frequent itemset mining.

Each target has a basket of the editors who promote it. Each level extends the itemsets by one
editor and replaces those that meet the minimum support with their closure: the editors common to
all supporting baskets (Pasquier et al., 1999). This finds large rings without enumerating their
subsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.edits import filter_add_events
from linkloom.operators.frames import union_all
from linkloom.operators.skew import salted_join, with_group_totals
from linkloom.runtime import scratch_table


def build_editor_baskets(
    events: DataFrame, min_links: int = 2, max_basket_size: int = 20
) -> DataFrame:
    """Return ``(dst, basket)`` with each target's promoters as ``(editor_id, links)`` structs.

    An editor promotes a target by linking to it from at least ``min_links`` other pages, provided
    these make up at least ``1 / max_basket_size`` of all such links by non-anonymous editors. A
    page that many editors link to occasionally therefore has no promoters, and no basket is larger
    than ``max_basket_size``.
    """
    add_events = filter_add_events(events).filter(
        (F.col("src") != F.col("dst")) & F.col("editor_id").isNotNull()
    )
    link_counts = add_events.groupBy("dst", "editor_id").agg(
        F.count_distinct("src").alias("links")
    )
    with_totals = with_group_totals(
        scratch_table(link_counts, "efforts"), "dst", {"all": F.sum("links")}
    )
    links = F.col("links")
    promoters = with_totals.filter(
        (links >= min_links) & (links * max_basket_size >= F.col("all"))
    )
    basket = F.sort_array(F.collect_list(F.struct("editor_id", "links")))
    return promoters.groupBy("dst").agg(basket.alias("basket"))


def find_editor_rings(
    events: DataFrame, min_targets: int = 2, **basket_options
) -> DataFrame:
    """Return every closed set of two or more ``editors`` who promote the same targets.

    ``targets`` is the ring's support, at least ``min_targets``. ``first_target`` is its lowest
    target id, and ``links`` counts the links it added to those targets. ``is_maximal`` is true if
    no larger ring contains it. ``basket_options`` are passed to :func:`build_editor_baskets`.
    """
    if min_targets < 1:
        raise ValueError(f"min_targets must be positive, got {min_targets}")
    empty_itemset = F.array().cast("array<bigint>")
    levels = [
        scratch_table(
            build_editor_baskets(events, **basket_options).withColumn(
                "editors", empty_itemset
            ),
            "rings",
        )
    ]
    non_maximal_by_level = [levels[0].select("editors").limit(0)]
    while not levels[-1].isEmpty():
        extended = scratch_table(_extend_itemsets(levels[-1], min_targets), "rings")
        non_maximal_by_level.append(extended.select("editors"))
        closed_itemsets = extended.select(
            "dst", "basket", F.col("closure").alias("editors")
        ).distinct()
        new_itemsets = closed_itemsets.join(
            union_all(levels), ["dst", "editors"], "left_anti"
        )
        levels.append(scratch_table(new_itemsets, "rings"))
    members = (
        union_all(levels).filter(F.size("editors") > 1).select("*", F.inline("basket"))
    )
    rings = (
        members.filter(F.array_contains("editors", F.col("editor_id")))
        .groupBy("editors")
        .agg(
            F.count_distinct("dst").alias("targets"),
            F.min("dst").alias("first_target"),
            F.sum("links").alias("links"),
        )
    )
    non_maximal = (
        union_all(non_maximal_by_level)
        .distinct()
        .withColumn("is_maximal", F.lit(False))
    )
    return rings.join(non_maximal, "editors", "left").fillna({"is_maximal": True})


def _extend_itemsets(itemsets: DataFrame, min_targets: int) -> DataFrame:
    """Extend ``editors`` by one editor from its basket; add each frequent result's ``closure``."""
    new_editor = F.explode(F.array_except("basket.editor_id", "editors")).alias(
        "newcomer"
    )
    candidate = F.sort_array(F.array_append("editors", F.col("newcomer")))
    extended = itemsets.select("*", new_editor).withColumn("candidate", candidate)
    supporting_baskets = extended.select("candidate", "dst", "basket").distinct()
    frequent = (
        supporting_baskets.groupBy("candidate")
        .count()
        .filter(F.col("count") >= min_targets)
    )
    cooccurrences = (
        supporting_baskets.select("candidate", F.inline("basket"))
        .groupBy("candidate", "editor_id")
        .count()
    )
    closure = F.sort_array(F.collect_list("editor_id")).alias("closure")
    closures = (
        cooccurrences.join(frequent, ["candidate", "count"])
        .groupBy("candidate")
        .agg(closure)
    )
    return salted_join(extended, closures, "candidate").select(
        *itemsets.columns, "closure"
    )
