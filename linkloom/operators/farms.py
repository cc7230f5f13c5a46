"""Detect link farms from graph structure alone.

In an optimal spam farm (Gyöngyi and Garcia-Molina, 2005), supporting pages link to the target
and the target links back, recirculating its rank. Supporting pages have few other inbound links
and, being generated in bulk, tend to share the same additional outbound links as camouflage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import deterministic_sum
from linkloom.operators.adjacency import (
    degrees,
    build_link_transitions,
    to_simple_graph,
)
from linkloom.operators.frames import union_all
from linkloom.operators.skew import SkewProfile, salted_join, many_to_many_join
from linkloom.runtime import materialize, scratch_table

_MIN_CAPTIVE_DEPENDENCE = 0.9
_MIN_TEMPLATE_SIZE = 3

# Excludes directory pages, which match any template by chance but only with a tiny fraction of
# their outbound links.
_MIN_SHARE_OF_OWN_LIST = 0.1


def compute_page_support(edges: DataFrame) -> DataFrame:
    """Compute each linked page's inbound weight and its largest contributor.

    ``edges`` must be distinct and have no self-links. A link's weight is the inverse of its
    source's out-degree, so large directory pages contribute little.

    Returns the page's ``in_weight``, its ``main_source`` and that source's ``main_weight``. A page
    ``is_captive`` if nearly all its weight comes from a source that it links back to.
    """
    support = (
        build_link_transitions(edges)
        .groupBy(F.col("dst").alias("page_id"))
        .agg(
            deterministic_sum(F.col("weight"), fraction_bits=20).alias("in_weight"),
            F.max("weight").alias("main_weight"),
            F.max_by("src", "weight").alias("main_source"),
        )
    )
    return_links = edges.toDF("page_id", "main_source").withColumn(
        "is_captive", F.lit(True)
    )
    has_dominant_source = F.col("main_weight") >= _MIN_CAPTIVE_DEPENDENCE * F.col(
        "in_weight"
    )
    joined = support.join(return_links, ["page_id", "main_source"], "left")
    return joined.withColumn(
        "is_captive", has_dominant_source & F.col("is_captive").isNotNull()
    )


def find_link_farms(
    links: DataFrame,
    min_captives: int = 4,
    min_share: float = 0.1,
    template_share: float = 0.7,
) -> DataFrame:
    """Return one ``(target_id, page_id, role, farm_size, captive_share)`` row per farm member.

    Args:
        links: The links of the graph.
        min_captives: Minimum number of ``captive`` pages that a ``target`` must have.
        min_share: Minimum ``captive_share``, the fraction of a target's sources that are captives.
            This avoids flagging popular index pages whose entries happen to link back.
        template_share: Minimum fraction of the farm's template that a non-captive source of the
            target must link to in order to be an ``accomplice``. The template is the set of pages
            that most of the farm's captives link to.
    """
    edges = scratch_table(to_simple_graph(links), "edges")
    skew = SkewProfile.measure(edges, "src", "dst")
    captives = compute_page_support(edges).filter("is_captive")
    captives = materialize(
        captives.select("page_id", F.col("main_source").alias("target_id"))
    )
    source_counts = edges.groupBy(F.col("dst").alias("target_id")).agg(
        F.count("*").alias("sources")
    )
    farms = materialize(
        captives.groupBy("target_id")
        .agg(F.count("*").alias("captives"))
        .join(source_counts, "target_id")
        .withColumn("captive_share", F.col("captives") / F.col("sources"))
        .filter(
            (F.col("captives") >= min_captives) & (F.col("captive_share") >= min_share)
        )
    )
    template_matches = _find_template_copiers(
        edges, captives, farms, skew, template_share
    )
    pages_by_role = {
        "target": farms.select("target_id", F.col("target_id").alias("page_id")),
        "captive": captives,
        "accomplice": template_matches.join(
            captives, ["page_id", "target_id"], "left_anti"
        ),
    }
    members = materialize(
        union_all(
            pages.withColumn("role", F.lit(role))
            for role, pages in pages_by_role.items()
        )
    )
    farm_sizes = members.groupBy("target_id").agg(F.count("*").alias("farm_size"))
    return salted_join(
        members, farms.join(farm_sizes, "target_id"), "target_id"
    ).select("target_id", "page_id", "role", "farm_size", "captive_share")


def _find_template_copiers(
    edges: DataFrame,
    captives: DataFrame,
    farms: DataFrame,
    skew: SkewProfile,
    template_share: float,
) -> DataFrame:
    """Return ``(target_id, page_id)`` for a target's sources that link to most of its template."""
    grouped_captive_links = skew.join(
        edges, captives.toDF("src", "target_id"), "src"
    ).groupBy("target_id", "dst")
    template = materialize(
        skew.join(grouped_captive_links.count(), farms, "target_id")
        .filter(2 * F.col("count") > F.col("captives"))
        .select("target_id", "dst")
    )
    template_sizes = template.groupBy("target_id").agg(
        F.count("*").alias("template_size")
    )
    eligible_templates = template_sizes.filter(
        F.col("template_size") >= _MIN_TEMPLATE_SIZE
    )
    candidates = materialize(
        skew.join(edges.toDF("src", "target_id"), eligible_templates, "target_id")
    )
    return (
        many_to_many_join(candidates, template, "target_id")
        .join(edges, ["src", "dst"], "left_semi")
        .groupBy("target_id", "src", "template_size")
        .count()
        .filter(F.col("count") >= template_share * F.col("template_size"))
        .withColumnRenamed("src", "page_id")
        .join(degrees(edges), "page_id")
        .filter(F.col("count") >= _MIN_SHARE_OF_OWN_LIST * F.col("out_links"))
        .select("target_id", "page_id")
    )
