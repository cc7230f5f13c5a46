"""Stratified graph sampling that approximately preserves PageRank and the effect of link bombs.

A uniform 10% sample of pages would lose 90% of their links and most top pages. Instead, the
ranking is split into strata: single pages at the top, then groups of similar rank. One page
represents each stratum and inherits its out-links, so a sampled page keeps all its sources. The
sample is then ranked, and each page's in-links are reweighted until the sampled pages receive rank
in the same proportions as in the full graph.

A link bomb multiplies its target's rank by roughly the ratio of the recruits' rank to the target's.
Enough recruits are sampled for teleportation to preserve that ratio, and the target's links are
weighted so that it also holds without teleportation. The target's *position* after a bomb is better
than in the full graph, because no page in a small graph can start with as low a rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from linkloom.functions.numbers import deterministic_uniform
from linkloom.operators.adjacency import degrees, build_link_transitions
from linkloom.operators.ordering import add_group_row_numbers, add_rank_positions
from linkloom.operators.pagerank import UNDAMPED, rank_links
from linkloom.operators.power import DAMPING
from linkloom.operators.skew import (
    SkewProfile,
    join_endpoint_pages,
    salted_join,
    prefix_page_columns,
    with_group_totals,
)
from linkloom.operators.titles import attach_titles
from linkloom.runtime import materialize, scratch_table

_BOMB_KINDS = ["target", "recruit"]

# Fraction of the sample reserved for top-ranked pages, and the maximum fraction for recruits.
_HEAD_SHARE = 0.25
_RECRUIT_SHARE = 0.25

# Weight of a link that is redirected from an unsampled page to its representative.
_REDIRECT_WEIGHT = 0.1

# Cap on the scale factor. A page that needs more has sources with too little rank to contribute,
# so scaling further would only take rank from other pages.
_MAX_GAIN = 100.0


def assign_representatives(
    links: DataFrame, recruits: DataFrame, targets: Sequence[int], fraction: float
) -> DataFrame:
    """Map each page to the sampled page that represents its stratum, ``stand_in``.

    The result also includes the page's damped ``rank``, ``undamped`` rank and ``kind``.
    """
    if not 0 < fraction <= 0.5:
        raise ValueError(f"fraction must be above 0 and at most 0.5, not {fraction}")
    ranks = add_rank_positions(
        rank_links(links, {"rank": DAMPING, "undamped": UNDAMPED})
    )
    page_count = ranks.count()
    kind = (
        F.when(F.col("page_id").isin(list(targets)), "target")
        .when(F.col("recruited"), "recruit")
        .when(F.col("place") <= _HEAD_SHARE * fraction * page_count, "head")
        .when(F.col("out_links") > 0, "linking")
        .otherwise("dead_end")
    )
    pages = materialize(
        ranks.join(degrees(links), "page_id")
        .join(
            recruits.select("page_id", F.lit(True).alias("recruited")),
            "page_id",
            "left",
        )
        .select("page_id", "rank", "undamped", "place", kind.alias("kind"))
    )
    kind_stats = pages.groupBy("kind").agg(
        F.count("*").alias("pages"), F.sum("rank").alias("rank")
    )
    quotas = _allocate_sample_sizes(
        {row.kind: row for row in kind_stats.collect()}, page_count, fraction
    )
    num_strata = F.coalesce(
        *[F.when(F.col("kind") == name, n) for name, n in quotas.items()], F.lit(1)
    )
    stratum = F.struct(
        "kind", F.ceil(F.col("position") * num_strata / F.col("group_size"))
    )
    stratified = materialize(
        add_group_row_numbers(pages, "kind", ["place"]).withColumn("stratum", stratum)
    )
    representative = F.min_by("page_id", F.xxhash64("page_id"))
    mapping = with_group_totals(stratified, "stratum", {"stand_in": representative})
    return mapping.select("page_id", "rank", "undamped", "kind", "stand_in")


def _allocate_sample_sizes(
    kind_stats: dict[str, Row], page_count: int, fraction: float
) -> dict[str, int]:
    """Return the sample size per kind, given each kind's ``pages`` count and total ``rank``."""
    sample_size = fraction * page_count
    quotas = {
        name: kind_stats[name].pages
        for name in ("target", "head")
        if name in kind_stats
    }
    if recruits := kind_stats.get("recruit"):
        desired_recruits = fraction * recruits.pages
        if targets := kind_stats.get("target"):
            desired_recruits += (
                (1 - fraction) * targets.pages * recruits.rank / targets.rank
            )
        quotas["recruit"] = max(
            1,
            round(min(desired_recruits, recruits.pages, _RECRUIT_SHARE * sample_size)),
        )
    remaining_counts = {
        name: stats.pages for name, stats in kind_stats.items() if name not in quotas
    }
    sampling_rate = (sample_size - sum(quotas.values())) / max(
        sum(remaining_counts.values()), 1
    )
    return quotas | {
        name: max(1, round(sampling_rate * count))
        for name, count in remaining_counts.items()
    }


def sample_graph(
    links: DataFrame,
    titles: DataFrame,
    recruits: DataFrame,
    targets: Sequence[int] = (),
    fraction: float = 0.1,
    fit_iterations: int = 2,
) -> DataFrame:
    """Sample ``fraction`` of the pages to simulate link bombs from ``recruits`` on ``targets``.

    Returns weighted links ``(src, src_title, dst, dst_title, link_count)``. Each row represents
    about ``link_count`` out-links of its source's stratum. A sampled page without out-links has one
    row with a null ``dst``. Each of the ``fit_iterations`` runs PageRank on the sample once and
    refines its rank order.
    """
    mapping = materialize(assign_representatives(links, recruits, targets, fraction))
    sampled_pages = materialize(
        attach_titles(mapping.filter("page_id = stand_in"), titles)
    )
    sample = scratch_table(
        _downsample_pairs(_aggregate_sampled_links(links, mapping)), "sample"
    )
    for _ in range(fit_iterations):
        sample = _reweight_links(
            sample, _compute_page_scale_factors(sample, sampled_pages, mapping.count())
        )
    sample = _reweight_links(sample, _compute_target_scale_factors(sample, mapping))
    dangling_pages = prefix_page_columns(sampled_pages, "src").join(
        sample.select("src").distinct(), "src", "anti"
    )
    return (
        join_endpoint_pages(sample, sampled_pages)
        .unionByName(dangling_pages, allowMissingColumns=True)
        .fillna({"link_count": 0})
        .select("src", "src_title", "dst", "dst_title", "link_count")
    )


def _aggregate_sampled_links(links: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute the ``expected`` link count for each pair of sampled pages.

    This is the pair's share of all out-links of the source stratum, whose number of linking pages
    is ``members``.
    """
    skew = SkewProfile.measure(links, "src", "dst")
    flow = F.col("src_rank") * F.col("weight")
    is_bomb_dst = F.col("dst_kind").isin(_BOMB_KINDS)
    discounted_flow = flow * F.when(F.col("dst") == F.col("dst_stand_in"), 1).otherwise(
        _REDIRECT_WEIGHT
    )
    pairs = materialize(
        join_endpoint_pages(build_link_transitions(links, skew), mapping, skew=skew)
        .groupBy(
            F.col("src_stand_in").alias("src"),
            F.col("dst_stand_in").alias("dst"),
            "dst_kind",
        )
        .agg(
            F.sum(flow).alias("flow"),
            F.sum(discounted_flow).alias("pull"),
            F.sum("link_count").alias("link_count"),
            F.sum("weight").alias("weight"),
        )
    )
    totals = {
        "links": F.sum("link_count"),
        "members": F.sum("weight"),
        "all_flow": F.sum("flow"),
        "free_flow": F.sum(F.when(~is_bomb_dst, F.col("flow"))),
        "free_pull": F.sum(F.when(~is_bomb_dst, F.col("pull"))),
    }
    redistributed_flow = F.col("free_flow") * F.col("pull") / F.col("free_pull")
    share = F.when(is_bomb_dst, F.col("flow")).otherwise(redistributed_flow) / F.col(
        "all_flow"
    )
    return with_group_totals(pairs, "src", totals).withColumn(
        "expected", share * F.col("links")
    )


def _downsample_pairs(pairs: DataFrame) -> DataFrame:
    """Sample low-weight pairs and upweight those retained, so pages keep a typical out-degree."""
    expected = F.round("expected", 6)
    threshold = F.when(F.col("dst_kind").isin(_BOMB_KINDS), expected).otherwise(
        F.round("members")
    )
    count = (
        F.round(F.greatest(expected, threshold, F.lit(1)))
        .cast("bigint")
        .alias("link_count")
    )
    return pairs.filter(
        deterministic_uniform("src", "dst") * threshold <= expected
    ).select("src", "dst", count)


def _compute_page_scale_factors(
    sample: DataFrame, sampled_pages: DataFrame, page_count: int
) -> DataFrame:
    """Return the scale factor for each sampled page that is neither a target nor a recruit.

    The factor is the page's share of the rank that all sampled pages receive through links in the
    full graph, divided by its share in the sample.
    """
    ranks = rank_links(sample, {"sampled": DAMPING})
    expected_inflow = F.col("rank") - (1 - DAMPING) / max(page_count, 1)
    actual_inflow = F.col("sampled") - (1 - DAMPING) / max(ranks.count(), 1)
    linked_pages = sample.select(F.col("dst").alias("page_id")).distinct()
    pages = sampled_pages.join(ranks, "page_id").join(linked_pages, "page_id")
    normalizer = (
        pages.agg(F.try_divide(F.sum(actual_inflow), F.sum(expected_inflow))).first()[0]
        or 1.0
    )
    scale_factor = F.try_divide(expected_inflow * normalizer, actual_inflow)
    return pages.filter(~F.col("kind").isin(_BOMB_KINDS)).select(
        "page_id", scale_factor
    )


def _compute_target_scale_factors(sample: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the scale factor for each target.

    The factor is the ratio of the target's undamped rank to the recruits' in the full graph,
    divided by the same ratio in the sample.
    """
    pages = mapping.join(rank_links(sample, {"sampled": UNDAMPED}), "page_id", "left")
    recruits = pages.filter("kind = 'recruit'")
    normalizer = (
        recruits.agg(F.try_divide(F.sum("sampled"), F.sum("undamped"))).first()[0]
        or 1.0
    )
    scale_factor = F.try_divide(F.col("undamped") * normalizer, "sampled")
    return pages.filter("kind = 'target'").select("page_id", scale_factor)


def _reweight_links(sample: DataFrame, scale_factors: DataFrame) -> DataFrame:
    """Scale each page's in-link counts by its factor, if any, keeping every count at least 1."""
    with_factors = salted_join(sample, scale_factors.toDF("dst", "gain"), "dst", "left")
    scale_factor = F.least(F.coalesce(F.round("gain", 6), F.lit(1.0)), F.lit(_MAX_GAIN))
    count = F.greatest(
        F.round(F.col("link_count") * scale_factor).cast("bigint"), F.lit(1)
    )
    return scratch_table(
        with_factors.select("src", "dst", count.alias("link_count")), "sample"
    )
