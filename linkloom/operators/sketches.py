"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import is_finite
from linkloom.operators.adjacency import endpoints, self_links, to_simple_graph
from linkloom.operators.frames import explode_records
from linkloom.operators.graph import LinkGraph
from linkloom.operators.reach import reach_by_tiles
from linkloom.operators.skew import SkewProfile
from linkloom.operators.tiles import should_use_tiles

# The count error of a frequent-items sketch tracking n items is below this factor times rows / n.
_FREQUENCY_ERROR_FACTOR = 3.5


def linking_pages(links: DataFrame, log_size: int = 13) -> DataFrame:
    """Return, per ``dst``, the exact ``links`` count and approximate distinct ``linking_pages``.

    The theta sketch keeps the ``2 ** log_size`` smallest hashes. It is exact up to that many
    sources, has about 1% error beyond that, and is independent of row order and duplicates.
    """
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("src", log_size))
    return links.groupBy("dst").agg(
        F.count("*").alias("links"), estimate.alias("linking_pages")
    )


def find_heavy_hitter_targets(links: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find pages that receive at least ``min_share`` of all links, in one bounded-memory scan.

    The count error is at most a quarter of that share, and no page below half of it is returned.
    """
    max_items_tracked = math.ceil(4 * _FREQUENCY_ERROR_FACTOR / min_share)
    num_merge_groups = links.sparkSession.sparkContext.defaultParallelism
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("dst"), F.lit(max_items_tracked)
    )
    # Merge in two stages so that no single task receives one sketch per input split.
    partial_sketches = links.groupBy(
        (F.spark_partition_id() % num_merge_groups).alias("merger")
    ).agg(sketch.alias("sketch"), F.count("*").alias("links"))
    combined_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    # Group by a constant so that empty input yields no row, and hence no sketch to read.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        combined_sketch.alias("sketch"), F.sum("links").alias("total_links")
    )
    top_k = F.lit(math.ceil(2 / min_share))
    frequent_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    link_share = F.col("links") / F.col("total_links")
    return (
        merged.select(F.inline(frequent_items).alias("dst", "links"), "total_links")
        .filter(link_share >= 0.75 * min_share)
        .select("dst", "links", link_share.alias("link_share"), "total_links")
    )


def approx_score_quantiles(
    scores: DataFrame,
    page_topics: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return approximate percentiles of the finite scores in each topic.

    The relative rank error is at most 1 / ``accuracy``.
    """
    tags = page_topics.select("page_id", "topic").dropna().distinct()
    quantiles = F.percentile_approx(
        "score", [pct / 100 for pct in percentiles], accuracy
    )
    records = [
        {"pct": pct, "score": F.col("scores")[i]} for i, pct in enumerate(percentiles)
    ]
    return (
        tags.join(scores.filter(is_finite(F.col("score"))), "page_id")
        .groupBy("topic")
        .agg(F.count("*").alias("pages"), quantiles.alias("scores"))
        .select("topic", "pages", explode_records(*records))
        .select("topic", "pct", "pages", "score")
    )


def supporters(links: DataFrame, max_hops: int = 3, log_size: int = 9) -> DataFrame:
    """Estimate how many other pages reach each page within 1 to ``max_hops`` hops.

    Each page propagates a HyperLogLog sketch of the pages that reach it along its out-links (Boldi,
    Rosa and Vigna, 2011). The error is about ``2 ** (-log_size / 2)``; one-hop counts are exact.
    """
    skew = SkewProfile.measure(links, "src")
    estimate_reach = (
        reach_by_tiles if should_use_tiles(links, skew.rows) else _reach_by_joins
    )
    records = [
        {"hops": n, "supporters": F.col(f"within_{n}")} for n in range(1, max_hops + 1)
    ]
    return estimate_reach(links, skew, max_hops, log_size).select(
        "page_id", explode_records(*records)
    )


def _reach_by_joins(
    links: DataFrame, skew: SkewProfile, max_hops: int, log_size: int
) -> DataFrame:
    """Like :func:`reach_by_tiles`, for a graph that is small enough to shuffle whole sketches."""
    edges = to_simple_graph(links).union(self_links(endpoints(links)))
    with LinkGraph(edges, skew) as graph:
        sketches = graph.checkpoint(
            graph.edges.groupBy(F.col("dst").alias("page_id")).agg(
                F.hll_sketch_agg("src", log_size).alias("sketch"),
                (F.count("*") - 1).alias("within_1"),
            )
        )
        counts = sketches.drop("sketch")
        for hops in range(2, max_hops + 1):
            sketches = graph.checkpoint(
                graph.gather(sketches, F.hll_union_agg("sketch").alias("sketch"))
            )
            estimate = F.greatest(
                F.hll_sketch_estimate("sketch") - 1, f"within_{hops - 1}"
            )
            reach_count = estimate.alias(f"within_{hops}")
            counts = counts.join(sketches, "page_id").select(
                *counts.columns, reach_count
            )
    return counts
