"""PageRank without rank leakage: recursively prune dead ends, rank the rest, then score pruned pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import total
from linkloom.operators.adjacency import build_link_transitions
from linkloom.operators.frames import union_all
from linkloom.operators.pagerank import rank_links
from linkloom.operators.peeling import in_dependency_order, peel_dead_ends
from linkloom.operators.skew import SkewProfile, prefix_page_columns
from linkloom.operators.waves import settle
from linkloom.runtime import scratch_table


def rank_with_dead_ends_pruned(links: DataFrame) -> DataFrame:
    """Return ``(page_id, rank, pruned_round)``. The taxed ranks of the retained pages sum to 1.

    A pruned page's rank is the sum of its sources' contributions, using the original link weights.
    """
    skew = SkewProfile.measure(links, "src", "dst")
    edges = scratch_table(build_link_transitions(links, skew), "edges")
    pruned_pages = scratch_table(peel_dead_ends(edges.select("src", "dst")), "peeled")
    # A page that links to a retained page is also retained, so checking the destination is enough.
    flagged_edges = scratch_table(
        skew.join(edges, prefix_page_columns(pruned_pages, "dst"), "dst", "left"),
        "edges",
    )
    is_retained = F.col("dst_pruned_round").isNull()
    ranks = rank_links(
        flagged_edges.filter(is_retained).select("src", "dst", "link_count")
    )
    pruned_edges = skew.join(
        flagged_edges.filter(~is_retained),
        prefix_page_columns(ranks, "src"),
        "src",
        "left",
    )
    return union_all(
        [
            ranks,
            _score_pruned_pages(
                scratch_table(pruned_edges, "edges"), pruned_pages, skew
            ),
        ]
    )


def _score_pruned_pages(
    pruned_edges: DataFrame, pruned_pages: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Add ``rank`` to the pruned pages, using their incoming edges and ``src_rank`` where known."""
    is_src_pruned = F.col("src_rank").isNull()
    weight = F.col("weight")
    aggregates = F.count_if(is_src_pruned), total(F.col("src_rank") * weight)
    totals_by_dst = skew.grouped(
        pruned_edges, "dst", lambda df: df.groupBy("dst").agg(*aggregates)
    )
    inflow = totals_by_dst.toDF("page_id", "waiting", "value")
    initial_state = (
        pruned_pages.select("page_id").join(inflow, "page_id", "left").fillna(0)
    )
    propagation = in_dependency_order(
        F.sum(F.col("value") * F.coalesce(weight, F.lit(1.0))),
        lambda rank, src_rank, edge: rank + src_rank * edge["weight"],
    )
    internal_edges = pruned_edges.filter(is_src_pruned).select("src", "dst", weight)
    scored = settle(internal_edges, scratch_table(initial_state, "state"), propagation)
    return scored.select("page_id", F.col("value").alias("rank")).join(
        pruned_pages, "page_id"
    )
