"""Find the articulation points and bridges of a link graph without a depth-first search.

The algorithm works on any spanning tree (Tarjan and Vishkin, 1985). Tree edges, each identified by
its child page, are grouped into biconnected components (blocks). Removing a page leaves one piece
for each block that contains it, and an edge that forms a block by itself is a bridge.

Most of a link graph is a single block. This core is expanded first and then contracted to a few of
its pages, so the many passes over the tree process little more than the fringe (non-core pages).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.adjacency import (
    symmetrize_links,
    distinct_links,
    to_undirected_edges,
)
from linkloom.operators.components import name_groups, weak_components
from linkloom.operators.forests import (
    resolve_pointer_chains,
    spanning_forest,
    compute_subtree_min_max,
    compute_euler_tour,
)
from linkloom.operators.frames import explode_records
from linkloom.operators.graph import LinkGraph, fixed_partitioning
from linkloom.operators.ordering import add_row_numbers
from linkloom.operators.skew import (
    join_endpoint_pages,
    salted_join,
    prefix_page_columns,
    with_group_totals,
)
from linkloom.runtime import scratch_table

# Stop expanding the core once a step grows it by at most this fraction. Any core gives exact results.
_MIN_CORE_GROWTH = 0.05


def cut_points(links: DataFrame) -> DataFrame:
    """Compute the effect of removing each page, ignoring direction, duplicates and self-links.

    Removing a page splits the rest of its connected component into ``pieces``, with
    ``pages_cut_off`` pages outside the largest. ``bridges`` counts its edges that are on no cycle.
    ``group_id`` is the lowest page id reachable without crossing a bridge, so an edge is a bridge
    if and only if its endpoints have different group ids.
    """
    canonical_links = links.select(
        F.least("src", "dst"), F.greatest("src", "dst")
    ).toDF("src", "dst")
    pairs = scratch_table(distinct_links(canonical_links), "edges")
    with LinkGraph(symmetrize_links(pairs)) as graph:
        degree = F.count_if(F.col("src") != F.col("dst"))
        pages = graph.edges.groupBy("src").agg(degree).toDF("page_id", "neighbours")
        with fixed_partitioning(links.sparkSession, graph.skew):
            pages = scratch_table(pages, "pages")
        seeds = _select_seed_edge(graph, pages)
        edges = _contract_core(graph, pages, seeds) if seeds else pairs.limit(0)
    cut_stats = scratch_table(_compute_cut_points(edges), "cuts")
    # Collect a single row: the group id for the core pages that the contraction removed.
    core_group_id = (
        cut_stats.filter(F.col("page_id").isin(seeds[:1]))
        .agg(F.min("group_id"))
        .first()[0]
    )
    has_neighbours = F.col("neighbours") > 0
    return pages.join(cut_stats, "page_id", "left").select(
        "page_id",
        F.coalesce("pieces", has_neighbours.cast("bigint")).alias("pieces"),
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("pages_cut_off", "bridges")
        ],
        F.coalesce("group_id", F.when(has_neighbours, core_group_id), "page_id").alias(
            "group_id"
        ),
    )


def _select_seed_edge(graph: LinkGraph, pages: DataFrame) -> list[int]:
    """Return the highest-degree page and its highest-degree neighbour, or ``[]`` if no edges."""
    order = F.desc("neighbours"), "page_id"
    hub = pages.filter(F.col("neighbours") > 0).orderBy(*order).first()
    if hub is None:
        return []
    hub_edges = graph.edges.filter(
        (F.col("src") == hub.page_id) & (F.col("dst") != hub.page_id)
    )
    neighbours = pages.join(
        hub_edges.select(F.col("dst").alias("page_id")), "page_id", "left_semi"
    )
    return [hub.page_id, neighbours.orderBy(*order).first().page_id]


def _expand_core(graph: LinkGraph, pages: DataFrame, seeds: list[int]) -> DataFrame:
    """Grow a biconnected core from the seeds by adding pages with two or more core neighbours."""
    core_degree = F.col("ties")
    is_new = (F.col("earlier") < 2) & (F.col("ties") >= 2)
    initial_state = pages.filter(F.col("page_id").isin(seeds)).select(
        "page_id", F.lit(0), F.lit(2)
    )
    state = initial_state.toDF("page_id", "earlier", "ties")
    core_size = 0
    num_added = len(seeds)
    with fixed_partitioning(pages.sparkSession, graph.skew):
        while num_added > _MIN_CORE_GROWTH * core_size:
            messages = graph.gather(state.filter(is_new), F.count("*").alias("news"))
            joined = state.join(messages, "page_id", "full").fillna(0)
            next_state = joined.select(
                "page_id", core_degree, core_degree + F.col("news")
            ).toDF(*state.columns)
            state = scratch_table(next_state, "core")
            core_size, num_added = core_size + num_added, state.filter(is_new).count()
    return state.filter(core_degree >= 2).select("page_id")


def _contract_core(graph: LinkGraph, pages: DataFrame, seeds: list[int]) -> DataFrame:
    """Return the materialized edges of a smaller graph that gives the same results for its pages.

    Core pages adjacent to the fringe are kept, each connected to both seeds. The lowest core ids,
    which determine the group id, are also kept: enough for the core to stay larger than the fringe.
    """
    core = _expand_core(graph, pages, seeds)
    fringe = scratch_table(
        pages.filter("neighbours > 0").join(core, "page_id", "anti"), "fringe"
    )
    fringe_edges = graph.checkpoint(
        graph.with_source_values(fringe).select("page_id", "dst")
    )
    boundary_pages = core.join(
        fringe_edges.select("dst").distinct().toDF("page_id"), "page_id", "left_semi"
    )
    numbered = add_row_numbers(core, ["page_id"], "place")
    lowest_ids = numbered.filter(
        F.col("place") <= fringe.count() + len(seeds) + 1
    ).drop("place")
    edges_to_seeds = boundary_pages.union(lowest_ids).select(
        "page_id", F.explode(F.array(*map(F.lit, seeds)))
    )
    seed_edge = graph.edges.filter(F.col("src").isin(seeds) & F.col("dst").isin(seeds))
    contracted_edges = (
        seed_edge.select("src", "dst").union(fringe_edges).union(edges_to_seeds)
    )
    return scratch_table(to_undirected_edges(contracted_edges), "edges")


def _compute_cut_points(edges: DataFrame) -> DataFrame:
    """Compute :func:`cut_points` from materialized undirected edges, with null for no bridges."""
    pages = compute_euler_tour(spanning_forest(edges))
    tree = scratch_table(pages.join(_blocks(edges, pages), "page_id", "left"), "blocks")
    is_bridge = F.col("block_size") == 1
    bridge_endpoints = tree.filter(is_bridge).select(
        F.explode(F.array("page_id", "parent"))
    )
    bridge_counts = (
        bridge_endpoints.toDF("page_id")
        .groupBy("page_id")
        .agg(F.count("*").alias("bridges"))
    )
    parent_pointer = F.when(~is_bridge, F.col("parent")).otherwise(F.col("page_id"))
    roots = resolve_pointer_chains(
        tree.select("page_id", parent_pointer).toDF("node", "onward")
    )
    groups = name_groups(roots.select("node", "end").toDF("page_id", "label"), "group")
    result = _pieces(tree).join(bridge_counts, "page_id", "left")
    return result.join(groups.drop("group_size"), "page_id", "left")


def _join_parent_columns(pages: DataFrame, *columns: str) -> DataFrame:
    """Return the non-root pages with their parents' ``columns`` added as ``parent_<column>``."""
    parents = prefix_page_columns(pages.select("page_id", *columns), "parent")
    return salted_join(pages.filter(F.col("parent").isNotNull()), parents, "parent")


def _blocks(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(page_id, block_id, block_size)`` for the parent edge of each non-root page."""
    edge_intervals = scratch_table(
        join_endpoint_pages(edges, pages.select("page_id", "enter", "leave")), "edges"
    )
    both_directions = explode_records(
        {"page_id": F.col("src"), "neighbour": F.col("dst_enter")},
        {"page_id": F.col("dst"), "neighbour": F.col("src_enter")},
    )
    min_max_aggs = F.min("neighbour").alias("low"), F.max("neighbour").alias("high")
    page_bounds = (
        edge_intervals.select(both_directions).groupBy("page_id").agg(*min_max_aggs)
    )
    subtree_bounds = compute_subtree_min_max(
        scratch_table(pages.join(page_bounds, "page_id"), "reach")
    )
    children = _join_parent_columns(pages, "enter", "leave")
    # A cross edge between disjoint subtrees closes a cycle through its endpoints' parent edges.
    cross_edges = edge_intervals.filter(
        "src_leave < dst_enter OR dst_leave < src_enter"
    ).select("src", "dst")
    # An edge from a page's subtree to outside its parent's subtree closes a cycle through the
    # parent edges of both pages.
    linked_to_parent = children.join(subtree_bounds, "page_id").filter(
        "low < parent_enter OR high > parent_leave"
    )
    auxiliary_edges = cross_edges.union(linked_to_parent.select("page_id", "parent"))
    return weak_components(
        auxiliary_edges, pages.filter(F.col("parent").isNotNull()), "block"
    )


def _pieces(tree: DataFrame) -> DataFrame:
    """Return ``(page_id, pieces, pages_cut_off)``: a piece per child block plus any remainder."""
    child_block_stats = (
        _join_parent_columns(tree, "block_id")
        .filter(~F.col("block_id").eqNullSafe(F.col("parent_block_id")))
        .groupBy("parent", "block_id")
        .agg(F.sum("subtree_size").alias("size"))
        .groupBy(F.col("parent").alias("page_id"))
        .agg(
            F.count("*").alias("parts"),
            F.sum("size").alias("below"),
            F.max("size").alias("most"),
        )
    )
    with_component_size = with_group_totals(tree, "tree", {"island_size": F.count("*")})
    num_other_pages = F.col("island_size") - 1
    remainder_size = num_other_pages - F.col("below")
    return (
        with_component_size.join(child_block_stats, "page_id", "left")
        .fillna(0, ["parts", "below", "most"])
        .select(
            "page_id",
            (F.col("parts") + (remainder_size > 0).cast("bigint")).alias("pieces"),
            (num_other_pages - F.greatest("most", remainder_size)).alias(
                "pages_cut_off"
            ),
        )
    )
