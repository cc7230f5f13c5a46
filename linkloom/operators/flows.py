"""Compute the minimum cut between two sets of pages using maximum flow.

Every link has unit capacity. All links out of the sources and into the sinks start saturated, which
leaves the intermediate pages with an excess or a deficit. The algorithm is push-relabel (Goldberg
and Tarjan, 1988), run in phases. Each phase labels every page with its exact distance from an
excess, then pushes all deficits toward lower labels at once, as far as residual capacity (``room``)
allows. A blocked deficit either has a higher label in the next phase or is permanently unreachable.

Most deficits are resolved by a nearby excess. On a large graph the phases therefore run only on the
links into the pages around the deficits, and that subgraph is expanded until no deficit could be
resolved from outside it.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.adjacency import (
    aggregate_hot_links,
    count_links,
    endpoints,
    reverse_links,
)
from linkloom.operators.frames import explode_records, alias_columns, union_all
from linkloom.operators.graph import LinkGraph
from linkloom.operators.ordering import add_running_totals
from linkloom.operators.skew import (
    SkewProfile,
    join_endpoint_pages,
    salted_join,
    prefix_page_columns,
)
from linkloom.operators.traversal import spread_minimum
from linkloom.operators.waves import Wave, is_own_row, own, settle
from linkloom.runtime import scratch_table

# Below this link count, a phase on the full graph costs no more than one on a subgraph.
MIN_LINKS_TO_NARROW = 500_000

# Hops added by each subgraph expansion. After the last one, the phases run on the full graph.
WIDENINGS = (4, 8, 16)

_log = logging.getLogger(__name__)


def find_minimum_cut(links: DataFrame, terminals: DataFrame) -> DataFrame:
    """Find the smallest set of links whose removal disconnects the sources from the sinks.

    ``terminals`` is ``(page_id, is_sink)``, where false marks a source and null is ignored. If
    there are several minimum cuts, the one closest to the sinks is chosen. Returns link counts
    with the endpoint flags ``src_is_sink`` and ``dst_is_sink``.
    """
    terminal_flags = terminals.select("page_id", "is_sink").dropna()
    skew = SkewProfile.measure(links, "src", "dst")
    link_counts = aggregate_hot_links(links.filter(F.col("src") != F.col("dst")), skew)
    flagged_links = join_endpoint_pages(link_counts, terminal_flags, "left", skew)
    flow_links = flagged_links.filter(
        "src_is_sink IS NOT TRUE AND dst_is_sink IS NOT FALSE"
    )
    flow_links = scratch_table(flow_links, "links")
    residual_graph, balances = _saturate_terminal_edges(flow_links)
    if skew.rows >= MIN_LINKS_TO_NARROW:
        sink_side = _compute_local_max_flow(residual_graph, balances)
    else:
        *_, sink_side = _compute_max_flow(_sum_nonzero_by_key(residual_graph), balances)
    labeled_links = skew.join(
        flow_links, prefix_page_columns(sink_side, "dst"), "dst", "left"
    )
    links_into_sink_side = labeled_links.filter("dst_is_sink OR dst_label IS NOT NULL")
    cut = skew.join(
        links_into_sink_side, prefix_page_columns(sink_side, "src"), "src", "left_anti"
    )
    return count_links(cut).select(
        "src", "dst", "link_count", "src_is_sink", "dst_is_sink"
    )


def _compute_max_flow(
    room: DataFrame, balances: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run push-relabel phases until no excess can reach a deficit.

    Returns the final residual graph, the final balances and the sink side of the cut, which is
    the set of pages that can still reach a deficit.
    """
    while (pushes := _move_deficits(room, balances)) is not None:
        room, balances = _update_residual_graph(pushes, room, balances)
    deficits = balances.filter(F.col("balance") < 0).withColumn("label", F.lit(0))
    return (
        room,
        balances,
        scratch_table(spread_minimum(reverse_links(room), deficits), "behind"),
    )


def _compute_local_max_flow(room: DataFrame, balances: DataFrame) -> DataFrame:
    """Return the same sink side as :func:`_compute_max_flow`, exploring as few pages as needed.

    A flow on a subgraph is also valid on the full graph. Once every page that can still reach a
    deficit has been explored, no other link leads to those pages, so the flow is maximum.
    """
    frontier = balances.filter(F.col("balance") < 0).select("page_id")
    subgraph = room.limit(0)
    explored = frontier.limit(0)
    with LinkGraph(reverse_links(room)) as reversed_graph:
        for hops in WIDENINGS:
            edge_batches, excess_pages = [subgraph], balances.filter(
                F.col("balance") > 0
            ).select("page_id")
            for _ in range(hops):
                inbound_edges = reversed_graph.with_source_values(frontier).select(
                    "dst", "page_id", "room"
                )
                edge_batches.append(
                    reversed_graph.checkpoint(inbound_edges.toDF(*room.columns))
                )
                explored = explored.union(frontier)
                predecessors = (
                    edge_batches[-1].select(F.col("src").alias("page_id")).distinct()
                )
                next_frontier = predecessors.join(
                    explored.union(excess_pages), "page_id", "left_anti"
                )
                if (frontier := scratch_table(next_frontier, "pages")).isEmpty():
                    break
            subgraph, explored = _sum_nonzero_by_key(
                union_all(edge_batches)
            ), scratch_table(explored, "pages")
            subgraph_pages = endpoints(subgraph).union(explored)
            local_balances, other_balances = (
                _sum_nonzero_by_key(balances.join(subgraph_pages, "page_id", how))
                for how in ("semi", "anti")
            )
            subgraph, local_balances, sink_side = _compute_max_flow(
                subgraph, local_balances
            )
            balances = local_balances.union(other_balances)
            frontier = sink_side.select("page_id").join(
                explored, "page_id", "left_anti"
            )
            if (frontier := scratch_table(frontier, "pages")).isEmpty():
                return sink_side
    remaining_edges = salted_join(room, explored.toDF("dst"), "dst", "left_anti")
    return _compute_max_flow(
        _sum_nonzero_by_key(subgraph.unionByName(remaining_edges)), balances
    )[-1]


def _saturate_terminal_edges(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Saturate the source and sink links, and return the initial residual graph and balances.

    The residual graph is ``(src, dst, room)``. Both results cover only non-terminal pages.
    """
    capacity = F.col("link_count")
    from_source = F.col("src_is_sink").isNotNull()
    into_sink = F.col("dst_is_sink").isNotNull()
    balances = links.filter(from_source != into_sink).select(
        F.when(from_source, F.col("dst")).otherwise(F.col("src")).alias("page_id"),
        F.when(from_source, capacity).otherwise(-capacity).alias("balance"),
    )
    residual_graph = links.filter(~from_source & ~into_sink).select(
        "src", "dst", capacity.alias("room")
    )
    return residual_graph, _sum_nonzero_by_key(balances)


def _move_deficits(room: DataFrame, balances: DataFrame) -> DataFrame | None:
    """Return one phase's ``(src, dst, amount)`` pushes, or None if no excess can reach a deficit."""
    deficits = balances.filter(F.col("balance") < 0)
    excess_pages = balances.filter(F.col("balance") > 0).withColumn("label", F.lit(0))
    heights = spread_minimum(room, excess_pages, hop_cost=1).toDF("page_id", "height")
    reachable_deficits = scratch_table(deficits.join(heights, "page_id"), "deficits")
    page_count, max_height = reachable_deficits.agg(
        F.count("*"), F.max("height")
    ).first()
    if not page_count:
        return None
    _log.info(
        "moving the deficits of %d pages, up to %d links from a surplus",
        page_count,
        max_height,
    )
    # Requests follow reversed links. A page requests flow from its predecessors in order, each up
    # to the link's residual capacity.
    requests = join_endpoint_pages(
        reverse_links(room), heights.filter(F.col("height") <= max_height)
    )
    admissible_requests = scratch_table(
        requests.filter("src_height = dst_height + 1"), "requests"
    )
    ordered_requests = add_running_totals(
        admissible_requests, "src", [F.xxhash64("src", "dst")], "room"
    )
    ordered_requests = scratch_table(
        ordered_requests.select("src", "dst", "room", "earlier", "src_height"),
        "requests",
    )
    deficit = -F.col("balance")
    initial_state = {
        "deficit": deficit,
        "need": deficit,
        "asked": F.lit(0).cast("bigint"),
    }
    demands = settle(
        ordered_requests,
        reachable_deficits.select("page_id", *alias_columns(initial_state)),
        _build_demand_wave(),
    )
    requests_with_demand = salted_join(
        ordered_requests, demands.select("page_id", "need").toDF("src", "need"), "src"
    )
    pushes = reverse_links(
        requests_with_demand.select("src", "dst", _allocate_demand().alias("amount"))
    )
    return scratch_table(pushes.filter(F.col("amount") > 0), "moves")


def _allocate_demand() -> Column:
    """Return the share of a page's ``need`` allocated to one request after the ``earlier`` ones."""
    return F.greatest(F.least(F.col("need") - F.col("earlier"), "room"), F.lit(0))


def _build_demand_wave() -> Wave:
    """Build the :class:`Wave` that propagates demand along requests.

    A page's ``need`` is its ``deficit`` plus all flow requested from it. ``asked`` is the part of
    that demand it has already propagated.
    """
    deficit, propagated_demand = (
        F.coalesce(own(name), F.lit(0)) for name in ("deficit", "need")
    )
    updates = alias_columns(
        {
            "deficit": deficit,
            "need": deficit + F.sum(_allocate_demand()),
            "asked": propagated_demand,
        }
    )

    def aggregate_demand(messages: DataFrame) -> DataFrame:
        relevant_messages = messages.filter(is_own_row() | (_allocate_demand() > 0))
        return relevant_messages.groupBy(F.col("dst").alias("page_id")).agg(*updates)

    def propagate_locally(
        page_states: dict[int, dict], requests_by_page: dict[int, list[dict]]
    ) -> None:
        requests = [
            request
            for page_requests in requests_by_page.values()
            for request in page_requests
        ]
        for request in sorted(requests, key=lambda request: -request["src_height"]):
            if state := page_states.get(request["src"]):
                start = request["earlier"]
                end = request["earlier"] + request["room"]
                if (
                    extra_demand := min(state["need"], end) - max(state["asked"], start)
                ) > 0:
                    default_state = {
                        "page_id": request["dst"],
                        "deficit": 0,
                        "need": 0,
                        "asked": 0,
                    }
                    page_states.setdefault(request["dst"], default_state)[
                        "need"
                    ] += extra_demand

    # Every hop recomputes the sum over all requests, so no edges can be pruned.
    return Wave(
        F.col("need") > F.col("asked"),
        aggregate_demand,
        lambda _, edges: edges,
        propagate_locally,
    )


def _update_residual_graph(
    pushes: DataFrame, room: DataFrame, balances: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply ``pushes`` to the residual graph and the balances.

    A push reduces a link's residual capacity and adds the same amount to the reverse link.
    """
    src = F.col("src")
    dst = F.col("dst")
    amount = F.col("amount")
    capacity_deltas = explode_records(
        {"src": src, "dst": dst, "room": -amount},
        {"src": dst, "dst": src, "room": amount},
    )
    balance_deltas = explode_records(
        {"page_id": src, "balance": -amount}, {"page_id": dst, "balance": amount}
    )
    return _sum_nonzero_by_key(
        room.union(pushes.select(capacity_deltas))
    ), _sum_nonzero_by_key(balances.union(pushes.select(balance_deltas)))


def _sum_nonzero_by_key(df: DataFrame) -> DataFrame:
    """Sum the last column grouped by all others, and write the nonzero sums to a scratch table."""
    *key_columns, value_column = df.columns
    sums = df.groupBy(key_columns).agg(F.sum(value_column).alias(value_column))
    return scratch_table(sums.filter(F.col(value_column) != 0), value_column)
