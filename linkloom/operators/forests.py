"""Compute spanning forests and subtree aggregates in a logarithmic number of passes.

No operator traverses a tree level by level, so a chain of a million pages scales as well as a star.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.adjacency import symmetrize_links, reverse_links
from linkloom.operators.frames import empty_frame, explode_records, union_all
from linkloom.operators.graph import fixed_partitioning
from linkloom.operators.ordering import add_row_numbers
from linkloom.operators.skew import (
    SkewProfile,
    join_endpoint_pages,
    salted_join,
    with_group_totals,
)
from linkloom.runtime import scratch_table

# Number of Euler tour slots aggregated into a single slot at the next level.
SLOTS_PER_BLOCK = 64


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow ``(node, onward)`` pointers to the end of each chain and return ``(node, end, steps)``.

    The last node of a chain points to itself. Uses pointer jumping (Wyllie, 1979), where every
    pass doubles the distance that a pointer spans.
    """
    is_end = F.col("node") == F.col("onward")
    initial_state = {"steps": (~is_end).cast("bigint"), "arrived": is_end}
    state = scratch_table(
        pointers.select("node", "onward").withColumns(initial_state), "pointers"
    )
    with fixed_partitioning(state.sparkSession, SkewProfile.measure(state, "node")):
        while (skew := SkewProfile.measure(state.filter("NOT arrived"), "onward")).rows:
            successors = state.select("node", F.struct(state.columns)).toDF(
                "onward", "ahead"
            )
            joined = skew.join(state.filter("NOT arrived"), successors, "onward")
            steps = F.col("steps") + F.col("ahead.steps")
            advanced = joined.select("node", "ahead.onward", steps, "ahead.arrived")
            state = scratch_table(state.filter("arrived").union(advanced), "pointers")
    return state.select("node", F.col("onward").alias("end"), "steps")


def spanning_forest(pairs: DataFrame) -> DataFrame:
    """Return an acyclic subset of the undirected ``pairs`` that connects the same pages.

    Each component merges with its lowest-hash neighbour, which at least halves the number of
    components per level. A component is identified by the id of one member, and ``absorbed`` is
    the id of the component that an edge merged away. Every tree therefore has exactly one page
    that is never absorbed.
    """
    forest_edges = [
        empty_frame(pairs.sparkSession, "src bigint, dst bigint, absorbed bigint")
    ]
    edges = pairs.select("src", "dst", F.struct("src", "dst").alias("pair"))
    for level in count():
        if edges.isEmpty():
            return scratch_table(union_all(forest_edges), "forest")
        min_hash_neighbour = F.min(
            F.struct(F.xxhash64(F.lit(level), "dst"), "dst", "pair")
        ).alias("nearest")
        selected_edges = symmetrize_links(edges).groupBy("src").agg(min_hash_neighbour)
        # Two components can select each other, but longer cycles are impossible. Break the cycle
        # by hooking the higher id onto the lower.
        hook = F.max(
            F.struct(F.col("src").alias("node"), F.col("nearest.dst").alias("onward"))
        )
        hooks = selected_edges.groupBy("nearest.pair").agg(
            hook.alias("hook"), F.count("*").alias("picks")
        )
        hooks = scratch_table(hooks, "hooks")
        forest_edges.append(
            hooks.select("pair.*", F.col("hook.node").alias("absorbed"))
        )
        roots = hooks.filter(F.col("picks") == 2).select("hook.onward", "hook.onward")
        components = resolve_pointer_chains(hooks.select("hook.*").union(roots)).select(
            "node", "end"
        )
        component_ids = F.col("src_group"), F.col("dst_group")
        cross_edges = join_endpoint_pages(
            edges, components.toDF("page_id", "group")
        ).filter(component_ids[0] != component_ids[1])
        grouped_edges = cross_edges.groupBy(
            F.least(*component_ids).alias("src"),
            F.greatest(*component_ids).alias("dst"),
        )
        edges = scratch_table(grouped_edges.agg(F.min("pair").alias("pair")), "edges")


def compute_euler_tour(forest: DataFrame) -> DataFrame:
    """Root a :func:`spanning_forest` and compute the Euler tour of each tree.

    Returns ``(page_id, parent, tree, enter, leave, subtree_size)``. The tour traverses every edge
    once in each direction. It first visits a page at step ``enter`` and finally exits it at
    ``leave``, so the page's subtree is the pages entered in between. Roots have a null parent.
    """
    arcs = add_row_numbers(
        symmetrize_links(forest.select("src", "dst")), ["src", "dst"], "node"
    )
    arcs = with_group_totals(
        arcs, "src", {"first": F.min("node"), "last": F.max("node")}
    )
    non_root_pages = forest.select(
        F.col("absorbed").alias("src"), F.lit(True).alias("has_parent")
    )
    # The tour enters a page along one edge and leaves along the next. After the last edge it wraps
    # around to the first, except at the root, where it ends.
    next_arc = F.when(F.col("node") < F.col("last"), F.col("node") + 1)
    next_arc = next_arc.when(F.col("has_parent"), F.col("first")).alias("turn")
    arcs = salted_join(scratch_table(arcs, "arcs"), non_root_pages, "src", "left")
    arcs = scratch_table(arcs.select("src", "dst", "node", next_arc), "arcs")
    arc_successors = arcs.drop("turn").join(
        reverse_links(arcs.drop("node")), ["src", "dst"]
    )
    arc_positions = resolve_pointer_chains(
        arc_successors.withColumn("onward", F.coalesce("turn", "node"))
    )
    # Steps are counted from the end, but a reversed Euler tour is still a valid tour.
    children = (
        arcs.join(arc_positions, "node")
        .groupBy(
            F.col("end").alias("tree"), F.least("src", "dst"), F.greatest("src", "dst")
        )
        .agg(
            F.max_by("dst", "steps").alias("page_id"),
            F.max_by("src", "steps").alias("parent"),
            (F.min("steps") + 1).alias("enter"),
            (F.max("steps") + 1).alias("leave"),
        )
    )
    children = scratch_table(
        children.select("page_id", "parent", "tree", "enter", "leave"), "tour"
    )
    roots = children.groupBy("tree").agg(
        F.max_by("parent", "leave").alias("page_id"),
        F.lit(0).alias("enter"),
        (F.max("leave") + 1).alias("leave"),
    )
    subtree_size = F.shiftright(F.col("leave") - F.col("enter") + 1, 1)
    return union_all([children, roots]).withColumn("subtree_size", subtree_size)


def compute_subtree_min_max(pages: DataFrame) -> DataFrame:
    """Return ``(page_id, low, high)``: the minimum ``low`` and maximum ``high`` of each subtree.

    ``pages`` is a materialized :func:`compute_euler_tour` result with those two columns added.
    Tours are pre-aggregated into increasingly wide slots, so the range query for a subtree reads
    at most two blocks of slots per level.
    """
    max_tour_length = pages.agg(F.max("leave")).first()[0] or 0
    widths = [
        SLOTS_PER_BLOCK**n
        for n in range(64)
        if n == 0 or SLOTS_PER_BLOCK**n <= max_tour_length
    ]
    pages_by_level = pages.select(
        "*", explode_records(*[{"width": F.lit(n).cast("bigint")} for n in widths])
    )
    width = F.col("width")
    first_slot = F.col("first")
    last_slot = F.col("last")
    min_max_aggs = F.min("low").alias("low"), F.max("high").alias("high")
    block_key = F.struct("tree", "width", "block_no").alias("block")
    blocks = (
        pages_by_level.groupBy(
            "tree", "width", F.floor(F.col("enter") / width).alias("slot")
        )
        .agg(*min_max_aggs)
        .withColumn("block_no", F.floor(F.col("slot") / SLOTS_PER_BLOCK))
        .groupBy(block_key)
        .agg(F.collect_list(F.struct("slot", "low", "high")).alias("slots"))
    )
    slot_bounds = {
        "first": F.ceil(F.col("enter") / width),
        "last": F.floor(F.col("leave") / width) - 1,
    }
    boundary_blocks = F.array(
        *[F.floor(bound / SLOTS_PER_BLOCK) for bound in (first_slot, last_slot)]
    )
    non_empty_ranges = pages_by_level.withColumns(slot_bounds).filter(
        first_slot <= last_slot
    )
    probes = non_empty_ranges.withColumn(
        "block_no", F.explode(F.array_distinct(boundary_blocks))
    )
    matched_blocks = salted_join(
        probes.select("page_id", first_slot, last_slot, block_key), blocks, "block"
    )
    slots = matched_blocks.select("page_id", first_slot, last_slot, F.inline("slots"))
    return (
        slots.filter(F.col("slot").between(first_slot, last_slot))
        .groupBy("page_id")
        .agg(*min_max_aggs)
    )
