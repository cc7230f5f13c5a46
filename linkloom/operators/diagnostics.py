"""PageRank diagnostics: damping sensitivity, rank leakage and per-page rank attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.numbers import total
from linkloom.operators.adjacency import (
    aggregate_hot_links,
    count_links,
    build_link_transitions,
    reverse_links,
)
from linkloom.operators.frames import explode_records, union_all
from linkloom.operators.graph import LinkGraph
from linkloom.operators.ordering import (
    rank_sort_order,
    top_n_per_group,
    add_rank_positions,
)
from linkloom.operators.pagerank import (
    IDEALIZED_AND_TAXED,
    UNDAMPED,
    rank_links,
    build_uniform_iteration,
)
from linkloom.operators.power import (
    DAMPING,
    STEPS,
    PowerIteration,
    uniform_distribution,
    random_surfer_recurrence,
)
from linkloom.operators.skew import SkewProfile, prefix_page_columns
from linkloom.runtime import materialize, scaled_shuffle_partitions

_CHANGE_TOLERANCE = 1e-9


def compare_idealized_taxed(links: DataFrame) -> DataFrame:
    """Return each page's undamped and damped rank and position, and the positions it gains."""
    ranks = rank_links(links, IDEALIZED_AND_TAXED)
    for model in ("idealized", "taxed"):
        ranks = add_rank_positions(ranks, f"{model}_rank", f"{model}_place")
    return ranks.withColumn(
        "places_gained", F.col("idealized_place") - F.col("taxed_place")
    )


def damping_sweep(
    links: DataFrame,
    percents: Sequence[int] = (50, 70, 85, 95),
    baseline: int = 85,
    count: int = 100,
) -> DataFrame:
    """Return the top ``count`` pages per damping factor, with their positions at ``baseline``."""
    ranks = rank_links(
        links, {f"rank_{pct}": pct / 100 for pct in (*percents, baseline)}
    )
    baseline_col = f"place_at_{baseline}"
    with_positions = add_rank_positions(ranks, f"rank_{baseline}", baseline_col)
    top_dfs = []
    for pct in percents:
        columns = F.lit(pct).alias("beta_pct"), F.col(f"rank_{pct}").alias("rank")
        ranking = with_positions.select("page_id", baseline_col, *columns)
        # With a limit, each task keeps only its top rows, whereas a window would sort all of them.
        top_dfs.append(ranking.orderBy(*rank_sort_order()).limit(count))
    top_pages = top_n_per_group(
        union_all(top_dfs), ["beta_pct"], rank_sort_order(), count
    )
    return top_pages.select("beta_pct", "place", "page_id", "rank", baseline_col)


def trace_rank_mass(links: DataFrame, steps: int = STEPS) -> DataFrame:
    """Return total rank, rank on dead ends, maximum rank and L1 change for each model and step.

    Each step is compared with the previous one, which is co-partitioned and released afterwards.
    """
    dampings = {"idealized": UNDAMPED, "taxed": DAMPING}
    previous_cols = [F.col(name).alias(f"{name}_before") for name in dampings]
    records = [
        {"model": name, "rank": F.col(name), "before": F.col(f"{name}_before")}
        for name in dampings
    ]
    l1_change = F.sum(F.abs(F.col("rank") - F.col("before")))
    metrics = [
        F.sum("rank").alias("total_mass"),
        total("rank", where=~F.col("has_links")).alias("dead_end_mass"),
        F.max("rank").alias("max_rank"),
        F.when(l1_change >= _CHANGE_TOLERANCE, l1_change)
        .otherwise(0.0)
        .alias("l1_change"),
    ]
    summaries = []
    with LinkGraph.of_links(links) as graph:
        iteration = build_uniform_iteration(graph, dampings)
        ranks = iteration.run(0)
        for step in range(1, steps + 1):
            previous_ranks, ranks = ranks.select(
                "page_id", *previous_cols
            ), iteration.advance(ranks, 1)
            stacked = ranks.join(previous_ranks, "page_id").select(
                "has_links", explode_records(*records)
            )
            summary = graph.checkpoint(
                stacked.groupBy("model").agg(*metrics).repartition(1)
            )
            columns = ["model", F.lit(step).alias("step"), *summary.columns[1:]]
            summaries.append(summary.select(columns))
    return union_all(summaries)


def _compute_rank_flows(graph: LinkGraph) -> DataFrame:
    """Return ``(src, dst, link_count, flow)``, the taxed rank that flows along each edge."""
    ranked_edges = graph.with_source_values(build_uniform_iteration(graph).run())
    flow = F.col("rank") * F.col("weight")
    return ranked_edges.select(
        F.col("page_id").alias("src"), "dst", "link_count", flow.alias("flow")
    )


def top_contributors(links: DataFrame, count: int = 3) -> DataFrame:
    """Return each page's top sources of taxed rank, with their share of its total inflow."""
    with LinkGraph.of_links(links) as graph:
        flows = _compute_rank_flows(graph).select(
            F.col("dst").alias("page_id"), "src", F.col("flow").alias("contribution")
        )
        top_flows = top_n_per_group(
            flows, ["page_id"], rank_sort_order("contribution", "src"), count
        )
        inflow = flows.groupBy("page_id").agg(F.sum("contribution").alias("inflow"))
        contributors = graph.checkpoint(top_flows.join(inflow, "page_id"))
    share = (F.col("contribution") / F.col("inflow")).alias("share")
    return contributors.select("page_id", "place", "src", "contribution", share)


def trace_rank_origins(links: DataFrame, target_id: int) -> DataFrame:
    """Return ``(page_id, contribution)``: the target's taxed rank by random-walk starting page.

    Unlike :func:`top_contributors`, this follows rank through intermediate pages. It iterates over
    the reversed graph from the target, so one run covers all origins.
    """
    reversed_edges = reverse_links(build_link_transitions(links))
    with LinkGraph(reversed_edges, SkewProfile.measure(links, "dst")) as graph:
        teleport = uniform_distribution(
            graph.pages.count(), F.col("page_id") == target_id
        )
        return (
            PowerIteration(graph, {"contribution": random_surfer_recurrence(teleport)})
            .run()
            .drop("has_links")
        )


def topic_flow(links: DataFrame, page_topics: DataFrame) -> DataFrame:
    """Aggregate link counts and taxed rank flow by source and destination topic."""
    topics = page_topics.select("page_id", "topic").dropna().distinct()
    skew = SkewProfile.measure(links, "src", "dst")
    ranks = rank_links(links)
    link_counts = aggregate_hot_links(links, skew)
    out_degrees = skew.grouped(
        link_counts.select("src", "link_count"), "src", count_links
    )
    sources = prefix_page_columns(ranks.join(topics, "page_id"), "src").join(
        out_degrees, "src"
    )
    rank_per_link = (F.col("src_rank") / F.col("link_count")).alias("per_link")
    with_src_topic = skew.join(
        link_counts, sources.select("src", "src_topic", rank_per_link), "src"
    )
    topic_edges = skew.join(with_src_topic, prefix_page_columns(topics, "dst"), "dst")
    flow = F.col("link_count") * F.col("per_link")
    with scaled_shuffle_partitions(links.sparkSession, skew.rows):
        totals = materialize(
            topic_edges.groupBy("src_topic", "dst_topic").agg(
                F.sum("link_count").alias("links"), F.sum(flow).alias("flow")
            )
        )
    outflow = F.sum("flow").over(Window.partitionBy("src_topic"))
    return totals.withColumn("flow_share", F.col("flow") / outflow)


def rank_concentration(links: DataFrame, bands: int = 100) -> DataFrame:
    """Split the taxed ranking into quantile bands and return each one's share of rank and links."""
    ranks = rank_links(links)
    in_degrees = links.groupBy(F.col("dst").alias("page_id")).count()
    with_positions = add_rank_positions(
        ranks.join(in_degrees, "page_id", "left").fillna({"count": 0})
    )
    band = (
        F.call_function("div", bands * (F.col("place") - 1), F.lit(ranks.count())) + 1
    )
    totals = with_positions.groupBy(band.cast("int").alias("band")).agg(
        F.count("*").alias("pages"),
        F.min("rank").alias("min_rank"),
        F.sum("rank").alias("mass"),
        F.sum("count").alias("links"),
    )
    # Unpartitioned windows are safe here because there is only one row per band.
    cumulative_window = Window.orderBy("band")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_mass = F.sum("mass").over(global_window)
    return totals.select(
        "band",
        "pages",
        "min_rank",
        (F.col("mass") / total_mass).alias("rank_share"),
        (F.sum("mass").over(cumulative_window) / total_mass).alias("cumulative_share"),
        (F.col("links") / F.sum("links").over(global_window)).alias("link_share"),
    )
