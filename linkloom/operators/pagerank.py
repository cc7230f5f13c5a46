"""Idealized (undamped) and taxed (damped) PageRank: full runs and single-step building blocks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.numbers import is_valid_score
from linkloom.operators.adjacency import (
    Universe,
    select_ranking_columns,
    count_links,
    get_page_universe,
    explode_adjacency,
    expand_link_counts,
    transitions,
)
from linkloom.operators.graph import LinkGraph
from linkloom.operators.power import (
    DAMPING,
    STEPS,
    PowerIteration,
    RankGraph,
    uniform_distribution,
    run_power_iteration,
    random_surfer_recurrence,
)
from linkloom.operators.skew import SkewProfile
from linkloom.runtime import materialize

UNDAMPED = 1.0
IDEALIZED_AND_TAXED = {"idealized_rank": UNDAMPED, "taxed_rank": DAMPING}


def build_uniform_iteration(
    graph: LinkGraph, dampings: Mapping[str, float] | None = None, teleport: bool = True
) -> PowerIteration:
    """Build a power iteration with uniform initial and teleport distributions.

    ``dampings`` maps output columns to damping factors; the default is one taxed ``rank``.
    """
    teleport_dist = uniform_distribution(graph.pages.count())
    dampings = dampings or {"rank": DAMPING}
    return PowerIteration(
        graph,
        {
            name: random_surfer_recurrence(teleport_dist, damping, teleport)
            for name, damping in dampings.items()
        },
    )


def rank_links(
    links: DataFrame, dampings: Mapping[str, float] | None = None, steps: int = STEPS
) -> DataFrame:
    """Compute PageRank from a link table, with or without link counts.

    Returns ``page_id`` and a taxed ``rank``, or one column per entry of ``dampings``.
    """
    with RankGraph.of_links(links) as graph:
        return build_uniform_iteration(graph, dampings).run(steps).drop("has_links")


def rank_adjacency(
    adjacency: DataFrame,
    dampings: Mapping[str, float],
    *,
    steps: int = STEPS,
    teleport: bool = True,
    universe: Universe = "endpoints",
    keep_unlinked: bool = True,
    merge_lists: bool = False,
) -> DataFrame:
    """Compute PageRank from adjacency lists: ``page_id`` and one column per entry of ``dampings``.

    Args:
        adjacency: The adjacency lists. They are scanned several times, so materialize expensive
            inputs first.
        dampings: Maps output columns to damping factors (the probability of following a link).
        steps: The exact number of iterations. Ranks are not normalized, and dead ends leak rank.
        teleport: Whether the rank removed by damping is redistributed over ``universe``.
        universe: The pages that share the initial and teleport mass: ``endpoints`` or ``sources``.
        keep_unlinked: Whether to include pages with no in-links in the result.
        merge_lists: Whether to merge all lists of a source, so that it distributes its rank only once.
    """
    if universe not in ("endpoints", "sources"):
        raise ValueError(f"universe must be 'endpoints' or 'sources', not {universe!r}")
    adj_lists = select_ranking_columns(adjacency)
    graph = (
        RankGraph.of_links(explode_adjacency(adj_lists))
        if merge_lists
        else RankGraph.of_lists(adj_lists)
    )
    with graph:
        if universe == "sources":
            teleport_dist = uniform_distribution(
                graph.pages.filter("has_links").count(), F.col("has_links")
            )
            models = {
                name: random_surfer_recurrence(teleport_dist, damping, teleport)
                for name, damping in dampings.items()
            }
            ranks = run_power_iteration(graph, graph.pages, models, steps).drop(
                "has_links"
            )
        else:
            ranks = (
                build_uniform_iteration(graph, dampings, teleport)
                .run(steps)
                .drop("has_links")
            )
        if keep_unlinked:
            return ranks
        linked_pages = graph.edges.select(F.col("dst").alias("page_id")).distinct()
        return graph.checkpoint(ranks.join(linked_pages, "page_id", "left_semi"))


def pagerank_idealized(adjacency: DataFrame, **options) -> DataFrame:
    """Compute PageRank without damping. ``options`` are passed to :func:`rank_adjacency`."""
    return rank_adjacency(adjacency, {"rank": UNDAMPED}, **options)


def pagerank_taxed(
    adjacency: DataFrame, damping: float = DAMPING, **options
) -> DataFrame:
    """Compute PageRank with damping. ``options`` are passed to :func:`rank_adjacency`."""
    return rank_adjacency(adjacency, {"rank": damping}, **options)


def uniform_ranks(adjacency: DataFrame, universe: Universe = "endpoints") -> DataFrame:
    """Return the initial rank vector: ``1 / N`` for each of the N pages in ``universe``."""
    pages = materialize(get_page_universe(adjacency, universe))
    return pages.withColumn("rank", uniform_distribution(pages.count()))


def compute_contributions(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``(src, dst, contribution)`` per adjacency list entry, with 0 for unranked sources."""
    source_ranks = ranks.select(F.col("page_id").alias("src"), "rank")
    contribution = F.coalesce("rank", F.lit(0.0)) * F.col("weight")
    edges = transitions(adjacency)
    skew = SkewProfile.measure(edges, "src")
    if skew.hot is None:
        joined = edges.join(source_ranks, "src", "left")
    else:
        # Duplicate links would hash to the same shard, so collapse them for the join and expand after.
        joined = expand_link_counts(
            materialize(skew.join(count_links(edges), source_ranks, "src", "left"))
        )
    return joined.select("src", "dst", contribution.alias("contribution"))


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Sum the output of :func:`compute_contributions` into ranks for pages that have in-links."""
    return contributions.groupBy(F.col("dst").alias("page_id")).agg(
        F.sum("contribution").alias("rank")
    )


def apply_taxation(
    ranks: DataFrame, n_pages: int, damping: float = DAMPING, teleport: bool = True
) -> DataFrame:
    """Apply damping: ``damping * rank``, plus ``(1 - damping) / n_pages`` if ``teleport`` is set."""
    model = random_surfer_recurrence(uniform_distribution(n_pages), damping, teleport)
    return ranks.withColumn("rank", model.base + model.damping * F.col("rank"))


def step_from_scores(
    links: DataFrame, scores: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Run one PageRank step from ``(page_id, score)`` and return ``(page_id, score, inflow, rank)``.

    Missing, negative and non-finite scores are treated as 0.
    """
    valid_scores = scores.filter(is_valid_score(F.col("score"))).select(
        "page_id", "score"
    )
    with LinkGraph.of_links(links) as graph:
        inflow = graph.gather(
            valid_scores, F.sum(F.col("score") * F.col("weight")).alias("inflow")
        )
        pages = graph.pages.select("page_id").join(valid_scores, "page_id", "left")
        propagated = graph.checkpoint(pages.join(inflow, "page_id", "left").fillna(0.0))
    return apply_taxation(
        propagated.withColumn("rank", F.col("inflow")), propagated.count(), damping
    )
