"""Ranking queries over the graph store and the dump, and analyses of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import (
    agreement,
    diagnostics,
    focused,
    hubs,
    pagerank,
    pruning,
    report,
)
from linkloom.operators.convergence import settled_ranks
from linkloom.operators.ordering import add_row_numbers
from linkloom.operators.titles import attach_titles
from linkloom.sources.tables import FILE_ORDER, DataFolder


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's top ten pages by taxed PageRank, with their titles."""
    data = DataFolder(spark, data_dir)
    return report.top_pages(pagerank.rank_links(data.links()), data.titles())


def rank_source_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dump counting only pages with out-links, and return only pages with in-links."""
    adjacency_lists = DataFolder(spark, data_dir).dump_adjacency()
    return pagerank.rank_adjacency(
        adjacency_lists,
        pagerank.IDEALIZED_AND_TAXED,
        universe="sources",
        keep_unlinked=False,
    )


def rank_decay_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dump with damping but without teleportation."""
    return pagerank.pagerank_taxed(
        DataFolder(spark, data_dir).dump_adjacency(), teleport=False
    )


def rank_step_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one taxed PageRank iteration on the store's links, starting from the external scores."""
    data = DataFolder(spark, data_dir)
    return pagerank.step_from_scores(data.links(), data.table("page_scores"))


def rank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranks with no mass lost at dead ends, each guaranteed within 0.1% of its limit."""
    return settled_ranks(DataFolder(spark, data_dir).links())


def rank_with_dead_ends_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively prune dead ends, rank the remaining graph, then score the pruned pages."""
    return pruning.rank_with_dead_ends_pruned(DataFolder(spark, data_dir).links())


def rank_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank for all pages, once per topic."""
    data = DataFolder(spark, data_dir)
    return focused.rank_by_topic(data.links(), data.table("page_topics"))


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each page."""
    return hubs.hubs_and_authorities(DataFolder(spark, data_dir).links())


def keyword_search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-ranked title matches for each campaign keyword."""
    data = DataFolder(spark, data_dir)
    ranks = pagerank.rank_links(data.links())
    return report.ranked_search(ranks, data.titles(), data.table("campaigns"))


def keyword_subgraph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pages matching each campaign keyword within their induced subgraph."""
    data = DataFolder(spark, data_dir)
    return focused.rank_keyword_subgraphs(
        data.links(), data.titles(), data.table("campaigns")
    )


def compare_idealized_taxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which pages move up or down the ranking when damping is enabled."""
    data = DataFolder(spark, data_dir)
    comparison = diagnostics.compare_idealized_taxed(data.links())
    return attach_titles(comparison, data.titles()).select(
        "page_id", "title", *comparison.columns[1:]
    )


def damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pages for four damping factors, with their positions under the default."""
    return diagnostics.damping_sweep(DataFolder(spark, data_dir).links())


def rank_mass_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the leaked rank mass and the change in ranks at each iteration."""
    return diagnostics.trace_rank_mass(DataFolder(spark, data_dir).links())


def top_rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributors to each page's taxed PageRank."""
    return diagnostics.top_contributors(DataFolder(spark, data_dir).links())


def topic_rank_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much taxed PageRank flows within and between topics."""
    data = DataFolder(spark, data_dir)
    return diagnostics.topic_flow(data.links(), data.table("page_topics"))


def rank_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of rank mass and of links in each percentile of the ranking."""
    return diagnostics.rank_concentration(DataFolder(spark, data_dir).links())


def rank_movers_since_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current taxed ranking with the previous report, joining on title."""
    data = DataFolder(spark, data_dir)
    previous_report = report.parse_report(
        add_row_numbers(data.table("report_lines"), FILE_ORDER, "place")
    )
    return report.compare_ranks_to_report(
        pagerank.rank_links(data.links()), data.titles(), previous_report
    )


def ranking_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rank correlation between both PageRank variants, link counts and external scores."""
    data = DataFolder(spark, data_dir)
    return agreement.ranking_agreement(data.links(), data.table("page_scores"))
