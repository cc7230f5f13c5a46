"""Individual steps of the ranking pipeline, exposed for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import adjacency, bomb, pagerank, report, titles
from linkloom.operators.frames import union_all
from linkloom.runtime import new_scratch_path
from linkloom.sources import dump
from linkloom.sources import report as report_files
from linkloom.sources.tables import DataFolder


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump's link files as adjacency lists, dropping malformed lines."""
    files = DataFolder(spark, data_dir).restore("link_lines")
    return dump.read_adjacency(spark, files, on_malformed="drop")


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump's title files, using line numbers as page ids."""
    return dump.read_titles(spark, DataFolder(spark, data_dir).restore("title_lines"))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree of each adjacency list in the dump."""
    return adjacency.with_out_degree(DataFolder(spark, data_dir).dump_lists()).drop(
        "dsts"
    )


def transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge in the dump with its transition probability."""
    return adjacency.transitions(DataFolder(spark, data_dir).dump_lists())


def count_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dump's pages for each ``universe`` option."""
    adjacency_lists = DataFolder(spark, data_dir).dump_adjacency()
    return union_all(
        adjacency.count_pages(adjacency_lists, universe).select(
            F.lit(universe).alias("universe"), "n_pages"
        )
        for universe in ("endpoints", "sources")
    )


def uniform_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uniform initial rank vector for the dump."""
    return pagerank.uniform_ranks(DataFolder(spark, data_dir).dump_adjacency())


def contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank contribution of each edge in the dump for the first iteration."""
    adjacency_lists = DataFolder(spark, data_dir).dump_adjacency()
    return pagerank.compute_contributions(
        adjacency_lists, pagerank.uniform_ranks(adjacency_lists)
    )


def sum_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the first iteration's rank contributions by destination page."""
    return pagerank.sum_contributions(contributions(spark, data_dir))


def apply_taxation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damp the external scores once, distributing teleport mass evenly over the scored pages."""
    scores = DataFolder(spark, data_dir).scores()
    return pagerank.apply_taxation(scores, scores.count())


def pagerank_idealized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute undamped PageRank on the dump."""
    return pagerank.pagerank_idealized(DataFolder(spark, data_dir).dump_adjacency())


def pagerank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute undamped PageRank on the dump, giving initial rank only to pages with out-links."""
    adjacency_lists = DataFolder(spark, data_dir).dump_adjacency()
    return pagerank.pagerank_idealized(adjacency_lists, universe="sources")


def pagerank_taxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute damped PageRank on the dump."""
    return pagerank.pagerank_taxed(DataFolder(spark, data_dir).dump_adjacency())


def search_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's pages whose titles contain the default bomb's keyword."""
    return titles.search_titles(
        DataFolder(spark, data_dir).dump_titles(), bomb.DEFAULT_KEYWORD
    )


def resolve_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the default bomb's target page in the dump."""
    return titles.resolve_title(
        DataFolder(spark, data_dir).dump_titles(), bomb.DEFAULT_TARGET_TITLE
    )


def bomb_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the adjacency lists that the default bomb adds to the dump."""
    return bomb.build_bomb_links(DataFolder(spark, data_dir).dump_titles())


def bomb_links_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default bomb's adjacency lists with 0-based line numbers as source ids."""
    return bomb.build_bomb_links(
        DataFolder(spark, data_dir).dump_titles(), source_offset=-1
    )


def add_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the default bomb's adjacency lists to those of the dump."""
    data = DataFolder(spark, data_dir)
    return adjacency.add_links(
        data.dump_adjacency(), bomb.build_bomb_links(data.dump_titles())
    )


def add_links_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dump's and the default bomb's adjacency lists by source, in bounded-size chunks."""
    data = DataFolder(spark, data_dir)
    return adjacency.add_links(
        data.dump_adjacency(), bomb.build_bomb_links(data.dump_titles()), "merge"
    )


def link_bomb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute undamped PageRank on the dump with the default bomb's links appended."""
    data = DataFolder(spark, data_dir)
    return bomb.link_bomb(data.dump_adjacency(), data.dump_titles())


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the external scores to the stored page titles."""
    data = DataFolder(spark, data_dir)
    return titles.attach_titles(data.scores(), data.titles())


def sort_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external scores with their ranking positions."""
    return report.sort_ranking(DataFolder(spark, data_dir).scores())


def format_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the external scores for report output."""
    return report.format_ranks(DataFolder(spark, data_dir).scores())


def write_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the external scores and titles as a report; return each page's position and line."""
    return report_files.write_ranking(
        attach_titles(spark, data_dir), new_scratch_path(spark, "report")
    )
