"""Queries that load dumps and reports into tables and export tables as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import adjacency, editions, profile, report, titles
from linkloom.runtime import materialize, new_scratch_path, scratch_table
from linkloom.sources.dump import read_titles, write_dump
from linkloom.sources.report import read_report_head, read_report_lines, write_ranking
from linkloom.sources.tables import DataFolder

DRAFT_MARK = "_(draft)"
WITHHELD_TITLE = "Withheld_page"


def load_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the well-formed link lines to a typed adjacency table."""
    adjacency_lists = adjacency.with_out_degree(
        DataFolder(spark, data_dir).dump_lists()
    )
    return scratch_table(adjacency_lists, "adjacency")


def quarantine_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every malformed link line with its reason, so they can be fixed in one pass."""
    parsed = adjacency.parse_link_lines(DataFolder(spark, data_dir).table("link_lines"))
    return scratch_table(adjacency.malformed(parsed), "quarantine")


def load_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the title files, number their lines across files, and write the title table."""
    files = DataFolder(spark, data_dir).restore("title_lines")
    return scratch_table(read_titles(spark, files), "titles")


def transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump's weighted edges, one per ``(src, dst)`` pair, for downstream graph jobs."""
    edges = adjacency.transitions(DataFolder(spark, data_dir).dump_lists())
    return scratch_table(adjacency.aggregate_transitions(edges), "transitions")


def graph_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dump's lines, links, pages, dead ends, duplicates and malformed lines."""
    lines = DataFolder(spark, data_dir).table("link_lines")
    return profile.graph_census(adjacency.parse_link_lines(lines))


def publish_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the external scores as a report with titles, then read back and return its lines."""
    data = DataFolder(spark, data_dir)
    report_dir = new_scratch_path(spark, "report")
    write_ranking(titles.attach_titles(data.scores(), data.titles()), report_dir)
    return read_report_lines(spark, report_dir)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous report into a table, flagging malformed and out-of-order lines."""
    files = DataFolder(spark, data_dir).restore("report_lines")
    audited = report.audit_report(report.parse_report(read_report_lines(spark, files)))
    return scratch_table(audited, "report")


def report_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten lines of the previous report without reading the rest."""
    return read_report_head(spark, DataFolder(spark, data_dir).restore("report_lines"))


def export_link_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as link and title files, with pages renumbered in title order."""
    data = DataFolder(spark, data_dir)
    pages = materialize(editions.export_pages(data.links(), data.titles()))
    write_dump(pages, pages, ["dump_id"], new_scratch_path(spark, "dump"))
    return pages


def relabel_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external scores with draft titles redacted."""
    data = DataFolder(spark, data_dir)
    titled_scores = titles.attach_titles(data.table("page_scores"), data.titles())
    projected = titled_scores.select("page_id", "title", "score")
    return titles.relabel_titles(projected, DRAFT_MARK, WITHHELD_TITLE)
