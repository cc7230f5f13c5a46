"""Link analysis for large directed graphs, built from Spark DataFrame operations."""

from linkloom.jobs.ranking import (
    run_all_reports,
    run_idealized,
    run_link_bomb,
    run_taxed,
)
from linkloom.jobs.resumable import run_resumable
from linkloom.operators.bomb import link_bomb
from linkloom.operators.pagerank import pagerank_idealized, pagerank_taxed, rank_links
from linkloom.operators.report import top_pages
from linkloom.operators.titles import attach_titles
from linkloom.runtime import build_session
from linkloom.sources.dump import read_adjacency, read_titles
from linkloom.sources.report import write_ranking
from linkloom.sources.tables import DataFolder

__all__ = [
    "DataFolder",
    "attach_titles",
    "build_session",
    "link_bomb",
    "pagerank_idealized",
    "pagerank_taxed",
    "rank_links",
    "read_adjacency",
    "read_titles",
    "run_all_reports",
    "run_idealized",
    "run_link_bomb",
    "run_resumable",
    "run_taxed",
    "top_pages",
    "write_ranking",
]
