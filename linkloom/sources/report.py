"""Read and write reports: ``(title,rank)`` lines, highest rank first in file name order.

A republished report is written as a new version under ``editions``. Readers use the latest
committed version, falling back to the top-level files if there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.report_lines import (
    MISSING_TITLE,
    line_score,
    line_title,
    report_line,
)
from linkloom.operators.report import sort_ranking
from linkloom.sources.text import (
    TextSink,
    limit_sort_partitions,
    read_first_lines,
    read_numbered_lines,
    save_lines,
)
from linkloom.sources.versions import VersionedFolder


def report_rows(ranking_df: DataFrame) -> DataFrame:
    """Sort ``(page_id, title, rank)`` and optional ``relabelled``; add ``place`` and ``line``."""
    columns = [
        name
        for name in ("page_id", "title", "relabelled", "rank")
        if name in ranking_df.columns
    ]
    with limit_sort_partitions(ranking_df.sparkSession):
        report_df = sort_ranking(ranking_df.select(columns))
    return report_df.withColumn("line", report_line(F.col("title"), F.col("rank")))


def write_ranking(
    ranking_df: DataFrame, path: str, sink: TextSink = save_lines
) -> DataFrame:
    """Write and return :func:`report_rows`. The default sink fails if ``path`` exists."""
    report_df = report_rows(ranking_df)
    sink(report_df.select("line"), path)
    return report_df


def get_report_versions(spark: SparkSession, report_dir: str) -> VersionedFolder:
    """Return the versioned directory that holds a republished report's history."""
    return VersionedFolder(spark, f"{report_dir}/editions")


def resolve_current_version_path(spark: SparkSession, report_dir: str) -> str:
    """Return the path of the latest committed version, or ``report_dir`` if there is none."""
    latest = get_report_versions(spark, report_dir).latest()
    return latest.path if latest else report_dir


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as ``(place, line)``."""
    return read_numbered_lines(
        spark, resolve_current_version_path(spark, path), "place"
    )


def read_report_head(spark: SparkSession, path: str, limit: int = 10) -> DataFrame:
    """Read the first lines as ``(place, line, title, score)``, opening only the files needed.

    Title and score are null for malformed lines. Title is also null for untitled pages.
    """
    line = F.col("line")
    parsed_cols = {
        "title": F.nullif(line_title(line), F.lit(MISSING_TITLE)),
        "score": line_score(line),
    }
    return read_first_lines(
        spark, resolve_current_version_path(spark, path), limit, "place"
    ).withColumns(parsed_cols)
