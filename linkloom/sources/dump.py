"""Read and write dumps: ``source: entry entry ...`` link lines, plus one title per line.

Page n is the nth line of the title files. Links and titles may each be a file or a directory.
"""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.adjacency import malformed, parse_link_lines, filter_well_formed
from linkloom.operators.ordering import SortOrder
from linkloom.runtime import materialize
from linkloom.sources.files import require_paths_absent
from linkloom.sources.text import (
    read_lines,
    read_numbered_lines,
    save_lines,
    save_ordered_lines,
)

OnMalformed = Literal["fail", "drop"]


class MalformedLineError(ValueError):
    """Raised when a link line cannot be parsed and ``on_malformed`` is ``fail``."""


class DumpPaths(NamedTuple):
    """Paths to a dump's link and title files."""

    links: str
    titles: str


def _parse_and_materialize(lines_df: DataFrame) -> DataFrame:
    malformed_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    return materialize(parse_link_lines(lines_df).withColumn("line", malformed_line))


def read_parsed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse and checkpoint link files. Only malformed rows have a ``line`` and a ``reason``."""
    return _parse_and_materialize(read_lines(spark, path))


def filter_valid_lines(parsed_df: DataFrame, on_malformed: OnMalformed) -> DataFrame:
    """Return well-formed lines. In ``fail`` mode, any other raises :class:`MalformedLineError`."""
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    if on_malformed == "fail" and (bad_row := malformed(parsed_df).first()):
        raise MalformedLineError(
            f"malformed link line ({bad_row.reason}): {bad_row.line!r}"
        )
    return filter_well_formed(parsed_df)


def load_link_lines(
    lines_df: DataFrame,
    on_malformed: OnMalformed = "fail",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Parse the ``line`` column into a checkpointed adjacency table, preserving other columns.

    Args:
        lines_df: The raw lines.
        on_malformed: ``fail`` raises :class:`MalformedLineError`; ``drop`` skips malformed lines.
        quarantine_path: A new directory for malformed lines and their reasons, written as Parquet.
    """
    parsed_df = _parse_and_materialize(lines_df)
    if quarantine_path:
        malformed(parsed_df).write.parquet(quarantine_path)
    return filter_valid_lines(parsed_df, on_malformed)


def read_adjacency(
    spark: SparkSession,
    path: str,
    on_malformed: OnMalformed = "fail",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read link files as ``(src, dsts)``, one row per line. See :func:`load_link_lines`."""
    return load_link_lines(read_lines(spark, path), on_malformed, quarantine_path)


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """Read title files as ``(page_id, title)``. Blank lines are numbered too."""
    return read_numbered_lines(spark, path, "page_id").withColumnRenamed(
        "line", "title"
    )


def write_dump(
    lines_df: DataFrame, titles: DataFrame, title_order: SortOrder, output_dir: str
) -> DumpPaths:
    """Write non-null ``line`` values and sorted ``title`` values under ``output_dir``."""
    paths = DumpPaths(f"{output_dir}/links", f"{output_dir}/titles")
    require_paths_absent(lines_df.sparkSession, *paths)
    save_lines(lines_df.select("line").dropna(), paths.links)
    save_ordered_lines(titles, "title", title_order, paths.titles)
    return paths
