"""Queries that run the end-to-end batch jobs on the archived dump and the graph store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.report_lines import line_score, line_title
from linkloom.jobs.maintenance import (
    remove_spam_min_cut,
    import_dump,
    merge_duplicate_pages,
    undo_link_bombs,
)
from linkloom.jobs.ranking import run_idealized, run_link_bomb, run_taxed
from linkloom.jobs.resumable import run_resumable
from linkloom.jobs.stores import GraphStore
from linkloom.operators.frames import alias_columns, union_all
from linkloom.runtime import new_scratch_path
from linkloom.sources.tables import DataFolder
from linkloom.sources.text import read_numbered_lines

_FIRST_SITTING_STEPS = 12


def _run_on_dump(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame]
) -> DataFrame:
    dump_paths = DataFolder(spark, data_dir).restore_dump()
    root = new_scratch_path(spark, "job")
    return job(
        spark,
        *dump_paths,
        f"{root}/report",
        on_malformed="drop",
        quarantine=f"{root}/quarantine",
    )


def job_idealized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump's undamped PageRank report; return each page with its position and line."""
    return _run_on_dump(spark, data_dir, run_idealized)


def job_taxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump's damped PageRank report; return each page with its position and line."""
    return _run_on_dump(spark, data_dir, run_taxed)


def job_link_bomb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the standard link bomb to the dump, rank it without damping and write the report."""
    return _run_on_dump(spark, data_dir, run_link_bomb)


def job_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the taxed PageRank job partway, then resume it using only its on-disk state."""
    root = new_scratch_path(spark, "job")
    paths = (
        *DataFolder(spark, data_dir).restore_dump(),
        f"{root}/report",
        f"{root}/progress",
    )
    options = {"on_malformed": "drop", "quarantine": f"{root}/quarantine"}
    run_resumable(spark, *paths, stop_after=_FIRST_SITTING_STEPS, **options)
    result = run_resumable(spark, *paths, **options)
    resumed_from = F.lit(result.resumed_from).alias("resumed_from")
    return result.report.select("page_id", "title", "rank", resumed_from)


def job_import_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the dump into a copy of the store, keeping existing ids; return per-page changes."""
    data = DataFolder(spark, data_dir)
    store_path = new_scratch_path(spark, "store")
    GraphStore(spark, store_path).publish(data.titles(), data.table("page_links"))
    return import_dump(spark, *data.restore_dump(), store_path)


def job_undo_link_bombs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the edited graph without link bombs and report each target's drop in ranking."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "cleaned")
    return undo_link_bombs(
        data.links(), data.table("link_events"), data.titles(), output_path
    )


def job_rerun_for_plain_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the link bomb report with the taxed one, reading the raw text after each run."""
    dump_paths = DataFolder(spark, data_dir).restore_dump()
    root = new_scratch_path(spark, "job")
    options = {
        "on_malformed": "drop",
        "quarantine": f"{root}/quarantine",
        "replace": True,
    }
    parsed_cols = alias_columns(
        {"title": line_title(F.col("line")), "rank": line_score(F.col("line"))}
    )
    snapshots = []
    for run_number, job in enumerate((run_link_bomb, run_taxed), 1):
        job(spark, *dump_paths, f"{root}/report", **options)
        lines = read_numbered_lines(spark, f"{root}/report", "place")
        snapshots.append(
            lines.select(F.lit(run_number).alias("after_run"), "place", *parsed_cols)
        )
    return union_all(snapshots)


def job_cut_off_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph without the minimum cut between trusted and spam pages; return cut links."""
    data = DataFolder(spark, data_dir)
    return remove_spam_min_cut(
        data.links(), data.table("page_reviews"), new_scratch_path(spark, "cut")
    )


def job_merge_duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pages by normalized title in a copy of the store, then recompute ranks."""
    data = DataFolder(spark, data_dir)
    store_path = new_scratch_path(spark, "store")
    GraphStore(spark, store_path).publish(data.titles(), data.table("page_links"))
    return merge_duplicate_pages(spark, store_path)
