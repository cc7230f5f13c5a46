"""Taxed PageRank job with checkpointing, so long runs can resume after an interruption."""

from __future__ import annotations

import hashlib
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.adjacency import malformed, filter_well_formed
from linkloom.operators.graph import LinkGraph
from linkloom.operators.pagerank import build_uniform_iteration
from linkloom.operators.power import DAMPING, STEPS
from linkloom.operators.titles import attach_titles
from linkloom.sources.dump import (
    OnMalformed,
    filter_valid_lines,
    read_parsed_lines,
    read_titles,
)
from linkloom.sources.files import is_complete
from linkloom.sources.report import report_rows
from linkloom.sources.text import save_lines
from linkloom.sources.versions import ResumableFolder, VersionedTable


class CheckpointMismatchError(ValueError):
    """The checkpoint directory belongs to a run with different inputs or parameters."""


class RunOutcome(NamedTuple):
    """The step a run resumed from, the step it reached, and its report if it finished."""

    resumed_from: int
    reached: int
    report: DataFrame | None


def run_resumable(
    spark: SparkSession,
    links: str,
    titles: str,
    output: str,
    progress: str,
    *,
    damping: float = DAMPING,
    steps: int = STEPS,
    save_every: int = 6,
    stop_after: int | None = None,
    on_malformed: OnMalformed = "fail",
    quarantine: str | None = None,
) -> RunOutcome:
    """Resume from the latest complete checkpoint in ``progress`` and write the report when done.

    Ranks are checkpointed every ``save_every`` steps. ``stop_after`` ends this run early at that
    step, for example to fit a batch window. Checkpoints are tagged with a fingerprint of the input
    data and parameters, and :class:`CheckpointMismatchError` is raised if it differs. Interrupted
    report or quarantine writes are completed. The job fails if the report is already complete or
    the target directory contains unrelated files.
    """
    if save_every < 1:
        raise ValueError(f"save_every must be at least 1, not {save_every}")
    parsed_lines = read_parsed_lines(spark, links)
    page_titles = read_titles(spark, titles)
    fingerprint = _compute_run_fingerprint(
        filter_well_formed(parsed_lines), page_titles, damping=damping, steps=steps
    )
    report_folder = ResumableFolder(spark, output, fingerprint)
    report_folder.require_available()
    checkpoints = VersionedTable(spark, progress, "page_id bigint, rank double")
    latest_checkpoint = checkpoints.latest()
    if latest_checkpoint and latest_checkpoint.tag != fingerprint:
        raise CheckpointMismatchError(
            f"{progress} was saved for other inputs or parameters"
        )
    # A previous run may already have quarantined the malformed lines.
    if quarantine and not is_complete(spark, quarantine):
        ResumableFolder(spark, quarantine, fingerprint).fill(
            malformed(parsed_lines).write.parquet
        )

    resumed_from = step = latest_checkpoint.number if latest_checkpoint else 0
    last_step = steps if stop_after is None else min(steps, stop_after)
    with LinkGraph.of_lists(filter_valid_lines(parsed_lines, on_malformed)) as graph:
        iteration = build_uniform_iteration(graph, {"rank": damping})
        ranks = checkpoints.read() if latest_checkpoint else iteration.start()
        while step < last_step:
            steps_to_run = min(save_every, last_step - step)
            ranks, step = iteration.advance(ranks, steps_to_run), step + steps_to_run
            checkpoints.write(ranks.select("page_id", "rank"), step, fingerprint)
    if step < steps:
        return RunOutcome(resumed_from, step, None)
    report = report_rows(attach_titles(ranks, page_titles))
    report_folder.fill(partial(save_lines, report.select("line")))
    return RunOutcome(resumed_from, step, report)


def _compute_run_fingerprint(*inputs: DataFrame, **parameters: float) -> str:
    """Hash the contents of the input DataFrames, ignoring row order, together with the parameters."""
    input_summaries = []
    for df in inputs:
        checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
        input_summaries.append(tuple(df.agg(F.count("*"), checksum).first()))
    payload = repr(
        (
            input_summaries,
            sorted((name, float(value)) for name, value in parameters.items()),
        )
    )
    return hashlib.sha256(payload.encode()).hexdigest()[:24]
