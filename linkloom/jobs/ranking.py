"""Ranking jobs that read link and title files and write a sorted ``(title,rank)`` report.

The three single-report jobs return the rows they wrote and share these keyword arguments:

* ``on_malformed``: ``fail`` raises on a malformed link line and ``drop`` skips it.
* ``quarantine``: a directory for malformed lines and their rejection reasons.
* ``replace``: publish directly in the output directory, overwriting the report from an earlier run
  with this option. Any tool reading the directory then sees only the new report.
* ``republish``: add a new version under the output directory, to which this library's readers
  switch atomically. With neither option, the output and quarantine directories must not exist.
* ``relabel``: a substring, and the replacement for every title that contains it.
* ``sink``: writes the report lines to a new directory, for example with compression.
* the options of :func:`linkloom.operators.pagerank.rank_adjacency`, such as ``steps``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.report_lines import line_title
from linkloom.operators.adjacency import build_transitions_with_skew, transitions
from linkloom.operators.bomb import (
    DEFAULT_KEYWORD,
    DEFAULT_TARGET_TITLE,
    build_bomb_links,
    rank_with_bomb,
)
from linkloom.operators.frames import union_all
from linkloom.operators.pagerank import UNDAMPED, pagerank_idealized, pagerank_taxed
from linkloom.operators.power import DAMPING, STEPS
from linkloom.operators.titles import attach_titles, relabel_titles
from linkloom.operators.variants import rank_variants
from linkloom.sources.dump import OnMalformed, read_adjacency, read_titles
from linkloom.sources.files import require_paths_absent, list_visible_names
from linkloom.sources.publishing import ReportFolder
from linkloom.sources.report import (
    resolve_current_version_path,
    get_report_versions,
    read_report_head,
    write_ranking,
)
from linkloom.sources.text import TextSink, read_lines, save_lines
from linkloom.sources.versions import completed_together

REPORT_NAMES = ("idealized", "taxed", "link_bomb")

_log = logging.getLogger(__name__)


def run_idealized(
    spark: SparkSession, links: str, titles: str, output: str, **options
) -> DataFrame:
    """Rank every page without damping and write the report."""
    return _run_ranking_job(
        spark, links, titles, output, lambda _: pagerank_idealized, **options
    )


def run_taxed(
    spark: SparkSession, links: str, titles: str, output: str, **options
) -> DataFrame:
    """Rank every page with ``damping``, 0.85 by default, and write the report."""
    return _run_ranking_job(
        spark, links, titles, output, lambda _: pagerank_taxed, **options
    )


def run_link_bomb(
    spark: SparkSession,
    links: str,
    titles: str,
    output: str,
    *,
    keyword: str = DEFAULT_KEYWORD,
    target: str = DEFAULT_TARGET_TITLE,
    source_offset: int = 0,
    **options,
) -> DataFrame:
    """Inject a link bomb, rank without damping and write the report.

    See :func:`linkloom.operators.bomb.link_bomb` for the link-bomb arguments and ``mode``. If
    no title matches the target, the job fails before reading any links or writing any output.
    """

    def build_bomb_ranker(page_titles: DataFrame) -> Callable[..., DataFrame]:
        return partial(
            rank_with_bomb,
            bomb=build_bomb_links(page_titles, keyword, target, source_offset),
        )

    return _run_ranking_job(spark, links, titles, output, build_bomb_ranker, **options)


def _run_ranking_job(
    spark: SparkSession,
    links: str,
    titles: str,
    output: str,
    ranker_factory: Callable[[DataFrame], Callable[..., DataFrame]],
    on_malformed: OnMalformed = "fail",
    quarantine: str | None = None,
    replace: bool = False,
    republish: bool = False,
    relabel: tuple[str, str] | None = None,
    sink: TextSink = save_lines,
    **options,
) -> DataFrame:
    if replace and republish:
        raise ValueError("a report is either replaced or republished")
    write_path = output
    use_staging = replace or republish
    if use_staging:
        write_path = _new_staging_path(spark, output, replace)
        quarantine = _next_version_path(spark, quarantine)
    require_paths_absent(spark, write_path, quarantine)
    page_titles = read_titles(spark, titles)
    ranker = ranker_factory(page_titles)
    ranks = ranker(read_adjacency(spark, links, on_malformed, quarantine), **options)
    ranking = attach_titles(ranks, page_titles)
    output_df = relabel_titles(ranking, *relabel) if relabel else ranking
    with completed_together(spark, write_path):
        report = write_ranking(output_df, write_path, sink)
    if use_staging:
        _publish_report(spark, output, write_path, replace)
    return report


def _new_staging_path(spark: SparkSession, report_dir: str, replace: bool) -> str:
    return (
        ReportFolder(spark, report_dir).new_draft()
        if replace
        else _next_version_path(spark, report_dir)
    )


def _publish_report(
    spark: SparkSession, report_dir: str, staging_path: str, replace: bool
) -> None:
    """Finalize a staged report and log the path that external tools should read."""
    if replace:
        ReportFolder(spark, report_dir).publish(staging_path)
    elif any(
        name.startswith("part-") for name in list_visible_names(spark, report_dir)
    ):
        _log.warning(
            "the part files in %s are stale; other tools must read %s",
            report_dir,
            staging_path,
        )
    _log.info("the new report is in %s", report_dir if replace else staging_path)


def _next_version_path(spark: SparkSession, base_dir: str | None) -> str | None:
    return base_dir and get_report_versions(spark, base_dir).new_path()


def run_all_reports(
    spark: SparkSession,
    links: str,
    titles: str,
    output_root: str,
    *,
    keyword: str = DEFAULT_KEYWORD,
    target: str = DEFAULT_TARGET_TITLE,
    damping: float = DAMPING,
    steps: int = STEPS,
    on_malformed: OnMalformed = "fail",
    quarantine: str | None = None,
    replace: bool = False,
    sink: TextSink = save_lines,
) -> DataFrame:
    """Publish the idealized, taxed and link-bomb reports from one load and one power iteration run.

    They are committed atomically as new versions of the :data:`REPORT_NAMES` directories under
    ``output_root``: even if the job is interrupted, this library's readers see either all three old
    reports or all three new ones. With ``replace``, they go directly into those directories once
    all three are written. Returns :func:`read_report_heads` for the new reports.
    """
    report_dirs = {name: f"{output_root}/{name}" for name in REPORT_NAMES}
    staging_paths = {
        name: _new_staging_path(spark, report_dir, replace)
        for name, report_dir in report_dirs.items()
    }
    page_titles = read_titles(spark, titles)
    bomb_edges = transitions(build_bomb_links(page_titles, keyword, target))
    adjacency = read_adjacency(
        spark, links, on_malformed, _next_version_path(spark, quarantine)
    )
    base_edges, skew = build_transitions_with_skew(adjacency)
    edges = union_all([base_edges, bomb_edges.withColumn("injected", F.lit(True))])
    base_weight = F.when(F.col("injected").isNull(), F.col("weight"))
    ranks = rank_variants(
        edges,
        weights={
            "idealized": base_weight,
            "taxed": base_weight,
            "link_bomb": F.col("weight"),
        },
        damping={"idealized": UNDAMPED, "taxed": damping, "link_bomb": UNDAMPED},
        skew=skew,
        steps=steps,
    )
    ranks_with_titles = attach_titles(ranks, page_titles)
    with completed_together(spark, *staging_paths.values()):
        for name, staging_path in staging_paths.items():
            ranking = ranks_with_titles.withColumn("rank", F.col(name)).dropna(
                subset=["rank"]
            )
            write_ranking(ranking, staging_path, sink)
    for name, staging_path in staging_paths.items():
        _publish_report(spark, report_dirs[name], staging_path, replace)
    return read_report_heads(spark, report_dirs)


def read_report_heads(
    spark: SparkSession, report_dirs: Mapping[str, str], count: int = 10
) -> DataFrame:
    """Read the first lines of each saved report as ``(report, place, title, rank, total_lines)``."""
    report_heads = []
    for name, report_dir in report_dirs.items():
        version_path = resolve_current_version_path(spark, report_dir)
        report_heads.append(
            read_report_head(spark, version_path, count).select(
                F.lit(name).alias("report"),
                "place",
                line_title(F.col("line")).alias("title"),
                F.col("score").alias("rank"),
                F.lit(read_lines(spark, version_path).count())
                .cast("bigint")
                .alias("total_lines"),
            )
        )
    return union_all(report_heads)
