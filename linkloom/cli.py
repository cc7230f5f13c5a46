"""Command-line interface, run as ``python -m linkloom JOB ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import ranking
from linkloom.jobs.maintenance import import_dump, merge_duplicate_pages
from linkloom.jobs.resumable import CheckpointMismatchError, run_resumable
from linkloom.operators.bomb import (
    DEFAULT_KEYWORD,
    DEFAULT_TARGET_TITLE,
    TargetNotFoundError,
)
from linkloom.operators.power import DAMPING, STEPS
from linkloom.plans import all_queries
from linkloom.runtime import build_session
from linkloom.sources.dump import MalformedLineError
from linkloom.sources.files import require_paths_absent
from linkloom.sources.report import read_report_head

_USER_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    CheckpointMismatchError,
    MalformedLineError,
    TargetNotFoundError,
)
_REPLACE_HELP = (
    "write into the folder itself, in place of an earlier run with this option"
)


def _publish_all_reports(spark: SparkSession, output: str, **options) -> None:
    """Publish all three reports under one directory and show the top ten rows of each."""
    report_heads = ranking.run_all_reports(spark, output_root=output, **options)
    _show_rows(report_heads.orderBy("report", "place"), 10 * len(ranking.REPORT_NAMES))


def _show_report_head(spark: SparkSession, report: str, count: int) -> None:
    """Show the first lines of a saved report."""
    _show_rows(read_report_head(spark, report, count).select("place", "line"), count)


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None, count: int
) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    require_paths_absent(spark, output)
    result = all_queries()[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        _show_rows(result, count)


def _show_rows(df: DataFrame, count: int) -> None:
    df.show(count, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each job's argument names match its handler's parameter names."""
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "links", help="file or folder of 'source: entry entry ...' lines"
    )
    input_args.add_argument("titles", help="file or folder of titles; line n is page n")

    report_args = argparse.ArgumentParser(add_help=False, parents=[input_args])
    report_args.add_argument("output", help="folder for the report")
    report_args.add_argument("--steps", type=int, default=STEPS)
    report_args.add_argument("--on-malformed", choices=["fail", "drop"], default="fail")
    report_args.add_argument("--quarantine", help="folder for malformed link lines")

    single_report_args = argparse.ArgumentParser(add_help=False, parents=[report_args])
    single_report_args.add_argument(
        "--universe", choices=["endpoints", "sources"], default="endpoints"
    )
    single_report_args.add_argument(
        "--only-linked", dest="keep_unlinked", action="store_false"
    )
    rerun_group = single_report_args.add_mutually_exclusive_group()
    rerun_group.add_argument("--replace", action="store_true", help=_REPLACE_HELP)
    rerun_group.add_argument(
        "--republish", action="store_true", help="add an edition under the folder"
    )
    single_report_args.add_argument(
        "--relabel",
        nargs=2,
        metavar=("TEXT", "TITLE"),
        help="show titles with TEXT as TITLE",
    )

    damping_args = argparse.ArgumentParser(add_help=False)
    damping_args.add_argument("--damping", type=float, default=DAMPING)

    bomb_args = argparse.ArgumentParser(add_help=False)
    bomb_args.add_argument(
        "--keyword", default=DEFAULT_KEYWORD, help="text in the titles of linking pages"
    )
    bomb_args.add_argument(
        "--target",
        default=DEFAULT_TARGET_TITLE,
        help="pattern for the target's whole title",
    )

    parser = argparse.ArgumentParser(
        prog="linkloom", description="Link analysis on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        summary = inspect.getdoc(handler).splitlines()[0].replace("`", "")
        job_parser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        job_parser.set_defaults(run=handler)
        return job_parser

    add_job("idealized", ranking.run_idealized, single_report_args)

    job_parser = add_job("taxed", ranking.run_taxed, single_report_args, damping_args)
    job_parser.add_argument("--no-teleport", dest="teleport", action="store_false")

    job_parser = add_job(
        "link-bomb", ranking.run_link_bomb, single_report_args, bomb_args
    )
    job_parser.add_argument("--mode", choices=["append", "merge"], default="append")
    job_parser.add_argument("--source-offset", type=int, default=0)

    job_parser = add_job(
        "all-reports", _publish_all_reports, report_args, damping_args, bomb_args
    )
    job_parser.add_argument("--replace", action="store_true", help=_REPLACE_HELP)

    job_parser = add_job("resumable", run_resumable, report_args, damping_args)
    job_parser.add_argument("progress", help="folder of saved steps")
    job_parser.add_argument("--save-every", type=int, default=argparse.SUPPRESS)
    job_parser.add_argument("--stop-after", type=int)

    add_job("import-dump", import_dump, input_args).add_argument(
        "store", help="the store's folder"
    )
    add_job("merge-duplicates", merge_duplicate_pages).add_argument("store")

    job_parser = add_job("top", _show_report_head)
    job_parser.add_argument("report")
    job_parser.add_argument("--count", type=int, default=10)

    job_parser = add_job("query", _run_query)
    job_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
    job_parser.add_argument("--count", type=int, default=20, help="rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig()
    logging.getLogger("linkloom").setLevel(logging.INFO)
    try:
        options.pop("run")(
            SparkSession.getActiveSession() or build_session(), **options
        )
    except (*_USER_ERRORS, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"linkloom: {error}", file=sys.stderr)
        return 1
    return 0
