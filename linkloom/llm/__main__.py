"""Command-line entry point: ``python -m linkloom.llm QUERY DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linkloom.llm.queries import QUERIES
from linkloom.runtime import build_session
from linkloom.sources.files import require_paths_absent


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one query over a corpus folder and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="linkloom.llm", description=main.__doc__)
    parser.add_argument("query", choices=list(QUERIES))
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    require_paths_absent(spark, args.output)
    QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
