"""Readers and writers for text files in which line order matters."""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.ordering import SortOrder, add_row_numbers_by_block
from linkloom.runtime import sql_settings
from linkloom.sources.files import iter_data_files, exists

# Writes a single-column DataFrame of lines to a directory, one file per partition.
TextSink = Callable[[DataFrame, str], None]

# Part files are numbered with five digits; beyond that, name order is no longer partition order.
MAX_ORDERED_FILES = 100_000

_BYTE_ORDER_MARK = "\ufeff"
_IDS_PER_PARTITION = 2**33
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a ``line`` column. Accepts LF and CRLF line endings."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_numbered_lines(
    spark: SparkSession, path: str, line_number_col: str = "line_no"
) -> DataFrame:
    """Read lines with 1-based line numbers that run across all files, sorted bytewise by name.

    Spark packs file splits into tasks by size, so task order is not file order. Lines are
    counted per split instead, which keeps the read parallel and avoids shuffling them.
    """
    file_path = F.col("_metadata.file_path")
    # One row per file, comparable in size to Spark's own file index. File contents are not read.
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.xxhash64(file_path), file_path)
    )
    paths_by_id = {
        file_id: unquote_to_bytes(uri) for file_id, uri in files_df.collect()
    }
    split_key = F.struct(
        F.xxhash64(file_path).alias("file"), "_metadata.file_block_start"
    )
    numbered_df = add_row_numbers_by_block(
        spark.read.text(path).select("value"),
        split_key,
        line_number_col,
        block_order=lambda block: (
            paths_by_id[block["file"]],
            block["file_block_start"],
        ),
    )
    return numbered_df.select(line_number_col, F.col("value").alias("line"))


def read_first_lines(
    spark: SparkSession, path: str, limit: int, line_number_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of :func:`read_numbered_lines`, reading only needed files."""
    if not exists(spark, path):
        raise FileNotFoundError(f"there is nothing at {path}")
    lines, files = [], iter_data_files(spark, path)
    while len(lines) < limit and (file := next(files, None)):
        escaped_path = _GLOB_CHARACTER.sub(r"\\\g<0>", file)
        lines += [
            row.line for row in read_lines(spark, escaped_path).take(limit - len(lines))
        ]
    line_numbers = pa.array(range(1, len(lines) + 1), pa.int64())
    return spark.createDataFrame(
        pa.table({line_number_col: line_numbers, "line": pa.array(lines, pa.string())})
    )


def escape_leading_bom(lines: DataFrame) -> DataFrame:
    """Double a byte order mark at the start of a file, because readers strip the first one."""
    return lines.select(_escape_bom(F.col(lines.columns[0])).alias(lines.columns[0]))


def _escape_bom(line: Column, is_first_in_file: Column | bool = False) -> Column:
    is_first_in_partition = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    needs_escape = (is_first_in_partition | is_first_in_file) & line.startswith(
        _BYTE_ORDER_MARK
    )
    return F.concat(F.when(needs_escape, _BYTE_ORDER_MARK).otherwise(""), line)


def save_lines(lines: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as text files. Fails if ``path`` exists."""
    escape_leading_bom(lines).write.mode("errorifexists").text(path)


def limit_sort_partitions(spark: SparkSession):
    """Return a context manager that caps shuffle partitions so part file names sort correctly."""
    config_key = "spark.sql.shuffle.partitions"
    return sql_settings(
        spark, {config_key: min(int(spark.conf.get(config_key)), MAX_ORDERED_FILES)}
    )


def save_ordered_lines(
    df: DataFrame, line_col: str, order_by: SortOrder, path: str
) -> None:
    """Write ``line_col`` as text, globally sorted by ``order_by`` in file name order."""
    with limit_sort_partitions(df.sparkSession):
        save_lines(df.orderBy(*order_by).select(line_col), path)


def save_named_files(
    df: DataFrame, line_col: str, file_name_col: str, order_by: SortOrder, path: str
) -> None:
    """Write ``line_col`` as sorted part files, partitioned by ``file_name_col``.

    Partition directories use the hex-encoded file name, which is path-safe and preserves sort
    order. A large file is split across tasks, and no part file mixes lines from different files.
    """
    keyed_df = df.withColumn("file", F.concat(F.lit("x"), F.hex(file_name_col)))
    first_lines_df = keyed_df.groupBy("file").agg(
        F.min(F.struct(*order_by, line_col)).alias("first")
    )
    # Small enough to broadcast: few files start with a byte order mark, and each has one row.
    bom_files_df = first_lines_df.filter(
        F.col("first")[line_col].startswith(_BYTE_ORDER_MARK)
    )
    sorted_df = keyed_df.join(F.broadcast(bom_files_df), "file", "left").orderBy(
        "file", *order_by
    )
    is_first_in_file = F.struct(*order_by, line_col).eqNullSafe(F.col("first"))
    with limit_sort_partitions(df.sparkSession):
        lines_df = sorted_df.select(
            _escape_bom(F.col(line_col), is_first_in_file).alias(line_col), "file"
        )
        lines_df.write.partitionBy("file").text(path)
