"""Small helpers for assembling DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.runtime import get_shuffle_partitions

# Maximum number of rows that one input row is exploded into within a task.
ROWS_PER_PIECE = 10_000


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def explode_records(*records: Mapping[str, Any]) -> Column:
    """Return a generator expression that explodes each row into one row per record in one scan.

    A record maps column names to columns or literals; all records must have the same keys.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key."""
    return [column.alias(name) for name, column in columns.items()]


def explode_ranges(
    rows: DataFrame, first: Column, last: Column, name: str
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, in column ``name``.

    Both bounds are inclusive, and rows with an empty range are dropped. Ranges are split into
    chunks and repartitioned across tasks, so they can be of any length.
    """
    start, end = F.col("_start"), F.col("_end")
    with_bounds = rows.withColumns(
        {"_start": first.cast("bigint"), "_end": last.cast("bigint")}
    )
    # Literal bounds are constant-folded during planning, before the filter can drop an empty range.
    chunk_starts = F.explode(
        F.sequence(start, F.greatest(start, end), F.lit(ROWS_PER_PIECE))
    )
    chunks = with_bounds.filter(start <= end).withColumn("_start", chunk_starts)
    repartitioned = chunks.repartition(get_shuffle_partitions(rows.sparkSession))
    values = F.sequence(start, F.least(end, start + (ROWS_PER_PIECE - 1)))
    return repartitioned.select(*rows.columns, F.explode(values).alias(name))
