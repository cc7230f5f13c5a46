"""Row numbers, rankings and lag lookups over a global ordering, without a single-partition sort.

The table is range-partitioned, sorted and materialized. One summary row per partition is then
enough to continue a count, or forward-fill a value, across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linkloom.functions.numbers import significance_key
from linkloom.operators.skew import SkewProfile
from linkloom.runtime import materialize, scaled_shuffle_partitions

SortOrder = Sequence[Column | str]


def rank_sort_order(rank: str = "rank", tie_break: str = "page_id") -> SortOrder:
    """Order by rank descending, compared to nine significant digits, then by ``tie_break`` ascending."""
    return [significance_key(F.col(rank)).desc(), tie_break]


def _materialize_with_block_ids(rows: DataFrame, block: Column) -> DataFrame:
    """Materialize ``rows`` with IDs that are consecutive within a block, even after a failure."""
    return materialize(
        rows.withColumns({"_block": block, "_row": F.monotonically_increasing_id()})
    )


def _get_block_sizes(materialized: DataFrame) -> DataFrame:
    return materialized.groupBy("_block").agg(
        F.max("_row").alias("last"), F.count("*").alias("rows")
    )


def add_row_numbers_by_block(
    rows: DataFrame, block: Column, name: str, block_order: Callable[[Any], Any] = int
) -> DataFrame:
    """Add 1-based row numbers to rows that are already ordered within each ``block``.

    A block is a partition or a file split, so the offset table stays small: one row per unit of
    work that Spark already schedules. ``block_order`` maps a block's value to its sort key.
    """
    materialized = _materialize_with_block_ids(rows, block)
    blocks = _get_block_sizes(materialized).toArrow()
    sort_keys = [block_order(value) for value in blocks["_block"].to_pylist()]
    blocks = blocks.take(
        pa.array(sorted(range(len(sort_keys)), key=sort_keys.__getitem__), pa.int64())
    )
    offset = pc.subtract(pc.cumulative_sum(blocks["rows"]), blocks["last"])
    offsets = blocks.select(["_block"]).append_column("_offset", offset)
    return (
        materialized.join(
            F.broadcast(rows.sparkSession.createDataFrame(offsets)), "_block"
        )
        .withColumn(name, F.col("_row") + F.col("_offset"))
        .drop("_block", "_row", "_offset")
    )


def add_row_numbers(rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add 1-based global row numbers. The result is sorted by ``order`` within and across partitions."""
    materialized = _materialize_with_block_ids(
        rows.orderBy(*order), F.spark_partition_id()
    )
    offsets, running_count = {}, 0
    for partition, last_row_id, size in sorted(
        _get_block_sizes(materialized).collect()
    ):
        running_count += size
        offsets[partition] = running_count - last_row_id
    # Spark constant-folds this one literal into an array; a list would need a JVM call per partition.
    offsets_csv = ",".join(
        str(offsets.get(i, 0)) for i in range(max(offsets, default=0) + 1)
    )
    offset = F.split(F.lit(offsets_csv), ",").cast("array<bigint>")[F.col("_block")]
    return materialized.withColumn(name, F.col("_row") + offset).drop("_block", "_row")


def add_rank_positions(
    ranks: DataFrame, rank: str = "rank", name: str = "place"
) -> DataFrame:
    """Add each page's position when ordered by the ``rank`` column, or null if its rank is null."""
    with scaled_shuffle_partitions(ranks.sparkSession, ranks.count()):
        numbered = add_row_numbers(ranks, rank_sort_order(rank), name)
    return numbered.withColumn(name, F.when(F.col(rank).isNotNull(), F.col(name)))


def add_group_row_numbers(
    rows: DataFrame, key: str, order: SortOrder, skew: SkewProfile | None = None
) -> DataFrame:
    """Add a 1-based ``position`` and the ``group_size`` within each non-null ``key``.

    Regular keys use a window function. Hot keys are range-sorted across multiple tasks instead.
    """
    regular_rows, hot_rows = (skew or SkewProfile.measure(rows, key)).split(rows, key)
    window = Window.partitionBy(key).orderBy(*order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = regular_rows.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "group_size": F.count("*").over(full_window),
        }
    )
    if hot_rows is None:
        return numbered
    # Range partitioning cannot split rows with equal sort keys, so add a unique tiebreaker.
    hot_with_ids = materialize(
        hot_rows.withColumn("_copy", F.monotonically_increasing_id())
    )
    hot_numbered = add_row_numbers(hot_with_ids, [key, *order, "_copy"], "position")
    # One row per hot key, so small enough to broadcast.
    group_stats = hot_numbered.groupBy(key).agg(
        F.min("position").alias("_first"), F.count("*").alias("group_size")
    )
    return numbered.unionByName(
        hot_numbered.join(F.broadcast(group_stats), key)
        .withColumn("position", F.col("position") - F.col("_first") + 1)
        .drop("_first", "_copy")
    )


def add_running_totals(
    rows: DataFrame,
    key: str,
    order: SortOrder,
    value: str,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Add per-key sums of ``value``: ``earlier`` over preceding rows and ``group_total`` over all.

    ``order`` must be unique within each key. Hot keys are range-sorted across multiple tasks.
    """

    def add_window_sums(
        df: DataFrame, partition_by: list[str], order_by: SortOrder
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding_sum = F.sum(value).over(running_window) - F.col(value)
        return df.withColumns(
            {"earlier": preceding_sum, "group_total": F.sum(value).over(full_window)}
        )

    regular_rows, hot_rows = (skew or SkewProfile.measure(rows, key)).split(rows, key)
    if hot_rows is None:
        return add_window_sums(regular_rows, [key], order)
    hot_sorted = _materialize_with_block_ids(
        hot_rows.orderBy(key, *order), F.spark_partition_id()
    )
    block_col = "_block"
    # One row per (hot key, partition) pair.
    block_sums = add_window_sums(
        hot_sorted.groupBy(key, block_col).agg(F.sum(value).alias(value)),
        [key],
        [block_col],
    )
    block_offsets = block_sums.select(
        key, block_col, F.col("earlier").alias("_carried"), "group_total"
    )
    return add_window_sums(regular_rows, [key], order).unionByName(
        add_window_sums(hot_sorted, [key, block_col], ["_row"])
        .drop("group_total")
        .join(F.broadcast(block_offsets), [key, block_col])
        .withColumn("earlier", F.col("earlier") + F.col("_carried"))
        .drop(block_col, "_row", "_carried")
    )


def add_previous_non_null(
    rows: DataFrame, order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the last non-null ``value`` before each row in ``order``, with unbounded lookback."""

    def previous_non_null(column: Column, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(preceding_window)

    materialized = _materialize_with_block_ids(
        rows.orderBy(*order), F.spark_partition_id()
    )
    last_value = F.max_by(value, F.when(value.isNotNull(), F.col("_row")))
    # One row per partition, so the unpartitioned window and the broadcast are cheap.
    fill_values = (
        materialized.groupBy("_block")
        .agg(last_value.alias("_last"))
        .select(
            "_block",
            previous_non_null(F.col("_last"), Window.orderBy("_block")).alias(
                "_carried"
            ),
        )
    )
    return (
        materialized.withColumn(
            name, previous_non_null(value, Window.partitionBy("_block").orderBy("_row"))
        )
        .join(F.broadcast(fill_values), "_block", "left")
        .select(*rows.columns, F.coalesce(name, "_carried").alias(name))
    )


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    count: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows of each group with their positions.

    Spark also applies limits of up to 1,000 before the shuffle, which reduces skew from hot keys.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    top_rows = rows.withColumn(name, position).filter(F.col(name) <= count)
    return top_rows.withColumn(name, F.col(name).cast("bigint"))
