"""Link 64-bit fingerprints within a Hamming distance, using pivot distance tables.

A pivot table alone would have to check all pairs, so fingerprints are first partitioned into cells
that fit in a task, such that every close pair shares at least one cell. Within the cells, a
:class:`~linkloom.llm.pivot_table.PivotTable` finds the connected components as a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.pivot_table import PivotTable
from linkloom.operators.frames import union_all
from linkloom.operators.skew import SkewProfile
from linkloom.runtime import scratch_table

_FINGERPRINTS_PER_BATCH = 1 << 15


def find_spanning_links(
    fingerprints: DataFrame,
    max_distance: int = 4,
    pivots: int = 32,
    max_cell: int = 1 << 17,
) -> DataFrame:
    """Return edges ``(low, high)`` with the same components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct values in ``fingerprint``. Each cell emits fewer edges than
    it has members, however many of its pairs are close. ``pivots`` and ``max_cell`` affect only
    performance: an oversized cell is split again, never truncated.
    """
    if not 0 <= max_distance < 64 or pivots < 1 or max_cell < 1 << max_distance:
        raise ValueError(
            "need a pivot, 0 <= max_distance < 64 and max_cell >= 2 ** max_distance"
        )
    pivot_values = np.random.default_rng(0).integers(
        1 << 64, size=pivots, dtype=np.uint64
    )
    link_partition = partial(
        _link_cells, pivots=pivot_values, max_distance=max_distance
    )
    cells = _partition_into_cells(fingerprints, max_distance, max_cell).withColumn(
        "cell", F.xxhash64("cell")
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    return sorted_cells.mapInArrow(link_partition, "low bigint, high bigint")


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, max_cell: int
) -> DataFrame:
    """Return ``(cell, fingerprint)`` rows, with at most ``max_cell`` rows per cell.

    The bits that vary in a cell are split into ``max_distance + 1`` blocks. By the pigeonhole
    principle, a close pair matches on one whole block, so it shares that block's sub-cell. Each
    split fixes more bits and fingerprints are distinct, so even a dense cluster of near-duplicates
    ends up in small cells.
    """
    pending = fingerprints.select(
        "fingerprint",
        F.lit(0).cast("long").alias("fixed"),
        _blocks(F.lit(-1).cast("long"), max_distance + 1).alias("blocks"),
    )
    finished = []
    while True:
        fixed_mask = F.col("fixed").bitwiseOR(F.col("block"))
        cell = F.struct(
            fixed_mask.alias("fixed"),
            F.col("fingerprint").bitwiseAND(fixed_mask).alias("bits"),
        )
        assigned = pending.select("*", F.explode("blocks").alias("block"))
        assigned = assigned.select(cell.alias("cell"), "fingerprint")
        if finished:
            assigned = scratch_table(assigned.distinct(), "cells")
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        cell_stats = assigned.groupBy("cell").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = cell_stats.filter(F.col("size") > max_cell).select(
            "cell", "size", _blocks(F.col("varying"), max_distance + 1).alias("blocks")
        )
        oversized = scratch_table(oversized, "full")
        if oversized.isEmpty():
            finished.append(assigned)
            break
        joined = SkewProfile.from_loads(oversized, "cell", "size").join(
            assigned, oversized, "cell", "left"
        )
        is_within_limit = F.col("size").isNull()
        finished.append(joined.filter(is_within_limit).select("cell", "fingerprint"))
        pending = joined.filter(~is_within_limit).select(
            "fingerprint", "cell.fixed", "blocks"
        )
    return union_all(finished)


def _blocks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_blocks`` bitmasks."""

    def assign_bit(masks: Column, position: Column) -> Column:
        bit = bits.bitwiseAND(
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
        )
        rotated = F.array(
            *[masks[i] for i in range(1, num_blocks)], masks[0].bitwiseOR(bit)
        )
        return F.when(bit != 0, rotated).otherwise(masks)

    empty_masks = F.array_repeat(F.lit(0).cast("long"), num_blocks)
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), empty_masks, assign_bit)


def _link_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for cells, fingerprints in _rebatch_by_cell(batches):
        values, members = np.unique(fingerprints, return_inverse=True)
        table = PivotTable(values.view(np.uint64), pivots, max_distance)
        table.connect(members, cells)
        non_roots = np.flatnonzero(table.roots != np.arange(len(values)))
        yield pa.record_batch(
            {"low": values[table.roots[non_roots]], "high": values[non_roots]}
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup rows sorted by cell into batches of bounded size, without splitting any cell."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if (
            buffer.size
            and (split_at := np.searchsorted(buffer[0], buffer[0, -1]))
            >= _FINGERPRINTS_PER_BATCH
        ):
            yield buffer[:, :split_at]
            buffer = buffer[:, split_at:]
    yield buffer
