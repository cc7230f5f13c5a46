"""Find connected components of close fingerprints within cells, using a pivot distance table.

By the triangle inequality, the largest difference between two rows of the table is a lower bound
on the distance between their fingerprints. That prunes most pairs, and the remaining candidates
are verified with the exact Hamming distance.

Only *outliers* are looked up: the members of a cell that are not in its largest component. A cell
with many outliers is split first. The dense core of a near-duplicate cluster quickly merges into
one component, and then adds no further cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A cell with more outliers than this is split.
MAX_OUTLIERS = 16


class PivotTable:
    """Distances from distinct ``values`` to the ``pivots``, and the components found so far."""

    def __init__(self, values: np.ndarray, pivots: np.ndarray, max_distance: int):
        self._values = values
        self._max_distance = max_distance
        self._table = np.bitwise_count(values[:, None] ^ pivots).view(np.int8)
        self.roots = np.arange(len(values))
        self.lookups = 0

    def connect(self, members: np.ndarray, cells: np.ndarray) -> None:
        """Union the close ``members``, given as indexes, within each run of equal ``cells``."""
        if not len(members):
            return
        neighbours = np.flatnonzero(cells[1:] == cells[:-1])
        self._link(members[neighbours], members[neighbours + 1])
        starts, sizes = _runs(cells)
        roots = self.roots[members]
        component_rank = np.bincount(self.roots)[roots] * len(self.roots) + roots
        is_outlier = component_rank < np.maximum.reduceat(
            component_rank, starts
        ).repeat(sizes)
        outlier_counts = np.add.reduceat(is_outlier, starts, dtype=np.intp)
        needs_split = outlier_counts > max(MAX_OUTLIERS, 1 << self._max_distance)

        outliers_first = members[
            np.argsort(2 * starts.repeat(sizes) - is_outlier, kind="stable")
        ]
        for outlier_idx in range(outlier_counts[~needs_split].max(initial=0)):
            is_active = ~needs_split & (outlier_counts > outlier_idx)
            pair_counts = sizes[is_active] - outlier_idx - 1
            left_idx = (starts[is_active] + outlier_idx).repeat(pair_counts)
            offsets = (
                np.arange(len(left_idx))
                - (pair_counts.cumsum() - pair_counts).repeat(pair_counts)
                + 1
            )
            self._link(outliers_first[left_idx], outliers_first[left_idx + offsets])
        if needs_split.any():
            for sub_cells in self._divide(
                members[needs_split.repeat(sizes)], sizes[needs_split]
            ):
                self.connect(*sub_cells)

    def _divide(self, members: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        """For each of ``max_distance + 1`` bit blocks, yield sub-cells of members that match on it.

        A close pair matches on one whole block. Each cell assigns its bits to blocks in snake
        order, most balanced bit first, so that all blocks are about equally selective.
        """
        values = self._values[members]
        num_blocks = self._max_distance + 1
        bits = np.unpackbits(
            values.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        set_bit_counts = np.add.reduceat(bits, sizes.cumsum() - sizes, dtype=np.int32)
        bits_by_balance = np.argsort(
            np.abs(2 * set_bit_counts - sizes[:, None]), kind="stable"
        )
        block_by_rank = np.resize(np.r_[:num_blocks, num_blocks - 1 : -1 : -1], 64)
        parent_cells = np.arange(len(sizes)).repeat(sizes)
        for block in range(num_blocks):
            bit_positions = bits_by_balance[:, block_by_rank == block].astype(np.uint64)
            keys = values & (1 << bit_positions).sum(axis=1).repeat(sizes)
            order = np.lexsort((keys, parent_cells))
            cells = np.r_[
                0, (np.diff(keys[order]) != 0) | (np.diff(parent_cells) != 0)
            ].cumsum()
            is_non_singleton = np.bincount(cells)[cells] > 1
            yield members[order][is_non_singleton], cells[is_non_singleton]

    def _link(self, left: np.ndarray, right: np.ndarray) -> None:
        self.lookups += len(left)
        lower_bound = np.abs(self._table[left] - self._table[right]).max(axis=1)
        left, right = (
            side[lower_bound <= self._max_distance] for side in (left, right)
        )
        is_close = (
            np.bitwise_count(self._values[left] ^ self._values[right])
            <= self._max_distance
        )
        while (needs_union := is_close & (self.roots[left] != self.roots[right])).any():
            root_pairs = self.roots[left[needs_union]], self.roots[right[needs_union]]
            np.minimum.at(self.roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
            while not np.array_equal(compressed := self.roots[self.roots], self.roots):
                self.roots = compressed


def _runs(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    return starts, np.diff(starts, append=len(cells))
