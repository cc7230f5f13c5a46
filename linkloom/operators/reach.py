"""Estimate how many pages can reach each page by propagating HyperLogLog sketches over a tiled graph.

Each hop sends almost one sketch per link, and most registers are empty. Sketches are therefore sent
in compressed chunks, using less than one byte per non-empty register.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.adjacency import aggregate_hot_links
from linkloom.operators.skew import SkewProfile
from linkloom.operators.tiles import (
    ColumnArrays,
    Superstep,
    TiledGraph,
    get_edge_column,
    gather_source_values,
    downcast_unsigned,
)
from linkloom.runtime import scratch_table, register_pickle_by_value

# Chunks are sized to fit the CPU cache. Blocks above the per-pass limit are merged in multiple passes.
REGISTERS_PER_PIECE = 2**20
REGISTERS_PER_PASS = 2**26

# A tile holds the sketches of all its sources, so larger sketches require smaller tiles.
_REGISTERS_PER_USUAL_EDGE = 256

register_pickle_by_value(__name__)


def reach_by_tiles(
    links: DataFrame, skew: SkewProfile, max_hops: int, log_size: int
) -> DataFrame:
    """Return ``page_id`` and ``within_<n>``, the number of other pages that reach it within n hops.

    Counts are exact for one hop and estimated beyond that.
    """
    if not 4 <= log_size <= 21:
        raise ValueError(f"log_size must lie between 4 and 21, not {log_size}")
    width = 2**log_size
    names = [f"within_{hops}" for hops in range(1, max_hops + 1)]
    not_self_link = (F.col("src") != F.col("dst")).cast("tinyint").alias("leads_away")
    edges = aggregate_hot_links(links.select("src", "dst"), skew).select(
        "src", "dst", not_self_link
    )
    scaled_skew = replace(
        skew, rows=skew.rows * math.ceil(width / _REGISTERS_PER_USUAL_EDGE)
    )
    with TiledGraph(edges, skew=scaled_skew) as tiles:
        hashes = tiles.endpoints().select(
            "page_id", F.xxhash64("page_id").alias("hash")
        )
        step = Superstep(
            partial(_send_sketches, width=width),
            partial(_receive_sketches, width=width, names=names),
        )
        # Sketches are not included in checkpointed state, so all hops must run in one job.
        state = tiles.advance(
            tiles.load(hashes), step, max_hops, tiles.relay(), per_job=max_hops
        )
        return scratch_table(tiles.unload(state, names, "bigint"), "supporters")


def _chunk_slices(
    start: int, end: int, max_registers: int, width: int
) -> Iterator[slice]:
    """Split a range of sketches into slices of up to ``max_registers``, with at least one sketch each."""
    chunk_size = max(1, max_registers // width)
    return (
        slice(offset, min(offset + chunk_size, end))
        for offset in range(start, end, chunk_size)
    )


def _init_sketches(hashes: np.ndarray, width: int) -> np.ndarray:
    """Create one sketch (a row of registers) per page, containing only that page."""
    bits = hashes.astype(np.uint64)
    log_size = width.bit_length() - 1
    # The exponent of a double gives the position of the highest set bit of a 53-bit value.
    _, bit_length = np.frexp((bits << log_size >> 11).astype(float))
    sketches = np.zeros((len(bits), width), np.uint8)
    sketches[np.arange(len(bits)), bits >> (64 - log_size)] = 54 - bit_length
    return sketches


def _compress_sketches(sketches: np.ndarray) -> list[tuple[bytes, int]]:
    """Compress a bitmap of non-empty registers and their values, each as ``(data, uncompressed size)``.

    Values are packed two per byte. The few that are 15 or greater are appended as full bytes.
    """
    nonzero_mask = sketches.ravel() > 0
    values = sketches.take(np.flatnonzero(nonzero_mask))
    nibbles = np.append(np.minimum(values, 15), np.zeros(len(values) % 2, np.uint8))
    buffers = np.packbits(nonzero_mask), np.append(
        nibbles[::2] << 4 | nibbles[1::2], values[values >= 15]
    )
    return [
        (pa.compress(buffer, "zstd", asbytes=True), len(buffer)) for buffer in buffers
    ]


def _decompress_sketches(chunk: list[tuple[bytes, int]], width: int) -> np.ndarray:
    bitmap, encoded = (
        np.frombuffer(pa.decompress(*part, "zstd"), np.uint8) for part in chunk
    )
    registers = np.unpackbits(bitmap)
    indices = np.flatnonzero(registers.view(bool))
    packed, overflow = np.split(encoded, [(len(indices) + 1) // 2])
    values = np.stack([packed >> 4, packed & 15], axis=1).ravel()[: len(indices)]
    values[values == 15] = overflow
    registers[indices] = values
    return registers.reshape(-1, width)


def _union_sketches_by_slot(sketches: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return one sketch per slot using an in-place pairwise merge. ``slots`` must be sorted ascending."""
    indices, stride = np.arange(len(slots)), 1
    run_offsets = indices - np.searchsorted(slots, slots)
    remaining = np.searchsorted(slots, slots, "right") - indices
    while len(
        indices := indices[
            (run_offsets[indices] % (2 * stride) == 0) & (remaining[indices] > stride)
        ]
    ):
        sketches[indices] = np.maximum(sketches[indices], sketches[indices + stride])
        stride *= 2
    return sketches[run_offsets == 0]


def _estimate_cardinalities(sketches: np.ndarray) -> np.ndarray:
    """Estimate the cardinality of non-empty sketches without bias correction tables (Ertl, 2017)."""
    width = sketches.shape[1]
    empty_fraction = (sketches == 0).mean(axis=1)
    correction = sum(
        empty_fraction ** (2**k) * 2 ** (k - 1)
        for k in range(1, width.bit_length() + 6)
    )
    mean = (0.5 ** np.arange(64)).take(sketches).mean(axis=1)
    return np.rint(width / (2 * math.log(2) * (mean + correction))).astype(np.int64)


def _send_sketches(
    tile: SimpleNamespace, state: ColumnArrays, width: int
) -> list[tuple]:
    """Build one message per block, containing compressed chunks and their target ranges.

    On the first hop, messages also include each target's count of distinct sources.
    """
    is_source = tile.degrees > 0
    is_first_hop = "within_1" not in state
    src_sketches = (
        _init_sketches(state["hash"][is_source], width)
        if is_first_hop
        else state.pop("held")
    )
    sketch_rows, messages = is_source.cumsum() - 1, []
    edge_keys = np.sort(
        tile.slot << 32
        | gather_source_values(tile, sketch_rows) << 1
        | get_edge_column(tile, "leads_away")
    )
    edge_keys = edge_keys[np.diff(edge_keys, prepend=-1) > 0]
    slots = edge_keys >> 32
    sources = (edge_keys & 0xFFFFFFFF) >> 1
    in_degrees = np.bincount(slots[edge_keys & 1 > 0], minlength=tile.borders[-1])
    for start, end in pairwise(tile.borders):
        chunks = []
        for span in _chunk_slices(
            *np.searchsorted(slots, [start, end]), REGISTERS_PER_PIECE, width
        ):
            targets = slice(
                int(slots[span][0] - start), int(slots[span][-1] - start) + 1
            )
            chunks.append(
                (
                    targets,
                    _compress_sketches(
                        _union_sketches_by_slot(
                            src_sketches[sources[span]], slots[span]
                        )
                    ),
                )
            )
        messages.append(
            (chunks, downcast_unsigned(in_degrees[start:end]) if is_first_hop else None)
        )
    return messages


def _merge_received_sketches(
    tile: SimpleNamespace, hashes: np.ndarray, messages: list[tuple], width: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of the block's pages, with each page's own sketch merged with those it received."""
    for batch in _chunk_slices(0, len(hashes), REGISTERS_PER_PASS, width):
        sketches = _init_sketches(hashes[batch], width)
        for inbox, (chunks, _) in zip(tile.inboxes, messages):
            for targets, chunk in chunks:
                indices = inbox[targets] - batch.start
                if (in_batch := (indices >= 0) & (indices < len(sketches))).any():
                    indices = indices[in_batch]
                    sketches[indices] = np.maximum(
                        sketches[indices], _decompress_sketches(chunk, width)[in_batch]
                    )
        for span in _chunk_slices(0, len(sketches), REGISTERS_PER_PIECE, width):
            yield slice(batch.start + span.start, batch.start + span.stop), sketches[
                span
            ]


def _receive_sketches(
    tile: SimpleNamespace,
    state: ColumnArrays,
    messages: list[tuple],
    width: int,
    names: list[str],
) -> ColumnArrays:
    """Add the next column in ``names``. If hops remain, keep source sketches in ``held`` for sending."""
    hops_done = sum(name in state for name in names)
    is_source = tile.degrees > 0
    if hops_done:
        reach_counts = state[names[hops_done - 1]].copy()
    else:
        reach_counts = np.zeros(len(is_source), np.int64)
        for inbox, (_, in_degrees) in zip(tile.inboxes, messages):
            reach_counts[inbox] += in_degrees
    sketch_rows = is_source.cumsum() - 1
    src_sketches = np.empty((is_source.sum(), width), np.uint8)
    for span, sketches in _merge_received_sketches(
        tile, state["hash"], messages, width
    ):
        src_sketches[sketch_rows[span][is_source[span]]] = sketches[is_source[span]]
        if hops_done:
            reach_counts[span] = np.maximum(
                reach_counts[span], _estimate_cardinalities(sketches) - 1
            )
    return (
        state
        | {names[hops_done]: reach_counts}
        | ({"held": src_sketches} if hops_done + 1 < len(names) else {})
    )
