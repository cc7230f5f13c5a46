"""Tests for estimating supporters in large graphs by exchanging compressed sketches between tiles."""

import numpy as np
import pytest

from linkloom.operators import reach, sketches
from tests import brute_force
from tests.support import create_df, collect_tuples
from tests.test_tiles import LINKS


def random_hashes(count):
    return np.random.default_rng(0).integers(-(2**63), 2**63, count)


def test_tiled_supporter_estimates_are_accurate_and_independent_of_partitioning(
    spark, on_tiles, monkeypatch, request
):
    links = create_df(spark, LINKS, "page_links")
    rows = sorted(collect_tuples(on_tiles(sketches.supporters, links)))
    estimates = {row[:2]: row[2] for row in rows}
    in_neighbors = brute_force.build_adjacency(brute_force.reverse_links(LINKS))
    ancestors = {page: {page} for page in brute_force.get_page_ids(LINKS)}
    assert len(rows) == len(estimates) == 3 * len(ancestors)
    for hops in (1, 2, 3):
        ancestors = {
            page: known.union(*map(ancestors.get, in_neighbors[page]))
            for page, known in ancestors.items()
        }
        for page, pages in ancestors.items():
            tolerance = 0 if hops == 1 or len(pages) == 1 else max(2, 0.1 * len(pages))
            assert abs(estimates[page, hops] - (len(pages) - 1)) <= tolerance
            assert estimates[page, hops] >= estimates.get((page, hops - 1), 0)

    request.getfixturevalue("hot_keys")
    monkeypatch.setattr(reach, "REGISTERS_PER_PIECE", 3 * 512)
    monkeypatch.setattr(reach, "REGISTERS_PER_PASS", 7 * 512)
    assert sorted(collect_tuples(on_tiles(sketches.supporters, links))) == rows


def test_supporters_handle_empty_blocks(spark, on_tiles, monkeypatch):
    monkeypatch.setattr("linkloom.operators.tiles.task_count", lambda *_: 8)
    actual_df = on_tiles(
        sketches.supporters, create_df(spark, [(1, 2)], "page_links"), max_hops=2
    )
    assert sorted(collect_tuples(actual_df)) == [
        (1, 1, 0),
        (1, 2, 0),
        (2, 1, 1),
        (2, 2, 1),
    ]


def test_sketch_compression_round_trips_in_under_a_byte_per_nonzero_register():
    registers = (
        reach._init_sketches(random_hashes(30_000), 512)
        .reshape(300, 100, 512)
        .max(axis=1)
    )
    registers[5, :55] = np.arange(55)
    compressed = reach._compress_sketches(registers)
    assert sum(len(payload) for payload, _ in compressed) < np.count_nonzero(registers)
    assert np.array_equal(reach._decompress_sketches(compressed, 512), registers)


def test_merged_sketches_estimate_small_and_large_cardinalities():
    sizes = [1, 2, 3, 30, 500, 1_500, 60_000]
    slots = np.arange(len(sizes)).repeat(sizes)
    merged = reach._union_sketches_by_slot(
        reach._init_sketches(random_hashes(len(slots)), 512), slots
    )
    assert reach._estimate_cardinalities(merged).tolist() == pytest.approx(
        sizes, rel=0.12
    )
