"""Tests that the tiled implementation for large graphs matches the join-based one for small graphs."""

from itertools import pairwise

import pytest

from linkloom.operators import pagerank, tiles
from linkloom.runtime import sql_settings
from tests import brute_force, plain_graphs
from tests.support import collect_by_key, create_df

# A random subgraph, a hot source key, a heavily duplicated link, a chain, a self-loop and extreme IDs.
LINKS = [
    *plain_graphs.random_links(0, 30, 90),
    *[(7, page) for page in range(60)],
    *[(7, 3)] * 40,
    *pairwise(range(59, 80)),
    *[(90, 90), (-(2**62), 2**62), (2**62, 1)],
]
TAGS = [(page, "ab"[page % 2]) for page in range(0, 40, 3)]


@pytest.fixture
def links(spark):
    return create_df(spark, LINKS, "page_links")


def test_ranks_match_python_reference(links, on_tiles):
    ranks_df = on_tiles(pagerank.rank_links, links, steps=10)
    assert collect_by_key(ranks_df) == pytest.approx(
        brute_force.compute_leaky_pagerank(LINKS, steps=10), rel=1e-10
    )


def test_handles_blocks_without_edges_or_pages(spark, on_tiles, monkeypatch):
    monkeypatch.setattr("linkloom.operators.tiles.task_count", lambda *_: 8)
    ranks_df = on_tiles(
        pagerank.rank_links, create_df(spark, [(1, 2)], "page_links"), steps=2
    )
    assert collect_by_key(ranks_df) == pytest.approx(
        brute_force.compute_leaky_pagerank([(1, 2)], steps=2)
    )


def test_edges_are_packed_into_few_rows_before_shuffle(spark, on_tiles, monkeypatch):
    shuffle_row_counts = []
    original_by_tile = tiles.TiledGraph._by_tile

    def by_tile_spy(self, df):
        shuffle_row_counts.append(df.count())
        return original_by_tile(self, df)

    monkeypatch.setattr(tiles.TiledGraph, "_by_tile", by_tile_spy)
    monkeypatch.setattr(tiles, "_BYTES_PER_DEAL", 2_000)
    dense_links = plain_graphs.random_links(1, 20, 300)
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}):
        links_df = create_df(spark, dense_links, "page_links").coalesce(1)
        ranks_df = on_tiles(pagerank.rank_links, links_df, steps=1)
    assert max(shuffle_row_counts) < len(dense_links) / 5
    assert collect_by_key(ranks_df) == pytest.approx(
        brute_force.compute_leaky_pagerank(dense_links, steps=1), rel=1e-10
    )
