"""Tests that large-graph rankings build tiles directly from links, without joining on edges."""

from collections import Counter
from itertools import product

import pytest

from linkloom.jobs import maintenance
from linkloom.operators import diagnostics, pagerank, tiles
from linkloom.operators.adjacency import distinct_links, endpoints
from linkloom.operators.graph import LinkGraph
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    create_df,
    collect_tuples,
)
from tests.test_tiles import LINKS

TITLES = [(1, "Odd_1"), (4, "Even_4"), (66, "Even_66"), (99, "Odd_99")]
CAMPAIGNS = [(1, "Odd", "Even_4"), (2, "Even", "Odd_99")]
VERDICTS = [(3, False), (5, None), (7, True), (61, True), (1000, False)]


@pytest.fixture
def links(spark):
    return create_df(spark, LINKS, "page_links")


@pytest.fixture
def packed(on_tiles, monkeypatch):
    """Like ``on_tiles``, but fail if cached edges are joined or scanned for page IDs."""

    def fail_on_edge_read(*_, **__):
        raise AssertionError("the edges were read as rows")

    def run(func, *args, **kwargs):
        with monkeypatch.context() as patch:
            patch.setattr(LinkGraph, "gather", fail_on_edge_read)
            patch.setattr(LinkGraph.pages, "func", fail_on_edge_read)
            return on_tiles(func, *args, **kwargs)

    return run


def test_distinct_links_include_links_from_hot_sources(links, hot_keys):
    assert Counter(collect_tuples(distinct_links(links))) == Counter(set(LINKS))


def test_tiled_pagerank_weights_each_adjacency_list_separately(spark, packed):
    rows = [(1, [2, 2, 3]), (1, [4]), (2, [1, None]), (3, []), (5, [5, 1]), (6, None)]
    adjacency = create_df(spark, rows, "src bigint, dsts array<bigint>")
    actual_df = packed(pagerank.pagerank_taxed, adjacency, steps=3, universe="sources")
    expected_df = pagerank.pagerank_taxed(adjacency, steps=3, universe="sources")
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))


def test_tiled_pagerank_merges_adjacency_lists_by_source(spark, packed):
    adjacency = create_df(
        spark, [(src, [dst]) for src, dst in LINKS], "src bigint, dsts array<bigint>"
    )
    actual_df = packed(pagerank.pagerank_taxed, adjacency, steps=3, merge_lists=True)
    assert collect_by_key(actual_df) == pytest.approx(
        brute_force.compute_leaky_pagerank(LINKS, steps=3), rel=1e-10
    )


def test_tiled_pagerank_weights_links_by_count(spark, packed):
    rows = [(*link, count) for link, count in Counter(LINKS).items()]
    link_counts_df = create_df(spark, rows, "src bigint, dst bigint, link_count bigint")
    actual_df = packed(pagerank.rank_links, link_counts_df, steps=3)
    assert collect_by_key(actual_df) == pytest.approx(
        brute_force.compute_leaky_pagerank(LINKS, steps=3), rel=1e-10
    )


def test_tiled_pagerank_supports_multiple_damping_factors_with_hot_keys(
    links, packed, hot_keys
):
    dampings = {f"rank_{n}": 0.85 - n / 10 for n in range(5)}
    actual_df = packed(pagerank.rank_links, links, dampings, steps=4)
    assert_same_rows(
        collect_tuples(actual_df),
        collect_tuples(pagerank.rank_links(links, dampings, steps=4)),
    )


def test_undo_link_bombs_removes_only_links_added_solely_by_a_bomb(
    spark, links, packed, tmp_path, monkeypatch
):
    added = [(7, 3), (70, 3), (71, 3), (71, 3), (72, 3)]
    rows = [
        (n, at(minutes=n), at(minutes=n), *link, "add", 1)
        for n, link in enumerate(added)
    ]
    monkeypatch.setattr(
        maintenance.edits, "bomb_events", lambda events: events.filter("event_id < 3")
    )
    inputs = (
        links,
        create_df(spark, rows, "link_events"),
        create_df(spark, TITLES, "page_titles"),
    )
    [target] = packed(
        maintenance.undo_link_bombs, *inputs, str(tmp_path / "out")
    ).collect()
    assert (target.target_id, target.bomb_events, target.links_undone) == (3, 3, 1)
    assert target.rank_cleaned == pytest.approx(
        brute_force.compute_leaky_pagerank([*{*LINKS, *added[2:]}])[3]
    )


def test_topic_flow_does_not_read_cached_edges(spark, links, packed, hot_keys):
    tags = [
        (page, topic)
        for page in range(70)
        for topic in ("a", "b", "ab", "")[page % 5 % 4]
    ]
    topics = create_df(spark, [*tags, *tags[:9], (3, None)], "page_topics")
    ranks = brute_force.compute_leaky_pagerank(LINKS)
    out_degrees = Counter(src for src, _ in LINKS)
    topics_by_page = brute_force.build_adjacency(tags)
    counts = Counter()
    flows = Counter()
    for src, dst in LINKS:
        for pair in product(topics_by_page[src], topics_by_page[dst]):
            counts[pair] += 1
            flows[pair] += ranks[src] / out_degrees[src]
    actual_df = packed(diagnostics.topic_flow, links, topics).drop("flow_share")
    assert_same_rows(
        collect_tuples(actual_df),
        [(*pair, counts[pair], flows[pair]) for pair in counts],
    )
