"""Check cut points against depth-first search, and minimum cuts against augmenting paths."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from linkloom.jobs.maintenance import remove_spam_min_cut
from linkloom.operators import flows, forests
from linkloom.operators.cut_points import cut_points
from linkloom.plans import jobs
from tests import plain_graphs
from tests.awkward_data import build_edge_case_links
from tests.plain_graphs import random_links
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    read_links,
    read_table_rows,
    collect_tuples,
)


def test_reference_cut_points_match_brute_force_page_removal():
    links = random_links(0, 40, 45)
    for page, (num_components, num_disconnected, _, _) in plain_graphs.cut_points(
        links
    ).items():
        adjacency = {}
        for a, b in links + [link[::-1] for link in links]:
            adjacency.setdefault(a, set()).update({b} - {page})
        components = {
            frozenset(plain_graphs.build_bfs_tree(adjacency, [neighbour]))
            for neighbour in adjacency[page]
        }
        assert (num_components, num_disconnected) == (
            len(components),
            sum(sorted(map(len, components))[:-1]),
        )


def test_cut_points_on_sparse_graphs_stars_and_edge_cases(spark, hot_keys, monkeypatch):
    monkeypatch.setattr(forests, "SLOTS_PER_BLOCK", 3)
    links = [link for link in build_edge_case_links() if None not in link]
    links += [
        link for n in range(1, 9) for link in random_links(n, 40, 30 + 5 * n, 1000 * n)
    ]
    links += [(500, leaf) for leaf in range(501, 800)] + [(501, 502)]
    actual = collect_by_key(cut_points(create_df(spark, links, "page_links")))
    assert actual == plain_graphs.cut_points(links)
    assert actual[500] == (298, 297, 297, 500) and actual[73] == (0, 0, 0, 73)


def test_cut_points_on_long_chain_and_cycle_take_few_passes(spark, monkeypatch):
    ids = random.Random(1).sample(range(10_000), 10_000)
    links = [*pairwise(ids), (ids[4000], ids[9000])]
    passes = []
    original_scratch_table = forests.scratch_table
    monkeypatch.setattr(
        forests,
        "scratch_table",
        lambda *args: passes.append(1) or original_scratch_table(*args),
    )
    assert collect_by_key(
        cut_points(create_df(spark, links, "page_links"))
    ) == plain_graphs.cut_points(links)
    assert len(passes) < 120


def test_cut_points_reduce_dense_core_before_spanning_forest(spark, monkeypatch):
    links = random_links(0, 300, 4000, 100) + [
        (page, 399) for page in range(100, 399, 2)
    ]
    # Add a chain, a cycle attached at one page, an ear (a path with both ends in the core),
    # a disconnected component and a page with only a self-loop.
    links += [*pairwise([350, *range(500, 512)]), *pairwise([399, 600, 601, 399])]
    links += [*pairwise([360, 700, 701, 370]), (1, 2), (3, 3)]
    edge_counts = []
    monkeypatch.setattr(
        "linkloom.operators.cut_points.spanning_forest",
        lambda edges: edge_counts.append(edges.count())
        or forests.spanning_forest(edges),
    )
    assert collect_by_key(
        cut_points(create_df(spark, links, "page_links"))
    ) == plain_graphs.cut_points(links)
    assert edge_counts[0] < len(links) / 10


def assert_cut_is_smallest(spark, links, is_spam, folder):
    reviews_df = create_df(spark, is_spam.items(), "page_reviews")
    cut = collect_tuples(
        remove_spam_min_cut(
            create_df(spark, links, "page_links"), reviews_df, str(folder)
        )
    )
    assert_same_rows(cut, plain_graphs.find_min_spam_cut(links, is_spam))
    assert_same_rows(collect_tuples(spark.read.parquet(f"{folder}/cut_links")), cut)
    remaining = Counter(collect_tuples(spark.read.parquet(f"{folder}/links")))
    assert remaining == Counter(links) - Counter({row[:2]: row[2] for row in cut})
    assert (folder / "_SUCCESS").exists()
    return cut


def test_min_cut_on_random_graphs_with_few_reviews(spark, hot_keys, tmp_path):
    links = [(7, 8), (7, 8), (8, 8), (8, 7)]
    is_spam = {7: False, 8: True, 9: True}
    for base_id in range(100, 1300, 100):
        rng = random.Random(base_id)
        links += random_links(base_id, 25, 60, base_id + 2)
        links += [(base_id, base_id + rng.randint(2, 6)) for _ in range(9)]
        links += [(base_id + rng.randint(20, 26), base_id + 1) for _ in range(9)]
        is_spam |= {base_id: False, base_id + 1: True, base_id + 2: None}
    # A hub whose outgoing capacity exceeds the total capacity of its many in-links by one.
    links += [
        link for n in range(2000, 2200) for link in ((7, n), (n, 1999), (1999, 8))
    ]
    cut = assert_cut_is_smallest(spark, [*links, (1999, 9)], is_spam, tmp_path / "cut")
    assert len({row[3:] for row in cut}) == 4


@pytest.mark.parametrize("widenings", [(2, 4), (1,)])
def test_min_cut_searches_only_near_spam_when_sufficient(
    spark, tmp_path, monkeypatch, widenings
):
    monkeypatch.setattr(flows, "MIN_LINKS_TO_NARROW", 1)
    monkeypatch.setattr(flows, "WIDENINGS", widenings)
    search_sizes = []
    original_move_deficits = flows._move_deficits
    monkeypatch.setattr(
        flows,
        "_move_deficits",
        lambda *args: search_sizes.append(args[0].count())
        or original_move_deficits(*args),
    )
    # The excess at page 3 is insufficient, so the remaining flow must use the single link 5 -> 4.
    links = (
        [(2, 1)] * 4 + [(3, 2), (4, 3), (0, 5)] * 3 + [(0, 3), (5, 4), (6, 1), (0, 100)]
    )
    links += random_links(0, 30, 200, 100)
    assert_cut_is_smallest(spark, links, {0: False, 1: True}, tmp_path / "cut")
    assert search_sizes[0] < 10
    assert (max(search_sizes) < 10) == (sum(widenings) >= 3)


def test_min_cut_is_empty_when_spam_is_unreachable(spark, tmp_path):
    links = [(1, 2), (3, 4), (4, 1)]
    is_spam = {1: False, 4: True}
    assert assert_cut_is_smallest(spark, links, is_spam, tmp_path / "cut") == []
    pytest.raises(
        FileExistsError, assert_cut_is_smallest, spark, links, is_spam, tmp_path / "cut"
    )


def test_min_cut_on_sample_data(spark, sample_dir):
    is_spam = dict(read_table_rows(sample_dir, "page_reviews"))
    expected = plain_graphs.find_min_spam_cut(read_links(sample_dir), is_spam)
    assert expected
    assert_same_rows(collect_tuples(jobs.job_cut_off_spam(spark, sample_dir)), expected)
