import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from linkloom.operators.adjacency import endpoints
from linkloom.operators.cocitation import related_by_cocitation
from linkloom.operators.copies import find_similar_link_lists
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_tuples


def random_links(num_pages, num_links, seed):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_pages), rng.randrange(num_pages)) for _ in range(num_links)
    ]


def generate_shuffled_chain(length):
    pages = random.Random(length).sample(range(10 * length), length)
    return pages, list(pairwise(pages))


def label_components(components):
    return {page: (min(members), len(members)) for page, members in components.items()}


@pytest.mark.parametrize("short_list", [0, 4])
def test_cocitation_is_exact_regardless_of_short_list_threshold(
    spark, hot_keys, short_list
):
    links = random_links(30, 140, 2) + [
        (src, dst) for src in (100, 101) for dst in range(5, 60)
    ]
    cocitation_counts = Counter(
        pair
        for src, targets in brute_force.build_adjacency(links).items()
        for pair in permutations(targets - {src}, 2)
    )
    expected = []
    for page in brute_force.get_page_ids(links):
        related_pages = sorted(
            (-n, b) for (a, b), n in cocitation_counts.items() if a == page and n >= 2
        )
        expected += [
            (page, position, b, -n)
            for position, (n, b) in enumerate(related_pages[:5], 1)
        ]
    links_df = create_df(spark, links, "page_links")
    assert_same_rows(
        collect_tuples(related_by_cocitation(links_df, short_list=short_list)), expected
    )


@pytest.mark.parametrize(
    "pages, lists, short_list",
    [(40, 150, 8), pytest.param(330, 2000, 256, marks=pytest.mark.thorough)],
)
def test_cocitation_is_exact_with_many_overlapping_long_lists(
    spark, pages, lists, short_list
):
    rng = np.random.default_rng(4)
    adjacency_matrix = np.zeros((2 * lists, pages), int)
    for src, row in enumerate(adjacency_matrix):
        num_candidates, out_degree = (
            (pages, short_list + 1 + src % 9) if src % 2 else (pages // 2, 5)
        )
        row[rng.choice(num_candidates, out_degree, replace=False)] = 1
    cocitation_counts = (
        adjacency_matrix.T @ adjacency_matrix * (1 - np.eye(pages, dtype=int))
    )
    expected = [
        (page, position, related_page, int(cocitation_counts[page, related_page]))
        for page in range(pages)
        for position, related_page in enumerate(
            np.argsort(-cocitation_counts[page], kind="stable")[:5].tolist(), 1
        )
    ]
    links_df = create_df(
        spark, (np.argwhere(adjacency_matrix) + [pages, 0]).tolist(), "page_links"
    )
    assert_same_rows(
        collect_tuples(related_by_cocitation(links_df, short_list=short_list)), expected
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_finds_all_list_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(3)
    outlinks = {
        page: set(rng.sample(range(12), rng.randint(3, 11))) for page in range(70)
    }
    expected = [
        (
            a,
            b,
            len(targets_a & targets_b),
            len(targets_a & targets_b) / len(targets_a | targets_b),
        )
        for (a, targets_a), (b, targets_b) in combinations(outlinks.items(), 2)
        if min(len(targets_a), len(targets_b)) >= 5
        and len(targets_a & targets_b) >= threshold * len(targets_a | targets_b)
    ]
    links_df = create_df(
        spark,
        [(page, dst) for page in outlinks for dst in outlinks[page]],
        "page_links",
    )
    assert_same_rows(
        collect_tuples(find_similar_link_lists(links_df, threshold)), expected
    )
