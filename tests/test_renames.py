"""Tests for rename detection against brute-force pairwise comparison of titles and neighbor sets."""

import random
from fractions import Fraction

import pytest

from linkloom.operators import spelling
from linkloom.operators.renames import find_most_similar_sets
from tests.support import collect_by_key, create_df


def bounded_edit_distance(a, b, max_distance):
    """Return the edit distance if it is at most ``max_distance``, or else any larger value."""
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or abs(len(a) - len(b)) > max_distance or not max_distance:
        return max(len(a), len(b))
    return 1 + min(
        bounded_edit_distance(a[i:], b[j:], max_distance - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def nearest_titles(queries, candidates, max_distance=2):
    matches = {}
    for page, title in queries.items():
        distances = [
            (bounded_edit_distance(title, t, max_distance), n)
            for n, t in candidates.items()
            if title and t
        ]
        if distances and min(distances)[0] <= max_distance:
            matches[page] = min(distances)[::-1]
    return matches


def find_most_similar_titles(
    queries, candidates, threshold=Fraction(1, 2), min_shared=3
):
    matches = {}
    for page, query_items in queries.items():
        overlapping = {
            n: items
            for n, items in candidates.items()
            if len(query_items & items) >= min_shared
        }
        scores = [
            (Fraction(len(query_items & items), len(query_items | items)), -n)
            for n, items in overlapping.items()
        ]
        if scores and max(scores)[0] >= threshold:
            matches[page] = (-max(scores)[1], float(max(scores)[0]))
    return matches


def assert_nearest_titles(spark, queries, candidates, max_distance=2):
    sides = [dict(enumerate(titles)) for titles in (queries, candidates)]
    dfs = [create_df(spark, side.items(), "page_titles") for side in sides]
    expected = nearest_titles(*sides, max_distance)
    assert collect_by_key(spelling.find_nearest_titles(*dfs, max_distance)) == expected
    return expected


@pytest.mark.parametrize("limit", [1, 2])
def test_nearest_titles_match_brute_force_with_small_alphabet_and_split_cells(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(spelling, "MAX_CELL_SIDE", 2)
    rng = random.Random(limit)
    queries, candidates = (
        ["".join(rng.choices("aAé😀", k=rng.randint(0, 10))) for _ in range(250)]
        + [None]
        for _ in range(2)
    )
    long_title = "".join(rng.choices("abc", k=2000))
    matches = assert_nearest_titles(
        spark, [*queries, long_title], [*candidates, long_title[1:]], limit
    )
    assert {distance for _, distance in matches.values()} == set(range(limit + 1))


def test_templated_titles_avoid_all_pairs_comparison(spark, hot_keys, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    original_join = spelling.many_to_many_join
    names = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(600)]
    titles = [f"List_of_railway_stations_in_{name}_(by_year)" for name in names]

    def join_and_record_count(*args):
        pair_counts.append((pairs := original_join(*args)).count())
        return pairs

    monkeypatch.setattr(spelling, "many_to_many_join", join_and_record_count)
    assert_nearest_titles(spark, [*titles[:300], titles[400].lower()], titles[300:])
    assert pair_counts[0] < 300 * 300 / 5


def test_most_similar_sets_handle_duplicates_ties_and_frequent_items(spark, hot_keys):
    rng = random.Random(4)
    queries, candidates = (
        {n: {0, *rng.sample(range(25), rng.randint(1, 9))} for n in range(150)}
        | {n: {30, 31, 32, sign * n} for n in range(200, 260)}
        | {300: set(range(1000 + sign, 1400))}
        for sign in (1, -1)
    )
    rows_by_side = [
        [(n, item) for n in side for item in side[n]] for side in (queries, candidates)
    ]
    dfs = [
        create_df(spark, rows, "page_id bigint, item bigint") for rows in rows_by_side
    ]
    actual = collect_by_key(find_most_similar_sets(*dfs, Fraction(1, 2), 3))
    assert actual == find_most_similar_titles(queries, candidates) and actual[259] == (
        200,
        0.6,
    )
