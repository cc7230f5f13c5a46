"""Check bitmap overlap counts, and the co-citation built on them, against a matrix product."""

import numpy as np
import pytest

from linkloom.operators import bitmaps
from linkloom.operators.cocitation import related_by_cocitation
from linkloom.runtime import scratch_table
from tests.support import assert_same_rows, create_df, collect_tuples


def expected_top_overlaps(overlaps: np.ndarray, top_k: int, thresholds) -> list[tuple]:
    return [
        (set_id, position, other_id, int(row[other_id]))
        for set_id, (row, threshold) in enumerate(zip(overlaps, thresholds))
        for position, other_id in enumerate(
            np.argsort(-row, kind="stable")[:top_k].tolist(), 1
        )
        if row[other_id] >= threshold
    ]


def create_bitmap_table(spark, membership: np.ndarray, thresholds):
    rows = [
        (set_id, bit, thresholds[set_id])
        for set_id, bit in np.argwhere(membership).tolist()
    ]
    members_df = create_df(spark, rows, "owner bigint, bit bigint, bar bigint")
    members_df = members_df.withColumn("bit", members_df.bit.cast("int"))
    return scratch_table(
        members_df.groupBy("owner", "bar").agg(*bitmaps.bitmap_aggregates()), "sets"
    )


def test_threshold_pruning_reduces_candidates_and_preserves_top_k(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "FIRST_PARTNERS", 2)
    monkeypatch.setattr(bitmaps, "PARTNER_GROWTH", 8)
    candidate_counts = []
    find_candidates = bitmaps._challengers

    def spy_find_candidates(searches, entries):
        candidates_df = scratch_table(find_candidates(searches, entries), "challengers")
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(bitmaps, "_challengers", spy_find_candidates)
    membership = (np.random.default_rng(1).random((1500, bitmaps.BITS)) < 0.05).astype(
        float
    )
    thresholds = [1 + set_id % 5 for set_id in range(len(membership))]
    overlaps = membership @ membership.T
    result_df = bitmaps.find_top_overlaps(
        create_bitmap_table(spark, membership, thresholds), 4
    )
    assert_same_rows(
        collect_tuples(result_df["a", "place", "b", "shared"]),
        expected_top_overlaps(overlaps, 4, thresholds),
    )
    assert len(candidate_counts) == 3
    assert sum(candidate_counts) < np.count_nonzero(overlaps) / 10


@pytest.mark.parametrize(
    "bitmap_lists", [6, pytest.param(0, marks=pytest.mark.thorough)]
)
def test_cocitation_sums_short_medium_and_bitmap_lists(spark, hot_keys, bitmap_lists):
    rng, num_pages = np.random.default_rng(2), 90
    list_sizes = [45] * 8 + [12] * 25 + [4] * 150
    citations = np.array(
        [rng.permutation(num_pages) < size for size in list_sizes]
    ).astype(int)
    citations[:33, 80:] = citations[:33, [5]]
    cocitations = citations.T @ citations * (1 - np.eye(num_pages, dtype=int))
    links_df = create_df(
        spark, (np.argwhere(citations) + [num_pages, 0]).tolist(), "page_links"
    )
    result_df = related_by_cocitation(links_df, short_list=4, bitmap_lists=bitmap_lists)
    assert_same_rows(
        collect_tuples(result_df),
        expected_top_overlaps(cocitations, 5, [2] * num_pages),
    )


def test_assigns_bits_to_most_frequent_items(spark):
    item_counts_df = create_df(
        spark, [(7, 2), (8, 9), (9, 5), (3, 5)], "item bigint, count bigint"
    )
    assert sorted(collect_tuples(bitmaps.assign_item_bits(item_counts_df, 3))) == [
        (0, 8),
        (1, 3),
        (2, 9),
    ]
    with pytest.raises(ValueError):
        bitmaps.assign_item_bits(item_counts_df, bitmaps.BITS + 1)
