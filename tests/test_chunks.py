"""Test merging adjacency lists into bounded chunks when one hot key has a third of all links."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkloom.operators import frames
from linkloom.operators.adjacency import (
    add_links,
    with_out_degree,
    expand_link_counts,
    transitions,
)
from linkloom.operators.pagerank import compute_contributions, pagerank_taxed
from linkloom.runtime import scratch_table, sql_settings
from tests.support import assert_same_rows, collect_by_key, create_df, collect_tuples

ADJACENCY_SCHEMA = "src bigint, dsts array<bigint>"
CHUNK_SIZE = 25

_rng = random.Random(0)
REGULAR_LISTS = [(page, _rng.choices(range(200), k=6)) for page in range(1, 200)]
# Over half of the hot key's entries are duplicates of a single link.
HOT_KEY_LISTS = [(0, _rng.choices(range(200), k=25) + [7] * 35) for _ in range(10)]
EXTRA_LISTS = [(0, [0, 9]), (5, [5, 9]), (300, [300, 9])]


def merge_lists_by_source(lists):
    merged = defaultdict(list)
    for source, entries in lists:
        merged[source] += entries
    return {source: sorted(entries) for source, entries in merged.items()}


@pytest.fixture
def chunks(spark, hot_keys):
    lists_df = create_df(spark, REGULAR_LISTS + HOT_KEY_LISTS, ADJACENCY_SCHEMA)
    extra_df = create_df(spark, EXTRA_LISTS, ADJACENCY_SCHEMA)
    with sql_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        merged_df = add_links(lists_df, extra_df, "merge", CHUNK_SIZE)
        return scratch_table(
            merged_df.withColumn("task", F.spark_partition_id()), "chunks"
        )


def test_chunks_are_full_sorted_and_spread_across_partitions(chunks):
    expected = [
        (
            source,
            entries[start : start + CHUNK_SIZE],
            start // CHUNK_SIZE + 1,
            len(entries),
        )
        for source, entries in merge_lists_by_source(
            REGULAR_LISTS + HOT_KEY_LISTS + EXTRA_LISTS
        ).items()
        for start in range(0, len(entries), CHUNK_SIZE)
    ]
    assert_same_rows(collect_tuples(chunks.drop("task")), expected)
    chunks_per_partition = Counter(
        row.task for row in chunks.filter("src = 0").collect()
    )
    assert max(chunks_per_partition.values()) <= chunks_per_partition.total() / 3
    assert {
        row.out_degree for row in with_out_degree(chunks).filter("src = 0").collect()
    } == {602}


def test_chunked_pagerank_matches_unchunked(spark, chunks):
    unchunked_df = create_df(
        spark,
        merge_lists_by_source(REGULAR_LISTS + HOT_KEY_LISTS + EXTRA_LISTS).items(),
        ADJACENCY_SCHEMA,
    )
    ranks = collect_by_key(pagerank_taxed(chunks, steps=5))
    assert ranks == pytest.approx(collect_by_key(pagerank_taxed(unchunked_df, steps=5)))
    assert sum(ranks.values()) == pytest.approx(1)


def test_add_links_accepts_chunked_input(spark, chunks):
    extra_df = create_df(spark, [(0, [1, 2])], ADJACENCY_SCHEMA)
    for mode, expected_weight in (("append", 2), ("merge", 1)):
        weights_df = (
            transitions(add_links(chunks, extra_df, mode, CHUNK_SIZE))
            .groupBy("src")
            .sum("weight")
        )
        assert collect_by_key(weights_df) == pytest.approx(
            dict.fromkeys([*range(200), 300], 1) | {0: expected_weight}
        )


def test_duplicate_links_contribute_once_per_entry(spark, chunks):
    ranks_df = create_df(spark, [(0, 0.5)], "page_id bigint, rank double")
    expected = [
        (source, target, 0.5 / len(entries) if source == 0 else 0.0)
        for source, entries in merge_lists_by_source(
            REGULAR_LISTS + HOT_KEY_LISTS + EXTRA_LISTS
        ).items()
        for target in entries
    ]
    assert_same_rows(collect_tuples(compute_contributions(chunks, ranks_df)), expected)


def test_expand_link_counts_spreads_duplicates_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_PIECE", 10)
    counts = {(1, 2): 995, (1, 3): 1, (2, 1): 2}
    rows = [(*link, count) for link, count in counts.items()]
    link_counts_df = create_df(spark, rows, "src bigint, dst bigint, link_count bigint")
    links = collect_tuples(
        expand_link_counts(link_counts_df).withColumn("task", F.spark_partition_id())
    )
    assert Counter(link[:2] for link in links) == counts
    assert max(Counter(link[2] for link in links).values()) < 200


def test_add_links_rejects_unknown_mode_and_zero_chunk_size(spark):
    lists_df = create_df(spark, EXTRA_LISTS, ADJACENCY_SCHEMA)
    pytest.raises(ValueError, add_links, lists_df, lists_df, "replace")
    pytest.raises(ValueError, add_links, lists_df, lists_df, "merge", 0)
