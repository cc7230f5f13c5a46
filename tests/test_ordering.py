import random

import pytest
from pyspark.sql import functions as F

from linkloom.operators import ordering
from linkloom.operators.adjacency import (
    add_links,
    build_backlink_index,
    count_links,
    explode_adjacency,
    build_adjacency_lists,
)
from linkloom.runtime import sql_settings
from tests.support import collect_by_key, create_df, collect_tuples


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing so small sorts keep eight partitions and exercise their boundaries."""
    with sql_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.mark.parametrize("size", [0, 1, 500])
def test_rows_are_numbered_and_returned_in_order(spark, size):
    values = random.Random(0).sample(range(-1000, 1000), size)
    numbered_df = ordering.add_row_numbers(
        create_df(spark, zip(values), "v bigint"), [F.desc("v")], "n"
    )
    assert collect_tuples(numbered_df) == [
        (v, n) for n, v in enumerate(sorted(values, reverse=True), 1)
    ]


def test_rank_positions_ignore_floating_point_noise_and_skip_null_ranks(spark):
    rows = [(3, 0.1 + 0.2), (2, 0.3), (1, None), (4, 0.0)]
    ranks_df = create_df(spark, rows, "page_id bigint, rank double")
    assert collect_by_key(ordering.add_rank_positions(ranks_df).drop("rank")) == {
        2: 1,
        3: 2,
        4: 3,
        1: None,
    }


def test_group_row_numbers_handle_hot_keys_and_duplicate_rows(spark, hot_keys):
    groups = {1: [5] * 70 + list(range(30)), 2: [9, 3], 3: list(range(90))}
    df = create_df(
        spark, [(key, v) for key in groups for v in groups[key]], "k bigint, v bigint"
    )
    assert sorted(collect_tuples(ordering.add_group_row_numbers(df, "k", ["v"]))) == [
        (key, value, position, len(values))
        for key, values in groups.items()
        for position, value in enumerate(sorted(values), 1)
    ]


def test_previous_non_null_value_carries_across_all_null_partitions(spark):
    non_null_values = {3: 30, 4: 40, 350: 50}
    df = create_df(
        spark, [(n, non_null_values.get(n)) for n in range(400)], "n bigint, v bigint"
    )
    actual = collect_by_key(
        ordering.add_previous_non_null(df, ["n"], F.col("v"), "previous").drop("v")
    )
    assert [actual[n] for n in range(400)] == [None] * 4 + [30] + [40] * 346 + [50] * 49


def test_backlink_index_is_split_into_full_sorted_chunks(spark, hot_keys):
    links = [(page, 1) for page in range(130)] + [(7, 1), (2, 2)]
    index_df = build_backlink_index(
        create_df(spark, links, "page_links"), chunk_size=50
    )
    assert sorted(collect_tuples(index_df)) == [
        (1, 1, list(range(50)), 130),
        (1, 2, list(range(50, 100)), 130),
        (1, 3, list(range(100, 130)), 130),
        (2, 1, [2], 1),
    ]


def test_running_totals_continue_across_partitions_of_a_hot_key(spark, hot_keys):
    rows = [(0, n, n % 7) for n in range(300)] + [(n // 2, n, n) for n in range(2, 40)]
    df = create_df(spark, rows, "key bigint, n bigint, amount bigint")
    expected = []
    for key, n, amount in rows:
        group = {
            other_n: value for other_key, other_n, value in rows if other_key == key
        }
        preceding_total = sum(value for other_n, value in group.items() if other_n < n)
        expected.append((key, n, amount, preceding_total, sum(group.values())))
    assert (
        sorted(collect_tuples(ordering.add_running_totals(df, "key", ["n"], "amount")))
        == expected
    )


def test_merged_adjacency_lists_are_sorted_and_keep_duplicates(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr("linkloom.operators.adjacency.ENTRIES_PER_CHUNK", 16)
    long_list = random.Random(0).choices(range(100), k=150)
    schema = "src bigint, dsts array<bigint>"
    first_df = create_df(spark, [(1, long_list), (2, [3, 1])], schema)
    second_df = create_df(spark, [(1, [5]), (2, [3]), (4, [4])], schema)
    expected = {1: sorted([*long_list, 5]), 2: [1, 3, 3], 4: [4]}
    combined_df = add_links(first_df, second_df)
    assert (
        collect_by_key(add_links(first_df, second_df, "merge").select("src", "dsts"))
        == expected
    )
    assert (
        collect_by_key(
            build_adjacency_lists(count_links(explode_adjacency(combined_df)))
        )
        == expected
    )
    assert combined_df.count() == 5
