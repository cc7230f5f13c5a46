"""Tests that task count scales with input and task size stays bounded under any session config."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkloom import runtime
from linkloom.operators import (
    adjacency,
    agreement,
    diagnostics,
    edits,
    ordering,
    pruning,
)
from linkloom.sources.tables import DataFolder
from tests import plain_graphs
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    create_df,
    get_physical_operators,
    collect_tuples,
    write_tables,
)

ROWS_PER_TASK = 50
LINKS = [*plain_graphs.random_links(0, 200, 300), *[(7, page) for page in range(60)]]


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower the limits so a few hundred rows need extra partitions, and disable auto-broadcast."""
    monkeypatch.setattr(runtime, "USUAL_ROWS_PER_TASK", ROWS_PER_TASK)
    settings = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with runtime.sql_settings(spark, settings):
        yield


def get_max_task_rows(df):
    partition_ids = [
        row[0] for row in collect_tuples(df.select(F.spark_partition_id(), "*"))
    ]
    return max(Counter(partition_ids).values())


@pytest.mark.parametrize("refetched", [1, 150])
def test_refetched_links_are_upserted_in_bounded_tasks(
    spark, small_tasks, hot_keys, refetched
):
    link_counts = [(*link, count) for link, count in Counter(LINKS).items()]
    fetches = [(src, src, [1, 1, None, 2], at()) for src in range(10, 10 + refetched)]
    links_df = edits.upsert_fetched_links(
        create_df(spark, link_counts, "src bigint, dst bigint, link_count bigint"),
        create_df(spark, fetches, "link_lists"),
    )
    assert get_max_task_rows(links_df) <= 2 * ROWS_PER_TASK
    unchanged_rows = [row for row in link_counts if not 10 <= row[0] < 10 + refetched]
    upserted_rows = [(src, *link) for src, *_ in fetches for link in ((1, 2), (2, 1))]
    assert_same_rows(
        collect_tuples(links_df.drop("fetched_at")), unchanged_rows + upserted_rows
    )


def test_transitions_are_built_in_bounded_tasks_despite_hot_key(
    spark, small_tasks, hot_keys
):
    links_df = create_df(spark, LINKS, "page_links")
    with runtime.sql_settings(spark, {"spark.sql.adaptive.enabled": False}):
        transitions_df = adjacency.build_link_transitions(links_df)
        assert "Window" in get_physical_operators(transitions_df)
        assert get_max_task_rows(transitions_df) <= 2 * ROWS_PER_TASK
    out_degrees = Counter(src for src, _ in LINKS)
    expected = [
        (src, dst, n, n / out_degrees[src]) for (src, dst), n in Counter(LINKS).items()
    ]
    assert_same_rows(collect_tuples(transitions_df), expected)


def test_degrees_are_counted_in_bounded_tasks(spark, small_tasks, hot_keys):
    degrees_df = adjacency.degrees(create_df(spark, LINKS, "page_links"))
    assert get_max_task_rows(degrees_df) <= ROWS_PER_TASK
    out_degrees, in_degrees = map(Counter, zip(*LINKS))
    assert collect_by_key(degrees_df) == {
        page: (in_degrees[page], out_degrees[page]) for page in out_degrees | in_degrees
    }


def test_pruned_ranks_are_independent_of_task_size(spark, request):
    dead_end_links = [(page % 3, page) for page in range(60)] + [
        (page, page + 60) for page in range(3, 9)
    ]
    links_df = create_df(spark, [(0, 1), (1, 2), *dead_end_links], "page_links")
    expected = collect_tuples(pruning.rank_with_dead_ends_pruned(links_df))
    request.getfixturevalue("small_tasks")
    assert_same_rows(
        collect_tuples(pruning.rank_with_dead_ends_pruned(links_df)), expected
    )


def test_title_ids_are_assigned_in_bounded_tasks(spark, small_tasks, tmp_path):
    lines = [
        (f"part-{n // 150}", n % 150, f"Page_{n + 1}") for n in reversed(range(400))
    ]
    titles_df = DataFolder(
        spark, write_tables(tmp_path, {"title_lines": lines})
    ).dump_titles()
    assert get_max_task_rows(titles_df) <= 2 * ROWS_PER_TASK
    assert collect_by_key(titles_df) == {n: f"Page_{n}" for n in range(1, 401)}


def test_rank_correlations_are_computed_in_bounded_tasks(spark, monkeypatch, request):
    rows = [(n, n % 17, n * n % 23, n // 3) for n in range(90)]
    metrics_df = create_df(spark, rows, "page_id bigint, a bigint, b bigint, c bigint")
    expected = collect_tuples(agreement.compute_rank_correlations(metrics_df))
    task_sizes = []

    def materialize_spy(df):
        materialized_df = runtime.materialize(df)
        task_sizes.append(get_max_task_rows(materialized_df))
        return materialized_df

    request.getfixturevalue("small_tasks")
    for module in (agreement, ordering):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    assert_same_rows(
        collect_tuples(agreement.compute_rank_correlations(metrics_df)), expected
    )
    assert max(task_sizes) <= 2 * ROWS_PER_TASK


def test_rank_positions_are_assigned_in_bounded_tasks(spark, small_tasks):
    ranks_df = create_df(
        spark, [(n, n // 2 + 1.0) for n in range(400)], "page_id bigint, rank double"
    )
    positions_df = ordering.add_rank_positions(ranks_df)
    assert get_max_task_rows(positions_df) <= 2 * ROWS_PER_TASK
    assert collect_by_key(positions_df.drop("rank")) == {
        n: 400 - (n ^ 1) for n in range(400)
    }


def test_damping_sweep_sorts_only_top_k_per_damping_factor(spark):
    links_df = create_df(spark, [(1, 2), (2, 1), (3, 1), (4, 1)], "page_links")
    with runtime.sql_settings(spark, {"spark.sql.adaptive.enabled": False}):
        top_pages_df = diagnostics.damping_sweep(links_df, percents=(50, 70), count=3)
        assert get_physical_operators(top_pages_df).count("TakeOrderedAndProject") == 2
    expected = [(pct, page, page, page) for pct in (50, 70) for page in (1, 2, 3)]
    assert_same_rows(collect_tuples(top_pages_df.drop("rank")), expected)
