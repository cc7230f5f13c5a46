"""Check that iterating with wide messages does not accumulate many shuffle files in one job."""

import pytest

from linkloom import runtime
from linkloom.operators import graph, pagerank
from linkloom.operators.adjacency import endpoints
from tests import brute_force, plain_graphs
from tests.support import collect_by_key, create_df, get_physical_operators

LINKS = plain_graphs.random_links(0, 20, 60)


@pytest.fixture
def shuffles_per_job(monkeypatch):
    """Force the large-graph code path and record the shuffle count of each materialization."""
    shuffle_counts = []
    original_materialize = runtime.materialize

    def spy_materialize(df):
        shuffle_counts.append(get_physical_operators(df).count("Exchange"))
        return original_materialize(df)

    monkeypatch.setattr(graph, "_NUMBERS_OF_SMALL_JOB", 0)
    monkeypatch.setattr(runtime, "MAX_ROWS_PER_TASK", 30)
    for module in (graph, runtime):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    return shuffle_counts


def test_multi_column_pagerank_limits_shuffles_per_job(spark, shuffles_per_job):
    dampings = {f"rank_{n}": 0.85 - n / 10 for n in range(8)}
    ranks_df = pagerank.rank_links(
        create_df(spark, LINKS, "page_links"), dampings, steps=5
    )
    assert shuffles_per_job == [2, 2, 1]
    expected = brute_force.compute_leaky_pagerank(LINKS, steps=5)
    assert collect_by_key(ranks_df.select("page_id", "rank_0")) == pytest.approx(
        expected
    )
