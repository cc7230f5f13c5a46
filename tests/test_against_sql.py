"""Compare query results with their reference SQL, for every query that has it."""

import importlib
import importlib.util

import pytest

from linkloom.plans import all_queries
from tests.support import assert_same_table, run_duckdb_query


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


def assert_matches_sql(spark, name, data_dir):
    query = QUERIES[name]
    assert_same_table(
        query(spark, data_dir).toArrow(),
        run_duckdb_query(get_reference_sql(query), data_dir),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases_with_hot_keys(spark, awkward_dir, hot_keys, name):
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)
