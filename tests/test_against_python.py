"""Compare query results with the pure-Python reference implementations."""

import pytest

from linkloom.plans import all_queries
from tests.plain_queries import ReferenceQueries
from tests.support import assert_same_rows, collect_tuples, write_tables

QUERY_NAMES = [name for name in vars(ReferenceQueries) if not name.startswith("_")]

# These queries have no reference SQL, so no other test runs them on the edge-case data.
QUERIES_WITHOUT_SQL = [
    "report_top_ten",
    "job_undo_link_bombs",
    "ranking_agreement",
]


@pytest.fixture(scope="module")
def plain(sample_dir):
    return ReferenceQueries(sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_matches_reference_on_edge_cases_with_hot_keys(
    spark, awkward_dir, hot_keys, name
):
    expected = getattr(ReferenceQueries(awkward_dir), name)()
    assert_same_rows(collect_tuples(all_queries()[name](spark, awkward_dir)), expected)


def test_import_matches_duplicate_titles_in_order(spark, tmp_path, hot_keys):
    tables = {
        "title_lines": [
            ("titles", n, title) for n, title in enumerate(["", "B", *"AAAAAA", "C"])
        ],
        "link_lines": [(0, "3: 4 4 9 1 77"), (1, "1: 2"), (2, "8: 8 2")],
        "page_titles": [
            *[(2 * n, "A") for n in range(4)],
            (1, "B"),
            (3, "B"),
            (5, ""),
            (7, None),
        ],
        "page_links": [(0, 2), (0, 3), (3, 0), (40, None)],
    }
    data_dir = write_tables(tmp_path, tables)
    result_df = all_queries()["job_import_dump"](spark, data_dir)
    assert_same_rows(
        collect_tuples(result_df), ReferenceQueries(data_dir).job_import_dump()
    )


def test_import_raises_on_id_overflow(spark, awkward_dir):
    with pytest.raises(OverflowError):
        all_queries()["job_import_dump"](spark, awkward_dir)
