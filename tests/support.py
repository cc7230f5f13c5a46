"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from linkloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(**offset)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a table name."""
    return spark.createDataFrame(create_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = create_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_by_key(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique.

    Values are scalars for a two-column DataFrame, otherwise tuples of the remaining columns.
    """
    rows = collect_tuples(df)
    values_by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), "the first column has repeated values"
    return values_by_key


def get_physical_operators(df: DataFrame) -> list[str]:
    """Return the operator names in the physical plan, excluding the plans of cached inputs."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        children = node.children()
        nodes.extend(children.apply(n) for n in range(children.size()))
    return [node.nodeName() for node in nodes]


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return collect_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


def read_links(data_dir: str) -> list[tuple[int, int]]:
    return [
        link for link in read_table_rows(data_dir, "page_links") if None not in link
    ]


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    text = "".join(
        part.read_text("utf-8") for part in sorted(Path(output_dir).glob("part-*"))
    )
    return text.split("\n")[:-1]


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _close(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-16)
    return left == right


def _sort_key(row: tuple) -> list:
    exact_values_first = sorted(
        row, key=lambda value: isinstance(value, float) or value is None
    )
    return [
        (type(value).__name__, 0 if value is None else value)
        for value in exact_values_first
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.column_names == expected.column_names
    ), f"found columns {actual.column_names}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
