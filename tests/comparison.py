"""Helpers for comparing DataFrames with each other and with DuckDB results over the same tables."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _in_order(table: pa.Table) -> pa.Table:
    """Sort by all non-list columns, floating-point ones last, so rounding differences do not change the order."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(expected.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert (
        actual.type == expected.type
    ), f"{name}: {actual.type} instead of {expected.type}"
    values = [column.drop_null().to_numpy() for column in (actual, expected)]
    if pa.types.is_floating(expected.type):
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-10, err_msg=name)
    else:
        np.testing.assert_array_equal(*values, err_msg=name)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _in_order(actual), _in_order(expected)
    for name in expected.column_names:
        _assert_same_values(name, actual[name], expected[name])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def by_query_name(value: object) -> str:
    """Return the pytest id for either value in a (query, SQL) parameter pair."""
    return getattr(value, "__name__", "sql")


def read_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
