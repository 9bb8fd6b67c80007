"""Helpers for comparing query results with each other and with their reference SQL."""

import duckdb
import pytest

from starloom.definitions import load_sql_definition
from starloom.sources.tables import INPUT_TABLES


def run_reference_query(name, data_dir):
    """Run the named SQL definition in DuckDB against `data_dir` and return an Arrow table."""
    return run_duckdb_sql(load_sql_definition(name), data_dir)


def run_duckdb_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    selected = result.select(list(columns)) if columns else result
    values = (column.to_pylist() for column in _as_arrow(selected).columns)
    return sorted(zip(*values), key=_row_sort_key)


def collect_sorted_values(result, column):
    return [value for (value,) in collect_sorted_rows(result, column)]


def assert_tables_equal(actual, expected):
    """Assert that schema and rows match an Arrow table, in any row order, with float tolerance."""
    actual_table = _as_arrow(actual)
    assert _column_names_and_types(actual_table) == _column_names_and_types(expected)
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected)
    ):
        assert actual_row == tuple(map(_with_tolerance, expected_row))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _as_arrow(result):
    return result.toArrow() if hasattr(result, "toArrow") else result


def _column_names_and_types(table):
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _with_tolerance(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _row_sort_key(row):
    return [(value is not None, value) for value in row]
