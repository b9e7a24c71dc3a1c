"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

import math
from contextlib import redirect_stdout
from importlib import import_module
from io import StringIO
from pathlib import Path

import duckdb

from formguide.queries.catalog import QUERIES
from formguide.schemas import INPUT_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_queries_with_sql():
    """Map each catalog query to its reference SQL, skipping queries that have none."""
    namespaces = {
        query: vars(import_module(f"{query.__module__}_sql"))
        for query in QUERIES.values()
    }
    return {
        query: sql
        for query, namespace in namespaces.items()
        if (sql := namespace.get(query.__name__.upper()))
    }


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def collect_tuples(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, optionally selecting only ``columns``."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def stored(store, name):
    """Read the most recent write to a table or report in ``store``."""
    return store.spark.read.parquet(str(max(Path(store.folder, name).iterdir())))


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


def _sort_rows(rows):
    def sort_key(row):
        non_float_key = [
            (1, value) if value is not None and not isinstance(value, float) else (0,)
            for value in row
        ]
        return non_float_key, [
            f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(rows, key=sort_key)


def _alike(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of tuples have the same rows, within floating-point tolerance."""
    actual, expected = (
        _sort_rows(rows) if isinstance(rows, list) else collect_tuples(rows)
        for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(_alike, left, right))
    ]
    assert not mismatches[:3]
    assert [len(row) for row in actual] == [len(row) for row in expected]


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df, expected.fetchall())
