"""Compare Spark results with hand-computed rows and with the DuckDB reference queries."""

from __future__ import annotations

import importlib
import importlib.util

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from quotelens.queries import catalogue
from quotelens.schemas import INPUT_TABLES


def collect_sql_definitions() -> dict[str, str]:
    """Return the reference SQL of every query that defines it, keyed by query name."""
    definitions = {}
    for name, query in catalogue().items():
        module = f"{query.__module__}_sql"
        if importlib.util.find_spec(module):
            if sql := getattr(importlib.import_module(module), name.upper(), None):
                definitions[name] = sql
    return definitions


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    list_cols = [
        field.name for field in expected.schema if pa.types.is_list(field.type)
    ]
    exact_cols = [
        name for name in expected.column_names if name not in float_cols + list_cols
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols + float_cols:
        assert actual[name].type == expected[name].type, name
    for name in exact_cols + list_cols:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_cols:
        assert actual[name].is_null() == expected[name].is_null(), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match ``expected``, which must be sorted ascending with nulls first."""
    rows = sorted(
        df.collect(), key=lambda row: [(value is not None, value) for value in row]
    )
    assert len(rows) == len(expected), rows
    for row, expected_row in zip(rows, expected, strict=True):
        approx_row = [
            pytest.approx(x, rel=1e-9) if isinstance(x, float | int) else x
            for x in expected_row
        ]
        assert list(row) == approx_row
