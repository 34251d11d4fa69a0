"""Helpers for comparing a DataFrame with a DuckDB query result by columns, types and rows, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "transactions_raw",
    "transactions_export",
    "csv_files",
    "transactions_feed",
    "feed_corrections",
    "customer_labels",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return the result."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(conn.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        if pa.types.is_decimal(dtype):
            return pa.decimal128(dtype.precision, dtype.scale)
        return (
            pa.string()
            if pa.types.is_large_string(dtype) or pa.types.is_string_view(dtype)
            else dtype
        )

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in floats_last])


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a relative `tolerance`."""
    actual_table = _sort_rows(actual.toArrow())
    expected_table = _sort_rows(
        expected if isinstance(expected, pa.Table) else expected.toArrow()
    )
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\n-- instead of --\n{expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for name in actual_table.column_names:
        if actual_table[name].equals(expected_table[name]):
            continue
        if pa.types.is_floating(actual_table[name].type):
            matches = np.isclose(
                actual_table[name].to_numpy(),
                expected_table[name].to_numpy(),
                tolerance,
                1e-12,
                equal_nan=True,
            )
            matches &= (
                actual_table[name].is_null().to_numpy()
                == expected_table[name].is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_table[name].to_pylist(), expected_table[name].to_pylist()
                    )
                ]
            )
        row_index = int(np.argmin(matches))
        assert (
            matches.all()
        ), f"{name}: {actual_table.slice(row_index, 1).to_pylist()} instead of {expected_table.slice(row_index, 1).to_pylist()}"
