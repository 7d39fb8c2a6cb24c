"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mastline.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table, *order_by: str) -> list[dict]:
    table = _normalize_table(result)
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def column(result: DataFrame | pa.Table, name: str, *order_by: str) -> list:
    return [record[name] for record in records(result, *order_by)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Doubles are compared with a small tolerance."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        field.name
        for field in actual.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_keys])
        for table in (actual, expected)
    )
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if actual_col.type == pa.float64():
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            for row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
                assert (
                    row[name] == expected_row[name]
                ), f"{name}: {row} != {expected_row}"


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps and nullable fields."""

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
