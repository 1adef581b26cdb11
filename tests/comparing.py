"""Helpers for checking that Spark and DuckDB results have the same schema and rows, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order.

    Doubles are compared with a small tolerance and all other types exactly. Null and NaN are distinct.
    """
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"nulls of {name} differ"
        if pa.types.is_floating(left.type):
            tolerance = 1e-9 if pa.types.is_float64(left.type) else 0
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert left.equals(right), f"values of {name} differ"
