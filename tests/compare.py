"""Helpers for comparing result tables and running reference SQL queries in DuckDB."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermowatch.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all non-list columns, with floats last so that rounding errors do not change the order."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _find_mismatches(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the row indices where two columns differ. Null, NaN and infinity each equal only themselves."""
    if pa.types.is_list(left.type):
        length_mismatches = _find_mismatches(
            pc.list_value_length(left), pc.list_value_length(right)
        )
        if len(length_mismatches):
            return length_mismatches
        return pc.list_parent_indices(left).to_numpy()[
            _find_mismatches(pc.list_flatten(left), pc.list_flatten(right))
        ]
    if pa.types.is_floating(left.type):
        is_equal = np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
    else:
        is_equal = pc.equal(left, right).fill_null(True).to_numpy()
    return np.flatnonzero(
        ~is_equal | (left.is_null().to_numpy() != right.is_null().to_numpy())
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table | list[tuple]) -> None:
    """Assert that two tables contain the same rows, in any order. Tuples must follow `actual`'s column order."""
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    if isinstance(expected, list):
        expected = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in expected], schema
        )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    if not actual.num_rows:
        return
    actual, expected = _sort_rows(actual), _sort_rows(expected.cast(schema))
    for name in actual.column_names:
        mismatches = _find_mismatches(actual[name], expected[name])
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: {actual.take(mismatches[:2]).to_pylist()} "
            f"instead of {expected.take(mismatches[:2]).to_pylist()}"
        )


def expected_temperature(elapsed: float, setpoint: float = 38.2) -> float:
    """Return the temperature on the default cooling curve after `elapsed` seconds."""
    return setpoint - 3.96 / 0.239 * (1 - math.exp(-elapsed * 0.239 / 1125.6))
