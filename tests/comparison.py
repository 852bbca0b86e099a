"""Compare Spark results with expected rows or with the result of a DuckDB query."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from salesloom.sources.schemas import SCHEMAS


def run_sql(folder: str, query: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
    return pa.table(connection.sql(query))


def assert_matches_sql(
    df: DataFrame, folder: str, query: str, ordered: bool = False
) -> None:
    """Assert that `df` matches the query's columns, types and rows, and row order if `ordered`."""
    actual, expected = df.toArrow(), run_sql(folder, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    if non_float_columns and not ordered:
        sort_keys = [(name, "ascending") for name in non_float_columns]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name not in non_float_columns:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            pytest.fail(f"{name} differs: {actual_row} instead of {expected_row}")


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows of `df` equal the expected tuples, within floating-point tolerance."""
    actual, expected = [tuple(row) for row in df.collect()], [
        tuple(row) for row in expected
    ]
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    assert actual == [tuple(map(_approx_if_float, row)) for row in expected]


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if type(value) is float else value)
        for value in row
    ]


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
