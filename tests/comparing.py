"""Helpers for comparing job output with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in the input directory."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_parquet_rows(directory: Path) -> list[dict]:
    """Read the rows of a Parquet directory without using Spark."""
    return pq.read_table(directory, partitioning=None).to_pylist()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types, column order and rows."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    # Filter out exact matches in DuckDB, since comparing them in Python would take minutes.
    with duckdb.connect() as connection:
        connection.register("found", actual).register("wanted", expected)
        actual_only = connection.sql(
            "FROM found EXCEPT ALL FROM wanted"
        ).to_arrow_table()
        expected_only = connection.sql(
            "FROM wanted EXCEPT ALL FROM found"
        ).to_arrow_table()
    assert_same_rows(to_tuples(actual_only), to_tuples(expected_only))


def assert_same_rows(
    actual: Iterable[Sequence] | DataFrame, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match as multisets, tolerating float differences from summation order."""
    actual = to_tuples(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if tuple(actual_row) != tuple(expected_row):
            rows_match = len(actual_row) == len(expected_row) and all(
                map(_values_match, actual_row, expected_row)
            )
            assert rows_match, f"found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_values, rounded_floats


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
