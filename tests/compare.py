"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chatledger.sources.dataset import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def run_query(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `data_dir` and return the result."""
    with connect(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def normalize_table(table: pa.Table | DataFrame) -> pa.Table:
    """Return an Arrow table with naive UTC timestamps and every column nullable."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def rows_of(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples."""
    return list(
        zip(
            *(column.to_pylist() for column in normalize_table(table).columns),
            strict=True,
        )
    )


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual_table = normalize_table(actual)
    expected_table = normalize_table(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"\n{actual_table.schema}\ninstead of\n{expected_table.schema}"
    assert_same_rows(rows_of(actual_table), rows_of(expected_table))


def assert_same_rows(
    actual: Iterable[tuple] | DataFrame, expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing floats with a small tolerance."""
    actual_counts = Counter(
        rows_of(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = Counter(expected)
    unexpected, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    rows_match = len(unexpected) == len(missing) and all(
        map(_rows_close, unexpected, missing)
    )
    assert rows_match, (
        f"{len(unexpected)} unexpected: {str(unexpected[:3])[:1500]}\n"
        f"{len(missing)} missing: {str(missing[:3])[:1500]}"
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _rows_close(one: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(one, other, strict=True)
    )
