"""Helpers for running reference SQL on a delivery and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from flatsift import schemas
from flatsift.plain_sql import build_sql


def open_delivery(folder: str, *query_names: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view per input table and each named query materialized as a table."""
    connection = duckdb.connect()
    for name in schemas.INPUT_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    for name in query_names:
        connection.sql(f"CREATE TABLE {name} AS {build_sql(name)}")
    return connection


def assert_matches_sql(
    df: DataFrame, folder: str, sql: str, ordered: bool = False
) -> None:
    """Assert that `df` has the same columns and rows as the SQL result, which must not be empty."""
    expected = open_delivery(folder).sql(sql)
    assert df.columns == expected.columns
    rows = expected.fetchall()
    assert rows, "an empty result proves nothing"
    assert_same_rows(df.collect(), rows, ordered)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that rows match in type and value, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        [tuple(map(_normalize_value, row)) for row in actual],
        [tuple(row) for row in expected],
    )
    assert len(actual) == len(expected)
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_equal(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def get_parquet_mtimes(folder: str) -> dict[str, int]:
    """Return the modification time of each Parquet part file under `folder`, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*.parquet")
    }


def get_shuffle_row_counts(df: DataFrame, carrying: str) -> list[int]:
    """Execute `df` and return the sorted row counts written by shuffles that include the column `carrying`."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange" and carrying in node.schema().fieldNames():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = [node.children().apply(i) for i in range(node.children().size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return sorted(counts)


def _normalize_value(value):
    """Convert timestamps to naive UTC, since Spark returns local time and the reference SQL returns UTC."""
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
