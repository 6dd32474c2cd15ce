"""Helpers for building small DataFrames and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from staycast.operators import ordered
from staycast.schema import TABLE_SCHEMAS
from staycast.sources.files import create_small_dataframe

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "INTEGER[]": "array<int>",
    "BIGINT[]": "array<bigint>",
    "DOUBLE[]": "array<double>",
}


def table(spark: SparkSession, columns: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame; ``columns`` is an input table name or a schema like ``"a int, b string"``."""
    schema = TABLE_SCHEMAS.get(columns) or dict(
        field.split(None, 1) for field in columns.split(", ")
    )
    return create_small_dataframe(spark, rows, schema)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for the query."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(result_df, expected.fetchall())


def force_group_slicing(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the slicing thresholds so that small groups take the large-group code path."""
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 2)
    monkeypatch.setattr(ordered, "MIN_CUTS_PER_GROUP", 2)


def outage(*arguments, **options):
    """Raise ``OSError`` to simulate a failure in any patched step."""
    raise OSError("made-up outage")


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written. AQE must be disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9e}"))
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (1, value.timestamp() if isinstance(value, datetime) else value)


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13)
    return left == right
