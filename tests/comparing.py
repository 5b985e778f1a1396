"""Compare Spark results with expected rows or with DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "DOUBLE[]": "array<double>"}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection.sql(sql)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, allowing for floating-point summation error."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def get_row_sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [_to_sort_key(value) for value in row]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=get_row_sort_key,
    )


def _to_sort_key(value) -> str:
    if isinstance(value, list):
        return ",".join(map(_to_sort_key, value))
    return repr(round(float(value), 6) + 0.0 if isinstance(value, float) else value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
