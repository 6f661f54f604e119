"""Helpers for order-insensitive row comparison with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(path.stem)
    return connection


def records(data_dir: str, sql: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable[Sequence], tolerance=1e-9
):
    """Assert that both sides contain the same rows, including duplicates, in any order."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str):
    """Assert that ``df`` matches the schema and rows of ``sql`` run in DuckDB on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types)), (
            df.dtypes,
            expected.columns,
            types,
        )
        assert_same_rows(df, expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its physical plan, without the initial plans that AQE replaced."""
    df.collect()
    plan_lines, initial_plan_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_indent is not None and indent < initial_plan_indent:
            initial_plan_indent = None
        if initial_plan_indent is None and "== Initial Plan ==" in line:
            initial_plan_indent = indent
        if initial_plan_indent is None:
            plan_lines.append(line)
    return "\n".join(plan_lines)


def count_shuffles(plans: Iterable[str]) -> int:
    """Count the shuffles across plans returned by ``get_final_plan``."""
    return sum(plan.count("- Exchange ") for plan in plans)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows its scans read. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
    return a == b


def _sort_key(row: tuple) -> tuple:
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
