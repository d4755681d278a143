"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same archive."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_reference_sql(query: str, archive: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the archive's datasets and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(archive).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps converted to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    naive_columns = (
        col.cast(pa.timestamp("us")) if pa.types.is_timestamp(col.type) else col
        for col in table.columns
    )
    return sort_rows(list(zip(*(col.to_pylist() for col in naive_columns))))


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls last. Floats only break ties because they may differ by rounding error."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return type(left) is type(right) and left == right

    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, archive: str) -> None:
    columns, expected = run_reference_sql(query, archive)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(collect_sorted_rows(df), expected)
