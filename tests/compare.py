"""Helpers for comparing Spark results with reference results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from nextbuy.schemas import TABLES

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and load each shop table found in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet(?)", [str(files)]
            )
    return connection


def run_sql(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect `df` as plain tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual_rows = collect_sorted_rows(actual)
    if isinstance(expected, DataFrame):
        expected = expected.collect()
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that the schema and rows match `sql` run on `data_dir`; return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        duckdb_types = (str(data_type).lower() for data_type in relation.types)
        expected_types = [_SPARK_TYPE_NAMES.get(name, name) for name in duckdb_types]
        expected_columns = list(zip(relation.columns, expected_types))
        expected = relation.fetchall()
    assert actual.dtypes == expected_columns, f"{actual.dtypes} != {expected_columns}"
    assert_same_rows(actual, expected)
    return len(expected)


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want


def _sort_key(row: Sequence) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
