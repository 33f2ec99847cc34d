"""Assertions that compare DataFrames with DuckDB query results or expected rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str | Path, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table or its Arrow override."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem not in overrides:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    for name, table in overrides.items():
        connection.register(name, table)
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that columns and rows match the query result in any order. Return the row count."""
    actual = df.toArrow()
    connection.register("actual", actual)
    connection.execute(f"CREATE OR REPLACE TEMP TABLE expected AS {sql}")
    assert sorted(df.columns) == sorted(connection.table("expected").columns)

    columns = ", ".join(
        f'round("{name}", 9) AS "{name}"' if dtype == "double" else f'"{name}"'
        for name, dtype in df.dtypes
    )

    def sample_difference(left: str, right: str) -> list[str]:
        diff_sql = (
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        )
        sample_sql = f"SELECT s::VARCHAR FROM ({diff_sql}) s ORDER BY ALL LIMIT 3"
        return [text for (text,) in connection.sql(sample_sql).fetchall()]

    unexpected = sample_difference("actual", "expected")
    missing = sample_difference("expected", "actual")
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"
    return actual.num_rows


def assert_rows(df: DataFrame, expected_rows: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""

    def to_hashable(row: tuple) -> tuple:
        return tuple(
            tuple(value) if isinstance(value, list) else value for value in row
        )

    actual = Counter(map(to_hashable, df.collect()))
    expected = Counter(map(to_hashable, expected_rows))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"
