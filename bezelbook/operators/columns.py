"""Schema checks that run before any data is processed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.errors import MissingColumnsError


def present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    present = set(df.columns)
    return [name for name in columns if name in present]


def missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    present = set(df.columns)
    return [name for name in columns if name not in present]


def require_columns(**inputs: tuple[DataFrame, Iterable[str]]) -> None:
    """Raise a single `MissingColumnsError` listing any columns missing from the named inputs."""
    missing_by_input = {
        name: missing_columns(df, columns) for name, (df, columns) in inputs.items()
    }
    if any(missing_by_input.values()):
        raise MissingColumnsError(
            {name: columns for name, columns in missing_by_input.items() if columns}
        )


def ensure_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any missing `columns` as null string columns."""
    missing = missing_columns(df, columns)
    return (
        df.withColumns({name: F.lit(None).cast("string") for name in missing})
        if missing
        else df
    )
