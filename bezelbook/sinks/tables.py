"""Writer for standalone Parquet tables."""

from pyspark.sql import DataFrame


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as Parquet to a folder that must not exist yet, and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
