"""Column expressions and join helpers shared by the corpus operators. None uses a Python worker."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Keeps a broadcast under about 100 MB, assuming narrow rows of a few numbers or hashes.
MAX_BROADCAST_ROWS = 1_000_000


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def text_hash(col_name: str = "text") -> Column:
    """Return a 64-bit content hash, used to process duplicate texts once regardless of ID."""
    return F.xxhash64(F.coalesce(F.col(col_name), F.lit("")))


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of `text` in bytes, used to choose bucket and file counts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def broadcast_if_small(
    staged_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a materialized, narrow DataFrame and broadcast it if it has at most `max_rows` rows.

    Adaptive query execution would only switch to a broadcast join after shuffling the other side.
    """
    return F.broadcast(staged_df) if staged_df.count() <= max_rows else staged_df


def pack_row(df: DataFrame, **cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so `cols` can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"), *[col.alias(name) for name, col in cols.items()]
    )


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_cols`, replacing fields with the same names."""
    row_schema = df.schema["row"].dataType
    retained_cols = [
        name for name in row_schema.names if name.lower() not in extra_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in retained_cols], *extra_cols
    )


def long_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array from one string, since `lit` makes a JVM call per element."""
    return F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "").cast(
        "array<bigint>"
    )


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a small table in the query plan so that reading it starts no Python worker."""
    row_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    records = F.from_json(F.lit(records_json), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(F.inline(records))


def count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the entries of ascending `sorted_values` that are below `value`, by binary search."""
    constants = long_array(sorted_values)
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(constants, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
