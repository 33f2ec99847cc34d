"""Parse XLSX files in parallel into rows of text cells."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.errors import NoBooksError
from bezelbook.files import SharedPath
from bezelbook.functions.text import null_if_empty
from bezelbook.operators.columns import require_columns
from bezelbook.sources.folders import list_files, with_content
from bezelbook.sources.xlsx import GeneratedWorkbook, Workbook
from bezelbook.staging import ensure_parallelism, stage

_SCANNED_COLUMNS = (
    "sheet_seq int, sheet_name string, row_no bigint, cells array<string>, cause string"
)
_SCANNED_TYPES = {
    "sheet_seq": pa.int32(),
    "sheet_name": pa.string(),
    "row_no": pa.int64(),
    "cells": pa.list_(pa.string()),
    "cause": pa.string(),
}
_ROWS_PER_BATCH = 10_000


def read_workbook_folder(
    spark: SparkSession, folder: str, suffix: str = ".xlsx"
) -> DataFrame:
    """Load files whose lowercased path ends in `suffix`, with `book_id`, `file_name` and `content`.

    The ID is a hash of the `path`, so it is stable across runs. Files are read once and staged, so
    a job sees the same version of each file on every scan.
    """
    root = SharedPath(spark, folder)
    if not root.exists():
        raise NoBooksError(f"{folder} does not exist")
    path = F.concat_ws("/", F.lit(str(root)), null_if_empty(F.col("path")))
    workbooks_df = list_files(spark, root).filter(F.lower(path).endswith(suffix))
    return stage(
        with_content(workbooks_df, root).select(
            F.xxhash64(path).alias("book_id"),
            path.alias("path"),
            F.substring_index(path, "/", -1).alias("file_name"),
            "content",
        )
    )


def read_cells(files_df: DataFrame, keys: tuple[str, ...] = ("book_id",)) -> DataFrame:
    """Parse each file's `content` into one row per sheet row, keeping the file's `keys`.

    Blank rows between non-empty rows are kept as empty arrays. A file that cannot be fully parsed
    produces a single row instead, with `readable` set to false and the error in `cause`.
    """
    require_columns(workbook_files=(files_df, (*keys, "content")))
    return parse_files(
        ensure_parallelism(files_df.select(*keys, "content"), keys), keys
    )


def parse_files(
    files_df: DataFrame, keys: tuple[str, ...], own: bool = False
) -> DataFrame:
    """Parse files like `read_cells`, for input that is already partitioned.

    Set `own` for files generated by this library: they are streamed exactly as written, and a
    corrupt file raises an error.
    """
    parse_rows = _parse_generated_workbook if own else _parse_workbook

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([*batch.select(keys).schema, *_SCANNED_TYPES.items()])
            file_keys = zip(*[batch[key].to_pylist() for key in keys])
            rows = (
                (*file_key, *row)
                for file_key, content in zip(file_keys, batch["content"])
                for row in parse_rows(content.as_py())
            )
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), schema=schema)

    schema = f"{files_df.select(*keys).schema.toDDL()}, {_SCANNED_COLUMNS}"
    return files_df.mapInArrow(parse_batches, schema).withColumn(
        "readable", F.col("cause").isNull()
    )


def get_unreadable_files(cells_df: DataFrame) -> DataFrame:
    """Return the `book_id` and `cause` of each file that `read_cells` failed to parse."""
    return cells_df.filter(~F.col("readable")).select("book_id", "cause")


def _parse_generated_workbook(content: bytes) -> Iterator[tuple]:
    return ((*row, None) for row in GeneratedWorkbook(content).rows())


def _parse_workbook(content: bytes | None) -> list[tuple]:
    if not content:
        return [(0, None, 0, None, "the file is empty")]
    try:
        return [(*row, None) for row in Workbook(content).rows()]
    except MemoryError:
        raise
    except (
        Exception
    ) as error:  # Corrupt files can raise zip, zlib, XML or number parsing errors.
        return [(0, None, 0, None, f"{type(error).__name__}: {error}")]
