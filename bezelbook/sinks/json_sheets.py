"""Serialize exported sheets as JSON records for the order-entry system."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.layouts import ORDER_ENTRY, Layout
from bezelbook.operators.columns import present_columns
from bezelbook.operators.joins import lookup
from bezelbook.session import default_settings

SHEET_KEY = ["book_id", "sheet_no", "sheet_name"]
PAGE_ROWS = 10_000

_KEEP_NULLS = {"ignoreNullFields": "false"}
_PAGE_METADATA_SCHEMA = (
    "book_id bigint, sheet_no int, sheet_name string, sheet_records bigint, page bigint,"
    " record_count bigint"
)
_RECORDS_KEY = ',"records":'
# Below this number of open files, a task writes its partition folders without sorting the pages.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def paginate_sheets(
    rows: DataFrame,
    sheets: DataFrame,
    to_entries: Callable[[DataFrame], DataFrame] = lambda df: df,
    layout: Layout = ORDER_ENTRY,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Split each sheet into pages that fit in one task, each with its `records` as a JSON array.

    A page covers a range of `page_rows` row numbers, so most sheets have a single page. Each page
    includes its own record count and the sheet's total. Every record has every key of the layout,
    whose fields `to_entries` adds after the shuffle. `sheets` is read only if `rows` lacks the
    sheet's `row_count` column.
    """
    if "row_count" not in rows.columns:
        rows = lookup(rows, sheets.select(*SHEET_KEY, "row_count"), SHEET_KEY, "inner")
    page_key = [*SHEET_KEY, "sheet_records", "page"]
    paged_rows = (
        rows.withColumnRenamed("row_count", "sheet_records")
        .withColumn("page", F.floor(F.col("row_no") / page_rows))
        .repartition(*page_key)
    )
    sortable_record = F.struct(
        "row_no", "part_no", F.struct(*layout.headers).alias("record")
    )
    records = F.sort_array(F.collect_list(sortable_record))["record"]
    return (
        layout.apply(to_entries(paged_rows), [*page_key, "row_no", "part_no"])
        .groupBy(*page_key)
        .agg(
            F.count("*").alias("record_count"),
            F.to_json(records, _KEEP_NULLS).alias("records"),
        )
    )


def write_pages(pages: DataFrame, folder: str, by_extent: bool = False) -> None:
    """Write pages to a new folder as JSON Lines, one object per page with `records` last.

    With `by_extent`, single-page sheets go to the `extent=whole` partition and the rest to
    `extent=part`, so that `build_sheet_documents` reads each file once instead of twice.
    """
    metadata = F.to_json(F.struct(*SHEET_KEY, "sheet_records", "page", "record_count"))
    line = F.concat(
        F.lit("{"),
        _strip_brackets(metadata),
        F.lit(_RECORDS_KEY),
        "records",
        F.lit("}"),
    )
    if by_extent:
        with default_settings(pages.sparkSession, _UNSORTED_WRITE_CONF):
            pages.select(line, _extent().alias("extent")).write.partitionBy(
                "extent"
            ).text(folder)
    else:
        pages.select(line).write.text(folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages from a folder, keeping `records` as the raw JSON string that was written."""
    line = F.col("value")
    key_pos = F.instr(line, _RECORDS_KEY)
    metadata = F.from_json(
        F.concat(F.left(line, key_pos - 1), F.lit("}")),
        _PAGE_METADATA_SCHEMA,
        {"mode": "FAILFAST"},
    )
    records = F.substr(_strip_brackets(line), key_pos + len(_RECORDS_KEY) - 1)
    lines = spark.read.text(folder)
    partition_cols = present_columns(lines, ["extent"])
    pages = lines.select(
        metadata.alias("head"), records.alias("records"), *partition_cols
    )
    return pages.select("head.*", "records", *partition_cols)


def build_sheet_documents(pages: DataFrame) -> DataFrame:
    """Merge pages into one JSON array per sheet, for consumers that do not support pagination.

    Each sheet must fit in a single string, which limits it to about two million records. Only
    multi-page sheets are shuffled.
    """
    page = F.struct("page", _strip_brackets(F.col("records")).alias("text"))
    sorted_pages = F.sort_array(F.collect_list(page))
    records = F.concat(F.lit("["), F.array_join(sorted_pages["text"], ","), F.lit("]"))
    is_single_page = (
        F.col("extent") if "extent" in pages.columns else _extent()
    ) == "whole"
    merged = (
        pages.filter(~is_single_page)
        .groupBy(*SHEET_KEY)
        .agg(F.sum("record_count"), records)
    )
    return (
        pages.filter(is_single_page)
        .select(*SHEET_KEY, "record_count", "records")
        .union(merged)
    )


def _extent() -> Column:
    return F.when(F.col("record_count") == F.col("sheet_records"), "whole").otherwise(
        "part"
    )


def _strip_brackets(json_col: Column) -> Column:
    """Strip the outer brackets from a JSON array or object string."""
    return F.substr(json_col, F.lit(2), F.length(json_col) - 2)
