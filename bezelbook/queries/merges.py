"""Queries that parse inconsistently formatted workbooks and merge them by batch."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.layouts import ENTRY_FIELDS
from bezelbook.operators import batches, grids
from bezelbook.operators.ordering import number_rows
from bezelbook.plans.conversion import read_entries
from bezelbook.plans.merging import Merge, merge_batches
from bezelbook.plans.options import Options
from bezelbook.plans.workbook_jobs import merge_workbooks
from bezelbook.queries.inputs import OPTIONS, RUN_DATE, Inputs
from bezelbook.sinks.store import Store
from bezelbook.sinks.tables import write_table
from bezelbook.sources.workbooks import read_cells, get_unreadable_files
from bezelbook.staging import create_output_folder, stage


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every XLSX file into rows of text cells, recording unreadable files and the cause."""
    output_dir = create_output_folder(spark, "scan")
    cells = write_table(
        read_cells(Inputs(spark, data_dir)["workbook_files"]), f"{output_dir}/cells"
    )
    write_table(get_unreadable_files(cells), f"{output_dir}/unreadable")
    return cells.select(
        "book_id", "sheet_seq", "row_no", "readable", "sheet_name", "cells"
    )


def workbook_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every tab of every readable XLSX file to JSON records keyed by the tab's headers."""
    grid = stage(
        read_cells(Inputs(spark, data_dir)["workbook_files"]).filter("readable")
    )
    rows = grids.extract_row_records(
        grid, grids.extract_sheet_headers(grid).drop("header")
    )
    return rows.select(
        *grids.SHEET_KEY, "sheet_name", "row_no", F.to_json("record").alias("record")
    )


def detect_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each sheet's header row, below any title rows, by counting known header keywords."""
    return grids.header_rows(Inputs(spark, data_dir)["sheet_rows"])


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header cell to its canonical column name."""
    return grids.extract_header_columns(Inputs(spark, data_dir)["sheet_rows"])


def select_order_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sheet that contains the order in each workbook."""
    return grids.order_sheets(Inputs(spark, data_dir)["sheet_rows"]).drop(
        "names", "filled"
    )


def union_order_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each batch's order books by column name and number the rows in file order."""
    rows = number_rows(
        _load_unioned_books(spark, data_dir),
        ["batch_id"],
        batches.BATCH_ORDER,
        "batch_row",
    )
    return rows.select(
        "batch_id", "batch_row", "book_id", "row_no", *batches.MERGED_HEADERS
    )


def union_book_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merged row as a JSON record of its non-null cells, whatever its book's schema."""
    inputs = Inputs(spark, data_dir)
    grid = inputs["sheet_rows"]
    rows = grids.extract_row_records(
        grid, batches.get_uploaded_sheets(grid, inputs["uploads"])
    )
    non_null_cells = F.map_filter("record", lambda _, cell: cell.isNotNull())
    return rows.select(
        "batch_id", *batches.BATCH_ORDER, F.to_json(non_null_cells).alias("record")
    )


def merge_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two remark columns of merged rows and add the standard diamond note."""
    inputs = Inputs(spark, data_dir)
    grid = inputs["sheet_rows"]
    columns = {
        name: batches.MERGED_HEADERS[name]
        for name in ("special_remarks", "alt_remarks")
    }
    rows = grids.extract_named_rows(
        grid, batches.get_uploaded_sheets(grid, inputs["uploads"]), columns
    )
    return batches.with_merged_remarks(rows).select(
        "batch_id",
        "book_id",
        "row_no",
        F.col("special_remarks").alias("item_ref_no"),
        "remarks",
    )


def plan_merged_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the sheets of each merged batch, flagging those that are dropped as unknown."""
    return batches.plan_batch_sheets(
        _load_unioned_books(spark, data_dir), RUN_DATE
    ).drop("has_articles")


def merge_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each batch of books into order-entry sheets without aggregating rows."""
    return _read_exported_rows(_merged(spark, data_dir, OPTIONS))


def merge_batches_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each batch of books with one row per order line instead of one per stone."""
    return _read_exported_rows(_merged(spark, data_dir, replace(OPTIONS, by_line=True)))


def merge_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each batch of XLSX files into one workbook, and return the rows written."""
    inputs = Inputs(spark, data_dir)
    output_dir = create_output_folder(spark, "merge")
    store = merge_workbooks(
        inputs["workbook_files"], inputs["uploads"], output_dir, OPTIONS
    )
    return _read_exported_rows(store)


def merge_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the merge outcome for each file that was uploaded as a cell grid."""
    inputs = Inputs(spark, data_dir)
    grid = inputs["sheet_rows"]
    uploads = inputs["uploads"]
    merge = Merge.of(grid, uploads, OPTIONS)
    report = merge.file_report(uploads.filter(F.col("form") == "cells"), grid)
    return write_table(report, f"{create_output_folder(spark, 'merge')}/report")


def _load_unioned_books(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return batches.union_books(inputs["sheet_rows"], inputs["uploads"])


def _merged(spark: SparkSession, data_dir: str, options: Options) -> Store:
    inputs = Inputs(spark, data_dir)
    output_dir = create_output_folder(spark, "merge")
    return merge_batches(inputs["sheet_rows"], inputs["uploads"], output_dir, options)


def _read_exported_rows(store: Store) -> DataFrame:
    position_cols = ["batch_id", "book_id", "row_no", "sheet_no", "sheet_name"]
    return (
        read_entries(store)
        .select(*position_cols, *ENTRY_FIELDS, "stone_quality")
        .drop("error")
    )
