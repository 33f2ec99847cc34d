"""End-to-end order book conversions and their export formats."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.clients import SECOND_CLIENT
from bezelbook.layouts import ENTRY_FIELDS
from bezelbook.operators.joins import lookup
from bezelbook.operators.ordering import get_first_rows
from bezelbook.operators.units import UNIT_KEY
from bezelbook.operators.versions import UPLOAD_ORDER, get_book_versions
from bezelbook.plans import current_lines, requests, workbook_jobs
from bezelbook.plans.conversion import (
    Conversion,
    convert_books,
    convert_with_database,
    build_job_work_orders,
    read_entries,
)
from bezelbook.plans.options import Masters
from bezelbook.plans.publishing import convert_to_workbooks
from bezelbook.plans.refresh import refresh_books
from bezelbook.plans.style_table import StyleTable
from bezelbook.queries.inputs import OPTIONS, Inputs
from bezelbook.schemas import PIECE_COUNTS
from bezelbook.sinks import json_sheets
from bezelbook.sinks.store import Store
from bezelbook.sinks.tables import write_table
from bezelbook.staging import create_output_folder


def convert_books_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every book against the database's masters, with a row for each piece of a set."""
    inputs = Inputs(spark, data_dir)
    store = convert_with_database(
        inputs["order_rows"],
        create_output_folder(spark, "conversion"),
        inputs.master_database(),
        inputs["design_xref"],
        OPTIONS,
    )
    return _read_exported_rows(store)


def convert_books_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every book against the file masters, keeping each set as one row."""
    inputs = Inputs(spark, data_dir)
    output = create_output_folder(spark, "conversion")
    store = convert_books(inputs["order_rows"], output, inputs.file_masters(), OPTIONS)
    return _read_exported_rows(store).drop("part_no")


def convert_books_without_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every book without master data, skipping lookups and validation."""
    rows = Inputs(spark, data_dir)["order_rows"]
    store = convert_books(
        rows, create_output_folder(spark, "conversion"), Masters(), OPTIONS
    )
    return _read_exported_rows(store).drop("part_no", "error")


def convert_books_with_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every book, splitting sets and replacing the standard note with workshop remarks."""
    inputs = Inputs(spark, data_dir)
    output = create_output_folder(spark, "conversion")
    options = replace(OPTIONS, split_sets=True, computed_remarks=True)
    store = convert_books(inputs["order_rows"], output, inputs.file_masters(), options)
    return _read_exported_rows(store)


def convert_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each XLSX order book into its processed workbook, and return the rows written."""
    inputs = Inputs(spark, data_dir)
    store = workbook_jobs.convert_workbooks(
        inputs["workbook_files"],
        create_output_folder(spark, "conversion"),
        inputs.file_masters(),
        OPTIONS,
    )
    return _read_exported_rows(store).drop("part_no")


def run_conversion_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each row-format upload and return its conversion counts or rejection reason."""
    inputs = Inputs(spark, data_dir)
    store = requests.serve_requests(
        inputs["uploads"].filter(F.col("form") == "rows"),
        inputs["order_rows"],
        create_output_folder(spark, "requests"),
        inputs.master_database(),
        inputs["design_xref"],
        OPTIONS,
    )
    return store.read("status").select(
        "book_id",
        *requests.METADATA_DEFAULTS,
        "status",
        "reason",
        "sheets",
        "exported_rows",
        "error_rows",
        "output_file",
    )


def serve_workbook_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert or reject each XLSX upload, and return the responses joined to the workbook rows."""
    inputs = Inputs(spark, data_dir)
    store = requests.serve_workbook_requests(
        inputs["uploads"].filter(F.col("form") == "xlsx"),
        inputs["workbook_files"],
        create_output_folder(spark, "requests"),
        inputs.master_database(),
        inputs["design_xref"],
        OPTIONS,
    )
    written_rows = (
        workbook_jobs.create_book_sink(store)
        .read_rows()
        .withColumns({name: F.col(name).cast("int") for name in PIECE_COUNTS})
        .select("book_id", "sheet_no", "sheet_row", "tab_name", *ENTRY_FIELDS)
    )
    empty_books = (
        store.read().filter(F.zeroifnull("exported_rows") == 0).select("book_id")
    )
    rows = written_rows.unionByName(empty_books, allowMissingColumns=True)
    responses = store.read().select("book_id", "status", "reason", "output_file")
    joined = lookup(rows.fillna(0, ["sheet_no", "sheet_row"]), responses, ["book_id"])
    return joined.select(*responses.columns, *written_rows.columns[1:])


def refresh_converted_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a conversion, refresh it with the style edits, and list the changed errors."""
    inputs = Inputs(spark, data_dir)
    folder = create_output_folder(spark, "refresh")
    options = replace(OPTIONS, refreshable=True)
    store = convert_books(
        inputs["order_rows"], f"{folder}/books", inputs.file_masters(), options
    )
    styles = StyleTable.at(spark, f"{folder}/styles")
    styles.start_from(inputs["style_master"])
    styles.merge(inputs["style_edits"])
    master = styles.applied_to(inputs["style_master"])
    changes = refresh_books(store, master, f"{folder}/changes", options)
    return changes.filter(F.col("change") != "reworded").drop("part_no")


def write_order_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each converted book as an XLSX workbook, and return its tabs as read from the file."""
    inputs = Inputs(spark, data_dir)
    output = create_output_folder(spark, "workbooks")
    store = convert_to_workbooks(
        inputs["order_rows"], output, inputs.file_masters(), OPTIONS
    )
    tabs = workbook_jobs.create_book_sink(store).read_tabs("OrderGroup")
    return tabs.withColumnRenamed("cells", "order_groups")


def export_sheets_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every converted sheet as JSON records, and read back one document per sheet."""
    inputs = Inputs(spark, data_dir)
    folder = f"{create_output_folder(spark, 'conversion')}/json"
    conversion = Conversion.of(inputs["order_rows"], inputs.file_masters(), OPTIONS)
    sheet_rows = conversion.placed("row_count")
    pages = json_sheets.paginate_sheets(
        sheet_rows, conversion.sheets, conversion.entries
    )
    json_sheets.write_pages(pages, folder, by_extent=True)
    return json_sheets.build_sheet_documents(json_sheets.read_pages(spark, folder))


def export_second_client_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every order line in the second client's 36-column layout."""
    rows = Inputs(spark, data_dir)["order_rows"]
    orders = build_job_work_orders(
        rows, Masters(), replace(OPTIONS, profile=SECOND_CLIENT)
    )
    return write_table(orders, f"{create_output_folder(spark, 'export')}/orders")


def upsert_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file's first version, upsert all later versions, and return the current lines."""
    inputs = Inputs(spark, data_dir)
    uploads = inputs["uploads"]
    rows = inputs["order_rows"]
    store = current_lines.open_line_store(
        spark, create_output_folder(spark, "current-lines")
    )
    first_versions = get_first_rows(
        get_book_versions(uploads, rows), ["file_name"], UPLOAD_ORDER
    )
    current_lines.upsert_books(store, first_versions, rows)
    current_lines.upsert_books(store, uploads, rows)
    return current_lines.read_current_lines(store)


def _read_exported_rows(store: Store) -> DataFrame:
    position_columns = [*UNIT_KEY, "merged_set", "sheet_no", "sheet_name"]
    return read_entries(store).select(*position_columns, *ENTRY_FIELDS)
