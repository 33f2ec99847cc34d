"""Conversion and merge jobs that read and write XLSX files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.operators.batches import BATCH_ORDER, UPLOAD_COLUMNS
from bezelbook.operators.columns import ensure_columns, require_columns
from bezelbook.operators.grids import (
    missing_headers,
    extract_order_rows,
    resolve_strict_layouts,
)
from bezelbook.operators.joins import lookup, semi_join, unmatched
from bezelbook.operators.ordering import number_rows
from bezelbook.plans.conversion import (
    Conversion,
    open_conversion_store,
    with_output_file_names,
)
from bezelbook.plans.merging import Merge, open_merge_store
from bezelbook.plans.options import Masters, Options
from bezelbook.schemas import ORDER_HEADERS
from bezelbook.sinks.store import Store
from bezelbook.sinks.workbooks import WorkbookSink
from bezelbook.sources.workbooks import read_cells, get_unreadable_files
from bezelbook.staging import stage, staging_scope


def create_book_sink(store: Store) -> WorkbookSink:
    """Create the workbook sink for a store of converted books."""
    return WorkbookSink(store, ["row_no", "part_no"])


def create_batch_sink(store: Store) -> WorkbookSink:
    """Create the workbook sink for a store of merged batches."""
    return WorkbookSink(store, BATCH_ORDER)


def convert_workbooks(
    files: DataFrame, output: str, masters: Masters, options: Options
) -> Store:
    """Convert the first tab of each file and write its processed workbook.

    A file that is unreadable or lacks a required header goes to the `quarantine` table with the
    reason. A file with a sheet that exceeds the row limit of a tab is also quarantined, but its
    rows are still written to `orders`. The `files` table lists the workbooks written.
    """
    store = open_conversion_store(files.sparkSession, output)
    run, sink = store.begin(), create_book_sink(store)
    with staging_scope(store.spark):
        cells = stage(read_cells(files))
        columns = {**ORDER_HEADERS, **options.extra_headers}
        layouts = resolve_strict_layouts(cells, columns)
        rows = stage(extract_order_rows(cells, layouts, columns))
        conversion = Conversion.of(rows, masters, options)
        is_accepted = F.col("reason").isNull()
        books = stage(
            with_output_file_names(_validate_files(files, cells, layouts), options)
            .join(sink.refusals(conversion.sheets), "book_id", "left")
            .withColumn("reason", F.coalesce("reason", "refusal"))
            .withColumn("output_file", F.when(is_accepted, F.col("output_file")))
            .withColumn("status", F.when(is_accepted, "success").otherwise("error"))
            .drop("refusal")
        )
        rejected = books.filter(~is_accepted).select("book_id", "file_name", "reason")
        manifest = sink.write(
            run, conversion.placed(), conversion.sheets, books, conversion.entries
        )
        tables = {
            **conversion.tables(conversion.tally(books)),
            "quarantine": rejected.join(files.select("book_id", "content"), "book_id"),
            "files": manifest,
        }
        store.write(tables, run)
    return store


def merge_workbooks(
    files: DataFrame, uploads: DataFrame, output: str, options: Options
) -> Store:
    """Merge the files of each upload batch into one workbook.

    A batch with an unreadable file fails as a whole, since its order would be incomplete. A batch
    with a sheet that exceeds the row limit of a tab also fails, but its rows are still written to
    `orders`.
    """
    require_columns(uploads=(uploads, UPLOAD_COLUMNS))
    store = open_merge_store(files.sparkSession, output)
    run = store.begin()
    sink = create_batch_sink(store)
    with staging_scope(store.spark):
        cells = stage(read_cells(files))
        cause = F.concat(F.lit("book "), "book_id", F.lit(" is unreadable: "), "cause")
        books = stage(
            semi_join(uploads.select(*UPLOAD_COLUMNS), files, ["book_id"])
            .join(get_unreadable_files(cells), "book_id", "left")
            .withColumn("cause", cause)
        )
        mergeable_books = unmatched(
            books, books.filter(F.col("cause").isNotNull()), ["batch_id"]
        )
        merge = Merge.of(cells.filter("readable"), mergeable_books, options)
        sheets = merge.sheets.filter("kept")
        books = lookup(books, sink.refusals(sheets), ["batch_id"])
        books = books.withColumn("cause", F.coalesce("cause", "refusal"))
        status = stage(merge.batch_status(books))
        manifest = sink.write(run, merge.kept(), sheets, status, merge.entries)
        store.write({**merge.tables(status), "files": manifest}, run)
    return store


def infer_batches_from_folders(files: DataFrame) -> DataFrame:
    """Build upload records for files that have none: one batch per folder, ordered by file name."""
    folder = F.regexp_replace("path", "/[^/]*$", "")
    books = files.select("book_id", "file_name", F.xxhash64(folder).alias("batch_id"))
    return number_rows(books, ["batch_id"], ["file_name"], "file_seq")


def _validate_files(
    files: DataFrame, cells: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Return each file with its rejection `reason`, which is null if it can be converted."""
    reason = F.coalesce(
        F.concat(F.lit("unreadable: "), "cause"),
        F.concat(F.lit("missing columns: "), missing_headers()),
    )
    return (
        ensure_columns(files, ["file_name"])
        .select("book_id", "file_name")
        .join(get_unreadable_files(cells), "book_id", "left")
        .join(layouts, "book_id", "left")
        .select("book_id", "file_name", reason.alias("reason"))
    )
