"""Publishing of converted books as workbooks or as JSON for the order-entry system."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.operators.joins import semi_join
from bezelbook.plans.conversion import Conversion, with_output_file_names, read_entries
from bezelbook.plans.options import Masters, Options
from bezelbook.plans.workbook_jobs import create_book_sink
from bezelbook.sinks.json_sheets import paginate_sheets, write_pages
from bezelbook.sinks.store import Store
from bezelbook.sinks.workbooks import TAB_LABELS, Placement
from bezelbook.staging import stage, staging_scope


def open_workbook_store(spark: SparkSession, path: str) -> Store:
    """Open the workbook store: processed `books` with any `refusal` reason, and their `files`."""
    return Store(spark, path, "books", ["book_id"])


def convert_to_workbooks(
    rows: DataFrame, output: str, masters: Masters, options: Options
) -> Store:
    """Convert the books and write one workbook for each book that has rows to export.

    Existing workbooks for these books are replaced, even if a book now has no rows.
    """
    with staging_scope(rows.sparkSession):
        conversion = Conversion.of(rows, masters, options)
        books = with_output_file_names(rows.select("book_id").distinct(), options)

        def assign_tabs(tabs: DataFrame) -> DataFrame:
            return replace(conversion, sheets=tabs).placed(*TAB_LABELS)

        return _write_workbooks(
            output, books, assign_tabs, conversion.sheets, conversion.entries
        )


def publish_workbooks(converted: Store, output: str) -> Store:
    """Write workbooks for stored books, named by the `output_file` in their status rows.

    Existing workbooks are replaced as in `convert_to_workbooks`.
    """
    with staging_scope(converted.spark):
        books = converted.read("status").select("book_id", "output_file")
        return _write_workbooks(
            output, books, read_entries(converted), converted.read("sheets")
        )


def publish_json(converted: Store, output: str) -> None:
    """Write every stored sheet as JSON records. The `output` directory must not already exist."""
    write_pages(
        paginate_sheets(read_entries(converted), converted.read("sheets")), output
    )


def _write_workbooks(
    output: str,
    books: DataFrame,
    rows: DataFrame | Placement,
    sheets: DataFrame,
    to_entries: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Store:
    store = open_workbook_store(books.sparkSession, output)
    run, sink = store.begin(), create_book_sink(store)
    books = stage(books.join(sink.refusals(sheets), "book_id", "left"))
    writable = semi_join(books.filter(F.col("refusal").isNull()), sheets, ["book_id"])
    store.write(
        {"books": books, "files": sink.write(run, rows, sheets, writable, to_entries)},
        run,
    )
    return store
