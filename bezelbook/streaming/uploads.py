"""Streaming ingestion of uploaded workbook files and conversion of their order rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bezelbook.functions.numbers import zero_if_null
from bezelbook.operators.columns import require_columns
from bezelbook.operators.grids import SHEET_KEY, extract_data_rows, order_sheets
from bezelbook.operators.joins import lookup, semi_join, range_pruned_semi_join
from bezelbook.operators.lines import REQUIRED_COLUMNS
from bezelbook.operators.versions import VERSION_COLUMNS
from bezelbook.plans.conversion import Conversion, with_output_file_names
from bezelbook.plans.options import Masters, Options
from bezelbook.sinks.store import Store
from bezelbook.sources.workbooks import read_cells, get_unreadable_files
from bezelbook.staging import stage
from bezelbook.streaming.runner import run_stream


def inbox_store(spark: SparkSession, path: str) -> Store:
    """Return the store for per-file `status`, `landed` rows and corrupt files in `quarantine`."""
    return Store(spark, path, "status", ["book_id"])


def watch_inbox(
    files: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Ingest the data rows from each incoming workbook's order sheet."""
    return run_stream(files, store, _ingest_files, interval)


def convert_uploads(
    uploads_df: DataFrame,
    rows_df: DataFrame,
    store: Store,
    masters: Masters,
    options: Options,
    interval: str | None = None,
) -> StreamingQuery:
    """Convert each uploaded book into a conversion store, unless a newer version already exists.

    A superseded book is rewritten with no rows, which deletes all its sheets. `rows_df` and the
    masters are snapshotted when the stream starts, so run it on a schedule if they change.
    The stream is stateless: the store's `status` table tracks the current versions.
    """
    require_columns(
        uploads=(uploads_df, VERSION_COLUMNS), order_rows=(rows_df, REQUIRED_COLUMNS)
    )
    book_ids_df = stage(rows_df.select("book_id").distinct())

    def convert_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        incoming_df = batch_df.join(book_ids_df, "book_id", "left_semi")
        changes_df = stage(_get_changed_versions(incoming_df, store.read_if_any()))
        current_rows_df = stage(
            range_pruned_semi_join(rows_df, changes_df.filter("is_current"))
        )
        conversion = Conversion.of(current_rows_df, masters, options)
        return conversion.tables(
            conversion.tally(with_output_file_names(changes_df, options))
        )

    versions_df = uploads_df.select("book_id", "file_name", "uploaded_at")
    return run_stream(versions_df, store, convert_batch, interval)


def read_current_sheets(store: Store) -> DataFrame:
    """Return the current sheets written by `convert_uploads`, with their `file_name`."""
    file_names_df = store.read().select("book_id", "file_name")
    return lookup(store.read("sheets"), file_names_df, ["book_id"]).select(
        "file_name", "sheet_no", "book_id", "sheet_name", "row_count", "error_rows"
    )


def _get_changed_versions(
    incoming_df: DataFrame, status_df: DataFrame | None
) -> DataFrame:
    """Return the distinct incoming and superseded versions, with an `is_current` flag.

    A stored version that remains current is excluded, even if its upload event is redelivered.
    """
    # Wrap the file name in a struct to make the join key null-safe.
    name_key = F.struct("file_name")
    version = F.struct("uploaded_at", "book_id")
    candidates_df = incoming_df.withColumns({"name": name_key, "stored": F.lit(False)})
    if status_df is not None and "is_current" in status_df.columns:
        current_df = status_df.filter("is_current").withColumns(
            {"name": name_key, "stored": F.lit(True)}
        )
        candidates_df = candidates_df.unionByName(
            semi_join(
                current_df.select(*candidates_df.columns), candidates_df, ["name"]
            )
        )
    latest_df = candidates_df.groupBy("name").agg(F.max(version).alias("newest"))
    return (
        lookup(candidates_df, latest_df, ["name"], "inner")
        .groupBy(*incoming_df.columns, (version == F.col("newest")).alias("is_current"))
        .agg(F.max("stored").alias("stored"))
        .filter(~(F.col("is_current") & F.col("stored")))
        .drop("stored")
    )


def _ingest_files(files: DataFrame) -> dict[str, DataFrame]:
    cells_df = stage(read_cells(files))
    grid_df = cells_df.filter("readable").select(*SHEET_KEY, "row_no", "cells")
    sheets_df = stage(order_sheets(grid_df))
    unreadable_df = get_unreadable_files(cells_df)
    status_expr = (
        F.when(F.col("cause").isNotNull(), "unreadable")
        .when(F.col("data_rows") > 0, "landed")
        .otherwise("empty")
    )
    status_df = (
        files.select("book_id")
        .join(sheets_df, "book_id", "left")
        .join(unreadable_df, "book_id", "left")
        .withColumns({"status": status_expr, "data_rows": zero_if_null("data_rows")})
    )
    return {
        "status": status_df,
        "landed": extract_data_rows(
            grid_df, sheets_df.select(*SHEET_KEY, "header_row")
        ).drop("header_row"),
        "quarantine": unreadable_df.join(files, "book_id"),
    }
