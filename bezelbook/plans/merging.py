"""Merging of irregularly formatted books into one order-entry output per batch, without masters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.errors import NoBooksError
from bezelbook.functions import naming
from bezelbook.layouts import ORDER_ENTRY
from bezelbook.operators import batches
from bezelbook.operators.batches import BATCH_ORDER, MERGED_HEADERS
from bezelbook.operators.columns import ensure_columns, require_columns
from bezelbook.operators.entries import build_merged_entries
from bezelbook.operators.joins import flag_matches, lookup, semi_join
from bezelbook.plans.options import Options
from bezelbook.sinks.store import Store
from bezelbook.staging import stage, staging_scope


@dataclass(frozen=True)
class Merge:
    """The result of merging batches: the merged rows and their staged sheet plan."""

    rows: DataFrame
    sheets: DataFrame
    options: Options

    @classmethod
    def of(cls, grid: DataFrame, uploads: DataFrame, options: Options) -> "Merge":
        columns = {**MERGED_HEADERS, **options.extra_headers}
        rows = stage(batches.union_books(grid, uploads, columns))
        if options.by_line:
            rows = stage(batches.deduplicate_lines(rows, options.profile.footer_rows))
        return cls(
            rows, stage(batches.plan_batch_sheets(rows, options.run_date)), options
        )

    def kept(self) -> DataFrame:
        """Return the rows of the retained sheets, with their remarks reconciled."""
        return batches.with_merged_remarks(self._placed().filter("kept"))

    def entries(self, rows: DataFrame) -> DataFrame:
        """Add the order-entry fields to retained rows."""
        return build_merged_entries(
            rows, self.options.profile, self.options.computed_remarks
        )

    def orders(self) -> DataFrame:
        """Return the exported rows in the order-entry layout, sorted by batch, sheet and row."""
        sort_cols = ["batch_id", "sheet_no", *BATCH_ORDER]
        entries = self.entries(self.kept().orderBy(*sort_cols))
        return ORDER_ENTRY.apply(entries, [*sort_cols, "sheet_name"])

    def rejects(self) -> DataFrame:
        """Return the rows of sheets that were dropped for an unknown quality or karat."""
        rejected = self._placed().filter(~F.col("kept"))
        reason = F.lit("unknown_sheet").alias("reason")
        return rejected.select(*self.rows.columns, "sheet_name", reason)

    def file_report(self, files: DataFrame, grid: DataFrame) -> DataFrame:
        """Return the status, row counts and batch totals for each of the uploaded `files`."""
        read_counts = self.rows.groupBy("book_id").agg(F.count("*").alias("rows_read"))
        export_counts = (
            self._placed()
            .groupBy("book_id")
            .agg(F.count_if("kept").alias("rows_exported"))
        )
        files = stage(
            files.select("book_id", "batch_id", "file_name")
            .transform(flag_matches, grid, ["book_id"], "found")
            .join(read_counts, "book_id", "left")
            .join(export_counts, "book_id", "left")
            .fillna(0, ["rows_read", "rows_exported"])
        )
        batch_totals = files.groupBy("batch_id").agg(
            F.count("*").alias("batch_files"), F.sum("rows_read").alias("batch_rows")
        )
        status = (
            F.when(~F.col("found"), "missing")
            .when(F.col("rows_read") == 0, "empty")
            .when(F.col("sheets") == 0, "failed")
            .otherwise("success")
        )
        return lookup(
            files, self._with_sheet_totals(batch_totals), ["batch_id"]
        ).select(
            "book_id",
            "batch_id",
            "file_name",
            status.alias("status"),
            "rows_read",
            "rows_exported",
            "batch_files",
            "batch_rows",
            "removed_sheets",
        )

    def batch_status(self, books: DataFrame) -> DataFrame:
        """Return one row per batch in `books`, with its totals and output name or failure cause.

        A non-null `cause` on any book fails its whole batch.
        """
        batch_summary = (
            ensure_columns(books, ["cause"])
            .groupBy("batch_id")
            .agg(F.count("*").alias("files_merged"), F.min("cause").alias("cause"))
        )
        row_counts = self.rows.groupBy("batch_id").agg(
            F.count("*").alias("rows_merged")
        )
        cause = F.coalesce(
            "cause",
            F.when(F.col("rows_merged") == 0, "the books have no rows"),
            F.when(F.col("sheets") == 0, "no book has an item column"),
        )
        succeeded = F.col("cause").isNull()
        name = F.concat(F.lit("batch_"), F.col("batch_id"))
        return (
            self._with_sheet_totals(batch_summary.join(row_counts, "batch_id", "left"))
            .fillna(0, ["rows_merged"])
            .withColumn("cause", cause)
            .withColumn("status", F.when(succeeded, "success").otherwise("failed"))
            .withColumn(
                "output_file",
                F.when(succeeded, naming.output_file(name, self.options.output_name)),
            )
        )

    def tables(self, status: DataFrame) -> dict[str, DataFrame]:
        """Return the tables to write to the merge store for the batches in `status`."""
        return {
            "orders": self.orders(),
            "sheets": self.sheets,
            "rejects": self.rejects(),
            "status": status,
        }

    def _placed(self) -> DataFrame:
        return batches.assign_batch_sheets(self.rows, self.sheets)

    def _with_sheet_totals(self, batch_summary: DataFrame) -> DataFrame:
        is_kept = F.col("kept")
        sheet_totals = self.sheets.groupBy("batch_id").agg(
            F.count_if(is_kept).alias("sheets"),
            F.sum(F.when(is_kept, F.col("row_count"))).alias("exported_rows"),
            F.sort_array(F.collect_list(F.when(~is_kept, F.col("sheet_name")))).alias(
                "removed"
            ),
        )
        return (
            batch_summary.join(sheet_totals, "batch_id", "left")
            .fillna(0, ["sheets", "exported_rows"])
            .withColumn(
                "removed_sheets", F.coalesce("removed", F.array().cast("array<string>"))
            )
            .drop("removed")
        )


def open_merge_store(spark: SparkSession, path: str) -> Store:
    """Open the merge store: `orders`, `sheets`, `rejects` and one `status` row per batch."""
    return Store(spark, path, "status", ["batch_id"])


def require_books(content: DataFrame, uploads: DataFrame) -> None:
    """Raise if either input is empty or `uploads` lacks the columns that map books to batches."""
    require_columns(uploads=(uploads, batches.UPLOAD_COLUMNS))
    if content.isEmpty() or uploads.isEmpty():
        raise NoBooksError("there are no books to merge")


def merge_batches(
    grid: DataFrame, uploads: DataFrame, output: str, options: Options
) -> Store:
    """Merge the books of each upload batch and write the result to `output`.

    A batch that cannot be merged is reported as failed and does not block other batches.
    """
    require_books(grid, uploads)
    store = open_merge_store(grid.sparkSession, output)
    with staging_scope(store.spark):
        merge = Merge.of(grid, uploads, options)
        store.write(
            merge.tables(merge.batch_status(semi_join(uploads, grid, ["book_id"])))
        )
    return store
