"""Conversion of order books into order-entry sheets. Each book is processed independently."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.functions import item_code, naming
from bezelbook.functions.dates import format_date, to_day
from bezelbook.layouts import ORDER_ENTRY, job_work_layout
from bezelbook.operators.columns import ensure_columns, present_columns, require_columns
from bezelbook.operators.entries import build_unit_entries
from bezelbook.operators.joins import range_pruned_semi_join, unmatched
from bezelbook.operators.lines import (
    OPTIONAL_CELLS,
    REQUIRED_COLUMNS,
    build_order_lines,
)
from bezelbook.operators.masters import MasterDatabase
from bezelbook.operators.sheets import assign_sheets, plan_sheets, get_rejected_units
from bezelbook.operators.units import UNIT_KEY, build_order_units, workshop_remark
from bezelbook.operators.validation import enrich_from_masters
from bezelbook.plans.options import Masters, Options
from bezelbook.schemas import OWN_ENTRY_HEADERS
from bezelbook.sinks.store import Store
from bezelbook.staging import stage, staging_scope

ORDER_PARTITION_COLUMNS = ("merged_set", "alloy", "grade")
BOOK_COUNTS = ("sheets", "exported_rows", "error_rows", "rejected_rows")
DEFAULT_ORDER_TYPE = "Regular Order"
MASTER_COLUMNS = ("category", "error", "remarks")

# All columns needed to derive the conversion outputs. The trailing ones depend on the options.
_UNIT_COLUMNS = (
    *UNIT_KEY,
    "merged_set",
    "wo_srl",
    "item_id",
    "style_code",
    "article_code",
    "sub_product_code",
    "target_date",
    *OPTIONAL_CELLS,
    *MASTER_COLUMNS,
    *OWN_ENTRY_HEADERS,
)


def build_validated_units(
    rows: DataFrame, masters: Masters, options: Options
) -> DataFrame:
    """Build all units and validate them against the masters, adding `remarks` if enabled.

    A book's pass-through entry columns are matched by exact header, such as 'OrderQty'.
    """
    renames = {
        header: name
        for name, header in options.extra_headers.items()
        if header in rows.columns
    }
    rows = ensure_columns(rows.withColumnsRenamed(renames), options.extra_headers)
    units = build_order_units(
        build_order_lines(rows, options.profile), options.split_sets
    )
    return validate_units(units, masters, options)


def validate_units(units: DataFrame, masters: Masters, options: Options) -> DataFrame:
    """Add the `MASTER_COLUMNS` to units. Covers all logic that depends on the masters."""
    validated = enrich_from_masters(
        units, masters.styles, masters.xref, options.profile
    )
    if options.computed_remarks:
        return validated.withColumn("remarks", workshop_remark(options.profile))
    return validated


@dataclass(frozen=True)
class Conversion:
    """The result of a conversion. Units and sheets are staged, so outputs are cheap to derive."""

    units: DataFrame
    sheets: DataFrame
    options: Options

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        masters: Masters,
        options: Options,
        materialize: Callable[[DataFrame], DataFrame] = stage,
    ) -> "Conversion":
        validated = build_validated_units(rows, masters, options)
        dia_cols = ["dia_wt", "dia_pcs"] if options.refreshable else []
        units = materialize(
            validated.select(*present_columns(validated, _UNIT_COLUMNS), *dia_cols)
        )
        return cls(units, stage(plan_sheets(units, options.run_date)), options)

    def placed(self, *extra_cols: str) -> DataFrame:
        """Return the units assigned to a sheet, including the sheet's `extra_cols`.

        Units with validation errors are still assigned.
        """
        return assign_sheets(self.units, self.sheets, extra_cols)

    def entries(self, units: DataFrame) -> DataFrame:
        """Add the order-entry fields to units that have been assigned to sheets."""
        return build_unit_entries(
            units, self.options.profile, self.options.computed_remarks
        )

    def orders(self) -> DataFrame:
        """Return the exported units in the order-entry layout, ready for a partitioned write.

        Rebalancing on `ORDER_PARTITION_COLUMNS` produces one file for a small partition and splits
        a large one across many tasks.
        """
        rebalanced = (
            self.placed()
            .withColumn("alloy", F.col("metal"))
            .hint("rebalance", *ORDER_PARTITION_COLUMNS)
            .sortWithinPartitions(*ORDER_PARTITION_COLUMNS, *UNIT_KEY)
        )
        metadata_cols = [*UNIT_KEY, *ORDER_PARTITION_COLUMNS, "sheet_no", "sheet_name"]
        return ORDER_ENTRY.apply(self.entries(rebalanced), metadata_cols)

    def tally(self, books: DataFrame) -> DataFrame:
        """Add counts of sheets, exported rows, errors and rejects to each book."""
        export_counts = self.sheets.groupBy("book_id").agg(
            F.count("*").alias("sheets"),
            F.sum("row_count").alias("exported_rows"),
            F.sum("error_rows").alias("error_rows"),
        )
        unit_counts = self.units.groupBy("book_id").agg(F.count("*").alias("units"))
        return (
            books.join(export_counts, "book_id", "left")
            .join(unit_counts, "book_id", "left")
            .fillna(0, ["sheets", "exported_rows", "error_rows", "units"])
            .withColumn("rejected_rows", F.col("units") - F.col("exported_rows"))
            .drop("units")
        )

    def tables(self, status: DataFrame) -> dict[str, DataFrame]:
        """Return the tables to write to the conversion store for the books in `status`."""
        return {
            "orders": self.orders(),
            "sheets": self.sheets,
            "rejects": get_rejected_units(self.units),
            "status": status,
            **({"units": self.units} if self.options.refreshable else {}),
        }


def open_conversion_store(spark: SparkSession, path: str) -> Store:
    """Open the conversion store: `orders`, `sheets`, `rejects` and one `status` row per book."""
    return Store(
        spark, path, "status", ["book_id"], {"orders": ORDER_PARTITION_COLUMNS}
    )


def read_entries(store: Store) -> DataFrame:
    """Read the exported rows from a store, mapping headers back to internal column names."""
    return ORDER_ENTRY.restore(store.read("orders"))


def read_book_counts(store: Store) -> DataFrame:
    """Return each completed book's run number and its stored sheet, row and error counts."""
    counts = (
        store.read("orders")
        .groupBy("book_id")
        .agg(
            F.count_distinct("sheet_no").alias("sheets"),
            F.count("*").alias("exported_rows"),
            F.count("Error").alias("error_rows"),
        )
    )
    books = store.read("status").select("book_id", "run_no")
    return books.join(counts, "book_id", "left").fillna(0)


def with_output_file_names(books: DataFrame, options: Options) -> DataFrame:
    """Add each book's `output_file`, falling back to its id if it has no `file_name`."""
    fallback = F.concat(F.lit("book_"), F.col("book_id"))
    input_name = (
        F.coalesce("file_name", fallback) if "file_name" in books.columns else fallback
    )
    return books.withColumn(
        "output_file", naming.output_file(input_name, options.output_name)
    )


def convert_books(
    rows: DataFrame, output: str, masters: Masters, options: Options
) -> Store:
    """Convert the books and write them to `output`, replacing any existing results for them."""
    require_columns(order_rows=(rows, REQUIRED_COLUMNS))
    store = open_conversion_store(rows.sparkSession, output)
    run, materialize = None, stage
    if options.refreshable:
        run = store.begin()
        materialize = partial(store.write_ahead, run, "units")
    with staging_scope(store.spark):
        conversion = Conversion.of(rows, masters, options, materialize)
        books = with_output_file_names(rows.select("book_id").distinct(), options)
        status = books.withColumns(
            {"status": F.lit("success"), "location": F.lit(output)}
        )
        store.write(conversion.tables(conversion.tally(status)), run, written=["units"])
    return store


def convert_with_database(
    rows: DataFrame,
    output: str,
    database: MasterDatabase,
    xref: DataFrame,
    options: Options,
) -> Store:
    """Run the full conversion, splitting sets and using the manufacturer's master database."""
    require_columns(order_rows=(rows, REQUIRED_COLUMNS))
    with staging_scope(rows.sparkSession):
        masters = Masters.from_database(database, xref, options.profile.name)
        return convert_books(rows, output, masters, replace(options, split_sets=True))


def convert_pending_books(
    rows: DataFrame,
    output: str,
    masters: Masters,
    options: Options,
    received_before: datetime | None = None,
) -> Store:
    """Incrementally convert the books that are not yet in `output`.

    If `received_before` is set, only books with a row received before then are converted.
    Uncommitted output from earlier runs is ignored, so those books are reprocessed.
    """
    require_columns(order_rows=(rows, REQUIRED_COLUMNS))
    store = open_conversion_store(rows.sparkSession, output)
    eligible = (
        rows.filter(F.col("received_at") < received_before) if received_before else rows
    )
    books = eligible.select("book_id").distinct()
    completed = store.read_if_any()
    with staging_scope(store.spark):
        books = stage(
            books if completed is None else unmatched(books, completed, ["book_id"])
        )
        if completed is None or not books.isEmpty():
            convert_books(range_pruned_semi_join(rows, books), output, masters, options)
    return store


def convert_backlog(
    rows: DataFrame,
    output: str,
    masters: Masters,
    options: Options,
    cutoffs: Iterable[datetime],
) -> Store:
    """Backfill pending books in increments, oldest first, committing at each cutoff.

    An interrupted job loses only the increment in progress, and rerunning it resumes from there.
    """
    for cutoff in sorted(cutoffs):
        convert_pending_books(rows, output, masters, options, cutoff)
    return convert_pending_books(rows, output, masters, options)


def build_job_work_orders(
    rows: DataFrame, masters: Masters, options: Options
) -> DataFrame:
    """Return all units in the second client's layout: a flat table with the job work number."""
    client = options.profile.name
    item_id = F.col("item_id")
    units = build_validated_units(rows, masters, options).sortWithinPartitions(
        *UNIT_KEY
    )
    entries = build_unit_entries(
        units, options.profile, options.computed_remarks
    ).withColumns(
        {
            "customer": F.lit(client),
            "order_type": F.lit(DEFAULT_ORDER_TYPE),
            "order_date": format_date(to_day(F.col("trans_date"))),
            "metal": item_code.metal(item_id),
            "purity": item_code.purity(item_id),
        }
    )
    return job_work_layout(client.replace(" ", "")).apply(entries, UNIT_KEY)
