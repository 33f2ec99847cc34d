"""Refresh a stored conversion after the style master has changed."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.errors import NoOutputError
from bezelbook.functions.numbers import zero_if_null
from bezelbook.functions.text import null_if_empty
from bezelbook.operators.joins import semi_join
from bezelbook.operators.sheets import assign_sheets
from bezelbook.operators.units import UNIT_KEY, certificate_instruction
from bezelbook.plans.conversion import (
    BOOK_COUNTS,
    MASTER_COLUMNS,
    Conversion,
    validate_units,
)
from bezelbook.plans.options import Masters, Options
from bezelbook.sinks.store import Run, Store
from bezelbook.sinks.tables import write_table
from bezelbook.staging import stage, staging_scope


def refresh_books(
    store: Store, master: DataFrame, output: str, options: Options
) -> DataFrame:
    """Revalidate a `refreshable` conversion against a new master and overwrite changed books.

    The changed lines are written to the new folder `output` and returned. The `change` column is
    'raised', 'cleared' or 'revised' if the error changed, or 'reworded' if only an instruction did.
    Style and sheet assignments are preserved, and unaffected books are not rewritten. If nothing
    changes, the store is not modified.
    """
    if "units" not in store.tables():
        raise NoOutputError(f"{store.root} holds no refreshable conversion")
    run = store.begin()
    stored_units, sheets = (
        store.read(table).drop("run_no") for table in ("units", "sheets")
    )
    options = replace(
        options, computed_remarks="remarks" in stored_units.columns, refreshable=True
    )
    with staging_scope(store.spark):
        revalidated = stage(_revalidate_units(stored_units, master, options))
        changed = assign_sheets(
            revalidated.filter(F.col("change").isNotNull()), sheets
        ).select(
            *UNIT_KEY,
            "sheet_no",
            "sheet_name",
            null_if_empty(F.col("style_code")).alias("style_code"),
            certificate_instruction().alias("customer_production_instruction"),
            "change",
            "old_error",
            "error",
        )
        # Write the change log first, so the store never contains an unreported change.
        changes = write_table(changed, output)
        if not changes.isEmpty():
            _replace_books(
                store, run, revalidated.select(*stored_units.columns), changes, options
            )
    return changes


def _replace_books(
    store: Store, run: Run, units: DataFrame, changes: DataFrame, options: Options
) -> None:
    """Overwrite the changed books, given the revalidated units of all books.

    Orders are built only for the sheets passed to `Conversion`. Rejects are reused because they
    do not depend on the master.
    """
    books = stage(changes.select("book_id").distinct())
    sheets, rejects, status = (
        semi_join(store.read(table).drop("run_no"), books, ["book_id"])
        for table in ("sheets", "rejects", "status")
    )
    conversion = Conversion(units, stage(_recount_errors(sheets, changes)), options)
    tables = conversion.tables(conversion.tally(status.drop(*BOOK_COUNTS)))
    store.write(
        {**tables, "rejects": rejects, "units": semi_join(units, books, ["book_id"])},
        run,
    )


def _revalidate_units(
    units: DataFrame, master: DataFrame, options: Options
) -> DataFrame:
    """Validate units against the new master, adding `old_error` and a nullable `change`."""
    error = F.col("error")
    old_error = F.col("old_error")
    # Short-circuit so the long instruction is only built for the few units whose category changed.
    same_wording = F.col("category").eqNullSafe(F.col("old_category")) | (
        certificate_instruction().eqNullSafe(certificate_instruction("old_category"))
    )
    if options.computed_remarks:
        same_wording &= F.col("remarks").eqNullSafe(F.col("old_remarks"))
    change_type = (
        F.when(error.eqNullSafe(old_error), F.when(~same_wording, "reworded"))
        .when(old_error.isNull(), "raised")
        .when(error.isNull(), "cleared")
        .otherwise("revised")
    )
    old_units = units.withColumnsRenamed(
        {name: f"old_{name}" for name in MASTER_COLUMNS}
    )
    validated = validate_units(old_units, Masters(master), options)
    return validated.select(*units.columns, "old_error", change_type.alias("change"))


def _recount_errors(sheets: DataFrame, changes: DataFrame) -> DataFrame:
    keys = ["book_id", "sheet_no"]
    deltas = changes.groupBy(*keys).agg(
        (F.count("error") - F.count("old_error")).alias("gain")
    )
    error_count = F.col("error_rows") + zero_if_null("gain")
    return (
        sheets.join(deltas, keys, "left")
        .withColumn("error_rows", error_count)
        .drop("gain")
    )
