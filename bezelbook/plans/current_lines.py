"""A persisted table of current order lines, where a re-uploaded book replaces its prior version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.operators.joins import lookup, range_pruned_semi_join
from bezelbook.operators.lines import build_order_lines
from bezelbook.operators.versions import get_book_versions, detect_version_changes
from bezelbook.sinks.store import Store
from bezelbook.staging import stage, staging_scope

LINE_VALUES = (
    "work_order_id",
    "wo_srl",
    "item_id",
    "ext_item_id",
    "target_date",
    "dia_wt",
    "dia_pcs",
)


def open_line_store(spark: SparkSession, path: str) -> Store:
    """Open the line store: all loaded versions in `books`, and the current versions' `lines`."""
    return Store(spark, path, "books", ["book_id"])


def upsert_books(
    store: Store,
    uploads: DataFrame,
    rows: DataFrame,
    profile: ClientProfile = DEFAULT_PROFILE,
) -> None:
    """Upsert the uploaded books. Loads are idempotent and order-independent.

    Only books that become current are cleaned. A superseded book is rewritten without lines,
    which deletes them in the same commit.
    """
    with staging_scope(store.spark):
        changes = stage(
            detect_version_changes(
                stage(get_book_versions(uploads, rows)), store.read_if_any()
            )
        )
        current_rows = range_pruned_semi_join(rows, changes.filter("is_current"))
        lines = build_order_lines(current_rows, profile, optional_cells=False)
        store.write(
            {"books": changes, "lines": lines.select("book_id", "row_no", *LINE_VALUES)}
        )


def read_current_lines(store: Store) -> DataFrame:
    """Read the current lines, with their `file_name` and its number of `versions`."""
    current_books = (
        store.read("books")
        .groupBy("file_name")
        .agg(
            F.max_by("book_id", "is_current").alias("book_id"),
            F.count("*").alias("versions"),
        )
    )
    lines = lookup(store.read("lines"), current_books, ["book_id"], "inner")
    return lines.select("file_name", "book_id", "row_no", "versions", *LINE_VALUES)
