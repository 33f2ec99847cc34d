"""Data quality audits of the order books."""

from pyspark.sql import DataFrame, SparkSession

from bezelbook.audits import books, cells, orders, rows
from bezelbook.operators.units import build_order_units
from bezelbook.operators.versions import get_book_versions
from bezelbook.queries.inputs import Inputs
from bezelbook.staging import create_output_folder


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column layouts of incoming books with their frequency and missing columns."""
    return rows.summarize_layouts(Inputs(spark, data_dir)["sheet_rows"])


def column_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness per book, flagging columns as empty or too sparse to keep."""
    return rows.measure_column_completeness(Inputs(spark, data_dir)["order_rows"])


def reconcile_book_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input row counts per book: duplicate, footer, collapsed, lost or order line."""
    return rows.reconcile_row_counts(Inputs(spark, data_dir)["order_rows"])


def lost_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders dropped by cleaning: in a footer, or in a serial whose first row has no order."""
    return rows.find_dropped_orders(Inputs(spark, data_dir)["order_rows"])


def piece_count_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current lines that order several pieces but are exported with a quantity of one."""
    return orders.find_unexported_pieces(Inputs(spark, data_dir).current_lines())


def line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serials with conflicting stone rows, where keeping the first row loses information."""
    return rows.find_conflicting_serials(Inputs(spark, data_dir)["order_rows"])


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the order rows into typed and quarantined rows, and return the invalid cells."""
    order_rows = Inputs(spark, data_dir)["order_rows"]
    store = cells.validate_and_store_rows(
        order_rows, create_output_folder(spark, "quarantine")
    )
    return cells.find_invalid_cells(store)


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metal, quality and size codes in orders that are missing from the lookup tables."""
    return orders.find_missing_codes(Inputs(spark, data_dir).lines())


def validation_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unit validation failures and reasons by month and order desk, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return orders.build_validation_scorecard(
        inputs.validated_units(), inputs["uploads"]
    )


def suggest_style_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid design numbers, each with the closest matching code in the master."""
    inputs = Inputs(spark, data_dir)
    return orders.style_corrections(inputs.units(), inputs["style_master"])


def check_set_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each set's diamond totals with the sum of its components."""
    inputs = Inputs(spark, data_dir)
    return orders.reconcile_set_totals(
        build_order_units(inputs.lines()), inputs["style_master"]
    )


def diamond_weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose diamond weight is an outlier among orders for the same style."""
    return orders.find_weight_outliers(Inputs(spark, data_dir).lines())


def duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books with duplicate content, regardless of file name."""
    return books.find_duplicate_books(Inputs(spark, data_dir)["order_rows"])


def near_duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of books that order nearly the same items."""
    return books.find_similar_books(Inputs(spark, data_dir).lines())


def book_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the additions, removals and changes in each re-sent book since its previous version."""
    inputs = Inputs(spark, data_dir)
    versions = get_book_versions(inputs["uploads"], inputs["order_rows"])
    return books.diff_revisions(inputs.lines(), versions)


def double_booked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that appear in more than one current book and would be manufactured twice."""
    return books.find_double_bookings(Inputs(spark, data_dir).current_lines())
