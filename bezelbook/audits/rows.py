"""Audits of the rows and column layouts of incoming order books."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.functions.text import false_if_null
from bezelbook.operators.footers import (
    ROW_KEY,
    find_body_ends,
    count_body_rows,
    get_last_rows,
    within_body,
)
from bezelbook.operators.grids import order_sheets
from bezelbook.operators.joins import lookup, semi_join
from bezelbook.operators.lines import SERIAL_KEY
from bezelbook.schemas import ORDER_HEADERS, REQUIRED_ORDER_CELLS
from bezelbook.staging import stage

FULL_ITEM_CODE_LENGTH = 18

# Columns that should have the same value in all stone rows of an order line.
LINE_KEY_COLUMNS = (
    "work_order_id",
    "item_id",
    "ext_item_id",
    "article_code",
    "target_date",
)


def measure_column_completeness(
    rows: DataFrame, profile: ClientProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Count non-null body cells per book and column; label each 'empty', 'sparse' or 'kept'."""
    not_null_flags = {name: F.isnotnull(name) for name in ORDER_HEADERS}
    counts = count_body_rows(rows, profile.footer_rows, not_null_flags)
    counts = counts.withColumnRenamed("rows", "total_rows")
    non_null_count = F.col("filled_rows")
    status = (
        F.when(non_null_count == 0, "empty")
        .when(
            non_null_count * 100 <= F.col("total_rows") * profile.sparse_percent,
            "sparse",
        )
        .otherwise("kept")
    )
    return counts.unpivot(
        ["book_id", "total_rows"], list(ORDER_HEADERS), "column_name", "filled_rows"
    ).select(
        "book_id", "column_name", "total_rows", "filled_rows", status.alias("verdict")
    )


def reconcile_row_counts(
    rows: DataFrame, profile: ClientProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Break down each book's input row count by cleaning outcome, accounting for every row.

    A footer row with a full item code is suspect: the book may have had a shorter footer.
    """
    row_counts = rows.groupBy(*ROW_KEY).agg(
        F.count("*").alias("count"),
        F.first("wo_srl").alias("wo_srl"),
        F.first(F.length("item_id")).alias("item_length"),
    )
    in_body = F.col("place").isNull()
    serial_counts = (
        row_counts.join(get_last_rows(rows, profile.footer_rows), ROW_KEY, "left")
        .groupBy(*SERIAL_KEY)
        .agg(
            F.sum("count").alias("delivered"),
            F.count_if(in_body).alias("body"),
            F.count_if(~in_body).alias("footer"),
            F.count_if(
                ~in_body & (F.col("item_length") >= FULL_ITEM_CODE_LENGTH)
            ).alias("suspect"),
            F.min_by("item_length", "row_no").isNotNull().alias("has_item"),
        )
    )
    body_count = F.col("body")
    return serial_counts.groupBy("book_id").agg(
        F.sum("delivered").alias("delivered_rows"),
        F.sum(F.col("delivered") - body_count - F.col("footer")).alias("copies"),
        F.sum("footer").alias("footer_rows"),
        F.sum("suspect").alias("suspect_footer_rows"),
        F.sum(F.greatest(body_count - 1, F.lit(0))).alias("collapsed_rows"),
        F.count_if((body_count > 0) & ~F.col("has_item")).alias("lost_lines"),
        F.count_if((body_count > 0) & F.col("has_item")).alias("lines"),
    )


def find_dropped_orders(
    rows: DataFrame, profile: ClientProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Find orders that produce no output line, returning each one's first row and the `reason`.

    An order is identified by a full item code and a nullable serial. It is dropped if it starts in
    the footer, or if the first row of its serial has a null or different item code.
    """
    orders = stage(
        rows.groupBy(*SERIAL_KEY, "item_id").agg(
            F.min("row_no").alias("row_no"),
            F.min_by("ext_item_id", "row_no").alias("ext_item_id"),
        )
    )
    first_items = orders.groupBy("book_id", F.struct("wo_srl").alias("serial")).agg(
        F.min_by("item_id", "row_no").alias("first_item")
    )
    reason = (
        F.when(~false_if_null(F.col("row_no") <= F.col("body_end")), "footer")
        .when(F.col("first_item").isNull(), "no_item_in_first_row")
        .when(F.col("first_item") != F.col("item_id"), "serial_taken")
    )
    return (
        orders.filter(F.length("item_id") >= FULL_ITEM_CODE_LENGTH)
        .withColumn("serial", F.struct("wo_srl"))
        .transform(lookup, first_items, ["book_id", "serial"])
        .transform(lookup, find_body_ends(rows, profile.footer_rows), ["book_id"])
        .select(*ROW_KEY, "wo_srl", "item_id", "ext_item_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def find_conflicting_serials(
    rows: DataFrame, profile: ClientProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Find conflicts per serial and column, with the retained and first conflicting values."""
    variants = (
        rows.filter(F.col("wo_srl").isNotNull())
        .groupBy(*SERIAL_KEY, *LINE_KEY_COLUMNS)
        .agg(F.min("row_no").alias("row_no"))
        .transform(within_body, find_body_ends(rows, profile.footer_rows))
    )
    # Most serials have a single variant, so only unpivot those with more than one.
    variant_counts = variants.groupBy(*SERIAL_KEY).agg(
        F.count("row_no").alias("variants")
    )
    field_key = [*SERIAL_KEY, "column_name"]
    value = F.col("value")
    values = stage(
        semi_join(variants, variant_counts.filter(F.col("variants") > 1), SERIAL_KEY)
        .unpivot(
            [*SERIAL_KEY, "row_no"], list(LINE_KEY_COLUMNS), "column_name", "value"
        )
        .groupBy(*field_key, value)
        .agg(F.min("row_no").alias("row_no"))
    )
    summary = values.groupBy(*field_key).agg(
        F.count(value).alias("distinct_values"),
        F.min_by(value, "row_no").alias("kept_value"),
    )
    return (
        lookup(values, summary.filter(F.col("distinct_values") > 1), field_key, "inner")
        .filter(value.isNotNull() & ~value.eqNullSafe(F.col("kept_value")))
        .groupBy(*summary.columns)
        .agg(
            F.min("row_no").alias("conflict_row_no"),
            F.min_by(value, "row_no").alias("conflict_value"),
        )
    )


def summarize_layouts(grid: DataFrame) -> DataFrame:
    """Return one row per distinct header sequence, with any missing required columns."""
    headers = F.filter("names", lambda name: name != "")
    layouts = (
        order_sheets(grid)
        .groupBy(F.concat_ws("\n", headers).alias("layout"))
        .agg(F.count("*").alias("books"), F.min("book_id").alias("first_book_id"))
    )
    names = F.array_remove(F.split("layout", "\n"), "")
    required_headers = [
        ORDER_HEADERS[name] for name in (*REQUIRED_ORDER_CELLS, "target_date")
    ]
    return layouts.withColumns(
        {
            "column_count": F.size(names),
            "missing": F.array_except(F.lit(required_headers), names),
        }
    )
