"""Aggregation of stone-level rows into order lines.

An order workbook has one row per line and stone type. All rows of a line share its serial number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.functions.dates import format_date, to_day
from bezelbook.functions.numbers import zero_if_null, round_weight, to_number
from bezelbook.operators.columns import ensure_columns, present_columns, require_columns
from bezelbook.operators.footers import (
    ROW_KEY,
    find_body_ends,
    count_body_rows,
    deduplicate_excluding_footers,
    get_footer_keys,
    within_body,
)
from bezelbook.operators.ordering import get_first_rows
from bezelbook.schemas import (
    ORDER_HEADERS,
    OWN_ENTRY_HEADERS,
    PIECE_COUNTS,
    REQUIRED_ORDER_CELLS,
)
from bezelbook.staging import stage

SERIAL_KEY = ["book_id", "wo_srl"]
REQUIRED_COLUMNS = (*ROW_KEY, *REQUIRED_ORDER_CELLS)

# Line-level columns. The optional ones are set to null in workbooks where they are sparse.
OPTIONAL_CELLS = ("indent_name", "special_remarks", "min_wt", "max_wt", "sku_number")
LINE_CELLS = (
    "work_order_id",
    "wo_srl",
    "trans_date",
    "item_id",
    "ext_item_id",
    "article_code",
    "sub_product_code",
    "qty",
    "net_qty",
    "pure_qty",
    "target_date",
)


def build_order_lines(
    rows: DataFrame,
    profile: ClientProfile = DEFAULT_PROFILE,
    optional_cells: bool = True,
    books: DataFrame | None = None,
) -> DataFrame:
    """Build one row per order line from its serial's first row, adding `dia_wt` and `dia_pcs`.

    Rows are deduplicated and footers are removed. A serial whose first row has no item is dropped.
    Rows with a null serial form one line per workbook, with zero diamond totals. If `books` is
    given (one row per workbook), only those workbooks' lines are returned, with its other columns.

    Optional columns, and any order-entry columns supplied by the workbook, are used only where
    the workbook's fill rate is high enough; otherwise they default to null, or 1 for piece counts.
    Fill rates and footers are computed in one pass and staged. Only the first rows are shuffled
    with all their columns. The totals come from a scan of a few columns, which the optimizer
    prunes if they are not selected.
    """
    require_columns(order_rows=(rows, REQUIRED_COLUMNS))
    rows = ensure_columns(rows, ORDER_HEADERS)
    output_columns = present_columns(rows, [*ROW_KEY, "received_at", *LINE_CELLS])
    if optional_cells:
        optional_columns = present_columns(rows, [*OPTIONAL_CELLS, *OWN_ENTRY_HEADERS])
        body_ends = stage(_profile_books(rows, optional_columns, profile))
        footers = body_ends.select("book_id", F.explode("footer").alias("row_no"))
        output_columns += [_column_or_default(name) for name in optional_columns]
    else:
        body_ends = find_body_ends(rows, profile.footer_rows)
        footers = get_footer_keys(rows, profile.footer_rows)
    if books is not None:
        body_ends = body_ends.join(books, "book_id")
        output_columns += books.drop("book_id").columns

    # Use a sort-merge join: both sides are already partitioned by serial, and the first rows are
    # also sorted by it.
    totals = _aggregate_diamond_totals(rows, footers, profile).hint("merge")
    return within_body(
        get_first_serial_rows(rows).join(totals, SERIAL_KEY, "left"), body_ends
    ).select(
        *output_columns,
        round_weight(zero_if_null("carats")).alias("dia_wt"),
        round_weight(zero_if_null("stones")).alias("dia_pcs"),
    )


def get_first_serial_rows(rows: DataFrame) -> DataFrame:
    """Return the first row of each serial, dropping it if its `item_id` is null."""
    return get_first_rows(rows, SERIAL_KEY, ["row_no"]).filter(
        F.col("item_id").isNotNull()
    )


def production_due_date(target_date: Column, profile: ClientProfile) -> Column:
    """Return the target date minus the production lead time, or null if it cannot be parsed."""
    return F.date_sub(to_day(target_date), profile.production_lead_days)


def with_delivery_dates(
    lines: DataFrame, profile: ClientProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Add `expected_delivery_date` and `production_delivery_date`, formatted for order entry."""
    delivery_day = F.col("delivery_day")
    formatted_dates = {
        "expected_delivery_date": format_date(delivery_day),
        "production_delivery_date": format_date(
            F.date_sub(delivery_day, profile.production_lead_days)
        ),
    }
    parsed = lines.withColumn("delivery_day", to_day(F.col("target_date")))
    return parsed.withColumns(formatted_dates).drop("delivery_day")


def _aggregate_diamond_totals(
    rows: DataFrame, footers: DataFrame, profile: ClientProfile
) -> DataFrame:
    diamonds = rows.filter(F.col("item_id_stone") == profile.diamond_stone).select(
        *SERIAL_KEY,
        "row_no",
        to_number(F.col("qty_1")).alias("carats"),
        to_number(F.col("pds_cw_qty")).alias("stones"),
    )
    return (
        deduplicate_excluding_footers(diamonds, footers)
        .groupBy(*SERIAL_KEY)
        .agg(F.sum("carats").alias("carats"), F.sum("stones").alias("stones"))
    )


def _profile_books(
    rows: DataFrame, optional_columns: list[str], profile: ClientProfile
) -> DataFrame:
    """Return each workbook's `body_end` and `footer`, and flag its non-sparse optional columns."""
    not_null_checks = {name: F.col(name).isNotNull() for name in optional_columns}
    counts = count_body_rows(rows, profile.footer_rows, not_null_checks)
    threshold = F.col("rows") * profile.sparse_percent
    populated_flags = [
        (F.col(name) * 100 > threshold).alias(f"has_{name}")
        for name in optional_columns
    ]
    return counts.select("book_id", "body_end", "footer", *populated_flags)


def _column_or_default(name: str) -> Column:
    default = "1" if name in PIECE_COUNTS else None
    return F.when(F.col(f"has_{name}"), F.col(name)).otherwise(default).alias(name)
