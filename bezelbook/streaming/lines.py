"""Incrementally update order lines and their diamond totals as stone rows arrive out of order.

A book's footer is its last rows, which a stream can never identify with certainty. However, a row
that arrives with enough rows after it cannot be in the footer, so it is added to its serial's
running totals. The few remaining footer candidates are stored separately, and are counted once
they are no longer among the book's last rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.functions.numbers import CELL_TOTAL, round_weight, to_number, sum_or_zero
from bezelbook.operators.footers import ROW_KEY
from bezelbook.operators.joins import unmatched
from bezelbook.operators.lines import SERIAL_KEY
from bezelbook.operators.ordering import top_rows
from bezelbook.sinks.store import Store
from bezelbook.streaming.deliveries import deduplicate_deliveries
from bezelbook.streaming.runner import run_stream

_FIRST_ROW_COLUMNS = ["row_no", "item_id", "ext_item_id"]
_DIAMOND_CELLS = {"carats": "qty_1", "stones": "pds_cw_qty"}


def live_line_store(spark: SparkSession, folder: str) -> Store:
    """Return the `serials` store: first row and totals per serial and candidate `footer_row`."""
    return Store(spark, folder, "serials", [*SERIAL_KEY, "footer_row"])


def track_live_lines(
    rows: DataFrame,
    store: Store,
    profile: ClientProfile = DEFAULT_PROFILE,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the store from a stream of order rows. Only changed serials are written."""
    is_diamond = (F.col("item_id_stone") == profile.diamond_stone) & F.col(
        "wo_srl"
    ).isNotNull()
    cells = [
        F.when(is_diamond, F.col(cell)).alias(name)
        for name, cell in _DIAMOND_CELLS.items()
    ]
    footer_row = F.when(F.col("rows_after") < profile.footer_rows, F.col("row_no"))
    serials_df = (
        deduplicate_deliveries(rows.select(*SERIAL_KEY, *_FIRST_ROW_COLUMNS, *cells))
        .withColumns({name: to_number(F.col(name)) for name in _DIAMOND_CELLS})
        .transform(_aggregate_rows, *SERIAL_KEY, footer_row.alias("footer_row"))
    )
    return run_stream(serials_df, store, interval=interval)


def read_live_lines(
    store: Store, profile: ClientProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the current order lines. A serial drops out if an earlier row with no item arrives."""
    stored_df = store.read()
    candidates_df = stored_df.filter(F.col("footer_row").isNotNull())
    footers_df = top_rows(
        candidates_df, ["book_id"], [F.desc("footer_row")], profile.footer_rows
    )
    serials_df = _aggregate_rows(unmatched(stored_df, footers_df, ROW_KEY), *SERIAL_KEY)
    return serials_df.filter(F.col("item_id").isNotNull()).select(
        *ROW_KEY,
        "wo_srl",
        "item_id",
        "ext_item_id",
        round_weight(F.col("carats")).alias("dia_wt"),
        round_weight(F.col("stones")).alias("dia_pcs"),
    )


def _aggregate_rows(rows: DataFrame, *keys: Column | str) -> DataFrame:
    totals = [sum_or_zero(name).cast(CELL_TOTAL).alias(name) for name in _DIAMOND_CELLS]
    agg_df = rows.groupBy(*keys).agg(
        F.min(F.struct(*_FIRST_ROW_COLUMNS)).alias("first"), *totals
    )
    return agg_df.select("*", "first.*").drop("first")
