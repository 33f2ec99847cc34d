"""Type validation for order rows. The conversion silently treats invalid numbers as missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.functions.dates import to_day
from bezelbook.functions.numbers import to_number
from bezelbook.operators.columns import require_columns
from bezelbook.operators.footers import deduplicate_body_rows
from bezelbook.session import default_settings
from bezelbook.sinks.store import Store

NUMERIC_COLUMNS = (
    "qty",
    "net_qty",
    "pure_qty",
    "qty_1",
    "pds_cw_qty",
    "min_wt",
    "max_wt",
)
COUNT_COLUMNS = ("qty", "pds_cw_qty")
DIAMOND_COLUMNS = ("qty_1", "pds_cw_qty")
DATE_COLUMNS = ("trans_date", "target_date")
TYPED_COLUMNS = (*NUMERIC_COLUMNS, *DATE_COLUMNS)
VALIDATED_COLUMNS = (*TYPED_COLUMNS, "item_id_stone")

_WRITE_SETTINGS = {
    # Keep a writer open for both output partitions in each task to avoid sorting by partition.
    # Spark falls back to sorting once this limit is reached, so set it one higher.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # Whole-stage codegen fuses the checks with the join into a method too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def validate_and_store_rows(
    rows: DataFrame, output_path: str, profile: ClientProfile = DEFAULT_PROFILE
) -> Store:
    """Store deduplicated body rows, casting valid rows and quarantining invalid ones unchanged.

    Both tables are partitions of a single write, so each row ends up in exactly one of them.
    Casting happens after deduplication so that the sort only carries the source columns.
    """
    require_columns(order_rows=(rows, ("book_id", "row_no", *VALIDATED_COLUMNS)))
    typed_values = F.struct(
        *[to_number(F.col(name)).alias(name) for name in NUMERIC_COLUMNS],
        *[to_day(F.col(name)).alias(name) for name in DATE_COLUMNS],
    )
    is_valid = F.coalesce(
        *[_cell_error(name, profile) for name in VALIDATED_COLUMNS]
    ).isNull()
    raw_cols = {
        name: F.when(F.col("table") == "quarantine", F.col(name))
        for name in TYPED_COLUMNS
    }
    validated_rows = (
        deduplicate_body_rows(rows, rows, profile.footer_rows)
        .withColumn("typed", typed_values)
        .withColumn("table", F.when(is_valid, "accepted").otherwise("quarantine"))
        .withColumns(raw_cols)
    )
    store = Store(
        rows.sparkSession, output_path, "books", ["book_id"], {"rows": ["table"]}
    )
    with default_settings(store.spark, _WRITE_SETTINGS):
        store.write(
            {"books": rows.select("book_id").distinct(), "rows": validated_rows}
        )
    return store


def read_accepted_rows(store: Store) -> DataFrame:
    """Read the valid rows, with raw strings replaced by parsed decimals and dates."""
    typed_cols = {name: F.col("typed")[name] for name in TYPED_COLUMNS}
    return _read_table(store, "accepted").withColumns(typed_cols).drop("typed")


def read_quarantined_rows(store: Store) -> DataFrame:
    """Read the rows that failed validation, with their original values."""
    return _read_table(store, "quarantine").drop("typed")


def find_invalid_cells(
    store: Store, profile: ClientProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one row per invalid cell in quarantine, with its error code in `problem`."""
    results = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("cell_value"),
            _cell_error(name, profile).alias("problem"),
        )
        for name in VALIDATED_COLUMNS
    ]
    cells = _read_table(store, "quarantine").select(
        "book_id", "row_no", F.inline(F.array(*results))
    )
    return cells.filter(F.col("problem").isNotNull())


def _read_table(store: Store, table_name: str) -> DataFrame:
    return (
        store.read("rows").filter(F.col("table") == table_name).drop("table", "run_no")
    )


def _cell_error(col_name: str, profile: ClientProfile) -> Column:
    """Return the cell's first validation error, or null if it is valid."""
    cell = F.col(col_name)
    diamond_code = profile.diamond_stone
    if col_name == "item_id_stone":
        return F.when(
            (cell != diamond_code) & (F.upper(F.trim(cell)) == diamond_code),
            "misspelled",
        )
    parsed = F.col("typed")[col_name]
    parse_failed = cell.isNotNull() & parsed.isNull()
    if col_name in DATE_COLUMNS:
        return F.when(parse_failed, "not_a_date")
    error = F.when(parse_failed, "not_a_number").when(parsed < 0, "negative")
    if col_name in COUNT_COLUMNS:
        error = error.when(parsed != F.floor(parsed), "fractional")
    if col_name in DIAMOND_COLUMNS:
        error = error.when(
            cell.isNull() & (F.col("item_id_stone") == diamond_code), "missing"
        )
    return error
