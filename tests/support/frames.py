"""Factories for the small DataFrames used in example-based tests."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bezelbook.schemas import STREAM_SCHEMAS

RING = "80000000001A600RBC"
PLATINUM_RING_ITEM_ID = "P0000000001A600RBC"
FOOTER = [{"wo_srl": "Total", "item_id": None, "item_id_stone": None}] * 4
GRID_SCHEMA = "book_id bigint, sheet_seq int, sheet_name string, row_no bigint, cells array<string>"

_STONE_ROW = {
    "received_at": datetime(2024, 6, 1, tzinfo=UTC),
    "work_order_id": "WO1",
    "wo_srl": "1",
    "item_id": RING,
    "ext_item_id": "S1",
    "article_code": "RNG",
    "item_id_stone": "DRD-IGI",
    "qty_1": "0.1",
    "pds_cw_qty": "6",
}
_MASTER_ROW = {
    "style_code": "S1",
    "main_group": "RING",
    "diamond_wt": Decimal("0.1"),
    "diamond_pcs": 6,
}
_MASTER_SCHEMA = (
    "master_pos bigint, style_code string, sku_no string, party_name string, main_group string, "
    "sub_group string, diamond_wt decimal(18,4), diamond_pcs bigint, gross_wt decimal(18,4)"
)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Omitted keys default to null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate_rule(
    spark: SparkSession, rule: Callable[..., Column], *columns: Sequence
) -> list:
    """Apply the rule to columns of string values and return the results in input order."""
    names = [f"text_{index}" for index in range(len(columns))]
    df = make_df(spark, ", ".join(f"{name} string" for name in names), zip(*columns))
    return [value for (value,) in df.select(rule(*map(F.col, names))).collect()]


def order_rows(
    spark: SparkSession, books: Mapping[int, Sequence[Mapping]]
) -> DataFrame:
    """Create order rows from overrides of a default ring with 6 diamonds totalling 0.1 carat."""
    rows = [
        {"book_id": book_id, "row_no": row_no, **_STONE_ROW, **overrides}
        for book_id, book in books.items()
        for row_no, overrides in enumerate(book, 1)
    ]
    return make_df(spark, STREAM_SCHEMAS["order_rows"], rows)


def make_book_rows(*lines: Mapping) -> list[Mapping]:
    """Give each line a default serial number and append the footer rows."""
    return [
        {"wo_srl": str(serial), **line} for serial, line in enumerate(lines, 1)
    ] + FOOTER


def style_master(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a style master from row overrides. Defaults match the ring in `order_rows`."""
    rows = [
        {"master_pos": index, **_MASTER_ROW, **row}
        for index, row in enumerate(overrides)
    ]
    return make_df(spark, _MASTER_SCHEMA, rows)


def design_xref(
    spark: SparkSession, *entries: tuple[str | None, str | None]
) -> DataFrame:
    schema = "xref_pos bigint, client_design_code string, house_design_code string"
    return make_df(
        spark, schema, [(index, *entry) for index, entry in enumerate(entries)]
    )


def make_grid(
    spark: SparkSession, books: Mapping[int, Sequence[Sequence[list]]]
) -> DataFrame:
    """Create a cell grid from books given as lists of sheets, each a list of rows of cells."""
    rows = [
        (book_id, sheet_seq, f"Tab {sheet_seq}", row_no, cells)
        for book_id, sheets in books.items()
        for sheet_seq, sheet in enumerate(sheets, 1)
        for row_no, cells in enumerate(sheet, 1)
    ]
    return make_df(spark, GRID_SCHEMA, rows)
