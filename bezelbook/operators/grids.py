"""Finding the order in an untidy workbook.

A grid has one row per sheet row: `book_id`, `sheet_seq`, `row_no` and the text `cells`. Every book
may have its own layout, so columns are located per sheet and never become part of the schema.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.functions import headers
from bezelbook.functions.text import false_if_null, null_if_empty
from bezelbook.operators.columns import require_columns
from bezelbook.operators.joins import lookup
from bezelbook.operators.ordering import get_first_rows
from bezelbook.schemas import ORDER_HEADERS, REQUIRED_ORDER_CELLS
from bezelbook.staging import stage

SHEET_KEY = ["book_id", "sheet_seq"]
GRID_COLUMNS = (*SHEET_KEY, "row_no", "cells")
HEADER_SEARCH_ROWS = 25
MIN_HEADER_SCORE = 3

# A sheet holds an order if one of these columns has a value.
KEY_HEADERS = (
    "Article code",
    "Code",
    "Ext Item Id",
    "Item Id",
    "KT",
    "QUALITY",
    "SKUNo",
    "Sub Product Code",
    "Work Order Id",
)
# The columns of which `order_sheets` tells whether they have any value.
TRACKED_HEADERS = (*KEY_HEADERS, "StoneQuality")


def header_rows(grid: DataFrame) -> DataFrame:
    """Per sheet, the best `score` among its first rows, and that `header_row` if it convinces."""
    require_columns(sheet_rows=(grid, GRID_COLUMNS))
    competes = F.col("row_no") <= HEADER_SEARCH_ROWS
    score = F.when(competes, headers.header_score(F.col("cells"))).otherwise(0)
    best_row = F.min_by("row_no", F.struct(-F.col("score"), "row_no"))
    return (
        grid.withColumn("score", score)
        .groupBy(*SHEET_KEY)
        .agg(
            F.when(F.max("score") >= MIN_HEADER_SCORE, best_row).alias("header_row"),
            F.max("score").alias("score"),
        )
    )


def extract_sheet_headers(grid: DataFrame) -> DataFrame:
    """Per sheet, its `header_row` with the `header` cells and their canonical `names`.

    Where no header is `detected`, row 1 serves as one.
    """
    require_columns(sheet_rows=(grid, GRID_COLUMNS))
    score = F.col("score")
    merit = F.when(score >= MIN_HEADER_SCORE, score).when(F.col("row_no") == 1, 0)
    candidates = (
        grid.filter(F.col("row_no") <= HEADER_SEARCH_ROWS)
        .withColumn("score", headers.header_score(F.col("cells")))
        .withColumn("merit", merit)
    )
    return (
        get_first_rows(candidates, SHEET_KEY, [F.desc_nulls_last("merit"), "row_no"])
        .filter(F.col("merit").isNotNull())
        .withColumn("names", F.transform("cells", headers.canonical_name))
        .withColumn("folded", F.transform("names", lambda name: F.lower(name)))
        .select(
            *SHEET_KEY,
            F.col("row_no").alias("header_row"),
            (F.col("merit") > 0).alias("detected"),
            F.col("cells").alias("header"),
            headers.suffix_duplicate_names(F.col("names"), F.col("folded")).alias(
                "names"
            ),
        )
    )


def extract_header_columns(grid: DataFrame) -> DataFrame:
    """One row per filled header cell, with its `col_no`, `raw_name` and `column_name`."""
    return (
        extract_sheet_headers(grid)
        .select(
            *SHEET_KEY,
            F.posexplode(F.arrays_zip("header", "names")).alias("index", "cell"),
        )
        .select(
            *SHEET_KEY,
            (F.col("index") + 1).alias("col_no"),
            F.col("cell.header").alias("raw_name"),
            F.col("cell.names").alias("column_name"),
        )
        .filter(F.col("raw_name").isNotNull())
    )


def order_sheets(grid: DataFrame) -> DataFrame:
    """Per book, the sheet that holds its order, with `header_row`, `names` and `data_rows`.

    That is the first sheet with a detected header and a value under a key column, which passes
    over covers, summaries and empty templates. Failing that, it is the first sheet, read from
    row 2 and marked as a `fallback`. `filled` lists the watched columns that have a value.
    """
    found = stage(extract_sheet_headers(grid).drop("header"))
    sheets = _profile_sheets(grid, found)
    fallback = ~F.col("qualifies")
    header_row = F.when(fallback, 1).otherwise(F.col("detected_row"))
    filled = F.map_keys(
        F.map_filter("last_rows", lambda _, last_row: last_row > header_row)
    )
    chosen = get_first_rows(
        sheets, ["book_id"], [F.desc("qualifies"), "sheet_seq"]
    ).select(
        *SHEET_KEY,
        header_row.alias("header_row"),
        fallback.alias("fallback"),
        F.when(fallback, F.col("below_first"))
        .otherwise(F.col("below_header"))
        .alias("data_rows"),
        filled.alias("filled"),
    )
    return chosen.join(found.select(*SHEET_KEY, "names"), SHEET_KEY, "left")


def extract_data_rows(grid: DataFrame, sheets: DataFrame) -> DataFrame:
    """The rows below each given sheet's `header_row` that are not blank, with its other columns."""
    return lookup(grid, sheets, SHEET_KEY, "inner").filter(
        (F.col("row_no") > F.col("header_row")) & F.exists("cells", F.isnotnull)
    )


def extract_named_rows(
    grid: DataFrame, sheets: DataFrame, columns: Mapping[str, Column | str]
) -> DataFrame:
    """The data rows of the given sheets, with `columns` mapping result names to header names.

    A column that a sheet lacks is null there, and the leftmost wins a repeated name.
    """
    indexes = [
        headers.column_index(F.col("names"), header) for header in columns.values()
    ]
    # Staged, the sheets have a known size before any cell is shuffled to meet them.
    located = stage(sheets.withColumn("indexes", F.array(*indexes)).drop("names"))
    return _extract_cells(extract_data_rows(grid, located), list(columns))


def extract_row_records(grid: DataFrame, sheets: DataFrame) -> DataFrame:
    """The data rows of the given sheets, each as a `record` that maps column names to cells.

    Unlike `named_rows` this keeps every named column and every filled cell. A column without a
    header has a key such as '[column 7]', and one whose name is taken, 'Qty.1 [column 7]'.
    """

    def by_place(index: Column, name: Column | None = None) -> Column:
        return F.concat_ws(" ", F.lit(name), F.format_string("[column %d]", index + 1))

    def key(name: Column, index: Column) -> Column:
        is_first = headers.column_index(F.col("names"), name) == index
        stands_alone = is_first & ~name.rlike(r"\[column [0-9]+\]\z")
        return F.when(
            name != "", F.when(stands_alone, name).otherwise(by_place(index, name))
        )

    def entry(column: Column, index: Column) -> Column:
        name, cell = column["keys"], column["cells"]
        keyed = F.struct(F.coalesce(name, by_place(index)), cell)
        return F.when(name.isNotNull() | cell.isNotNull(), keyed)

    keys = F.transform(F.coalesce("names", F.array()), key)
    located = stage(sheets.withColumn("keys", keys).drop("names"))
    record = F.map_from_entries(
        F.array_compact(F.transform(F.arrays_zip("keys", "cells"), entry))
    )
    return (
        extract_data_rows(grid, located)
        .withColumn("record", record)
        .drop("cells", "keys")
    )


def resolve_strict_layouts(grid: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Per book whose first tab starts with a row: where the `columns` have their headers in it.

    Headers have to be spelled exactly. `missing` lists the required ones that are not there.
    """
    header = F.col("cells")
    indexes = {
        name: headers.column_index(header, text) for name, text in columns.items()
    }
    # The client's own export calls both the pieces and the carats 'Qty'.
    qty_indexes = F.array_compact(
        F.transform(header, lambda cell, i: F.when(cell == "Qty", i))
    )
    indexes["qty_1"] = F.when(indexes["qty_1"] >= 0, indexes["qty_1"]).otherwise(
        F.coalesce(F.get(qty_indexes, 1), F.lit(-1))
    )
    first_tabs = grid.filter((F.col("sheet_seq") == 1) & (F.col("row_no") == 1))
    return _build_layouts(first_tabs.withColumnRenamed("row_no", "header_row"), indexes)


def resolve_order_layouts(sheets: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """As `tidy_layouts`, for the `order_sheets` of untidy books and by canonical names."""
    indexes = {
        name: headers.column_index(F.col("names"), text)
        for name, text in columns.items()
    }
    return _build_layouts(sheets, indexes)


def missing_headers() -> Column:
    """The required headers that a book's layout lacks, as text; all if it has no layout."""
    required = F.lit([ORDER_HEADERS[name] for name in REQUIRED_ORDER_CELLS])
    return null_if_empty(F.array_join(F.coalesce("missing", required), ", "))


def extract_order_rows(
    grid: DataFrame, layouts: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """The sheet of each book with a complete layout, as order rows. Blank rows stay."""
    complete = layouts.filter(F.size("missing") == 0).drop("missing")
    rows = lookup(grid.select(*GRID_COLUMNS), complete, SHEET_KEY, "inner")
    below = rows.filter(F.col("row_no") > F.col("header_row")).drop(
        "sheet_seq", "header_row"
    )
    return _extract_cells(below, list(columns))


def _build_layouts(sheets: DataFrame, indexes: Mapping[str, Column]) -> DataFrame:
    absent = [
        F.when(indexes[name] < 0, ORDER_HEADERS[name]) for name in REQUIRED_ORDER_CELLS
    ]
    return sheets.select(
        *SHEET_KEY,
        "header_row",
        F.array(*indexes.values()).alias("indexes"),
        F.array_compact(F.array(*absent)).alias("missing"),
    )


def _extract_cells(rows: DataFrame, columns: list[str]) -> DataFrame:
    picked = {
        name: F.get("cells", F.col("indexes")[i]) for i, name in enumerate(columns)
    }
    return rows.withColumns(picked).drop("cells", "indexes")


def _profile_sheets(grid: DataFrame, found: DataFrame) -> DataFrame:
    """Per sheet, whether it `qualifies`, and its filled rows below its header and below row 1.

    `last_rows` gives, for each watched column, the last row in which it has a value.
    """
    indexes = [headers.column_index(F.col("names"), name) for name in TRACKED_HEADERS]
    located = found.select(
        *SHEET_KEY,
        F.when(F.col("detected"), F.col("header_row")).alias("detected_row"),
        F.array(*indexes).alias("indexes"),
    )
    # Only the pattern of filled cells goes through the join, not their text.
    patterns = grid.select(
        *SHEET_KEY, "row_no", F.transform("cells", F.isnotnull).alias("pattern")
    )
    row_no = F.col("row_no")
    detected_row = F.col("detected_row")
    has_cells = F.array_contains("pattern", True)
    last_rows = [
        F.max(F.when(F.get("pattern", F.col("indexes")[i]), row_no))
        for i in range(len(indexes))
    ]
    return (
        lookup(patterns, located, SHEET_KEY)
        .groupBy(*SHEET_KEY, detected_row)
        .agg(
            false_if_null(
                F.greatest(*last_rows[: len(KEY_HEADERS)]) > detected_row
            ).alias("qualifies"),
            F.count_if(has_cells & (row_no > detected_row)).alias("below_header"),
            F.count_if(has_cells & (row_no > 1)).alias("below_first"),
            F.map_from_arrays(F.lit(list(TRACKED_HEADERS)), F.array(*last_rows)).alias(
                "last_rows"
            ),
        )
    )
