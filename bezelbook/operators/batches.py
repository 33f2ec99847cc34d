"""Merge the books in each upload batch into one table and one set of sheets."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bezelbook.functions import instructions, item_code, karat, naming
from bezelbook.functions.text import null_if_empty, empty_if_null, remove_whitespace
from bezelbook.operators.columns import require_columns
from bezelbook.operators.footers import find_body_ends, within_body
from bezelbook.operators.grids import SHEET_KEY, extract_named_rows, order_sheets
from bezelbook.operators.joins import lookup
from bezelbook.operators.lines import get_first_serial_rows
from bezelbook.staging import stage

UPLOAD_COLUMNS = ("book_id", "batch_id", "file_seq")
BATCH_ORDER = ["file_seq", "book_id", "row_no"]
BATCH_SHEET_KEY = ["batch_id", "metal", "quality_group"]

# Columns read by the merge, mapped to their canonical headers.
MERGED_HEADERS = {
    "work_order_id": "Work Order Id",
    "wo_srl": "WO Srl",
    "item_id": "Item Id",
    "ext_item_id": "Ext Item Id",
    "article_code": "Article code",
    "sub_product_code": "Sub Product Code",
    "sku_no": "SKUNo",
    "kt": "KT",
    "target_date": "Target Date",
    "indent_name": "Indent Name",
    "min_wt": "Min Wt",
    "max_wt": "Max Wt",
    "special_remarks": "Special Remarks",
    "alt_remarks": "SpecialRemarks",
    "stone_quality": "StoneQuality",
}

# Fallback headers, in priority order, for a column that is empty across a whole batch.
FALLBACK_HEADERS = {"item_id": ("Ext Item Id",), "stone_quality": ("QUALITY", "Code")}


def get_uploaded_sheets(grid: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return each uploaded book's order sheet with its `batch_id` and `file_seq`."""
    require_columns(uploads=(uploads, UPLOAD_COLUMNS))
    sheets = order_sheets(grid).select(*SHEET_KEY, "header_row", "names", "filled")
    return sheets.join(uploads.select(*UPLOAD_COLUMNS), "book_id")


def union_books(
    grid: DataFrame, uploads: DataFrame, columns: Mapping[str, str] = MERGED_HEADERS
) -> DataFrame:
    """Union the uploaded books' order sheets by column name, tagging each row with its batch.

    A column that is empty across a batch is read from its fallback header. If it has even one
    value in the batch it is used as is; the fallback is never applied row by row.
    """
    sheets = stage(get_uploaded_sheets(grid, uploads))
    populated_headers = (
        sheets.select("batch_id", F.explode("filled").alias("header"))
        .groupBy("batch_id")
        .agg(F.collect_set("header").alias("in_batch"))
    )

    def resolve_header(*headers: str) -> Column:
        candidates = [
            F.when(F.array_contains("in_batch", name), name) for name in headers[:-1]
        ]
        return F.coalesce(*candidates, F.lit(headers[-1]))

    resolved_headers = {
        name: resolve_header(columns[name], *fallbacks)
        for name, fallbacks in FALLBACK_HEADERS.items()
    }
    rows = extract_named_rows(
        grid,
        lookup(sheets, populated_headers, ["batch_id"]),
        {**columns, **resolved_headers},
    )
    return rows.select("batch_id", *BATCH_ORDER, *columns).fillna("", ["stone_quality"])


def deduplicate_lines(rows: DataFrame, footer_rows: int) -> DataFrame:
    """Drop each book's footer and keep the first row per serial within the book."""
    return within_body(get_first_serial_rows(rows), find_body_ends(rows, footer_rows))


def with_merged_remarks(rows: DataFrame) -> DataFrame:
    """Coalesce each remark column with the other and ensure both end with the standard note.

    The output columns are `special_remarks` and `remarks` (derived from `alt_remarks`).
    """
    special_remarks = F.col("special_remarks")
    alt_remarks = F.col("alt_remarks")
    return rows.withColumns(
        {
            "special_remarks": instructions.coalesce_remarks(
                special_remarks, alt_remarks
            ),
            "remarks": instructions.coalesce_remarks(alt_remarks, special_remarks),
        }
    ).withColumns(
        {
            name: instructions.with_standard_note(F.col(name))
            for name in ("special_remarks", "remarks")
        }
    )


def with_karat(rows: DataFrame) -> DataFrame:
    """Add `karat` from the `kt` column, falling back to the metal, the item code and then ''.

    `karat_source` records the source used: 'cell', 'metal', 'item' or 'none'.
    """
    temp_columns = {
        "_cell": karat.compact(null_if_empty(F.col("kt"))),
        "_metal": item_code.metal(F.col("item_id")),
        "_item": karat.compact(F.col("item_id")),
    }
    candidates = {
        "cell": karat.normalize(F.col("_cell")),
        "metal": karat.infer_karat(F.col("_metal")),
        "item": karat.infer_karat(F.col("_item")),
    }
    sources = [
        F.when(candidate.isNotNull(), source)
        for source, candidate in candidates.items()
    ]
    karat_columns = {
        "karat_source": F.coalesce(*sources, F.lit("none")),
        "karat": F.coalesce(*candidates.values(), F.lit("")),
    }
    return rows.withColumns(temp_columns).withColumns(karat_columns).drop(*temp_columns)


def plan_batch_sheets(rows: DataFrame, run_date: date) -> DataFrame:
    """Plan one sheet per batch, metal and quality group, named using its first row's karat.

    Sheets with 'unknown' in the name have `kept` false and no `sheet_no`, unless the batch has no
    other sheets. Batches without any item code are dropped. `has_articles` indicates whether the
    batch has any article code.
    """
    position = F.struct(*BATCH_ORDER)
    groups = (
        _with_sheet_key(rows)
        .groupBy(*BATCH_SHEET_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count("item_id").alias("items"),
            F.count("article_code").alias("articles"),
            F.min(position).alias("start"),
            F.min_by(F.struct("kt", "item_id"), position).alias("first"),
        )
    )
    batch_window = Window.partitionBy("batch_id")
    grade = item_code.grade(F.col("quality_group"))
    is_known = ~remove_whitespace(F.lower("sheet_name")).contains("unknown")
    numbering_window = Window.partitionBy("batch_id", "kept").orderBy(
        "metal_start", "quality_group"
    )
    # Even a large batch has few sheets. Repartition by batch so all windows share one shuffle.
    return (
        groups.repartition("batch_id")
        .select("*", "first.*")
        .transform(with_karat)
        .withColumn(
            "sheet_name",
            naming.sheet_name(grade, F.col("karat"), F.col("row_count"), run_date),
        )
        .withColumns(
            {
                "kept": is_known | ~F.bool_or(is_known).over(batch_window),
                "has_items": F.sum("items").over(batch_window) > 0,
                "has_articles": F.sum("articles").over(batch_window) > 0,
                "metal_start": F.min("start").over(
                    Window.partitionBy("batch_id", "metal")
                ),
            }
        )
        .filter("has_items")
        .select(
            *BATCH_SHEET_KEY,
            "karat",
            "row_count",
            "sheet_name",
            "kept",
            F.when(F.col("kept"), F.row_number().over(numbering_window)).alias(
                "sheet_no"
            ),
            "has_articles",
        )
    )


def assign_batch_sheets(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Join each row to its sheet regardless of `kept`, dropping batches that have no sheets."""
    sheet_metadata = sheets.select(
        *BATCH_SHEET_KEY, "sheet_no", "sheet_name", "kept", "has_articles"
    )
    return lookup(_with_sheet_key(rows), sheet_metadata, BATCH_SHEET_KEY, "inner")


def _with_sheet_key(rows: DataFrame) -> DataFrame:
    item_id = empty_if_null("item_id")
    return rows.withColumns(
        {
            "metal": empty_if_null(item_code.metal(item_id)),
            "quality_group": item_code.quality_group(item_id),
        }
    )
