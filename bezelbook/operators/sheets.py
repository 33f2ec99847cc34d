"""Sheet planning for converted books: one sheet per set flag, metal and stone quality."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bezelbook.functions import item_code, naming
from bezelbook.operators.joins import lookup, unmatched
from bezelbook.operators.units import UNIT_KEY

SHEET_KEY = ["book_id", "merged_set", "metal", "quality_group"]


def plan_sheets(units: DataFrame, run_date: date) -> DataFrame:
    """Return one row per sheet of each book, with its number, name and `row_count`.

    Single pieces sort before sets, and metals sort by first appearance among the single pieces.
    No sheet is created for an unknown metal, or for sets in a metal that no single piece uses.
    `error_rows` counts the units with an `error`, if they were validated.
    """
    has_error = F.col("error").isNotNull() if "error" in units.columns else F.lit(False)
    sheet_stats = (
        _with_sheet_key(units)
        .filter(F.col("metal").isNotNull())
        .groupBy(*SHEET_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(has_error).alias("error_rows"),
            F.min("row_no").alias("first_row"),
        )
    )
    # Even a large book has few sheets. Repartition by book so both windows share one shuffle.
    metal_row = F.min(F.when(F.col("merged_set") == 0, F.col("first_row")))
    sheet_window = Window.partitionBy("book_id").orderBy(
        "merged_set", "metal_row", "quality_group"
    )
    label = F.concat("metal", F.when(F.col("merged_set") == 1, "_merged").otherwise(""))
    grade = item_code.grade(F.col("quality_group"))
    return (
        sheet_stats.repartition("book_id")
        .withColumn("metal_row", metal_row.over(Window.partitionBy("book_id", "metal")))
        .filter(F.col("metal_row").isNotNull())
        .select(
            "book_id",
            F.row_number().over(sheet_window).alias("sheet_no"),
            "merged_set",
            "metal",
            "quality_group",
            grade.alias("grade"),
            "row_count",
            naming.sheet_name(grade, label, F.col("row_count"), run_date).alias(
                "sheet_name"
            ),
            "error_rows",
        )
    )


def assign_sheets(
    units: DataFrame, sheets: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Inner-join units to their sheets, adding `metal`, `grade`, `sheet_no` and `sheet_name`.

    Sheet columns listed in `extra_cols` are also included, to avoid a second join.
    """
    labels = sheets.select(*SHEET_KEY, "grade", "sheet_no", "sheet_name", *extra_cols)
    return lookup(_with_sheet_key(units), labels, SHEET_KEY, "inner")


def get_rejected_units(units: DataFrame) -> DataFrame:
    """Return the units that cannot be assigned to a sheet, with the `reason`."""
    keyed = _with_sheet_key(units)
    is_unmapped = F.col("metal").isNull()
    in_set = F.col("merged_set") == 1
    reason = F.when(is_unmapped, "unmapped_metal").otherwise("set_without_main_metal")
    return unmatched(
        keyed.filter(is_unmapped | in_set), keyed.filter(~in_set), ["book_id", "metal"]
    ).select(
        *UNIT_KEY, "wo_srl", "item_id", "style_code", "metal", reason.alias("reason")
    )


def _with_sheet_key(units: DataFrame) -> DataFrame:
    item_id = F.col("item_id")
    return units.withColumns(
        {
            "metal": item_code.metal(item_id),
            "quality_group": item_code.quality_group(item_id),
        }
    )
