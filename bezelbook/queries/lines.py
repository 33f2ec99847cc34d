"""Queries that run individual conversion steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.functions import instructions, item_code, karat
from bezelbook.functions.text import empty_if_null
from bezelbook.operators.batches import with_karat
from bezelbook.operators.lines import build_order_lines, with_delivery_dates
from bezelbook.operators.sheets import plan_sheets, get_rejected_units
from bezelbook.operators.units import (
    UNIT_KEY,
    certificate_instruction,
    make_only_remark,
    build_order_units,
    stamp_instruction,
    workshop_remark,
)
from bezelbook.operators.validation import enrich_from_masters, with_set_membership
from bezelbook.queries.inputs import RUN_DATE, Inputs
from bezelbook.sinks.tables import write_table
from bezelbook.staging import create_output_folder


def clean_order_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line with its diamond totals, dropping footers and stray cells."""
    return build_order_lines(Inputs(spark, data_dir)["order_rows"])


def decode_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each line's metal, tone, variant, diamond grade and certificate instruction."""
    item_id = F.col("item_id")
    lines = Inputs(spark, data_dir).lines()
    return lines.select(
        "book_id",
        "row_no",
        item_id,
        item_code.metal(item_id).alias("metal"),
        item_code.tone(item_id).alias("tone"),
        item_code.variant(item_id).alias("variant"),
        item_code.quality_group(item_id).alias("quality_group"),
        item_code.grade(item_id).alias("grade"),
        instructions.certificate(item_id).alias("customer_production_instruction"),
    )


def decode_item_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each line's ring, bangle, bracelet or chain size."""
    size = item_code.item_size(F.col("item_id"), F.col("article_code"))
    lines = Inputs(spark, data_dir).lines()
    return lines.select(
        "book_id", "row_no", "item_id", "article_code", size.alias("item_size")
    )


def stamp_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stamp instruction for each line's piece or set."""
    item_id = F.col("item_id")
    return build_order_units(Inputs(spark, data_dir).lines(), split_sets=False).select(
        "book_id",
        "row_no",
        "merged_set",
        item_code.purity(item_id).alias("purity"),
        empty_if_null(item_code.grade_letter(item_id)).alias("letter"),
        stamp_instruction().alias("stamp_instruction"),
    )


def delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's delivery date from mixed formats and derive its production deadline."""
    return with_delivery_dates(Inputs(spark, data_dir).lines()).select(
        "book_id",
        "row_no",
        "target_date",
        "expected_delivery_date",
        "production_delivery_date",
    )


def resolve_karat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's normalized karat and its source."""
    rows = Inputs(spark, data_dir)["order_rows"]
    label = karat.quality_label(F.col("karat"), F.col("quality"))
    distinct_rows = rows.select(
        "book_id", "row_no", "kt", "item_id", "quality"
    ).distinct()
    return with_karat(distinct_rows).select(
        "book_id", "row_no", "karat_source", "karat", label.alias("karat_quality")
    )


def resolve_order_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units to produce, with sets split into components and missing styles filled in."""
    units = Inputs(spark, data_dir).units()
    return units.select(
        *UNIT_KEY, "merged_set", "item_id", "style_code", "filled", "dia_wt", "dia_pcs"
    )


def flag_set_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag units that the master lists as part of a set, and add their "make only" remark."""
    inputs = Inputs(spark, data_dir)
    return with_set_membership(inputs.units(), inputs["style_master"]).select(
        *UNIT_KEY, "style_code", "checking_set", make_only_remark().alias("make_only")
    )


def validate_order_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each unit against the style master, with error messages for the order desk."""
    validated = Inputs(spark, data_dir).validated_units()
    return validated.select(
        *UNIT_KEY,
        "style_code",
        "dia_wt",
        "dia_pcs",
        "master_wt",
        "master_pcs",
        "category",
        "wrong_style_code",
        "error",
    )


def production_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each unit's workshop remark and certificate instruction."""
    inputs = Inputs(spark, data_dir)
    units = build_order_units(inputs.lines())
    return enrich_from_masters(
        units, inputs["style_master"], inputs["design_xref"]
    ).select(
        *UNIT_KEY,
        workshop_remark().alias("remarks"),
        certificate_instruction().alias("customer_production_instruction"),
    )


def plan_export_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheets of each converted book with their positions, row counts and names."""
    return plan_sheets(
        build_order_units(Inputs(spark, data_dir).lines()), RUN_DATE
    ).drop("error_rows")


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the units that cannot be assigned to a sheet, with the rejection reason."""
    rejects = get_rejected_units(Inputs(spark, data_dir).units())
    return write_table(rejects, f"{create_output_folder(spark, 'export')}/rejects")
