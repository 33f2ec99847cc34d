"""Derive the order-entry fields for units and merged rows.

The fields are long strings derived from a few short columns, so jobs add them after their last
shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook import codes
from bezelbook.clients import ClientProfile
from bezelbook.functions import instructions, item_code
from bezelbook.functions.text import empty_if_null
from bezelbook.operators.columns import present_columns
from bezelbook.operators.lines import with_delivery_dates
from bezelbook.operators.units import certificate_instruction, stamp_instruction
from bezelbook.schemas import PIECE_COUNTS

# Order-entry fields mapped to the order book columns they are copied from.
COPIED_FIELDS = {
    "order_group": "item_id",
    "item_po_no": "indent_name",
    "item_ref_no": "special_remarks",
    "base_metal_min_wt": "min_wt",
    "base_metal_max_wt": "max_wt",
}


def build_unit_entries(
    units: DataFrame, profile: ClientProfile, use_computed_remarks: bool
) -> DataFrame:
    """Add the order-entry fields to units already enriched with master data."""
    unit_fields = {
        "sku_no": F.col("sku_number"),
        "customer_production_instruction": certificate_instruction(),
        "stamp_instruction": stamp_instruction(),
    }
    return _with_common_fields(
        units.withColumns(unit_fields), profile, use_computed_remarks
    )


def build_merged_entries(
    rows: DataFrame, profile: ClientProfile, use_computed_remarks: bool
) -> DataFrame:
    """Add the order-entry fields to merged rows. Batches without article codes get null stamps."""
    item_id = empty_if_null("item_id")
    stamp = instructions.stamp(item_id, whole_set=F.lit(False))
    merged_fields = {
        "style_code": F.col("ext_item_id"),
        "customer_production_instruction": instructions.certificate(item_id),
        "stamp_instruction": F.when(F.col("has_articles"), stamp),
        **{
            name: F.coalesce(name, F.lit("1"))
            for name in present_columns(rows, PIECE_COUNTS)
        },
    }
    return _with_common_fields(
        rows.withColumns(merged_fields), profile, use_computed_remarks
    )


def _with_common_fields(
    rows: DataFrame, profile: ClientProfile, use_computed_remarks: bool
) -> DataFrame:
    """Add the copied fields, tone, item size and delivery dates.

    The client's remark moves to `item_ref_no`. `special_remarks` is set to the row's `remarks` if
    `use_computed_remarks` is true, and to the standard note otherwise.
    """
    item_id = empty_if_null("item_id")
    return with_delivery_dates(rows, profile).withColumns(
        {
            **{
                field: F.col(source_column)
                for field, source_column in COPIED_FIELDS.items()
            },
            "tone": item_code.tone(item_id),
            "item_size": item_code.item_size(item_id, F.col("article_code")),
            "special_remarks": (
                F.col("remarks") if use_computed_remarks else F.lit(codes.STANDARD_NOTE)
            ),
        }
    )
