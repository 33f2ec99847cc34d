"""Expansion of order lines into units, the individual pieces the workshop manufactures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.functions import instructions, sets
from bezelbook.operators.columns import require_columns
from bezelbook.operators.joins import lookup

UNIT_KEY = ["book_id", "row_no", "part_no"]
XREF_COLUMNS = ("xref_pos", "client_design_code", "house_design_code")


def build_order_units(lines: DataFrame, split_sets: bool = True) -> DataFrame:
    """Explode order lines into one row per unit, adding `merged_set`, `part_no` and `style_code`.

    If `split_sets` is true, a set yields one unit per component, each with the diamond totals of
    the whole set.
    """
    styles = F.col("ext_item_id")
    is_set = sets.is_set(F.col("article_code"), F.col("sub_product_code"), styles)
    flagged = lines.withColumn("merged_set", is_set.cast("int"))
    if not split_sets:
        return flagged.withColumns({"part_no": F.lit(0), "style_code": styles})
    parts = F.when(F.col("merged_set") == 1, sets.components(styles)).otherwise(
        F.array(styles)
    )
    return flagged.select("*", F.posexplode(parts).alias("part_no", "style_code"))


def resolve_styles(
    units: DataFrame, xref: DataFrame | None, style_attrs: DataFrame | None = None
) -> DataFrame:
    """Fill missing style codes from the cross-reference and join `style_attrs` to each unit.

    The first entry for each item is used, and units filled from it are flagged as `filled`.
    `style_attrs` has one row per `style_code`. It is pre-joined to the cross-reference so the units
    need only one join, keyed on style code or, if that is null, on item code.
    """
    if xref is None:
        unfilled = units.withColumn("filled", F.lit(False))
        return (
            unfilled
            if style_attrs is None
            else lookup(unfilled, style_attrs, ["style_code"])
        )

    require_columns(design_xref=(xref, XREF_COLUMNS))
    style = F.col("style_code")
    fallback = F.col("listed_style")
    index = xref.groupBy(F.col("client_design_code").alias("code")).agg(
        F.lit(True).alias("by_item"),
        F.min_by("house_design_code", "xref_pos").alias("style_code"),
    )
    if style_attrs is not None:
        by_style = style_attrs.withColumns({"code": style, "by_item": F.lit(False)})
        index = lookup(index, style_attrs, ["style_code"]).unionByName(by_style)
    join_key = {"code": F.coalesce(style, "item_id"), "by_item": style.isNull()}
    joined = lookup(
        units.withColumns(join_key),
        index.withColumnRenamed("style_code", "listed_style"),
        list(join_key),
    )
    return joined.withColumns(
        {
            "filled": style.isNull() & fallback.isNotNull(),
            "style_code": F.coalesce(style, fallback),
        }
    ).drop(*join_key, "listed_style")


def stamp_instruction() -> Column:
    """Build a unit's stamp instruction. Set weights are only included for 'SET' articles."""
    is_whole_set = (F.col("article_code") == "SET") & (F.col("merged_set") == 1)
    return instructions.stamp(F.col("item_id"), is_whole_set)


def certificate_instruction(category_col: str = "category") -> Column:
    """Build a unit's certificate instruction, using `category_col` to identify bangle pairs."""
    item_id = F.col("item_id")
    return F.concat(
        instructions.certificate(item_id),
        instructions.pair_certificate_instruction(item_id, F.col(category_col)),
    )


def make_only_remark() -> Column:
    """Build the remark for a unit that belongs to a set (`checking_set`) but was ordered alone."""
    is_ordered_alone = (F.col("checking_set") == 1) & (F.col("merged_set") == 0)
    return instructions.make_only_remark(F.col("article_code"), is_ordered_alone)


def workshop_remark(profile: ClientProfile = DEFAULT_PROFILE) -> Column:
    """Build a unit's full remark. Requires `category` and `checking_set` from the style master."""
    item_id = F.col("item_id")
    article = F.col("article_code")
    category = F.col("category")
    return F.concat(
        instructions.fitting_remark(item_id, article),
        instructions.weight_remark(
            F.col("dia_wt"), F.col("merged_set") == 1, profile.tolerance_percent
        ),
        instructions.chain_remark(article, F.col("sub_product_code"), category),
        instructions.bangle_remark(item_id, category),
        make_only_remark(),
    )
