"""Validation of units against a style master.

A master may have several rows per style. Diamond values come from the first row and the category
from the last. The master is deduplicated to one row per style to avoid join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook import codes
from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.functions import checks, item_code
from bezelbook.functions.text import false_if_null
from bezelbook.operators.columns import ensure_columns, missing_columns, require_columns
from bezelbook.operators.joins import flag_matches
from bezelbook.operators.units import resolve_styles

CHECKED_COLUMNS = ("style_code", "dia_wt", "dia_pcs")
DIAMOND_COLUMNS = ("master_pos", "style_code", "diamond_wt", "diamond_pcs")
CATEGORY_COLUMNS = ("master_pos", "style_code", "main_group")
SET_COLUMNS = ("sku_no", "party_name", "sub_group")


def get_style_values(master: DataFrame) -> DataFrame:
    """Return one row per style code, with `master_wt`, `master_pcs` and `category`."""
    return (
        ensure_columns(master, ["main_group"])
        .filter(F.col("style_code").isNotNull())
        .groupBy("style_code")
        .agg(
            F.min_by("diamond_wt", "master_pos").alias("master_wt"),
            F.min_by("diamond_pcs", "master_pos").alias("master_pcs"),
            F.max_by("main_group", "master_pos").alias("category"),
        )
    )


def validate(
    units: DataFrame,
    master: DataFrame,
    xref: DataFrame | None = None,
    profile: ClientProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Add style values, validation flags and an `error` message to each unit.

    Missing styles are first filled from the cross-reference, if provided. `wrong_style_code` is 1
    for styles not in the master. For known styles, `weight_error`, `pieces_error` and
    `bangle_check` indicate which messages apply. No units are dropped.
    """
    require_columns(
        orders=(units, CHECKED_COLUMNS), style_master=(master, DIAMOND_COLUMNS)
    )
    styles = get_style_values(master).withColumn("listed", F.lit(True))
    is_known = F.col("listed").isNotNull()
    master_wt = F.col("master_wt")
    master_pcs = F.col("master_pcs")
    validation_flags = {
        "wrong_style_code": (~is_known).cast("int"),
        "weight_error": is_known
        & ~checks.weight_within_tolerance(F.col("dia_wt"), master_wt, profile),
        "pieces_error": is_known & ~checks.pieces_match(F.col("dia_pcs"), master_pcs),
        "bangle_check": false_if_null(F.col("category") == "BANGLE"),
    }
    messages = F.concat_ws(
        ", ",
        F.when(~is_known, checks.UNKNOWN_STYLE_MESSAGE),
        F.when(F.col("weight_error"), checks.weight_message(master_wt, profile)),
        F.when(F.col("pieces_error"), checks.pieces_message(master_pcs)),
        F.when(F.col("bangle_check"), checks.BANGLE_MESSAGE),
    )
    has_error = (
        ~is_known
        | F.col("weight_error")
        | F.col("pieces_error")
        | F.col("bangle_check")
    )
    return (
        resolve_styles(units, xref, styles)
        .withColumns(validation_flags)
        .withColumn("error", F.when(has_error, messages))
        .drop("listed")
    )


def with_set_membership(
    units: DataFrame, master: DataFrame, profile: ClientProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Add `checking_set`: 1 if the unit is not a 'SET' article but is listed as part of a set.

    The master row must be under the client's account for the unit's diamond grade.
    """
    require_columns(style_master=(master, SET_COLUMNS))
    set_pieces = master.filter(F.col("sub_group").isin(*codes.SET_SUB_GROUPS)).select(
        F.col("sku_no").alias("style_code"), F.col("party_name").alias("account")
    )
    account = F.concat(
        F.lit(profile.account_prefix), item_code.grade_letter(F.col("item_id"))
    )
    flagged = flag_matches(
        units.withColumn("account", account),
        set_pieces,
        ["style_code", "account"],
        "set_piece",
    )
    is_member = F.col("set_piece") & ~F.col("article_code").eqNullSafe("SET")
    return flagged.withColumn("checking_set", is_member.cast("int")).drop(
        "account", "set_piece"
    )


def enrich_from_masters(
    units: DataFrame,
    master: DataFrame | None,
    xref: DataFrame | None,
    profile: ClientProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Fill styles and add `category`, `error` and `checking_set` from the available master data.

    A manually maintained master may be missing or incomplete. Values that cannot be derived
    default to null, or to 0 for `checking_set`.
    """

    def master_has_columns(columns: tuple[str, ...]) -> bool:
        return master is not None and not missing_columns(master, columns)

    if master_has_columns(DIAMOND_COLUMNS):
        units = validate(units, master, xref, profile)
    elif master_has_columns(CATEGORY_COLUMNS):
        category = F.max_by("main_group", "master_pos").alias("category")
        units = resolve_styles(units, xref, master.groupBy("style_code").agg(category))
    else:
        units = resolve_styles(units, xref)
    units = ensure_columns(units, ["category", "error"])
    if master_has_columns(SET_COLUMNS):
        return with_set_membership(units, master, profile)
    return units.withColumn("checking_set", F.lit(0))
