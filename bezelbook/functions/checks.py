"""Validation of ordered diamonds against the style master, and the related error messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bezelbook.clients import ClientProfile
from bezelbook.functions.numbers import format_weight
from bezelbook.functions.text import false_if_null

# The order desk's error messages. Missing master values are printed as 'nan'.
UNKNOWN_STYLE_MESSAGE = "Design number is wrong"
WEIGHT_MESSAGE = (
    "Dia Wt doesn't match (±{percent}% tolerance), This is the master diamond weight "
)
PIECES_MESSAGE = "Diamond Pieces didn't match, This is the master diamond pieces "
BANGLE_MESSAGE = "PLEASE CHECK BANGLE SIZE"
MISSING_VALUE = "nan"


def weight_within_tolerance(
    order_weight: Column, master_weight: Column, profile: ClientProfile
) -> Column:
    """Check whether the order weight is within tolerance of the master weight (inclusive)."""
    tolerance = profile.weight_tolerance
    return false_if_null(
        order_weight.between(
            master_weight * F.lit(1 - tolerance), master_weight * F.lit(1 + tolerance)
        )
    )


def pieces_match(order_pieces: Column, master_pieces: Column) -> Column:
    return false_if_null(order_pieces == master_pieces)


def validation_result(weight_ok: Column, pieces_ok: Column) -> Column:
    """Return which checks failed ('weight', 'pieces' or 'both'), or 'ok' if both passed."""
    return (
        F.when(weight_ok & pieces_ok, "ok")
        .when(pieces_ok, "weight")
        .when(weight_ok, "pieces")
        .otherwise("both")
    )


def weight_message(master_weight: Column, profile: ClientProfile) -> Column:
    prefix = WEIGHT_MESSAGE.format(percent=profile.tolerance_percent)
    return F.concat(
        F.lit(prefix), F.coalesce(format_weight(master_weight), F.lit(MISSING_VALUE))
    )


def pieces_message(master_pieces: Column) -> Column:
    return F.concat(
        F.lit(PIECES_MESSAGE),
        F.coalesce(master_pieces.cast("string"), F.lit(MISSING_VALUE)),
    )
