"""Numbers in cells. They are decimals throughout, so sums do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_NUMBER = "decimal(18,6)"
CELL_TOTAL = "decimal(28,6)"
WEIGHT = "decimal(18,4)"
WEIGHT_TOTAL = "decimal(28,4)"

_DIGITS = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN = _DIGITS + r" *\z"
_SCIENTIFIC = _DIGITS + r"[eE][+-]?[0-9]++ *\z"
# Zero with an exponent, or an exponent too small to expand. A cast rejects or chokes on these.
_ZERO_OR_UNDERFLOW = r"^[ +\-0.]++[eE]|[eE]-0*+[0-9]{6}"


def to_number(cell: Column) -> Column:
    """The cell's value rounded half up to six places, or null if it is no number that fits."""
    return (
        F.when(cell.rlike(_PLAIN), cell)
        .when(
            cell.rlike(_SCIENTIFIC),
            F.when(cell.rlike(_ZERO_OR_UNDERFLOW), "0").otherwise(cell),
        )
        .try_cast(CELL_NUMBER)
    )


def sum_or_zero(amount: Column | str) -> Column:
    """A sum that is 0, not null, when there is nothing to add."""
    return F.coalesce(F.sum(amount), F.lit(0))


def zero_if_null(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def round_weight(amount: Column) -> Column:
    """Round half even to four places. An absurdly large total becomes null, not an error."""
    return F.bround(amount, 4).try_cast(WEIGHT)


def format_weight(weight: Column) -> Column:
    """A weight without trailing zeros but with at least one decimal, as in 0.03 and 2.0."""
    return F.regexp_replace(weight.cast(WEIGHT).cast("string"), r"(\.[0-9]+?)0*$", "$1")
