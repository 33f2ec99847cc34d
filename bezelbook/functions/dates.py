"""Date parsing and calendar helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bezelbook.functions.text import decode

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_YEAR = "((?!0000)[0-9]{4})"
_YEAR_FIRST = (
    "^" + _YEAR + r"-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)
_DAY_FIRST = r"^([0-9]{1,2})([-/.])([0-9]{1,2})\2" + _YEAR + r"\z"
_NAMED_MONTH = "^[0-9]{1,2}-[A-Za-z]{3}-" + _YEAR + r"\z"
_MONTHS = {
    name: str(number)
    for number, name in enumerate(
        "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split(), 1
    )
}


def to_day(cell: Column) -> Column:
    """Parse a cell as a date, returning null if it is invalid.

    Accepts 2025-03-09 (with or without a time), 9-3-2025, 9/3/2025, 9.3.2025 and 9-Mar-2025.
    Cells are parsed independently, and day and month are never swapped to make a date valid.
    """
    text = F.trim(cell)
    named_month_date = F.concat(
        F.substring(text, -4, 4),
        F.lit("-"),
        decode(F.upper(F.substring(text, -8, 3)), _MONTHS),
        F.lit("-"),
        F.substring_index(text, "-", 1),
    )
    return (
        F.when(text.rlike(_DAY_FIRST), F.regexp_replace(text, _DAY_FIRST, "$4-$3-$1"))
        .when(text.rlike(_YEAR_FIRST), F.substring(text, 1, 10))
        .when(text.rlike(_NAMED_MONTH), named_month_date)
        .try_cast("date")
    )


def format_date(day: Column) -> Column:
    """Format a date as dd-MM-yyyy for the order-entry system."""
    return F.date_format(day, "dd-MM-yyyy")


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(day, "week")


def month_label(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM")


def quarter_label(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-'Q'Q")
