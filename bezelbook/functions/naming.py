"""Names of exported sheets and files."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SHEET_NAME_LENGTH = 31

_INVALID_TAB_CHAR_PATTERN = r"[\[\]:*?/\\\x00-\x1f]|^'|'\z"


def sheet_name(
    grade: Column, label: Column, row_count: Column, run_date: date
) -> Column:
    """A name such as 'VVS-GH GA18-15-01-26-3 PCS', cut to the length that a tab allows."""
    name = F.concat(
        grade,
        F.lit(" "),
        label,
        F.lit(f"-{run_date:%d-%m-%y}-"),
        row_count,
        F.lit(" PCS"),
    )
    return F.substring(name, 1, SHEET_NAME_LENGTH)


def sanitize_tab_names(sheet_names: Column) -> Column:
    """Make a workbook's sheet names valid and unique, preserving their order.

    Invalid characters are replaced with '_'. Duplicate names get the first available suffix
    ('~2', '~3' and so on) and are truncated so that the suffix fits.
    """

    def append_unique_name(used_names: Column, name: Column) -> Column:
        def add_suffix(n: Column) -> Column:
            return F.concat(
                F.left(name, SHEET_NAME_LENGTH - 1 - F.length(n)), F.lit("~"), n
            )

        candidates = F.transform(
            F.sequence(F.lit(2), F.size(used_names) + 2), add_suffix
        )
        suffixed_name = F.when(
            F.array_contains(used_names, name),
            F.array_except(candidates, used_names)[0],
        )
        return F.array_append(used_names, suffixed_name.otherwise(name))

    valid_names = F.transform(
        sheet_names, lambda name: F.regexp_replace(name, _INVALID_TAB_CHAR_PATTERN, "_")
    )
    return F.aggregate(valid_names, F.array().cast("array<string>"), append_unique_name)


def output_file(input_name: Column, given_name: str | None = None) -> Column:
    """Build the XLSX file name from `given_name`, defaulting to '<input stem>_processed.xlsx'."""
    if given_name:
        return F.lit(given_name.removesuffix(".xlsx") + ".xlsx")
    return F.concat(
        F.regexp_replace(input_name, r"\.[^.]*+\z", ""), F.lit("_processed.xlsx")
    )
