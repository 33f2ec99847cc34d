"""Jewellery sets: order lines whose style cell lists multiple styles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bezelbook.functions.text import WHITE_SPACE, false_if_null, contains_ignore_case

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_AMPERSAND_JOIN = f"{_WORD_CHARACTER}{WHITE_SPACE}*+&{WHITE_SPACE}*+{_WORD_CHARACTER}"


def is_set(article: Column, sub_product: Column, styles: Column) -> Column:
    """Check whether a line is sold as a set of styles joined by '+' or '&'. Never returns null."""
    has_delimiter = styles.contains("+") | (
        styles.contains("&") & styles.rlike(_AMPERSAND_JOIN)
    )
    return false_if_null(has_delimiter) & (
        contains_ignore_case(article, "SET") | contains_ignore_case(sub_product, "SET")
    )


def components(styles: Column) -> Column:
    """Split a set into raw style codes on '+' only, after removing any trailing 'DT'."""
    return F.split(F.regexp_replace(styles, r"DT\z", ""), r"\+")
