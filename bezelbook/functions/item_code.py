"""Parsing of the client's positional item code.

Character 1 is the metal, 12-13 the size, 14-15 the variant, 16 the tone, and the last two are the
stone quality. Codes are case-sensitive and are not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bezelbook import codes
from bezelbook.functions.text import decode, literal_map, null_if_empty, empty_if_null


def metal_code(item_id: Column) -> Column:
    return F.substring(item_id, 1, 1)


def size_code(item_id: Column) -> Column:
    return F.substring(item_id, 12, 2)


def variant(item_id: Column) -> Column:
    """Extract the earring fitting or bangle count code, or '' if the item code is too short."""
    return F.when(F.length(item_id) >= 15, F.substring(item_id, 14, 2)).otherwise("")


def quality_group(item_id: Column) -> Column:
    return F.right(item_id, F.lit(2))


def metal(item_id: Column) -> Column:
    """Return the alloy, or null if the metal code is not in the lookup table."""
    return decode(metal_code(item_id), codes.METALS)


def purity(item_id: Column) -> Column:
    return empty_if_null(decode(metal_code(item_id), codes.PURITIES))


def tone(item_id: Column) -> Column:
    """Return the metal's colours, or null if the item code is too short."""
    letter = F.substring(item_id, 16, 1)
    return F.coalesce(decode(letter, codes.TONES), null_if_empty(letter))


def grade(code: Column) -> Column:
    """Return the diamond grade for an item code or quality group."""
    return F.coalesce(
        decode(quality_group(code), codes.GRADES), F.lit(codes.UNKNOWN_GRADE)
    )


def grade_letter(item_id: Column) -> Column:
    """Return the grade letter used in stamps and account names, or null if unknown."""
    return decode(quality_group(item_id), codes.GRADE_LETTERS)


def size_key(item_id: Column, article: Column) -> Column:
    """Build a composite key from the article and size code, such as 'RNG:A6'."""
    return F.concat(article, F.lit(":"), size_code(item_id))


def lookup_size(item_id: Column, article: Column) -> Column:
    """Look up the size in the article's size table, returning null if not found."""
    sizes = F.try_element_at(
        literal_map(codes.SIZES_BY_ARTICLE, "map<string,string>"), article
    )
    return F.try_element_at(sizes, size_code(item_id))


def item_size(item_id: Column, article: Column) -> Column:
    """Format the item size for the workshop. Never returns null.

    Earrings use their fitting instead of a size. Pendant chain lengths always end in ' INCH'.
    """
    fitting = variant(item_id)
    return F.concat_ws(
        "",
        lookup_size(item_id, article),
        F.when(article == "PDC", " INCH"),
        F.when(
            (article == "ERG") & ~fitting.isin(*codes.UNSIZED_EARRING_VARIANTS), fitting
        ),
    )
