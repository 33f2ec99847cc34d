"""Header row detection and mapping of headers to canonical column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bezelbook.functions.text import (
    WHITE_SPACE,
    decode,
    normalize_whitespace,
    remove_whitespace,
)

# Cell values that identify a header row (case-insensitive).
HEADER_KEYWORDS = (
    "article code",
    "code",
    "dia wt",
    "diamond pieces",
    "ext item id",
    "item id",
    "item_id",
    "itemid",
    "kt",
    "net qty",
    "pure qty",
    "qty",
    "quality",
    "sku",
    "skuno",
    "sub product code",
    "trans date",
    "wo srl",
    "work order id",
)

# Canonical column names and their aliases (lowercase, whitespace removed, '-' replaced with '_').
HEADER_ALIASES = {
    "Article code": ("articlecode", "article_code"),
    "Code": ("code",),
    "Ext Item Id": ("extitemid", "extitemid.", "ext_item_id"),
    "Item Id": ("itemid", "item_id"),
    "Item Id Stone": ("itemidstone", "item_id_stone"),
    "KT": ("karat", "kt"),
    "Qty.1": ("qty.1", "qty1", "qty_1"),
    "QUALITY": ("quality",),
    "SKUNo": ("sku", "sku.number", "skuno", "skunumber", "sku_no"),
    "Sub Product Code": ("subproductcode", "sub_product_code"),
    "WO Srl": ("wo.serial", "wosrl", "wo_srl", "wo_srno"),
    "Work Order Id": ("workorderid", "work_order_id"),
}

_NAMES_BY_ALIAS = {
    alias: name for name, aliases in HEADER_ALIASES.items() for alias in aliases
}
_HEADER_KEYWORD_PATTERN = "|".join(
    word.replace(" ", " {1,2}") for word in HEADER_KEYWORDS
)
_HEADER_CELL_PATTERN = (
    rf"^{WHITE_SPACE}*+(?:{_HEADER_KEYWORD_PATTERN}){WHITE_SPACE}*+\z"
)


def header_score(cells: Column) -> Column:
    """Count cells matching a header keyword, allowing surrounding whitespace and double spaces."""
    return F.size(
        F.filter(cells, lambda cell: F.lower(cell).rlike(_HEADER_CELL_PATTERN))
    )


def canonical_name(cell: Column) -> Column:
    """Map a known alias to its canonical name; otherwise normalize the cell's whitespace."""
    alias = F.translate(remove_whitespace(F.lower(cell)), "-", "_")
    return F.coalesce(decode(alias, _NAMES_BY_ALIAS), normalize_whitespace(cell))


def suffix_duplicate_names(names: Column, normalized_names: Column) -> Column:
    """Append '.1', '.2' and so on to duplicate names, so a second 'Qty' becomes 'Qty.1'.

    `normalized_names` holds the same names in the form used to detect duplicates.
    """

    def add_suffix(name: Column, index: Column) -> Column:
        prior_names = F.slice(normalized_names, 1, index)
        duplicate_count = index - F.size(
            F.array_remove(prior_names, F.get(normalized_names, index))
        )
        return F.when(
            duplicate_count > 0, F.concat(name, F.lit("."), duplicate_count)
        ).otherwise(name)

    return F.transform(names, add_suffix)


def column_index(names: Column, name: Column | str) -> Column:
    """Return the zero-based index of the first column with this name, or -1 if not found."""
    return F.coalesce(F.array_position(names, name), F.lit(0)).cast("int") - 1
