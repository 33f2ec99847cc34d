"""Normalization and inference of karat values, which may be inconsistent or missing in books."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bezelbook.functions.text import decode, empty_if_null, strip

# Substrings that identify the karat in a metal or item code, in order of precedence.
KARAT_HINTS = {
    "18K": "18KT",
    "GA18": "18KT",
    "14K": "14KT",
    "GA14": "14KT",
    "9K": "9KT",
    "GA09": "9KT",
    "PT": "PT95",
    "S925": "SILVER",
    "S999": "SILVER",
}

# Alternative spellings of karat values. GA09 keeps its leading zero on the sheets.
KARAT_SPELLINGS = {
    "9": "9KT",
    "9K": "9KT",
    "14": "14KT",
    "14K": "14KT",
    "18": "18KT",
    "18K": "18KT",
    "GA09": "09KT",
    "GA14": "14KT",
    "GA18": "18KT",
    "S925": "SILVER",
    "S999": "SILVER",
}


def compact(text: Column) -> Column:
    """Uppercase, trim and remove spaces to prepare text for karat matching."""
    return F.replace(strip(F.upper(text)), F.lit(" "))


def infer_karat(code: Column) -> Column:
    """Infer the karat from a compacted metal or item code, returning null if nothing matches."""
    return F.coalesce(
        *[F.when(code.contains(hint), karat) for hint, karat in KARAT_HINTS.items()]
    )


def normalize(cell: Column) -> Column:
    """Map a compacted karat value to its canonical spelling. Unknown values are unchanged."""
    return (
        F.when(cell.startswith("GAWHI14"), "14KT")
        .when(cell.startswith("GAWHI18"), "18KT")
        .when(cell.contains("PT95"), "PT95")
        .otherwise(F.coalesce(decode(cell, KARAT_SPELLINGS), cell))
    )


def quality_label(karat: Column, quality: Column) -> Column:
    """Concatenate the karat and the client's stone quality name, as in '18KT SELECT'."""
    return strip(F.concat(karat, F.lit(" "), strip(empty_if_null(quality))))
