"""String helpers for manually entered cells, which may contain Unicode whitespace."""

import json
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_WHITE_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def false_if_null(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(_WHITE_SPACE_CHARACTERS))


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))


def remove_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, f"{WHITE_SPACE}+", "")


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether the text contains the substring, ignoring case. Returns false for null."""
    return false_if_null(text.rlike(f"(?iu){re.escape(substring)}"))


def literal_map(mapping: Mapping[str, object], value_type: str = "string") -> Column:
    """Build a constant map column from a small mapping, as one literal instead of one per entry."""
    return F.from_json(F.lit(json.dumps(mapping)), f"map<string,{value_type}>")


def decode(code: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the code in the mapping, returning null if not found."""
    return F.try_element_at(literal_map(mapping), code)
