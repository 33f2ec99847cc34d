"""Strict parsing of an upload's JSON metadata."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Never returns null.

    `from_json` ignores trailing content after the first value. To reject it, the text must parse
    both as the only element of an array and as the only member of an object.
    """
    parsed_array = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT_JSON_OPTIONS
    )
    parsed_object = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")),
        "map<string,string>",
        _STRICT_JSON_OPTIONS,
    )
    return (
        parsed_object.isNotNull()
        & F.array_size(parsed_array).eqNullSafe(1)
        & text.rlike(r"^[ \t\r\n]*\{")
    )


def get_json_string_field(text: Column, field_name: str) -> Column:
    """Return a top-level field if it is a string, else null. Duplicate keys use the last value."""
    value = F.from_json(text, f"`{field_name}` variant", _STRICT_JSON_OPTIONS)[
        field_name
    ]
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
