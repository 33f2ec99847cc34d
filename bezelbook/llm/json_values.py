"""Strict JSON parsing, schema validation and canonical serialization."""

import json
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from decimal import Decimal
from math import isfinite

Schema = Mapping | bool

_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}

# Maps each JSON Schema range or length keyword to the type it applies to and its comparison.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "required",
    "anyOf",
    *_BOUNDS,
}
_SUBSCHEMA_KEYWORDS = {"properties", "additionalProperties", "items"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_JSON_ENCODER = json.JSONEncoder(ensure_ascii=False)
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def parse_json(text: str):
    """Parse a JSON string, raising ValueError on duplicate keys or non-finite numbers."""

    def parse_finite(literal: str) -> float:
        if not isfinite(number := float(literal)):
            raise ValueError(f"{literal} is not a finite number")
        return number

    def reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
        if len(record := dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return record

    return json.loads(
        text,
        parse_float=parse_finite,
        parse_constant=parse_finite,
        object_pairs_hook=reject_duplicate_keys,
    )


def canonical_json(value) -> str:
    """Serialize a value as RFC 8785 canonical JSON, except that integers keep full precision."""
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be", "surrogatepass"))
        members = (
            f"{canonical_json(key)}:{canonical_json(value[key])}" for key in keys
        )
        return f"{{{','.join(members)}}}"
    if isinstance(value, list):
        return f"[{','.join(map(canonical_json, value))}]"
    if isinstance(value, float):
        return _format_number(value)
    text = _JSON_ENCODER.encode(value)
    return _LONE_SURROGATE.sub(lambda match: f"\\u{ord(match[0]):04x}", text)


def _format_number(number: float) -> str:
    normalized = Decimal(repr(number + 0.0)).normalize()
    return format(normalized, "f" if -7 < normalized.adjusted() < 21 else "e")


def require_supported_schema(schema: Schema) -> None:
    """Raise ValueError on schema keywords that `iter_schema_violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unknown := schema.keys()
        - _VALIDATION_KEYWORDS
        - _SUBSCHEMA_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported schema keywords: {', '.join(sorted(unknown))}")
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        require_supported_schema(subschema)


def iter_schema_violations(
    value, schema: Schema, is_unresolved: Callable[[object], bool], path: str = "$"
) -> Iterator[str]:
    """Validate a value against a JSON Schema, yielding each violation as `path: keyword`.

    Values matching `is_unresolved` are placeholders and satisfy every schema except `False`.
    """
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or is_unresolved(value):
        return
    for keyword in sorted(schema.keys() & _VALIDATION_KEYWORDS):
        if not _satisfies_keyword(value, keyword, schema[keyword], is_unresolved):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        item_schema = schema.get("items", True)
        for index, element in enumerate(value):
            yield from iter_schema_violations(
                element, item_schema, is_unresolved, f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for key in sorted(value):
            child_path = f"{path}.{canonical_json(key)[1:-1]}"
            yield from iter_schema_violations(
                value[key],
                properties.get(key, additional_schema),
                is_unresolved,
                child_path,
            )


def _satisfies_keyword(
    value, keyword: str, constraint, is_unresolved: Callable[[object], bool]
) -> bool:
    json_type = _TYPE_NAMES[type(value)]
    match keyword:
        case "type":
            allowed = [constraint] if isinstance(constraint, str) else constraint
            return json_type in allowed or (
                "integer" in allowed and json_type == "number" and value % 1 == 0
            )
        case "enum":
            return canonical_json(value) in map(canonical_json, constraint)
        case "const":
            return canonical_json(value) == canonical_json(constraint)
        case "pattern":
            return json_type != "string" or re.search(constraint, value) is not None
        case "required":
            return json_type != "object" or value.keys() >= set(constraint)
        case "anyOf":
            return any(
                not any(iter_schema_violations(value, subschema, is_unresolved))
                for subschema in constraint
            )
    applicable_type, compare = _BOUNDS[keyword]
    return json_type != applicable_type or compare(
        value if json_type == "number" else len(value), constraint
    )
