"""Convert chat logs with tool calls into ordered, validated steps in canonical JSON.

An argument of the form `{"$result": "<call id>"}` references the result of another call. A call can
only depend on calls in the same or an earlier message. Sorting messages by turn and each message's
calls topologically therefore orders a conversation of any length without collecting it.
"""

import heapq
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bezelbook.llm.frames import sanitize_text
from bezelbook.llm.json_values import (
    Schema,
    canonical_json,
    parse_json,
    require_supported_schema,
    iter_schema_violations,
)
from bezelbook.operators.joins import lookup
from bezelbook.operators.ordering import number_rows
from bezelbook.staging import stage, stage_result

RESULT_REF_KEY = "$result"

_VALIDATED_CALLS_SCHEMA = (
    "array<struct<call_id: string, tool: string, arguments: string, needs: array<string>,"
    " errors: array<string>>>"
)
_CALL_KEY = ["conversation", "call_id"]


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Convert messages to steps, with each call after its dependencies and followed by its result.

    Messages have `conv_id`, `turn`, `role`, `text`, `tool_calls` (an array of `id`, `name` and JSON
    `arguments`) and, for the role `tool`, the `tool_call_id` they respond to. Other columns are
    ignored. `tools` maps each tool's name to the JSON Schema of its arguments.

    A step has `conv_id`, `step` (1-based), `turn`, `kind` (message, call or result), `call_id`,
    `tool`, its canonical `json` and a sorted array of `errors`. Invalid steps are never dropped:

    - Call errors are `unknown tool`, `malformed arguments` (the arguments are kept as a string), a
      `path: keyword` for each schema violation, `no result`, `circular reference` (the call is in
      or depends on a cycle, and sorts last in its message) and `unresolved reference` (to an
      unknown or later call).
    - The first call and first result with a given id in a conversation are paired. Later ones,
      such as duplicate rows, get `repeated id` and keep their position. An unmatched result gets
      `no call` and also keeps its position. A null id never matches.

    Null arguments become `{}`, null text becomes empty, and null `tool_calls` entries are skipped.
    A message containing only calls has no step of its own. Null `conv_id`s form one conversation,
    null turns sort first, and ties on turn are broken by a content hash. Empty input returns an
    empty result.
    """
    for schema in tools.values():
        require_supported_schema(schema)
    steps = stage(_split_into_steps(messages, dict(tools)))
    ordered_steps = stage_result(messages.sparkSession, lambda: _order_steps(steps))
    return (
        steps.select(
            "id", "conversation.conv_id", "turn", "kind", "role", "call_id", "body"
        )
        .join(ordered_steps, "id")
        .select(
            "conv_id", "step", "turn", "kind", "call_id", "tool", "errors", _step_json()
        )
    )


def _order_steps(steps: DataFrame) -> DataFrame:
    """Return `step`, `tool` and `errors` for each `id`, without reading or shuffling any text."""
    kind, position = F.col("kind"), F.col("place")
    calls = steps.where(kind == "call")
    results = steps.where(kind == "result")
    first_calls = calls.groupBy(*_CALL_KEY).agg(
        F.min("place").alias("call_place"),
        F.min_by("tool", "place").alias("called_tool"),
    )
    first_results = results.groupBy(*_CALL_KEY).agg(
        F.min("place").alias("result_place")
    )
    links = stage(
        first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEY, "left")
    )

    is_call = kind == "call"
    has_call = F.col("call_place").isNotNull()
    is_first = position.eqNullSafe(F.col("call_place")) | position.eqNullSafe(
        F.col("result_place")
    )
    link_errors = F.array(
        F.when(has_call & ~is_first, "repeated id"),
        F.when(is_call & F.col("result_place").isNull(), "no result"),
        F.when(~is_call & ~has_call, "no call"),
        F.when(F.col("unresolved"), "unresolved reference"),
    )
    updates = {
        "errors": F.sort_array(F.concat("errors", F.array_compact(link_errors))),
        "tool": F.when(is_first, F.col("called_tool")).otherwise(F.col("tool")),
        "place": F.when(is_first, F.col("call_place")).otherwise(position),
    }
    columns = ["id", "conversation", "kind", *updates]
    linked_steps = stage(
        lookup(calls.union(results), links, _CALL_KEY)
        .join(_find_unresolved_references(calls, links), "id", "left")
        .withColumns(updates)
        .select(*columns)
        .union(steps.where(kind == "message").select(*columns))
    )
    numbered_steps = number_rows(
        linked_steps, ["conversation"], ["place", "kind"], "step"
    )
    return numbered_steps.select("id", "step", "tool", "errors")


def _split_into_steps(messages: DataFrame, tools: dict[str, Schema]) -> DataFrame:
    """Explode messages into one row per text and per call, with an `id` and a `place` sort key."""
    validated_type = DataType.fromDDL(_VALIDATED_CALLS_SCHEMA)
    arrow_type = to_arrow_type(validated_type)

    def validate_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(partial(_validate_and_sort_calls, tools), batch.to_pylist()), arrow_type
        )

    def sanitize_call(call: Column) -> Column:
        fields = ("id", "name", "arguments")
        return F.struct(*[F.make_valid_utf8(call[name]).alias(name) for name in fields])

    calls = F.transform(F.array_compact("tool_calls"), sanitize_call)
    call = F.col("call")
    rank = F.col("rank")
    is_result = F.col("role").eqNullSafe("tool")
    is_call = call.isNotNull()
    return (
        messages.select(
            F.struct(F.col("conv_id").alias("conv_id")).alias("conversation"),
            F.col("turn").alias("turn"),
            F.make_valid_utf8("role").alias("role"),
            sanitize_text().alias("text"),
            F.make_valid_utf8("tool_call_id").alias("answers"),
            F.xxhash64("role", "text", "tool_calls", "tool_call_id").alias("content"),
            F.arrow_udf(validate_batch, validated_type)(calls).alias("calls"),
        )
        .withColumn("message", F.monotonically_increasing_id())
        .select(
            "*",
            F.posexplode(F.array_prepend("calls", F.lit(None))).alias("rank", "call"),
        )
        .where(is_call | is_result | (F.col("text") != "") | (F.size("calls") == 0))
        .select(
            F.monotonically_increasing_id().alias("id"),
            "conversation",
            F.struct("turn", "content", "message", rank).alias("place"),
            "turn",
            "role",
            F.when(is_call, "call")
            .when(is_result, "result")
            .otherwise("message")
            .alias("kind"),
            F.when(is_call, call.call_id)
            .when(is_result, F.col("answers"))
            .alias("call_id"),
            call.tool.alias("tool"),
            F.when(is_call, call.arguments).otherwise(F.col("text")).alias("body"),
            call.needs.alias("needs"),
            F.coalesce(call.errors, F.array()).alias("errors"),
        )
    )


def _find_unresolved_references(calls: DataFrame, links: DataFrame) -> DataFrame:
    references = calls.select(
        "id", "conversation", "place", F.explode("needs").alias("call_id")
    )
    is_resolved = F.coalesce(F.col("call_place") < F.col("place"), F.lit(False))
    unresolved = lookup(references, links, _CALL_KEY).where(~is_resolved)
    return unresolved.select("id", F.lit(True).alias("unresolved")).distinct()


def _step_json() -> Column:
    def serialize_batch(steps: pa.Array) -> pa.Array:
        return pa.array(
            [_serialize_step(**step) for step in steps.to_pylist()], pa.string()
        )

    step = F.struct("kind", "role", "call_id", "tool", "body")
    return F.arrow_udf(serialize_batch, "string")(step).alias("json")


def _serialize_step(kind: str, role: str, call_id: str, tool: str, body: str) -> str:
    record = {"type": kind, "role": role}
    if kind != "message":
        record |= {"id": call_id, "name": tool}
    if kind != "call":
        return canonical_json(record | {"content": body})
    # The arguments are already canonical JSON and their key sorts first, so prepend them as is.
    return f'{{"arguments":{body},{canonical_json(record)[1:]}'


def _validate_and_sort_calls(
    tools: dict[str, Schema], calls: list[dict] | None
) -> list[dict]:
    """Validate and topologically sort a message's calls (Kahn), breaking ties by input order."""
    validated = [_validate_call(tools, call) for call in calls or ()]
    index_by_id: dict[str, int] = {}
    for index, call in enumerate(validated):
        index_by_id.setdefault(call["call_id"], index)

    in_degrees = []
    dependents = [[] for _ in validated]
    for index, call in enumerate(validated):
        local_dependencies = [
            index_by_id[ref] for ref in call["needs"] if ref in index_by_id
        ]
        call["needs"] = [ref for ref in call["needs"] if ref not in index_by_id]
        in_degrees.append(len(local_dependencies))
        for dependency in local_dependencies:
            dependents[dependency].append(index)

    sorted_calls = []
    ready = [index for index, degree in enumerate(in_degrees) if degree == 0]
    while ready:
        index = heapq.heappop(ready)
        sorted_calls.append(validated[index])
        for dependent in dependents[index]:
            in_degrees[dependent] -= 1
            if in_degrees[dependent] == 0:
                heapq.heappush(ready, dependent)
    blocked_calls = [
        call for call, degree in zip(validated, in_degrees, strict=True) if degree
    ]
    for call in blocked_calls:
        call["errors"].append("circular reference")
    return sorted_calls + blocked_calls


def _validate_call(tools: dict[str, Schema], call: dict) -> dict:
    try:
        arguments = parse_json(call["arguments"] or "{}")
        serialized, refs = canonical_json(arguments), sorted(
            set(_iter_references(arguments))
        )
        errors = list(
            iter_schema_violations(
                arguments, tools.get(call["name"], True), _is_reference
            )
        )
    except (ValueError, RecursionError):
        serialized, refs, errors = (
            canonical_json(call["arguments"]),
            [],
            ["malformed arguments"],
        )
    if call["name"] not in tools:
        errors.append("unknown tool")
    return {
        "call_id": call["id"],
        "tool": call["name"],
        "arguments": serialized,
        "needs": refs,
        "errors": errors,
    }


def _is_reference(value) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_REF_KEY), str)
    )


def _iter_references(value) -> Iterator[str]:
    if _is_reference(value):
        yield value[RESULT_REF_KEY].encode(errors="replace").decode()
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_references(child)
