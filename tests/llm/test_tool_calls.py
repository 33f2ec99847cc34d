"""Tests for tool call linking. All messages, tools and malformed JSON are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bezelbook.llm.json_values import (
    canonical_json,
    parse_json,
    require_supported_schema,
    iter_schema_violations,
)
from bezelbook.llm.tool_calls import link_tool_calls
from tests.llm.corpus import table, with_conflicting_columns

MESSAGE_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string,"
    " tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
TOOLS = {
    "find": {
        "type": "object",
        "properties": {
            "city": {"type": "string"},
            "days": {"type": "integer", "minimum": 1},
        },
        "required": ["city"],
        "additionalProperties": False,
    },
    "any": True,
}


def make_assistant_message(conv_id, turn, *calls, text=None):
    fields = ("id", "name", "arguments")
    return (
        conv_id,
        turn,
        "assistant",
        text,
        [call and dict(zip(fields, call)) for call in calls],
    )


def make_tool_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def make_dependent_call(call_id, *dependency_ids):
    return (
        call_id,
        "any",
        json.dumps({"inputs": [{"$result": dep_id} for dep_id in dependency_ids]}),
    )


def collect_steps(spark, messages) -> dict:
    linked = link_tool_calls(
        with_conflicting_columns(table(spark, messages, MESSAGE_SCHEMA)), TOOLS
    )
    conversations = {}
    for row in linked.orderBy("step").collect():
        conversations.setdefault(row.conv_id, []).append(row)
        assert row.step == len(conversations[row.conv_id])
        assert canonical_json(parse_json(row.json)) == row.json
    return conversations


@pytest.fixture(scope="module")
def steps(spark):
    return collect_steps(
        spark,
        [
            (1, 0, "user", "Weather in Köln?"),
            make_assistant_message(
                1,
                1,
                make_dependent_call("b", "a"),
                ("a", "find", '{ "days": 2.0, "city": "K\\u00f6ln" }'),
            ),
            make_tool_message(1, 2, "b"),
            make_tool_message(1, 3, "a", "rain\n"),
            make_assistant_message(
                1, 4, make_dependent_call("c", "a", "b"), text="One more."
            ),
            make_tool_message(1, 5, "c"),
            make_assistant_message(
                2,
                0,
                make_dependent_call("a", "b"),
                make_dependent_call("b", "a"),
                make_dependent_call("c", "a"),
                make_dependent_call("d", "e"),
            ),
            make_assistant_message(
                2,
                1,
                ("e", "find", '{"days": 0, "x": 1}'),
                ("f", "fly", "{}"),
                ("g", "any", "{"),
            ),
            *[make_tool_message(2, 2, call_id) for call_id in "abcdef"],
            make_tool_message(2, 3, "z"),
            *[
                make_assistant_message(3, 0, ("a", "any", None)),
                make_tool_message(3, 1, "a"),
            ]
            * 2,
            make_assistant_message(None, None, None, (None, None, "[" * 100_000)),
            make_tool_message(None, 1, None, None),
            (None, 2, None, "x" * 1_000_000),
        ],
    )


def test_calls_follow_dependencies_and_results_follow_calls(steps):
    assert [(row.kind, row.call_id) for row in steps[1]] == [
        ("message", None),
        ("call", "a"),
        ("result", "a"),
        ("call", "b"),
        ("result", "b"),
        ("message", None),
        ("call", "c"),
        ("result", "c"),
    ]
    assert not any(row.errors for row in steps[1])
    assert [row.json for row in steps[1][:3]] == [
        '{"content":"Weather in Köln?","role":"user","type":"message"}',
        '{"arguments":{"city":"Köln","days":2},"id":"a","name":"find","role":"assistant",'
        '"type":"call"}',
        '{"content":"rain\\n","id":"a","name":"find","role":"tool","type":"result"}',
    ]


def test_reports_errors_without_dropping_rows(steps):
    assert [(row.call_id, row.errors) for row in steps[2] if row.errors] == [
        ("d", ["unresolved reference"]),
        ("a", ["circular reference"]),
        ("b", ["circular reference"]),
        ("c", ["circular reference"]),
        ("e", ["$.days: minimum", "$.x: not allowed", "$: required"]),
        ("f", ["unknown tool"]),
        ("g", ["malformed arguments", "no result"]),
        ("z", ["no call"]),
    ]
    assert len(steps[2]) == 14


def test_duplicate_rows_are_linked_once_and_flagged(steps):
    assert [(row.kind, row.errors) for row in steps[3]] == [
        ("call", []),
        ("result", []),
        ("call", ["repeated id"]),
        ("result", ["repeated id"]),
    ]


def test_null_call_ids_do_not_match(steps):
    assert [(row.kind, row.errors) for row in steps[None]] == [
        ("call", ["malformed arguments", "no result", "unknown tool"]),
        ("result", ["no call"]),
        ("message", []),
    ]


def test_long_conversation_is_ordered_across_partitions(spark, like_a_cluster):
    chained_calls = [
        make_assistant_message(1, turn, make_dependent_call(f"c{turn}", f"c{turn - 1}"))
        for turn in range(1, 600)
    ]
    late_results = [
        make_tool_message(1, 2000 - turn, f"c{turn}") for turn in range(600)
    ]
    (rows,) = collect_steps(
        spark,
        [
            make_assistant_message(1, 0, make_dependent_call("c0")),
            *chained_calls,
            *late_results,
        ],
    ).values()
    assert [row.call_id for row in rows] == [f"c{step // 2}" for step in range(1200)]
    assert not any(row.errors for row in rows)


def test_empty_input_returns_no_steps(spark):
    assert collect_steps(spark, []) == {}


def test_canonical_numbers_and_key_order():
    text = '[1.0, -0.0, 1e21, 1e20, 1E-7, 0.000001, 4.50, 12345678901234567890123, "\\ud800"]'
    assert canonical_json(parse_json(text)) == (
        '[1,0,1e+21,100000000000000000000,1e-7,0.000001,4.5,12345678901234567890123,"\\ud800"]'
    )
    assert canonical_json({"～": 1, "\U0001f600": 2}) == '{"\U0001f600":2,"～":1}'


@settings(deadline=None, database=None)
@given(
    st.recursive(
        st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text(),
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
        max_leaves=10,
    )
)
def test_canonical_json_round_trips(value):
    assert parse_json(canonical_json(value)) == value


@pytest.mark.parametrize("text", ['{"a": 1, "a": 2}', "NaN", "1e999", "{'a': 1}"])
def test_rejects_non_strict_json(text):
    with pytest.raises(ValueError):
        parse_json(text)


@pytest.mark.parametrize(
    "value, schema, broken",
    [
        (True, {"type": "integer"}, ["$: type"]),
        (2.0, {"type": ["integer", "null"]}, []),
        (1, {"enum": [True, "1"]}, ["$: enum"]),
        (1.0, {"const": 1}, []),
        (
            "abc",
            {"maxLength": 2, "pattern": "^b", "minimum": 9},
            ["$: maxLength", "$: pattern"],
        ),
        (
            [1, "x"],
            {"items": {"type": "number"}, "minItems": 3},
            ["$: minItems", "$[1]: type"],
        ),
        (5, {"anyOf": [{"type": "string"}, {"exclusiveMaximum": 5}]}, ["$: anyOf"]),
    ],
)
def test_reports_schema_violations(value, schema, broken):
    assert list(iter_schema_violations(value, schema, lambda _: False)) == broken


def test_rejects_unsupported_schemas():
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_schema({"properties": {"a": {"oneOf": []}}})
