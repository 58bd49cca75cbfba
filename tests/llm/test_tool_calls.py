"""Tests for linking tool calls to their results. All chat messages are synthetic."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql.functions import col, isnull, lit, parse_json

from cityflow.llm.json_schema import violations
from cityflow.llm.tool_calls import link_tool_calls
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    many_small_tasks,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan

MESSAGE_SCHEMA = """conv_id bigint, turn bigint, role string, text string,
    tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"""
TOOL_SCHEMAS = {
    "any": {},
    "weather": {"properties": {"city": {"type": "string"}}, "required": ["city"]},
}


def make_assistant_message(turn, *calls, conv_id=1, text=None):
    return conv_id, turn, "assistant", text, list(calls), None


def make_tool_message(turn, call_id, text="ok", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def make_dependent_call(call_id, *dependency_ids):
    return (
        call_id,
        "any",
        json.dumps(
            {"inputs": [{"$ref": dependency_id} for dependency_id in dependency_ids]}
        ),
    )


def collect_transcript_events(spark, messages) -> list:
    messages = with_conflicting_columns(
        create_df(spark, MESSAGE_SCHEMA, messages), "step", "type", "json"
    )
    events_df = link_tool_calls(messages, TOOL_SCHEMAS)
    assert not re.search("Python|Arrow|Pandas|Window", get_physical_plan(events_df))
    return events_df.orderBy("conv_id", "turn", "step", "json").collect()


def test_events_are_ordered_and_serialized_as_canonical_json(spark):
    forecast_call = "b", "weather", '{ "days": 2.0, "city": {"$ref": "a"} }'
    events = collect_transcript_events(
        spark,
        [
            (1, 0, "user", 'Rain at "home"?', None, None),
            make_assistant_message(
                1, forecast_call, ("a", "any", "{}"), text="Let me see."
            ),
            make_tool_message(2, "b", '{"sky": "gr\\u00e9y", "mm": [1, null]}'),
            make_tool_message(3, "a", "Ashby"),
            (1, 4, "assistant", "Yes.", [], None),
        ],
    )
    assert [event.json for event in events] == [
        '{"content":"Rain at \\"home\\"?","role":"user","type":"message"}',
        '{"content":"Let me see.","role":"assistant","type":"message"}',
        '{"arguments":{},"id":"a","name":"any","type":"tool_call"}',
        '{"content":"Ashby","id":"a","name":"any","type":"tool_result"}',
        '{"arguments":{"city":{"$ref":"a"},"days":2},"id":"b","name":"weather","type":"tool_call"}',
        '{"content":{"mm":[1,null],"sky":"gréy"},"id":"b","name":"weather","type":"tool_result"}',
        '{"content":"Yes.","role":"assistant","type":"message"}',
    ]
    assert not any(event.problems for event in events)


def test_reports_validation_problems_without_dropping_events(spark):
    cases = [
        (
            [
                make_assistant_message(1, ("a", "weather", '{"city": 5}')),
                make_tool_message(2, "a"),
            ],
            [["$.city: type"], []],
        ),
        (
            [make_assistant_message(1, ("a", "any", "{} trailing"))],
            [["no_result", "malformed_arguments"]],
        ),
        (
            [make_assistant_message(1, ("a", "any", '{"x": 1, "x": 2}'))],
            [["no_result", "malformed_arguments"]],
        ),
        (
            [make_assistant_message(1, None), make_tool_message(2, None)],
            [["missing_id", "unknown_tool"], ["no_call"]],
        ),
        ([make_tool_message(1, "a")], [["no_call"]]),
        (
            [
                make_tool_message(0, "a"),
                make_assistant_message(1, make_dependent_call("a")),
            ],
            [[], ["before_call"]],
        ),
        (
            [
                make_assistant_message(1, make_dependent_call("a")),
                make_tool_message(2, "a"),
            ]
            * 2,
            [["duplicate_id"]] * 2 + [["duplicate_result"]] * 2,
        ),
        (
            [
                make_assistant_message(1, make_dependent_call("a", "a")),
                make_tool_message(2, "a"),
            ],
            [["circular_reference"], []],
        ),
        (
            [
                make_assistant_message(1, make_dependent_call("a", "b")),
                make_assistant_message(2, make_dependent_call("b", "a")),
            ],
            [["no_result", "unknown_reference"], ["no_result"]],
        ),
        ([(1, *[None] * 5), (1, 1, "user", "long " * 10**6, None, None)], [[], []]),
    ]
    messages = [
        (n or None, *row[1:]) for n, (rows, _) in enumerate(cases) for row in rows
    ]
    expected = [
        (n or None, event_problems)
        for n, (_, problems) in enumerate(cases)
        for event_problems in problems
    ]
    assert [
        (event.conv_id, event.problems)
        for event in collect_transcript_events(spark, messages)
    ] == expected


def test_calls_are_ordered_after_dependencies_in_long_conversation(spark):
    rng = random.Random(0)
    messages = []
    dependencies = {}
    for turn in range(0, 200, 2):
        call_ids = [
            f"{turn}-{n}" for n in range(60 if turn == 0 else rng.randint(1, 8))
        ]
        for call_id in call_ids:
            dependencies[call_id] = rng.sample(
                list(dependencies)[-4:], min(len(dependencies), 2)
            )
        rng.shuffle(call_ids)
        messages.append(
            make_assistant_message(
                turn,
                *(
                    make_dependent_call(call_id, *dependencies[call_id])
                    for call_id in call_ids
                ),
            )
        )
        messages += [make_tool_message(turn + 1, call_id) for call_id in call_ids]
    with many_small_tasks(spark):
        events = collect_transcript_events(spark, messages)
    positions = {
        (event.type, event.call_id): index for index, event in enumerate(events)
    }
    assert len(events) == 2 * len(dependencies) and not any(
        event.problems for event in events
    )
    for call_id, dependency_ids in dependencies.items():
        last_dependency_position = max(
            (
                positions["tool_result", dependency_id]
                for dependency_id in dependency_ids
            ),
            default=-1,
        )
        assert (
            last_dependency_position
            < positions["tool_call", call_id]
            < positions["tool_result", call_id]
        )


def test_resolves_unicode_escaped_refs_and_ignores_refs_inside_strings(spark):
    escaped_call = "a", "any", r'{"input": {"\u0024ref": "b"}}'
    quoted_call = "b", "any", json.dumps({"note": '{"$ref":"a"}'})
    events = collect_transcript_events(
        spark,
        [
            make_assistant_message(1, escaped_call, quoted_call),
            make_tool_message(2, "a"),
            make_tool_message(3, "b"),
        ],
    )
    assert [(event.call_id, event.problems) for event in events] == [
        (call_id, []) for call_id in "bbaa"
    ]


def test_empty_input_returns_no_events(spark):
    assert collect_transcript_events(spark, []) == []


def test_validates_json_schema_keywords(spark):
    enum_schema = {"enum": ["a", 1, None]}
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "code": {
                "type": "string",
                "minLength": 2,
                "maxLength": 3,
                "pattern": "^[A-Z]+$",
            },
            "list": {
                "type": "array",
                "minItems": 1,
                "maxItems": 2,
                "items": enum_schema,
            },
            "flags": {"additionalProperties": {"type": "boolean"}},
        },
    }
    cases = {
        '{"n": 9.0, "code": "AB", "list": [1.0, null], "flags": {"x": true}}': [],
        '{"n": null}': [],
        "[]": ["$: type"],
        '{"N": 1}': ["$.N: additionalProperties", "$.n: required"],
        '{"n": "1", "code": 12, "list": {}}': [
            "$.code: type",
            "$.list: type",
            "$.n: type",
        ],
        '{"n": 0.5}': ["$.n: minimum", "$.n: type"],
        '{"n": 10, "code": "a"}': [
            "$.code: minLength",
            "$.code: pattern",
            "$.n: maximum",
        ],
        '{"n": 1, "code": "ABCD", "list": []}': [
            "$.code: maxLength",
            "$.list: minItems",
        ],
        '{"n": 1, "list": ["1", "b", "a"]}': ["$.list: maxItems", "$.list[]: enum"],
        '{"n": 1, "code": null, "flags": {"x": 1}}': [
            "$.code: type",
            "$.flags.*: type",
        ],
    }
    violations_col = violations(parse_json("text"), schema, exempt=lambda _: lit(False))
    validated_df = documents(spark, list(cases)).withColumn("found", violations_col)
    assert dict(zip(cases, collect_sorted_by_id(validated_df, "found"))) == cases
    with pytest.raises(ValueError, match="oneOf"):
        violations(col("text"), {"items": {"oneOf": []}}, isnull)
