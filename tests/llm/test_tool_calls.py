"""Test tool call linking, ordering and validation. All chat turns here are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support import collect_tuples, rows
from trastienda.llm.json_schema import find_violations
from trastienda.llm.tool_calls import CALL, RESULT, format_conversations, link_messages
from trastienda.operators.frames import create_small_df

ORDER_SCHEMA = {
    "type": "object",
    "properties": {
        "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "size": {"enum": ["S", 2, None]},
        "items": {
            "type": ["array", "null"],
            "items": {"type": "object", "required": ["sku"]},
        },
    },
    "required": ["n"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"order": ORDER_SCHEMA, "ping": {}}


def make_tool_call(
    call_id: str, *depends_on: str, name: str = "ping", **arguments
) -> tuple[str, str]:
    body = {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments,
    }
    return CALL, json.dumps(body, indent=1)


def result(call_id: str, content: object = "pong") -> tuple[str, str]:
    return RESULT, json.dumps({"id": call_id, "content": content})


def create_log_df(spark, messages: list[tuple]):
    df = create_small_df(
        spark, messages, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr(
        "*", "'extra' AS node", "'extra' AS position", "'extra' AS json"
    )


def make_turns(conv_id: int | None, *messages: tuple) -> list[tuple]:
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


def test_validates_arguments_against_schema(spark):
    expected = {
        '{"n": 2.0, "size": null, "items": [{"sku": 1}]}': [],
        '{"n": 9, "size": 2, "items": null}': [],
        '{"n": "2", "size": "2"}': ["type:$.n", "enum:$.size"],
        '{"n": 0.5}': ["type:$.n", "minimum:$.n"],
        '{"n": 10, "items": [{}, 3]}': [
            "maximum:$.n",
            "required:$.items[].sku",
            "type:$.items[]",
        ],
        '{"N": 1}': ["required:$.n", "unexpected:$.N"],
        "[]": ["type:$"],
    }
    df = create_small_df(spark, [[text] for text in expected], "text string")
    assert (
        dict(
            collect_tuples(
                df.select("text", find_violations(F.parse_json("text"), ORDER_SCHEMA))
            )
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.col("value"), {"oneOf": []})


def test_formats_conversations_as_canonical_json_in_bounded_parts(spark):
    order_call = make_tool_call("c1", name="order", size="S", n=1)
    chat = make_turns(
        1, ("user", 'Say "sí"'), result("c1", {"b": [1.50], "a": None}), order_call
    )
    long_chat = make_turns(None, *[("user", "word " * 1000)] * 7)
    edge_cases = [(2, None, None, None), (2, None, None, None), (2, 5, "user", "")]
    parts = rows(
        format_conversations(
            create_log_df(spark, [*chat, *long_chat, *edge_cases]),
            TOOL_SCHEMAS,
            part_messages=5,
        )
    )

    expected_messages = [
        {"role": "user", "content": 'Say "sí"'},
        {"role": CALL, "id": "c1", "name": "order", "arguments": {"size": "S", "n": 1}},
        {
            "role": RESULT,
            "id": "c1",
            "name": "order",
            "content": {"b": [1.5], "a": None},
        },
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert [part[:3] for part in parts] == [
        (None, 0, 5),
        (None, 1, 2),
        (1, 0, 3),
        (2, 0, 2),
    ]
    assert parts[2][3:] == (
        1,
        1,
        [],
        True,
        json.dumps({"messages": expected_messages}, **json_options),
    )
    assert parts[3][-1] == '{"messages":[{"content":"","role":"user"},{}]}'


def test_reports_validation_errors_without_dropping_messages(spark, as_if_large):
    invalid_chats = [
        make_turns(1, (CALL, "{broken"), (RESULT, None)),
        make_turns(2, make_tool_call("a"), make_tool_call("a", n=1), result("a")),
        make_turns(3, make_tool_call("a"), result("b")),
        make_turns(4, make_tool_call("a", "gone", name="teleport"), result("a")),
        make_turns(5, make_tool_call("a", "a"), result("a")),
        make_turns(6, make_tool_call("a", name="order"), result("a")),
    ]
    linked_df = link_messages(
        create_log_df(spark, sum(invalid_chats, [])), TOOL_SCHEMAS
    )
    assert [
        problems for _, _, problems in rows(linked_df, "conv_id", "turn", "problems")
    ] == [
        *(["malformed"], ["malformed"]),
        *([], ["duplicate_id"], []),
        *(["unanswered"], ["orphan_result"]),
        *(["unknown_dependency", "unknown_tool"], []),
        *(["cycle"], ["cycle"]),
        *(["required:$.n"], []),
    ]


def test_sorts_shuffled_messages_in_dependency_order(spark):
    rng = random.Random(0)
    log_rows = []
    dependencies = {}
    for conv_id in range(20):
        messages = [("user", "first"), ("assistant", "second")]
        for n, call_id in enumerate("abc"):
            dependencies[conv_id, call_id] = rng.sample("abc"[:n], rng.randint(0, n))
            for message in (
                make_tool_call(call_id, *dependencies[conv_id, call_id]),
                result(call_id),
            ):
                messages.insert(rng.randint(0, len(messages)), message)
        log_rows += make_turns(conv_id, *messages)

    linked_rows = link_messages(create_log_df(spark, log_rows), TOOL_SCHEMAS).collect()
    positions = {
        (m.conv_id, m.role, json.loads(m.json).get("id")): m.position
        for m in linked_rows
    }
    assert len(positions) == len(log_rows) and not any(
        message.problems for message in linked_rows
    )
    for (conv_id, call_id), deps in dependencies.items():
        assert positions[conv_id, "user", None] < positions[conv_id, "assistant", None]
        assert positions[conv_id, CALL, call_id] < positions[conv_id, RESULT, call_id]
        assert all(
            positions[conv_id, RESULT, dep] < positions[conv_id, CALL, call_id]
            for dep in deps
        )


def test_parts_reconstruct_full_conversation(spark, as_if_large):
    reversed_chat = [
        result("b"),
        make_tool_call("b", "a"),
        result("a"),
        make_tool_call("a"),
        ("user", "hello"),
    ]
    log_df = create_log_df(
        spark,
        2
        * [
            *make_turns(1, *reversed_chat),
            *make_turns(None, *reversed_chat),
            (2, 0, "user", ""),
        ],
    )

    def collect_messages(part_messages: int) -> list[tuple]:
        parts = rows(
            format_conversations(log_df, TOOL_SCHEMAS, part_messages),
            "conv_id",
            "part",
            "json",
        )
        return [
            (conv_id, m)
            for conv_id, _, text in parts
            for m in json.loads(text)["messages"]
        ]

    all_messages = collect_messages(part_messages=10)
    assert collect_messages(part_messages=2) == all_messages and len(all_messages) == 11
    order = [(m["role"], m.get("id")) for conv_id, m in all_messages if conv_id == 1]
    assert order == [
        (CALL, "a"),
        (RESULT, "a"),
        (CALL, "b"),
        (RESULT, "b"),
        ("user", None),
    ]


def test_handles_empty_input(spark):
    assert format_conversations(create_log_df(spark, []), {}).isEmpty()
