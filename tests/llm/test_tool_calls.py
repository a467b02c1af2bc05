"""Test tool call linking, ordering and validation. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from pleamar.llm.json_schema import parse_strict_json, find_violations
from pleamar.llm.tool_calls import MESSAGES_SCHEMA, format_chats
from tests.llm.corpora import make_df, generate_text

TOOLS = {"any": {}, "add": {"type": "object", "required": ["a"]}}


def call(call_id, *depends_on, tool="any", arguments="{}"):
    return call_id, tool, arguments, list(depends_on) or None


def make_tool_call_turn(turn, *calls, text=None, conv_id=1):
    return conv_id, turn, "assistant", text, None, list(calls)


def answers(turn, call_id, text="done", conv_id=1):
    return conv_id, turn, "tool", text, call_id, None


def formatted(spark, rows):
    events_df = format_chats(make_df(spark, rows, MESSAGES_SCHEMA), TOOLS)
    return events_df.orderBy("conv_id", "position").collect()


def test_formats_chat_as_canonical_json_in_dependency_order(spark):
    non_canonical_json = '{ "b": [1.50, {"z": null, "y": "\\u00e9"}],\n "a": 2.0 }'
    rows = [
        (1, 0, "user", 'say "hi"\n', None, None),
        make_tool_call_turn(
            1,
            call("sum", "get", tool="add", arguments=non_canonical_json),
            call("get"),
            text="wait",
        ),
        answers(2, "sum", "3"),
        (1, 3, "user", "well?", None, None),
        answers(200, "get", None),
    ]
    events = formatted(spark, rows + rows[1:3])
    assert [(event.position, event.problems) for event in events] == [
        (n, []) for n in range(7)
    ]
    assert [event.json for event in events] == [
        '{"content":"say \\"hi\\"\\n","role":"user","type":"message"}',
        '{"content":"wait","role":"assistant","type":"message"}',
        '{"arguments":{},"id":"get","name":"any","role":"assistant","type":"call"}',
        '{"content":null,"id":"get","name":"any","role":"tool","type":"result"}',
        '{"arguments":{"a":2,"b":[1.5,{"y":"é","z":null}]},'
        '"id":"sum","name":"add","role":"assistant","type":"call"}',
        '{"content":"3","id":"sum","name":"add","role":"tool","type":"result"}',
        '{"content":"well?","role":"user","type":"message"}',
    ]


def test_reports_all_validation_errors_without_dropping_events(spark):
    rows = [
        make_tool_call_turn(
            0, call("a", "b"), call("b", "a"), call("c", "later"), call(None), None
        ),
        make_tool_call_turn(
            1,
            call("a"),
            call("later", "c", tool="add"),
            call("e", tool=None, arguments="{} x"),
        ),
        *(
            answers(2 + n, call_id)
            for n, call_id in enumerate(["a", "b", "c", "later", "a", "?"])
        ),
        answers(9, "e", conv_id=2),
    ]
    events = formatted(spark, rows)
    assert [(event.kind, event.call_id, *event.problems) for event in events] == [
        ("call", "c", "unknown_dependency"),
        ("result", "c"),
        ("call", None, "missing_id"),
        ("call", "a", "dependency_cycle"),
        ("result", "a"),
        ("call", "b", "dependency_cycle"),
        ("result", "b"),
        ("call", "a", "duplicate_id"),
        ("call", "later", "$.a: required"),
        ("result", "later"),
        ("call", "e", "unanswered", "unknown_tool", "malformed_arguments"),
        ("result", "a", "duplicate_result"),
        ("result", "?", "orphan_result"),
        ("result", "e", "orphan_result"),
    ]
    assert json.loads(events[10].json)["arguments"] == "{} x"


def test_topologically_sorts_random_dags_in_long_conversation(spark):
    rng, rows, dependencies = random.Random(0), [], {}
    for turn in range(0, 600, 4):
        ids = [f"{turn}-{n}" for n in range(rng.randint(1, 7))]
        for n, call_id in enumerate(ids):
            dependencies[call_id] = rng.sample(ids[:n], rng.randint(0, n))
        rng.shuffle(ids)
        rows.append(
            make_tool_call_turn(
                turn, *(call(call_id, *dependencies[call_id]) for call_id in ids)
            )
        )
        rows += [answers(rng.randrange(600), call_id) for call_id in ids]
    events = formatted(spark, rows)
    positions = {(event.kind, event.call_id): event.position for event in events}
    assert sorted(positions.values()) == list(range(2 * len(dependencies)))
    assert not any(event.problems for event in events)
    for call_id, dep_ids in dependencies.items():
        assert positions["result", call_id] == positions["call", call_id] + 1
        assert all(
            positions["result", dep_id] < positions["call", call_id]
            for dep_id in dep_ids
        )


def test_handles_nulls_ties_and_long_texts(spark):
    texts = ["", "tied", generate_text(0, 150_000)]
    rows = [(None,) * 6, *((None, 5, "user", text, None, []) for text in texts)]
    events = formatted(spark, rows)
    assert events == formatted(spark, rows[::-1])
    assert [(event.conv_id, event.position) for event in events] == [
        (None, n) for n in range(4)
    ]
    assert {json.loads(event.json)["content"] for event in events[:3]} == set(texts)
    assert events[3].json == '{"content":null,"role":null,"type":"message"}'


def test_empty_input_returns_no_events(spark):
    assert formatted(spark, []) == []


def test_tool_columns_are_optional_for_plain_chats(spark):
    chat_df = make_df(
        spark,
        [(1, 0, "user", "hi")],
        "conv_id long, turn long, role string, text string",
    )
    (event,) = format_chats(chat_df, {}).collect()
    assert json.loads(event.json) == {
        "content": "hi",
        "role": "user",
        "type": "message",
    }


def test_validates_each_json_schema_keyword(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "s": {"type": "string", "minLength": 2, "maxLength": 3, "pattern": "^a"},
            "e": {"enum": [1, "x", None]},
            "l": {
                "type": "array",
                "minItems": 1,
                "items": {"type": "object", "required": ["k"]},
            },
        },
    }
    expected = {
        '{"n": 2.0, "s": "ab", "e": null, "l": [{"k": 1}]}': [],
        '{"n": null, "e": 1.0}': [],
        "[]": ["$: type"],
        '{"x": 1}': ["$.n: required", "$: additionalProperties"],
        '{"n": "3", "s": 5}': ["$.n: type", "$.s: type"],
        '{"n": 9.5}': ["$.n: type", "$.n: maximum"],
        '{"n": true, "e": "1"}': ["$.n: type", "$.e: enum"],
        '{"n": 0, "s": "b"}': ["$.n: minimum", "$.s: pattern", "$.s: minLength"],
        '{"n": 1e999, "l": []}': ["$.n: type", "$.l: minItems"],
        '{"n": 1, "l": [3, {}, 4]}': ["$.l[]: type", "$.l[].k: required"],
    }
    texts_df = make_df(spark, list(enumerate(expected)))
    violations_df = texts_df.select(
        "text", find_violations(parse_strict_json(col("text")), schema)
    )
    assert dict(violations_df.collect()) == expected
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(lit(None), {"oneOf": []})


def test_strict_parser_requires_single_complete_json_value(spark):
    invalid_inputs = [
        None,
        "",
        "{",
        "{} x",
        "{}] x",
        "{}} x",
        "1, 2",
        '{"a": 1, "a": 2}',
    ]
    parsed_df = make_df(spark, list(enumerate([*invalid_inputs, " {} "]))).select(
        parse_strict_json(col("text"))
    )
    assert parsed_df.toDF("value").filter("value IS NOT NULL").count() == 1
