"""Tests for tool call linking and validation using synthetic conversations."""

import json
import random

import pytest

from logweir.llm.json_schema import violations
from logweir.llm.tool_calls import link_messages, transcripts
from tests.llm.support import LONG_TEXT, table, with_conflicting_columns
from tests.support.rows import get_physical_plan, values

MESSAGES_SCHEMA = """conv_id bigint, turn bigint, role string, text string,
    call_id string, tool string, arguments string"""
TOOL_SCHEMAS = {
    "any": {"type": "object"},
    "add": {"properties": {"a": {"type": "integer"}}},
}


def call(call_id: str | None, *deps: str, turn=1, tool="any", arguments=None) -> tuple:
    arguments = arguments or json.dumps({"uses": [{"$result": dep} for dep in deps]})
    return turn, "assistant", None, call_id, tool, arguments


def result(call_id: str | None, turn: int = 2) -> tuple:
    return turn, "tool", f"result of {call_id}", call_id


def chats(spark, *conversations: list[tuple]):
    rows = [
        (conv_id, *message)
        for conv_id, messages in enumerate(conversations)
        for message in messages
    ]
    return table(spark, MESSAGES_SCHEMA, random.Random(1).sample(rows, len(rows)))


def test_transcript_is_canonical_json_in_dependency_order(spark):
    arguments = (
        '{ "z": 1.50, "a": {"$result": "b"},\n "m": {"é": "\\u0041\\n", "b": [null]} }'
    )
    conversation = [
        (0, "user", 'Say "hi"'),
        call("a", tool="add", arguments=arguments),
        call("b", arguments="{}"),
        (1, "assistant", "One moment"),
        result("a"),
        (3, "assistant", "Done"),
        result("b", turn=4),
    ]
    transcripts_df = transcripts(chats(spark, conversation), TOOL_SCHEMAS)
    ((text, n_calls, problems),) = values(transcripts_df, "json", "n_calls", "problems")
    expected_messages = [
        {"role": "user", "content": 'Say "hi"'},
        {"role": "assistant", "content": "One moment"},
        {"role": "assistant", "tool_call": {"id": "b", "name": "any", "arguments": {}}},
        {"role": "tool", "tool_call_id": "b", "content": "result of b"},
        {
            "role": "assistant",
            "tool_call": {"id": "a", "name": "add", "arguments": json.loads(arguments)},
        },
        {"role": "tool", "tool_call_id": "a", "content": "result of a"},
        {"role": "assistant", "content": "Done"},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert (text, n_calls, problems) == (
        json.dumps({"messages": expected_messages}, **json_options),
        2,
        [],
    )
    assert "Python" not in get_physical_plan(
        transcripts_df
    ) and "Arrow" not in get_physical_plan(transcripts_df)


def test_calls_are_ordered_after_their_dependencies(spark):
    rng, graphs = random.Random(2), []
    for _ in range(30):
        ids = rng.sample(["a", "b", "c", "d", 'q"\\', "é"], 6)
        graphs.append(
            {id_: rng.sample(ids[:n], min(n, 2)) for n, id_ in enumerate(ids)}
        )
    conversations = [
        [m for id_, deps in g.items() for m in (call(id_, *deps), result(id_))]
        for g in graphs
    ]
    linked_df = link_messages(chats(spark, *conversations), TOOL_SCHEMAS).where(
        "size(problems) = 0"
    )
    positions = {
        row[:3]: row[3]
        for row in values(linked_df, "conv_id", "call_id", "kind", "position")
    }
    assert sorted(positions.values()) == sorted([*range(12)] * 30)
    for conv_id, graph in enumerate(graphs):
        for id_, deps in graph.items():
            assert positions[conv_id, id_, "call"] < positions[conv_id, id_, "result"]
            assert all(
                positions[conv_id, dep, "result"] < positions[conv_id, id_, "call"]
                for dep in deps
            )


def test_reports_validation_errors_without_dropping_messages(spark):
    cases = [
        ("missing result", [call("a")]),
        ("result without call", [result("a")]),
        ("missing id", [call(None), result(None)]),
        (
            "duplicate id",
            [call("a"), result("a"), result("a", turn=3), call("a", turn=5)],
        ),
        (
            "circular dependency",
            [call("a", "b"), call("b", "a"), result("a"), result("b")],
        ),
        ("unknown dependency", [call("a", "nobody"), result("a")]),
        (
            "unknown dependency",
            [call("a", "b"), result("a"), call("b", turn=7), result("b", 8)],
        ),
        ("unknown tool", [call("a", tool="other"), result("a")]),
        ("malformed arguments", [call("a", arguments='{"cut'), result("a")]),
        ("add.a: type", [call("a", tool="add", arguments='{"a": "1"}'), result("a")]),
    ]
    transcripts_df = transcripts(
        chats(spark, *(rows for _, rows in cases)), TOOL_SCHEMAS
    )
    message_count_expr = "json_array_length(get_json_object(json, '$.messages'))"
    assert values(transcripts_df, "conv_id", "problems", message_count_expr) == [
        (conv_id, [problem], len(rows)) for conv_id, (problem, rows) in enumerate(cases)
    ]


def collect_violations(spark, schema: dict, texts) -> dict[str, list[str]]:
    df = table(spark, "text string", [(text,) for text in texts])
    parsed_df = df.selectExpr("text", "parse_json(text) AS v")
    return dict(values(parsed_df, "text", f"{violations('v', schema)} AS found"))


def test_validates_arguments_against_each_schema_keyword(spark):
    stop_schema = {
        "type": "object",
        "required": ["at"],
        "additionalProperties": {"type": "number"},
    }
    schema = {
        "type": "object",
        "required": ["city"],
        "additionalProperties": False,
        "properties": {
            "city": {"type": ["string", "null"], "maxLength": 4, "pattern": "^[A-Z]"},
            "days": {"type": "integer", "minimum": 1, "exclusiveMaximum": 8},
            "unit": {"enum": ["C", 2, None]},
            "stops": {"type": "array", "maxItems": 2, "items": stop_schema},
        },
    }
    cases = {
        '{"city": "Köln", "days": 7.0, "unit": 2, "stops": [{"at": 1e3}]}': [],
        '{"city": null, "unit": null}': [],
        "[]": ["$: type"],
        '{"City": "Oslo"}': ["$.city: required", "$: additionalProperties"],
        '{"city": "paris"}': ["$.city: pattern", "$.city: maxLength"],
        '{"city": 5, "days": 0.5}': ["$.city: type", "$.days: type", "$.days: minimum"],
        '{"city": "A", "days": 8, "unit": "2"}': [
            "$.days: exclusiveMaximum",
            "$.unit: enum",
        ],
        '{"city": "A", "stops": [{}, {"at": true}, 3]}': [
            "$.stops: maxItems",
            "$.stops[].at: required",
            "$.stops[].*: type",
            "$.stops[]: type",
        ],
    }
    assert collect_violations(spark, schema, cases) == cases


def test_supports_schema_composition_and_local_refs(spark):
    point_schema = {"type": "object", "required": ["x"], "maxProperties": 2}
    schema = {
        "$defs": {
            "a/point": point_schema,
            "line": {"items": {"$ref": "#/$defs/a~1point"}},
        },
        "properties": {
            "at": {"anyOf": [{"$ref": "#/$defs/a~1point"}, {"type": "null"}]},
            "line": {"$ref": "#/$defs/line", "uniqueItems": True},
            "size": {"oneOf": [{"type": "integer"}, {"type": "number", "minimum": 10}]},
            "mode": {"allOf": [{"type": "string"}, {"not": {"const": "off"}}]},
            "gone": False,
        },
    }
    cases = {
        '{"at": null, "line": [{"x": 1}, {"x": 2}], "size": 3, "mode": "on"}': [],
        '{"at": {"x": 1}, "size": 10.5}': [],
        '{"at": {"x": 1, "y": 2, "z": 3}, "size": 0.5}': [
            "$.at: anyOf",
            "$.size: oneOf",
        ],
        '{"size": 12, "mode": "off"}': ["$.size: oneOf", "$.mode: not"],
        '{"mode": 1, "gone": null}': ["$.mode: type", "$.gone: not"],
        '{"line": [{"x": 1, "y": 2}, {"y": 2.0, "x": 1}, {}]}': [
            "$.line: uniqueItems",
            "$.line[].x: required",
        ],
    }
    assert collect_violations(spark, schema, cases) == cases


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ({"anyOf": [{"patternProperties": {}}]}, "patternProperties"),
        ({"$ref": "#/$defs/absent"}, "absent"),
        ({"$ref": "other.json#/$defs/a", "$defs": {"a": {}}}, "other.json"),
        ({"items": {"$ref": "#"}}, "recursive"),
        (
            {"$ref": "#/$defs/a", "$defs": {"a": {"items": {"$ref": "#/$defs/a"}}}},
            "recursive",
        ),
    ],
)
def test_rejects_unsupported_schemas(schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        violations("v", schema)


def test_splits_long_conversations_into_parts(spark):
    conversation = [(turn, "user", str(turn)) for turn in range(-600, 900)]
    parts = values(
        transcripts(chats(spark, conversation), {}, max_messages=400), "part", "json"
    )
    contents = [
        [m["content"] for m in json.loads(text)["messages"]] for _, text in parts
    ]
    assert [len(part) for part in contents] == [400, 400, 400, 300]
    assert sum(contents, []) == [text for *_, text in conversation]


def test_splitting_conversations_preserves_message_order(spark):
    conversation = [
        call("a", "b"),
        call("b"),
        call(None),
        result("a"),
        result("b", 5),
        result(None),
    ]
    conversation += [
        (1, "user", "tie"),
        (1, "user", "other tie"),
        (None, "user", "last"),
    ]
    messages_df = chats(spark, conversation, conversation[:4])

    def collect_messages(max_messages: int) -> list[tuple]:
        parts = values(
            transcripts(messages_df, TOOL_SCHEMAS, max_messages),
            "conv_id",
            "part",
            "json",
        )
        return [
            (conv_id, m)
            for conv_id, _, text in parts
            for m in json.loads(text)["messages"]
        ]

    unsplit = collect_messages(100)
    assert len(unsplit) == 13 and collect_messages(4) == unsplit


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, None, None),
        *[(None, 1, "user", LONG_TEXT)] * 2,
    ]
    rows += [(1, 0, "user", ""), (1, 0, "user", "tie")]
    messages_df = with_conflicting_columns(
        table(spark, MESSAGES_SCHEMA, rows).drop("tool", "arguments")
    )
    actual = dict(
        values(transcripts(messages_df, TOOL_SCHEMAS), "conv_id IS NULL", "json")
    )
    null_id_messages, tied_messages = (
        json.loads(actual[key])["messages"] for key in (True, False)
    )
    assert [message.get("content") for message in null_id_messages] == [
        None,
        LONG_TEXT,
        "last",
    ]
    assert sorted(message["content"] for message in tied_messages) == ["", "tie"]
    assert transcripts(messages_df.limit(0), TOOL_SCHEMAS).isEmpty()
