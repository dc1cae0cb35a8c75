"""Tests for tool call formatting and validation. All chat turns and tool calls are synthetic."""

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql.functions import array, array_compact, col, lit, parse_json, size, when

from loadcast.llm.corpus import SCHEMAS, read_corpus_table
from loadcast.llm.json_schema import find_violations
from loadcast.llm.tool_calls import CALLS_TYPE, format_conversations
from loadcast.operators.groups import MAX_GROUP_ROWS
from tests.support import make_dataframe, read_input, collect_sorted_rows

MESSAGES_SCHEMA = (
    f"{SCHEMAS['conversations']}, tool_calls {CALLS_TYPE}, tool_call_id string"
)
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer"}},
        "required": ["a"],
    },
    "any": {},
}


def make_tool_call(
    call_id: str | None,
    *dependencies: str,
    name: str | None = "any",
    arguments: str | None = "{}",
) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies) or None,
    }


def make_tool_call_message(turn: int, *calls: dict | None, conv_id: int = 1) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def result(
    turn: int, call_id: str | None, text: str = "done", conv_id: int = 1
) -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def format_and_collect(spark, rows: list[tuple], *columns: str) -> list[tuple]:
    messages = make_dataframe(spark, rows, MESSAGES_SCHEMA).withColumns(
        {name: lit(0) for name in ("id", "position", "moment")}
    )
    return [
        row[2:]
        for row in collect_sorted_rows(
            format_conversations(messages, TOOLS), "conv_id", "position", *columns
        )
    ]


def canonical(message: str) -> str:
    return json.dumps(
        json.loads(message), sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )


def test_links_orders_and_serializes_conversation(spark):
    nested_arguments = ' { "z" : [ {"y":1, "x":"é\\n"} ], "a": 2.0 }'
    rows = [
        result(0, "first", "1"),
        (1, 1, "user", 'Say "hi"'),
        make_tool_call_message(
            2,
            make_tool_call("second", "first", arguments="{oops"),
            make_tool_call("first", name="add", arguments=nested_arguments),
        ),
        (1, 3, "assistant", "Hi"),
        result(4, "second", "2"),
    ]
    first = '{"arguments":{"a":2,"z":[{"x":"é\\n","y":1}]},"id":"first","name":"add"}'
    second = '{"arguments":"{oops","depends_on":["first"],"id":"second","name":"any"}'
    assert format_and_collect(spark, rows, "message", "problems") == [
        ('{"content":"Say \\"hi\\"","role":"user"}', []),
        (
            f'{{"content":"","role":"assistant","tool_calls":[{first},{second}]}}',
            ["second:malformed_arguments"],
        ),
        ('{"content":"1","role":"tool","tool_call_id":"first"}', []),
        ('{"content":"2","role":"tool","tool_call_id":"second"}', []),
        ('{"content":"Hi","role":"assistant"}', []),
    ]


def test_reports_all_validation_errors_without_dropping_messages(spark):
    rows = [
        make_tool_call_message(
            1,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "b"),
            make_tool_call("d", "later", "nowhere"),
        ),
        *(result(2, call_id) for call_id in "abcd"),
        result(3, "d", "again"),
        make_tool_call_message(
            4,
            make_tool_call("later", "d", name="add", arguments='{"a": 1.5}'),
            make_tool_call("a", name=None),
            None,
        ),
        result(5, "stray"),
        result(6, None),
        result(1, "a", conv_id=2),
        *[(None, None, None, None)] * 2,
        (None, 7, "user", "x" * 500_000),
    ]
    turn_4_problems = [
        "later:unanswered",
        "later:$.a:type",
        "a:duplicate_call",
        "a:unknown_tool",
    ]
    assert format_and_collect(spark, rows, "turn", "problems") == [
        (7, []),
        (None, ["missing_turn", "unknown_role"]),
        (
            1,
            [
                "d:unknown_dependency",
                *(f"{call_id}:cyclic_dependency" for call_id in "dabc"),
            ],
        ),
        (2, []),
        (3, ["duplicate_result"]),
        *[(2, [])] * 3,
        (4, [*turn_4_problems, "missing_id", "unanswered", "malformed_arguments"]),
        (5, ["orphan_result"]),
        (6, ["orphan_result"]),
        (1, ["orphan_result"]),
    ]


def test_oversized_conversation_follows_kahn_topological_order(spark, configure):
    configure({MAX_GROUP_ROWS: "50"})
    rng, rows, expected = random.Random(1), [], []
    for turn in range(40):
        ids = [f"{turn}.{n}" for n in range(7)]
        dependencies = {
            call_id: rng.sample(ids[:n], rng.randint(0, min(n, 2)))
            for n, call_id in enumerate(ids)
        }
        rng.shuffle(ids)
        rows += [
            make_tool_call_message(
                turn,
                *(make_tool_call(call_id, *dependencies[call_id]) for call_id in ids),
            )
        ]
        rows += [result(rng.randrange(40), call_id) for call_id in ids]
        sorter = TopologicalSorter(dependencies)
        sorter.prepare()
        expected.append(None)
        while ready := sorted(sorter.get_ready(), key=ids.index):
            expected += ready
            sorter.done(*ready)
    messages, problems = zip(*format_and_collect(spark, rows, "message", "problems"))
    assert [json.loads(message).get("tool_call_id") for message in messages] == expected
    assert list(map(canonical, messages)) == list(messages) and not any(problems)


@pytest.mark.parametrize("max_group_rows", ["100000", "50"])
def test_deduplicates_repeated_messages(spark, configure, max_group_rows):
    configure({MAX_GROUP_ROWS: max_group_rows})
    rows = [
        make_tool_call_message(1, make_tool_call("a", "gone", "lost", name="add")),
        result(2, "a"),
    ] * 300
    rows += [
        (1, 3, "user", None),
        (1, 3, "user", ""),
        (1, 3, "user", "other"),
        (2, 3, "user", ""),
    ]
    assert format_and_collect(spark, rows, "n_messages", "turn", "problems") == [
        (4, 1, ["a:unknown_dependency", "a:$.a:required"]),
        (4, 2, []),
        *[(4, 3, [])] * 2,
        (1, 3, []),
    ]


def test_deduplicates_and_numbers_messages_in_one_shuffle_without_python_udfs(spark):
    report = format_conversations(
        make_dataframe(
            spark,
            [make_tool_call_message(1, make_tool_call("a")), result(2, "a")],
            MESSAGES_SCHEMA,
        ),
        TOOLS,
    )
    plan = report._jdf.queryExecution().executedPlan().toString()
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_conversations_without_tools_round_trip(spark, small_tables):
    report = format_conversations(
        read_corpus_table(spark, small_tables, "conversations"), {}
    )
    parsed = [
        (*key, json.loads(message))
        for *key, message in collect_sorted_rows(
            report, "conv_id", "position", "message"
        )
    ]
    input_rows = sorted(
        tuple(row.values())
        for row in read_input(small_tables, "conversations").to_pylist()
    )
    assert parsed == [
        (conv_id, turn, {"content": text, "role": role})
        for conv_id, turn, role, text in input_rows
    ]


def test_handles_empty_input(spark):
    assert format_and_collect(spark, [], "message") == []


def test_validates_json_schema_keywords(spark):
    properties = {
        "n": {"type": "integer", "minimum": 1, "exclusiveMaximum": 5},
        "s": {"type": ["string", "null"], "maxLength": 2, "pattern": "^a"},
        "e": {"enum": [1, "x", {"b": 1, "a": None}]},
        "l": {
            "minItems": 1,
            "items": {"type": "object", "additionalProperties": {"type": "boolean"}},
        },
    }
    schema = {
        "type": "object",
        "properties": properties,
        "required": ["n"],
        "additionalProperties": False,
    }
    cases = {
        '{"n": 1.0, "s": null, "e": {"a": null, "b": 1}, "l": [{"k": true}]}': [],
        '{"n": "1", "s": "bcd"}': ["$.n:type", "$.s:maxLength", "$.s:pattern"],
        '{"n": 5, "e": "1", "l": []}': [
            "$.n:exclusiveMaximum",
            "$.e:enum",
            "$.l:minItems",
        ],
        '{"n": null, "l": [1, 2, {"k": 0}]}': [
            "$.n:type",
            "$.l[]:type",
            "$.l[].*:type",
        ],
        '{"n": 0.5}': ["$.n:type", "$.n:minimum"],
        '{"other": 1}': ["$.n:required", "$:additionalProperties"],
        "[]": ["$:type"],
    }
    violations_df = make_dataframe(spark, zip(cases), "json string").select(
        "json", find_violations(parse_json("json"), schema)
    )
    assert dict(collect_sorted_rows(violations_df)) == cases
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("json"), {"items": {"oneOf": []}})


def test_json_values_match_only_their_own_type(spark):
    examples = {
        "object": ["{}", '{"<": [1, "a"], "A": 1, "a": null}'],
        "array": ["[]", "[null]", '[1, 2.5, 1e300, "a", {"k": 1}, {"k": "b"}]'],
        "string": ['""', '"{}"', '"1"', '"null"'],
        "number": ["0", "-0.5", "1e300", "9" * 30],
        "boolean": ["true", "false"],
        "null": ["null"],
    }
    expected = {
        text: [json_type] for json_type, texts in examples.items() for text in texts
    }
    type_matches = (
        when(
            size(find_violations(parse_json("json"), {"type": json_type})) == 0,
            json_type,
        )
        for json_type in examples
    )
    types_df = make_dataframe(spark, zip(expected), "json string").select(
        "json", array_compact(array(*type_matches))
    )
    assert dict(collect_sorted_rows(types_df)) == expected
