"""Tests for tool call linking and JSON Schema validation. All chat turns and tool calls are synthetic."""

import graphlib
import json
import random

import pytest

from footfall.llm.json_schema import validate_json
from footfall.llm.queries import chat_transcripts
from footfall.llm.tool_calls import SORT_COLUMNS, link_tool_calls
from footfall.runtime import create_local_dataframe

SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
TOOLS = {
    "any": {},
    "count": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    },
}


def make_tool_call(call_id, name="any", **arguments):
    return {"id": call_id, "name": name, "arguments": arguments}


def assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, json.dumps(calls), None


def tool_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def collect_linked_messages(spark, messages):
    return (
        link_tool_calls(create_local_dataframe(spark, messages, SCHEMA), TOOLS)
        .orderBy(*SORT_COLUMNS)
        .collect()
    )


def test_transcript_is_ordered_and_canonical(spark):
    arguments = '{ "z": [1.50, {"y": null, "x": "\\u00e9\\n"}], "a": 1 }'
    nested_call = {"id": "b", "function": {"name": "any", "arguments": arguments}}
    messages = [
        tool_message(1, 3, "a", "7"),
        (1, 0, "user", 'Say "hi"', None, None),
        tool_message(1, 4, "b", None),
    ]
    messages += [
        assistant_message(
            1, 1, make_tool_call("a", "count", n={"$ref": "b"}), nested_call
        ),
        (1, 2, "user", "Well?", "[]", None),
    ]
    actual = collect_linked_messages(spark, messages * 2)
    assert [row.json for row in actual] == [
        '{"content":"Say \\"hi\\"","role":"user"}',
        '{"content":null,"role":"assistant"}',
        '{"arguments":{"a":1,"z":[1.5,{"x":"é\\n","y":null}]},"id":"b","name":"any","role":"tool_call"}',
        '{"content":null,"id":"b","name":"any","role":"tool"}',
        '{"arguments":{"n":{"$ref":"b"}},"id":"a","name":"count","role":"tool_call"}',
        '{"content":"7","id":"a","name":"count","role":"tool"}',
        '{"content":"Well?","role":"user"}',
    ]
    assert not any(row.problems for row in actual)


def test_reports_each_problem_type(spark):
    def make_exchange(conv_id, *calls):
        return [
            assistant_message(conv_id, 1, *calls),
            *(tool_message(conv_id, 2, call["id"]) for call in calls),
        ]

    cases = [
        ([assistant_message(0, 1, make_tool_call("a"))], ["unanswered"]),
        ([tool_message(1, 1, "a"), tool_message(1, 2, None)], ["orphan_result"] * 2),
        (
            [*make_exchange(2, make_tool_call("a")), tool_message(2, 3, "a")],
            ["duplicate_result"],
        ),
        (
            [
                *make_exchange(3, make_tool_call("a"), make_tool_call("a")),
                assistant_message(3, 5, make_tool_call("a")),
            ],
            ["duplicate_id", "unanswered"],
        ),
        (
            [assistant_message(4, 1, make_tool_call("a")), tool_message(4, 0, "a")],
            ["early_result"],
        ),
        ([assistant_message(5, 1, make_tool_call(None))], ["missing_id"]),
        (make_exchange(6, make_tool_call("a", "other")), ["unknown_tool"]),
        (
            make_exchange(7, make_tool_call("a") | {"arguments": "{"}),
            ["malformed_arguments"],
        ),
        (
            [
                (8, 1, "assistant", "", '{"id": 1}', None),
                (8, 2, "assistant", "", "[{", None),
            ],
            ["malformed_calls"] * 2,
        ),
        (make_exchange(9, make_tool_call("a", "count", n="1")), ["$.n: type"]),
        (make_exchange(10, make_tool_call("a", x={"$ref": "a"})), ["cyclic_reference"]),
        (
            [
                *make_exchange(11, make_tool_call("a", x={"$ref": "b"})),
                assistant_message(11, 3, make_tool_call("b")),
                tool_message(11, 4, "b"),
            ],
            ["unknown_reference"],
        ),
        (
            [
                *make_exchange(12, make_tool_call('"')),
                assistant_message(12, 3, make_tool_call("b", x=[{"$ref": '"'}])),
                tool_message(12, 4, "b"),
            ],
            [],
        ),
        (
            make_exchange(
                13, make_tool_call("a", x='{"$ref":"only text"}', long="é" * 500_000)
            ),
            [],
        ),
        ([assistant_message(14, 1, None, 5)], ["missing_id", "unknown_tool"] * 2),
    ]
    actual = collect_linked_messages(
        spark, [message for messages, _ in cases for message in messages]
    )
    for conv_id, (_, expected) in enumerate(cases):
        assert [
            problem
            for row in actual
            if row.conv_id == conv_id
            for problem in row.problems
        ] == expected, conv_id


def test_calls_are_topologically_sorted(spark):
    rng, graphs = random.Random(1), []
    for size in range(1, 40):
        ids = list(map(str, rng.sample(range(size), size)))
        graphs.append(
            {
                node: [
                    dep for dep in ids if rng.random() < (0.2 if dep < node else 0.003)
                ]
                for node in ids
            }
        )
    call_lists = [
        [
            make_tool_call(node, x=[{"$ref": dep} for dep in graph[node]])
            for node in graph
        ]
        for graph in graphs
    ]
    actual = collect_linked_messages(
        spark,
        [
            assistant_message(conv_id, 0, *calls)
            for conv_id, calls in enumerate(call_lists)
        ],
    )
    for conv_id, graph in enumerate(graphs):
        sorter, expected = graphlib.TopologicalSorter(graph), []
        try:
            sorter.prepare()
        except graphlib.CycleError:
            pass
        while ready := sorter.get_ready():
            expected += [(node, False) for node in graph if node in ready]
            sorter.done(*ready)
        expected += [(node, True) for node in graph if (node, False) not in expected]
        calls = [row for row in actual if (row.conv_id, row.kind) == (conv_id, "call")]
        assert [
            (row.call_id, "cyclic_reference" in row.problems) for row in calls
        ] == expected


def test_links_every_occurrence_of_reused_call_id(spark):
    turns = range(1, 2000, 2)
    messages = [
        row
        for turn in turns
        for row in (
            assistant_message(1, turn, make_tool_call("a")),
            tool_message(1, turn + 1, "a", str(turn)),
        )
    ]
    actual = collect_linked_messages(spark, messages * 2)
    assert [(row.kind, row.problems) for row in actual] == [
        ("message", []),
        ("call", []),
        ("result", []),
    ] * 1000
    assert [(row.turn, json.loads(row.json)["content"]) for row in actual[2::3]] == [
        (turn, str(turn)) for turn in turns
    ]


def link_tool_calls_in_python(messages):
    """Return each transcript row's JSON and problems, given one ordered conversation with one message per turn."""
    rows, calls_by_id = [], {}
    for _, turn, role, text, calls_json, _ in messages:
        if role != "tool":
            rows.append([(turn, 0), {"role": role, "content": text}, []])
            for i, call in enumerate(json.loads(calls_json)):
                problem = (
                    "duplicate_id"
                    if turn in calls_by_id.setdefault(call["id"], {})
                    else "unanswered"
                )
                rows.append(
                    [(turn, 2 * i + 1), {"role": "tool_call", **call}, [problem]]
                )
                calls_by_id[call["id"]].setdefault(turn, rows[-1])
    for _, turn, _, text, _, call_id in (
        message for message in messages if message[2] == "tool"
    ):
        result, calls_by_turn = {
            "role": "tool",
            "id": call_id,
            "name": None,
            "content": text,
        }, calls_by_id.get(call_id)
        if not calls_by_turn:
            rows.append([(turn, 0), result, ["orphan_result"]])
            continue
        (call_turn, step), call, problems = calls_by_turn[
            max((t for t in calls_by_turn if t <= turn), default=min(calls_by_turn))
        ]
        result["name"] = call["name"]
        if problems:
            problems.clear()
            rows.append(
                [(call_turn, step + 1), result, ["early_result"] * (turn < call_turn)]
            )
        else:
            rows.append([(turn, 0), result, ["duplicate_result"]])
    return [
        (json.dumps(row, sort_keys=True, separators=",:"), problems)
        for _, row, problems in sorted(rows)
    ]


def test_transcripts_match_python_reference_on_random_logs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("footfall.llm.tool_calls.TURNS_PER_RUN", 4)
    rng = random.Random(2)

    def make_message(conv_id, turn):
        calls = [
            make_tool_call(rng.choice("abc"), rng.choice(list(TOOLS)), n=turn)
            for _ in range(rng.randrange(4))
        ]
        result = tool_message(conv_id, turn, rng.choice("abcd"), str(turn))
        return (
            assistant_message(conv_id, turn, *calls) if rng.random() < 0.35 else result
        )

    logs = [
        [
            make_message(conv_id, turn)
            for turn in sorted(rng.sample(range(-9, 60), conv_id))
        ]
        for conv_id in range(50)
    ]
    create_local_dataframe(spark, sum(logs, []), SCHEMA).write.parquet(
        str(tmp_path / "chat_log.parquet")
    )
    (tmp_path / "tools.json").write_text(json.dumps(TOOLS))
    actual = (
        chat_transcripts(spark, str(tmp_path))
        .orderBy(*SORT_COLUMNS)
        .select("json", "problems")
        .collect()
    )
    assert actual == [row for log in logs for row in link_tool_calls_in_python(log)]


def test_malformed_calls_are_isolated_and_precision_loss_is_reported(spark):
    digits = "1234567890" * 4 + "12"
    long_chain = [make_tool_call(str(i), x={"$ref": str(i + 1)}) for i in range(12_000)]
    cases = {
        '{"a": 1, "a": "],"}': ('{"a":1,"a":"],"}', ["malformed_arguments"]),
        '{"n": 1e2, "m": [1.50E+10, 0e0, -25e-9, 1e300]}': (
            {"n": 100, "m": [15 * 10**9, 0, -25e-9, 1e300]},
            [],
        ),
        '{"n": [1e-7], "m": "3e4"}': ({"n": [1e-7], "m": "3e4"}, []),
        '{"n": 1e3}': ({"n": 1000}, ["$.n: enum"]),
        '{"m": 1e400}': ({"m": "1e400"}, ["inexact_number"]),
        f'{{"m": [{digits}, {digits[:38]}]}}': (
            {"m": [digits, int(digits[:38])]},
            ["inexact_number"],
        ),
    }
    inputs = [*cases, *(json.dumps(arguments.replace(" ", "")) for arguments in cases)]
    calls_json = ", ".join(
        f'{{"id": "{i}", "name": "any", "arguments": {text}}}'
        for i, text in enumerate(inputs)
    )
    messages = [
        (1, 1, "assistant", None, f"[{calls_json}]", None),
        (2, 1, "assistant", None, "[{", None),
    ]
    log_df = create_local_dataframe(
        spark, [*messages, assistant_message(3, 1, *long_chain)], SCHEMA
    )
    actual = (
        link_tool_calls(log_df, {"any": {"properties": {"n": {"enum": [100, [1e-7]]}}}})
        .orderBy(*SORT_COLUMNS)
        .collect()
    )
    calls = [
        (row.call_id, json.loads(row.json)["arguments"], row.problems[1:])
        for row in actual[1 : len(inputs) + 1]
    ]
    assert calls == [
        (str(i), *expected) for i, expected in enumerate([*cases.values()] * 2)
    ]
    assert json.loads(actual[len(inputs) + 1].json)["tool_calls"] == "[{"
    assert [row.call_id for row in actual[-12_000:]] == [
        call["id"] for call in reversed(long_chain)
    ]


def test_messages_differing_only_in_null_position_are_not_deduplicated(spark):
    actual = collect_linked_messages(
        spark, [(1, 1, "user", None, None, None), (1, 1, None, "user", None, None)]
    )
    assert len({row.message for row in actual}) == 2


def test_handles_null_keys_column_collisions_and_empty_input(spark):
    messages = create_local_dataframe(
        spark,
        [
            (None,) * 6,
            assistant_message(None, None, make_tool_call("a")),
            tool_message(None, None, "a"),
        ],
        SCHEMA,
    )
    messages = messages.selectExpr("*", "1 as message", "2 as step", "3 as link")
    actual = link_tool_calls(messages, TOOLS).collect()
    assert sorted((row.step, row.kind, row.problems) for row in actual) == [
        (0, "message", []),
        (0, "message", []),
        (1, "call", []),
        (2, "result", []),
    ]
    assert link_tool_calls(messages.limit(0), {}).collect() == []


def test_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 5},
            "code": {"minLength": 2, "maxLength": 3, "pattern": "^[a-z]+$"},
            "mode": {"enum": ["on", 1, None]},
            "tags": {
                "minItems": 1,
                "maxItems": 2,
                "items": {"additionalProperties": {"type": "boolean"}},
            },
        },
    }
    cases = {
        '{"n": 2.0, "code": "ab", "mode": 1, "tags": [{"x": true}]}': [],
        '{"n": null, "code": 5, "mode": null, "tags": "none"}': [],
        '{"n": 5.5, "N": 1}': ["$.n: type", "$.n: maximum", "$: additionalProperties"],
        '{"n": 0, "code": "A", "mode": "1"}': [
            "$.n: minimum",
            "$.code: minLength",
            "$.code: pattern",
            "$.mode: enum",
        ],
        '{"code": "abcd", "tags": []}': [
            "$.n: required",
            "$.code: maxLength",
            "$.tags: minItems",
        ],
        '{"n": true, "tags": [{"x": 1}, {"y": 2}, null]}': [
            "$.n: type",
            "$.tags: maxItems",
            "$.tags[].*: type",
        ],
        "[]": ["$: type"],
    }
    json_df = create_local_dataframe(spark, zip(cases), "json string")
    assert (
        dict(
            json_df.selectExpr(
                "json", validate_json("parse_json(json)", schema)
            ).collect()
        )
        == cases
    )


def test_composed_schemas(spark):
    schema = {
        "$defs": {
            "Size": {"type": "number", "exclusiveMinimum": 0, "exclusiveMaximum": 9}
        },
        "properties": {
            "size": {"$ref": "#/$defs/Size"},
            "gap": {"anyOf": [{"$ref": "#/$defs/Size"}, {"type": "null"}]},
            "shape": {
                "oneOf": [
                    {"required": ["radius"]},
                    {"properties": {"kind": {"const": "box"}}},
                ]
            },
            "tags": {
                "allOf": [{"uniqueItems": True}, {"items": {"not": {"const": None}}}]
            },
            "marks": {"uniqueItems": False},
        },
    }
    cases = {
        '{"size": 0.5, "gap": null, "shape": {"kind": "box"}, "tags": [1, "1"], "marks": [1, 1]}': [],
        '{"size": 0, "gap": 3, "shape": {"kind": "disc", "radius": 1}}': [
            "$.size: exclusiveMinimum"
        ],
        '{"size": 9, "gap": 9}': ["$.size: exclusiveMaximum", "$.gap: anyOf"],
        '{"shape": {"kind": "disc"}}': ["$.shape: oneOf"],
        '{"shape": {"kind": "box", "radius": 1}}': ["$.shape: oneOf"],
        '{"tags": [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}, null]}': [
            "$.tags: uniqueItems",
            "$.tags[]: not",
        ],
    }
    json_df = create_local_dataframe(spark, zip(cases), "json string")
    assert (
        dict(
            json_df.selectExpr(
                "json", validate_json("parse_json(json)", schema)
            ).collect()
        )
        == cases
    )


def test_result_reference_does_not_fail_composed_schemas(spark):
    schema = {
        "oneOf": [
            {"properties": {"n": {"type": "integer"}}},
            {"properties": {"n": {"type": "string"}}},
        ],
        "not": {"properties": {"n": {"const": 0}}},
    }
    messages = [
        assistant_message(
            1, 1, make_tool_call("a", n=0), make_tool_call("b", n={"$ref": "a"})
        ),
        tool_message(1, 2, "a"),
        tool_message(1, 2, "b"),
    ]
    calls = link_tool_calls(
        create_local_dataframe(spark, messages, SCHEMA), {"any": schema}
    ).where("kind = 'call'")
    assert dict(calls.select("call_id", "problems").collect()) == {
        "a": ["$: not"],
        "b": [],
    }


@pytest.mark.parametrize(
    "inner, message",
    [
        ({"anyOf": [{"patternProperties": {}}]}, "unsupported .* patternProperties"),
        ({"items": {"$ref": "#"}}, "recursive"),
        ({"$ref": "other.json#/$defs/Size"}, "unresolved"),
    ],
)
def test_unsupported_schema_raises(inner, message):
    with pytest.raises(ValueError, match=message):
        validate_json("value", {"properties": {"x": inner}})
