"""Tests for tool call linking, ordering and validation. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit, parse_json

from keyrelay.llm.json_schema import find_violations
from keyrelay.llm.tool_calls import TOOL_CALLS_TYPE, format_conversations
from keyrelay.sources.tables import table_path
from tests.llm.corpora import with_conflicting_columns
from tests.support import frame, collect_rows

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string,"
    f" tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
)
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer"}},
        "required": ["a"],
    }
}


def make_tool_call(call_id, *depends_on, name="add", arguments='{"a":1}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_assistant_message(turn, *calls, conv_id=1):
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "assistant",
        "tool_calls": list(calls),
    }


def make_tool_message(turn, call_id, text="ok", conv_id=1):
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "tool",
        "tool_call_id": call_id,
        "text": text,
    }


def format_and_collect(spark, messages, **options) -> list[dict]:
    df = with_conflicting_columns(frame(spark, messages, MESSAGES_SCHEMA)).withColumn(
        "calls", lit(1)
    )
    return collect_rows(
        format_conversations(df, TOOLS, **options).orderBy("conv_id", "part")
    )


def extract_messages(parts: list[dict]) -> list[dict]:
    return [
        message for part in parts for message in json.loads(part["json"])["messages"]
    ]


def test_transcript_is_ordered_and_canonical(spark):
    raw_arguments = ' { "z" : [1.50, {"y":null,"b":"\\u00e9"}], "a" : 2 } '
    user_message = {"conv_id": 1, "turn": 0, "role": "user", "text": 'Say "hi"\n'}
    log = [
        make_tool_message(2, "late", "2"),
        make_tool_message(3, "early", "1"),
        user_message,
        user_message,
    ]
    log.append(
        make_assistant_message(
            1,
            make_tool_call("late", "early"),
            make_tool_call("early", arguments=raw_arguments),
        )
    )
    [row] = format_and_collect(spark, log)
    assert (row["n_messages"], row["n_calls"], row["problems"]) == (4, 2, [])
    assert row["json"] == (
        '{"messages":[{"content":"Say \\"hi\\"\\n","role":"user"},'
        '{"content":"","role":"assistant","tool_calls":['
        '{"arguments":{"a":2,"z":[1.5,{"b":"é","y":null}]},"id":"early","name":"add"},'
        '{"arguments":{"a":1},"depends_on":["early"],"id":"late","name":"add"}]},'
        '{"content":"1","role":"tool","tool_call_id":"early"},'
        '{"content":"2","role":"tool","tool_call_id":"late"}]}'
    )


def test_normalises_numbers_and_preserves_strings(spark):
    escapes = "\\n" * 50_000
    expected = {
        "[1e2, 100.0,1.00E+2, 100, -25e-1, 1e-7, 0e0]": "[100,100,100,100,-2.5,0.0000001,0]",
        '{"b":" 1e2, \\" 1e2", "a":1e20}': '{"a":100000000000000000000,"b":" 1e2, \\" 1e2"}',
        "[1e300, 10e299, 1e-30]": "[1.0E300,1.0E300,1.0E-30]",
        f'["{escapes}", 1e1]': f'["{escapes}",10]',
        "[01e2, 1e2]": '"[01e2, 1e2]"',
    }
    calls = [
        make_tool_call(str(n), arguments=raw_json)
        for n, raw_json in enumerate(expected)
    ]
    [row] = format_and_collect(spark, [make_assistant_message(0, *calls)])
    for n, canonical_json in enumerate(expected.values()):
        assert f'{{"arguments":{canonical_json},"id":"{n}"' in row["json"]


def test_reports_each_problem_without_dropping_messages(spark):
    cases = [
        ([make_assistant_message(0, make_tool_call("a"))], ["missing_result"]),
        ([make_tool_message(0, "a")], ["orphan_result"]),
        (
            [
                make_assistant_message(0, make_tool_call("a")),
                make_tool_message(1, "a"),
                make_tool_message(2, "a"),
            ],
            ["orphan_result"],
        ),
        (
            [
                make_assistant_message(0, make_tool_call("a", name=None)),
                make_tool_message(1, "a"),
            ],
            ["unknown_tool"],
        ),
        (
            [
                make_assistant_message(0, make_tool_call("a", arguments="{oops")),
                make_tool_message(1, "a"),
            ],
            ["invalid_json"],
        ),
        (
            [
                make_assistant_message(
                    0, make_tool_call("a", arguments='{"a":1} and more')
                ),
                make_tool_message(1, "a"),
            ],
            ["invalid_json"],
        ),
        (
            [
                make_assistant_message(0, make_tool_call("a", arguments=None)),
                make_tool_message(1, "a"),
            ],
            ["invalid_json"],
        ),
        (
            [
                make_assistant_message(0, make_tool_call("a", arguments='{"a":"1"}')),
                make_tool_message(1, "a"),
            ],
            ["add.a: type"],
        ),
        (
            [
                make_assistant_message(
                    0, make_tool_call("a", "b"), make_tool_call("b", "a")
                ),
                make_tool_message(1, "a"),
                make_tool_message(2, "b"),
            ],
            ["dependency_cycle"],
        ),
        (
            [
                make_assistant_message(0, make_tool_call("a", "b")),
                make_assistant_message(2, make_tool_call("b")),
                make_tool_message(1, "a"),
                make_tool_message(3, "b"),
            ],
            ["unknown_dependency"],
        ),
        (
            [
                make_assistant_message(0, make_tool_call("a")),
                make_assistant_message(2, make_tool_call("b", "a")),
                make_tool_message(1, "a"),
                make_tool_message(3, "b"),
            ],
            [],
        ),
        (
            [
                make_assistant_message(None, make_tool_call(None), None),
                make_tool_message(None, None, None),
                {},
            ],
            [],
        ),
    ]
    log = [
        {**message, "conv_id": n or None}
        for n, (case, _) in enumerate(cases)
        for message in case
    ]
    actual = [
        (row["n_messages"], row["problems"]) for row in format_and_collect(spark, log)
    ]
    assert actual == [(len(case), problems) for case, problems in cases]


def test_orders_calls_by_dependency_across_messages_in_same_turn(spark):
    log = []
    for conv_id in range(12):
        call_ids = [f"{conv_id}-{n}" for n in range(4)]
        for i, call_id in enumerate(call_ids):
            request = make_assistant_message(
                conv_id or None,
                make_tool_call(call_id, *call_ids[max(0, i - 2) : i]),
                conv_id=conv_id,
            )
            log += [request, request, make_tool_message(99, call_id, conv_id=conv_id)]
    for call_id, dependency_id in ("ab", "ba", "cb"):
        log += [
            make_assistant_message(
                0, make_tool_call(call_id, dependency_id), conv_id=12
            ),
            make_tool_message(1, call_id, conv_id=12),
        ]
    *acyclic_rows, cyclic_row = format_and_collect(spark, log)
    for row in acyclic_rows:
        result_ids = [
            message.get("tool_call_id") for message in extract_messages([row])
        ]
        assert result_ids == [
            call_id for n in range(4) for call_id in (None, f"{row['conv_id']}-{n}")
        ]
        assert row["problems"] == []
    assert (cyclic_row["n_messages"], cyclic_row["problems"]) == (
        6,
        ["dependency_cycle"],
    )


def test_links_and_splits_large_conversation_with_reused_call_ids(spark, as_if_large):
    rng, log = random.Random(0), []
    for turn in range(0, 60, 2):
        call_ids = rng.sample("abcdef", 6)
        calls = [
            make_tool_call(call_id, *rng.sample(call_ids[:i], min(i, 2)))
            for i, call_id in enumerate(call_ids)
        ]
        log += [
            make_assistant_message(turn, *rng.sample(calls, 6)),
            *(make_tool_message(turn + 1, call_id, f"{turn}") for call_id in call_ids),
        ]
    parts = format_and_collect(spark, rng.sample(log, len(log)), max_messages=50)
    assert [(part["n_messages"], part["problems"]) for part in parts] == [
        (50, [])
    ] * 4 + [(10, [])]

    messages = extract_messages(parts)
    for n in range(30):
        request, *results = messages[7 * n : 7 * n + 7]
        call_order = [call["id"] for call in request["tool_calls"]]
        for rank, call in enumerate(request["tool_calls"]):
            assert set(call.get("depends_on", [])) <= set(call_order[:rank])
        assert [(r["tool_call_id"], r["content"]) for r in results] == [
            (call_id, f"{2 * n}") for call_id in call_order
        ]


def test_conversations_without_tool_columns(spark, sample):
    turns_df = spark.read.parquet(table_path(sample.path, "conversations"))
    parts = collect_rows(format_conversations(turns_df, {}).orderBy("conv_id", "part"))
    expected = sample.sql(
        "SELECT DISTINCT conv_id, turn, role, text FROM conversations ORDER BY ALL"
    )
    assert extract_messages(parts) == [
        {"content": row["text"], "role": row["role"]} for row in expected
    ]


def test_handles_empty_log_and_very_long_message(spark, odd):
    assert format_and_collect(spark, []) == []
    long_text = odd[-1][1]
    messages = extract_messages(
        format_and_collect(
            spark,
            [
                make_assistant_message(0, make_tool_call("a")),
                make_tool_message(1, "a", long_text),
            ],
        )
    )
    assert messages[1]["content"] == long_text


def test_schema_keywords(spark):
    schema = {
        "type": "object",
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 5},
            "s": {"minLength": 2, "maxLength": 3, "pattern": "^a"},
            "e": {"anyOf": [{"enum": [1, "x"]}, {"const": {"k": True}}]},
            "l": {
                "maxItems": 2,
                "items": {
                    "required": ["k"],
                    "additionalProperties": {"type": "boolean"},
                },
            },
        },
    }
    expected = {
        '{"n":2.0,"s":"aé","e":{"k":true},"l":[{"k":false}]}': [],
        '{"n":null,"s":5,"e":"x","l":"no list"}': [],
        "[]": ["$: type"],
        '{"other":null}': ["$.*: not allowed"],
        '{"n":0.5}': ["$.n: type", "$.n: minimum"],
        '{"n":5,"e":"1"}': ["$.n: exclusiveMaximum", "$.e: anyOf"],
        '{"n":"3","s":"b"}': ["$.n: type", "$.s: minLength", "$.s: pattern"],
        '{"l":[{},{"k":null},{}]}': [
            "$.l: maxItems",
            "$.l[].k: required",
            "$.l[].*: type",
        ],
    }
    df = frame(spark, [{"text": text} for text in expected], "text string")
    assert (
        dict(df.select("text", find_violations(parse_json("text"), schema)).collect())
        == expected
    )


def test_schema_references_and_composition(spark):
    schema = {
        "$defs": {
            "price": {"allOf": [{"minimum": 0}, {"multipleOf": 0.1}]},
            "a/b": {
                "prefixItems": [{"type": "string"}],
                "items": {"$ref": "#/$defs/price"},
            },
        },
        "properties": {
            "row": {"$ref": "#/$defs/a~1b", "uniqueItems": True},
            "one": {
                "oneOf": [{"type": "integer"}, {"minimum": 5}],
                "not": {"const": 2},
            },
            "$ref": {"minProperties": 1, "maxProperties": 1},
        },
        "if": {"required": ["unit"]},
        "then": {"required": ["row"]},
        "else": {"properties": {"scale": False}},
    }
    expected = {
        '{"row":["x",0.3,2,"text"],"unit":"m","scale":2,"one":1,"$ref":{"k":{"a":1,"b":2}}}': [],
        '{"row":[],"one":5.5,"$ref":"{}"}': [],
        '{"row":[1,-0.25]}': [
            "$.row[0]: type",
            "$.row[]: minimum",
            "$.row[]: multipleOf",
        ],
        '{"row":["x",1,1.0]}': ["$.row: uniqueItems"],
        '{"row":["x",1e-30]}': ["$.row[]: multipleOf"],
        '{"one":7,"$ref":{}}': ["$.one: oneOf", "$.$ref: minProperties"],
        '{"one":2,"$ref":{"a":1,"b":null}}': ["$.one: not", "$.$ref: maxProperties"],
        '{"unit":"m"}': ["$.row: required"],
        '{"scale":2}': ["$.scale: not allowed"],
    }
    df = frame(spark, [{"text": text} for text in expected], "text string")
    assert (
        dict(df.select("text", find_violations(parse_json("text"), schema)).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("schema", "reason"),
    [
        ({"unevaluatedProperties": False}, "unevaluatedProperties"),
        ({"items": {"$ref": "#"}}, "recursive"),
        ({"$ref": "#/$defs/absent"}, "names nothing"),
        ({"$ref": "other.json"}, "names nothing"),
    ],
)
def test_rejects_unsupported_schemas(spark, schema, reason):
    with pytest.raises(ValueError, match=reason):
        find_violations(parse_json("text"), schema)
