"""Test tool-call linking and argument validation. All chats are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import lit, parse_json

from tests.llm.plain_chats import reference_violations, reference_format_chat
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, table
from tillmark.llm.json_schema import find_violations
from tillmark.llm.tool_calls import format_tool_chats

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, tool_call_id string, "
    "tool_calls array<struct<id:string,name:string,arguments:string>>"
)
TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "unit": {"enum": ["C", 1, None]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"required": ["at"], "properties": {"at": {"type": "boolean"}}},
        },
    },
}


@pytest.fixture
def tools(spark):
    rows = [
        ("any", None),
        ("any", "not json"),
        ("weather", json.dumps(TOOL_SCHEMA)),
        (None, "{}"),
    ]
    return with_conflicting_columns(
        table(spark, rows, "name string, parameters string"), "schema"
    )


def calls(conv_id, turn, *call_specs):
    tool_calls = [
        dict(zip(["id", "name", "arguments"], call)) if call else None
        for call in call_specs
    ]
    return conv_id, turn, "assistant", None, None, tool_calls


def make_dependent_call(call_id, *dependency_ids):
    return (
        call_id,
        "any",
        json.dumps({"inputs": [{"$ref": dep_id} for dep_id in dependency_ids]}),
    )


def result(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, call_id, None


def test_validates_schema_rules_at_any_depth(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "unit": null, "stops": [{"at": true}]}': [],
        '{"city": "Oslo", "days": null, "unit": 1}': [],
        '{"days": 1.5, "x": null}': ["forbidden:$.x", "required:$.city", "type:$.days"],
        '{"city": "O", "days": 10}': ["maximum:$.days", "minLength:$.city"],
        '{"city": 123456, "unit": "1"}': ["enum:$.unit", "type:$.city"],
        '{"city": "Oslo", "days": "3", "stops": "[]"}': ["type:$.days", "type:$.stops"],
        '{"city": null, "stops": [{}, {"at": 1}, 3]}': [
            "maxItems:$.stops",
            "required:$.stops[0].at",
            "type:$.city",
            "type:$.stops[1].at",
        ],
        "[]": ["type:$"],
        "null": ["type:$"],
        None: [],
    }
    violations = find_violations(
        parse_json("value"), parse_json(lit(json.dumps(TOOL_SCHEMA)))
    )
    assert (
        dict(
            collect_rows(
                table(spark, zip(cases), "value string").select("value", violations)
            )
        )
        == cases
    )


def test_formats_chat_as_ordered_canonical_json(spark, tools, capsys):
    long_text = 'é"\n' * 400_000
    rows = [
        (1, 0, "user", long_text, None, None),
        calls(
            1,
            1,
            make_dependent_call('b"', "a"),
            ("a", "weather", '{ "days":2 , "city":"Oslo"}'),
        ),
        result(1, 2, 'b"', ""),
        (1, 3, "assistant", "", None, []),
        *[result(1, 4, "a", None)] * 2,
    ]
    formatted_df = format_tool_chats(
        with_conflicting_columns(
            table(spark, rows, MESSAGES_SCHEMA), "message", "json"
        ),
        tools,
    )
    formatted_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)
    tool_calls = [
        {"id": "a", "name": "weather", "arguments": {"days": 2, "city": "Oslo"}},
        {"id": 'b"', "name": "any", "arguments": {"inputs": [{"$ref": "a"}]}},
    ]
    expected = [
        {"role": "user", "content": long_text},
        {"role": "assistant", "tool_calls": tool_calls},
        {"role": "tool", "tool_call_id": "a", "name": "weather"},
        {"role": "tool", "tool_call_id": 'b"', "name": "any", "content": ""},
        {"role": "assistant", "content": ""},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    ordered_df = formatted_df.orderBy("sort_turn", "step", "json").select(
        "json", "valid"
    )
    assert collect_rows(ordered_df) == [
        (json.dumps(message, **json_options), True) for message in expected
    ]


def test_calls_in_random_dag_are_topologically_sorted(spark, tools):
    rng, rows = random.Random(0), []
    deps = {
        f"c{n}": [f"c{m}" for m in rng.sample(range(n), min(n, 2))] for n in range(30)
    }
    for conv_id in range(5):
        shuffled_ids = rng.sample(list(deps), len(deps))
        rows.append(
            calls(
                conv_id,
                0,
                *(
                    make_dependent_call(call_id, *deps[call_id])
                    for call_id in shuffled_ids
                ),
            )
        )
    for row in format_tool_chats(table(spark, rows, MESSAGES_SCHEMA), tools).collect():
        order = [call["id"] for call in json.loads(row.json)["tool_calls"]]
        assert sorted(order) == sorted(deps)
        assert all(
            order.index(dep_id) < order.index(call_id)
            for call_id in deps
            for dep_id in deps[call_id]
        )


def test_invalid_messages_are_retained_and_flagged(spark, tools):
    cases = [
        (
            calls(1, 0, make_dependent_call("a", "b"), make_dependent_call("b", "a")),
            ["0:cycle", "1:cycle", "1:no_result"],
        ),
        (result(1, 1, "a", "first"), []),
        (result(1, 2, "a", "second"), ["duplicate_result"]),
        (calls(1, 3, make_dependent_call("a", "b")), ["0:duplicate_id", "0:no_result"]),
        (result(2, 0, "a"), ["orphan_result"]),
        (result(2, 1, None), ["orphan_result"]),
        (result(2, 2, "c"), ["result_before_call"]),
        (calls(2, 3, make_dependent_call("c", "d")), ["0:unknown_reference"]),
        (calls(2, 4, ("d", "weather", "{}")), ["0:no_result", "0:required:$.city"]),
        (
            calls(2, 5, None),
            ["0:missing_id", "0:unknown_tool", "0:malformed_arguments", "0:no_result"],
        ),
        (calls(3, 0, ("e", "any", '{"cut')), ["0:malformed_arguments", "0:no_result"]),
        (
            calls(None, 0, make_dependent_call("f")),
            ["0:no_result", "incomplete_message"],
        ),
        (result(None, 1, "f"), ["orphan_result", "incomplete_message"]),
        ((None,) * 6, ["incomplete_message"]),
    ]
    formatted_df = format_tool_chats(
        table(spark, [row for row, _ in cases], MESSAGES_SCHEMA), tools
    )
    expected = [(*row[:2], problems, not problems) for row, problems in cases]
    assert_rows_equal(
        formatted_df.select("conv_id", "turn", "problems", "valid"), expected
    )
    malformed = json.loads(formatted_df.filter("conv_id = 3").first().json)
    assert malformed["tool_calls"][0]["arguments"] == '{"cut'


def test_handles_tied_results_and_empty_tables(spark, tools):
    rows = [
        calls(1, 0, make_dependent_call("a")),
        result(1, 1, "a", "x"),
        result(1, 1, "a", "y"),
    ]
    formatted_df = format_tool_chats(
        table(spark, rows, MESSAGES_SCHEMA), tools.limit(0)
    )
    assert_rows_equal(
        formatted_df.select("problems"),
        zip([["0:unknown_tool"], [], ["duplicate_result"]]),
    )
    assert_rows_equal(format_tool_chats(table(spark, [], MESSAGES_SCHEMA), tools), [])


def collect_violations(spark, cases):
    """Return the schema violations for each ``(value, schema)`` pair."""
    cases_df = table(
        spark, [map(json.dumps, case) for case in cases], "value string, schema string"
    )
    violations_df = cases_df.select(
        find_violations(parse_json("value"), parse_json("schema"))
    )
    return [violations for (violations,) in collect_rows(violations_df)]


def random_value(rng, depth=2):
    if depth and rng.random() < 0.6:
        children = [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
        return rng.choice([children, dict(zip(rng.sample("abc", 3), children))])
    return rng.choice([None, True, False, 0, 1, 2, 2.5, "", "a", "ab", "1"])


def random_schema(rng, depth=3, allow_ref=True):
    if not depth or rng.random() < 0.1:
        return rng.random() < 0.7

    def make_in_place_schema():
        return random_schema(rng, depth - 1, allow_ref)

    def make_child_schema():
        return random_schema(rng, depth - 1)

    factories = {
        "type": lambda: rng.sample(
            ["object", "array", "string", "integer", "null", "boolean"], 3
        ),
        "enum": lambda: [random_value(rng, 1) for _ in range(6)],
        "const": lambda: random_value(rng, 0),
        "pattern": lambda: rng.choice(["^a", "b$", "[0-9]"]),
        "required": lambda: rng.sample("abc", 1),
        "uniqueItems": lambda: True,
        "not": make_in_place_schema,
        "items": make_child_schema,
        "additionalProperties": make_child_schema,
        "prefixItems": lambda: [make_child_schema()],
        "properties": lambda: {"a": make_child_schema(), "b": make_child_schema()},
        "patternProperties": lambda: {
            "[ab]": make_child_schema(),
            "^b": make_child_schema(),
        },
        "propertyNames": make_child_schema,
        "dependentRequired": lambda: {"a": ["b"], "c": rng.sample("ab", 1)},
        "dependentSchemas": lambda: {
            "a": make_in_place_schema(),
            "c": make_in_place_schema(),
        },
        "contains": make_child_schema,
        "if": make_in_place_schema,
    }
    factories |= dict.fromkeys(
        ["anyOf", "oneOf", "allOf"],
        lambda: [
            make_in_place_schema(),
            make_in_place_schema(),
            make_in_place_schema(),
        ],
    )
    limit_keywords = (
        "minimum exclusiveMaximum multipleOf minLength maxItems minProperties".split()
    )
    factories |= dict.fromkeys(rng.sample(limit_keywords, 2), lambda: rng.randint(1, 2))
    factories |= {"$ref": lambda: "#/$defs/tree"} if allow_ref else {}
    schema = {
        name: factories[name]()
        for name in rng.sample(list(factories), rng.randint(1, 3))
    }
    if "if" in schema:
        schema |= {
            name: make_in_place_schema()
            for name in rng.sample(["then", "else"], rng.randint(0, 2))
        }
    if "contains" in schema:
        count_keywords = rng.sample(["minContains", "maxContains"], rng.randint(0, 2))
        schema |= {name: rng.randint(0, 2) for name in count_keywords}
    return schema


def test_random_schemas_match_reference_validator(spark):
    rng, cases = random.Random(0), []
    for _ in range(400):
        schema = {
            "allOf": [random_schema(rng)],
            "$defs": {"tree": random_schema(rng, 2, False)},
        }
        cases += [(random_value(rng), schema) for _ in range(4)]
    expected = [
        sorted(reference_violations(value, schema, schema)) for value, schema in cases
    ]
    assert collect_violations(spark, cases) == expected
    assert 400 < expected.count([]) < 1_200
    assert {"if:$", "contains:$"} <= set().union(*expected)


def test_validates_conditional_contains_and_property_keywords(spark):
    payment_schema = {
        "if": {"required": ["card"]},
        "then": {"required": ["expiry"]},
        "else": False,
    }
    one_number_schema = {"contains": {"type": "number"}, "maxContains": 1}
    headers_schema = {
        "patternProperties": {"^x-": {"type": "string"}},
        "additionalProperties": False,
    }
    cases = [
        ({"card": 1, "expiry": 2}, payment_schema, []),
        ({"card": 1}, payment_schema, ["if:$"]),
        ({}, payment_schema, ["if:$"]),
        (["a", 1], one_number_schema, []),
        ([], one_number_schema, ["contains:$"]),
        ([1, 2], one_number_schema, ["contains:$"]),
        ([1], {"contains": True, "minContains": 1e30}, ["contains:$"]),
        (
            {"x-a": "", "x-b": 1, "y": ""},
            headers_schema,
            ["forbidden:$.y", "type:$.x-b"],
        ),
        (
            {"a": 1, "long": 1},
            {"propertyNames": {"maxLength": 3}},
            ["maxLength:$.long"],
        ),
        ({"a": 1}, {"dependentRequired": {"a": ["b"], "c": ["d"]}}, ["required:$.b"]),
        (
            {"a": 1},
            {"dependentSchemas": {"a": {"required": ["b"]}, "c": False}},
            ["required:$.b"],
        ),
    ]
    assert collect_violations(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_reports_rules_that_cannot_be_checked(spark):
    recursive_schema = {"items": {"$ref": "#"}}
    invalid_regex_schema = {
        "patternProperties": {"(": False},
        "additionalProperties": False,
    }
    cases = [
        ("a", {"pattern": "("}, ["unchecked:pattern:$"]),
        ("ab" * 50_000, {"pattern": "^(a|b)*$"}, ["unchecked:pattern:$"]),
        ("ab" * 50_000, {"pattern": "^[ab]*$"}, []),
        (
            [1],
            {"anyOf": [True, {"unevaluatedItems": False}]},
            ["unchecked:unevaluatedItems:$"],
        ),
        ({"a": 1}, invalid_regex_schema, ["unchecked:patternProperties:$"]),
        (1, {"$ref": "other.json"}, ["unchecked:$ref:$"]),
        (1, {"$ref": "#"}, ["unchecked:$ref:$"]),
        (
            1,
            {"$ref": "#/a~1b%20/0", "a/b ": [{"const": 2}], "format": "x"},
            ["const:$"],
        ),
        (
            json.loads("[" * 30 + "]" * 30),
            {"anyOf": [recursive_schema, recursive_schema]},
            ["unchecked:$"],
        ),
    ]
    assert collect_violations(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_adversarial_arguments_are_retained_and_flagged(spark, tools):
    cases = {
        "[" * 999 + "]" * 999: "too_deep",
        '{"a":' * 50_000: "too_deep",
        json.dumps({"text": "x" * 21_000_000}): "oversized",
        '{"x":1e999}': "overflowing",
        "[-" + "9" * 400 + "]": "overflowing",
        '{"a":1} and more': "malformed",
        '{"a":1}{"b":2}': "malformed",
        "": "malformed",
        "[" * 256 + "]" * 256: None,
        json.dumps(["Infinity", "1e999", "[" * 999, 1.5]): None,
    }
    rows = [calls(conv_id, 0, ("a", "any", text)) for conv_id, text in enumerate(cases)]
    formatted_df = format_tool_chats(table(spark, rows, MESSAGES_SCHEMA), tools)
    actual = sorted(collect_rows(formatted_df.select("conv_id", "json", "problems")))
    for (_, message, problems), (text, reason) in zip(
        actual, cases.items(), strict=True
    ):
        assert problems == [f"0:{reason}_arguments"] * bool(reason) + ["0:no_result"]
        arguments = json.loads(message)["tool_calls"][0]["arguments"]
        assert arguments == (text if reason else json.loads(text))


def test_random_chats_match_reference(spark, tools):
    rng, call_ids = random.Random(0), "abcdefgh"

    def make_call():
        arguments = {"city": random_value(rng, 0), "days": rng.randint(0, 10)}
        arguments |= {
            "stops": [
                {"$ref": dep_id} for dep_id in rng.sample(call_ids, rng.randrange(3))
            ]
        }
        return (
            rng.choice(call_ids),
            rng.choice(["any", "weather", "other"]),
            json.dumps(arguments),
        )

    def make_message(conv_id, turn):
        call_row = calls(
            conv_id, turn, *(make_call() for _ in range(rng.randint(1, 4)))
        )
        result_row = result(
            conv_id, turn, rng.choice(call_ids), rng.choice(["ok", 'é"', None])
        )
        return rng.choice(
            [
                call_row,
                result_row,
                result_row,
                (conv_id, turn, "user", "Hi", None, None),
            ]
        )

    chats = [
        [make_message(conv_id, turn) for turn in range(8)] for conv_id in range(60)
    ]
    expected = [
        (conv_id, *row)
        for conv_id, chat in enumerate(chats)
        for row in reference_format_chat(
            [row[1:] for row in chat], {"any": True, "weather": TOOL_SCHEMA}
        )
    ]
    formatted_df = format_tool_chats(
        table(spark, sum(chats, []), MESSAGES_SCHEMA).repartition(3), tools
    )
    assert_rows_equal(formatted_df.drop("role", "valid"), expected)
