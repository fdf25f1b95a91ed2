"""All conversations here are made up for the tests."""

import json
import random

from pyspark.sql import functions as F

from tests.llm.corpus import LONG_TEXT, uses_python_udf, write_corpus
from tests.support import configured, make_df, get_physical_plan, collect_sorted
from velotally.llm import json_schema, queries
from velotally.llm.tool_calls import TOOL_CALLS_TYPE, format_conversations
from velotally.operators.ordered import SLICE_ROWS

LOG_SCHEMA = (
    "conv_id long, turn long, role string, text string,"
    f" tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
)
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 4},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["c", 1, None]},
        "stops": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": {"required": ["at"], "additionalProperties": {"type": "number"}},
        },
    },
}


def call(call_id, *dependencies, name="weather", arguments='{"city": "Ulm"}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies),
    }


def tool_call_row(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", "On it.", list(calls), None


def tool_response_row(turn, call_id, text="sunny", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def formatted(spark, *rows, **options):
    log_df = make_df(
        spark, LOG_SCHEMA, "conv_id turn role text tool_calls tool_call_id", *rows
    )
    conflicting_columns = {
        name: F.lit(name) for name in ("at", "wave", "call", "link", "entry", "json")
    }
    tools_df = make_df(
        spark,
        "name string, schema string",
        "name schema",
        ("weather", json.dumps(WEATHER_TOOL_SCHEMA)),
        ("any", None),
        ("fussy", '{"minProperties": 9}'),
    )
    return format_conversations(
        log_df.withColumns(conflicting_columns), tools_df, **options
    )


def summarize_messages(record) -> list:
    return [
        (
            [call["id"] for call in message["tool_calls"]]
            if "tool_calls" in message
            else message.get("tool_call_id", message["role"])
        )
        for message in json.loads(record.json)["messages"]
    ]


def test_reports_schema_violations_at_any_depth(spark):
    cases = {
        '{"city": "Köln", "days": 7.0, "unit": null, "stops": [{"at": 1.5}]}': [],
        '{"city": "Ulm", "days": null, "unit": 1}': [],
        "[]": ["$: type"],
        '{"other": 1}': ["$.city: required", "$.other: not allowed"],
        '{"city": "X", "days": 0, "unit": "1"}': [
            "$.city: minLength",
            "$.days: minimum",
            "$.unit: enum",
        ],
        '{"city": "Essen", "days": 7.5}': [
            "$.city: maxLength",
            "$.days: maximum",
            "$.days: type",
        ],
        '{"city": null, "days": "2", "stops": []}': [
            "$.city: type",
            "$.days: type",
            "$.stops: minItems",
        ],
        '{"city": "Ulm", "stops": [{}, {"at": true}, 3]}': [
            "$.stops: maxItems",
            "$.stops[0].at: required",
            "$.stops[1].at: type",
        ],
    }
    canonical_json = F.to_json(json_schema.parse_json_strict(F.col("text")))
    violations = json_schema.find_schema_violations(
        canonical_json, F.lit(json.dumps(WEATHER_TOOL_SCHEMA))
    )
    df = make_df(spark, "text string", "text", *zip(cases))
    assert dict(df.select("text", violations).collect()) == cases


def test_schema_combinators_refs_and_unsupported_or_malformed_schemas(spark):
    nullable_string = {"anyOf": [{"type": "string"}, {"type": "null"}]}
    one_of = {
        "oneOf": [{"minimum": 2}, {"not": {"anyOf": [{"const": 1}, {"const": 2}]}}]
    }
    recursive_schema = {
        "properties": {"a": {"$ref": "#"}, "b": {"$ref": "#/$defs/x~1y"}},
        "type": "object",
    }
    recursive_schema["$defs"] = {"x/y": nullable_string}
    cases = [
        (
            {"items": nullable_string},
            [5, None, "a", {}],
            ["$[0]: anyOf", "$[3]: anyOf"],
        ),
        ({"items": one_of}, [0, 1, 2, 3], ["$[1]: oneOf", "$[3]: oneOf"]),
        (
            {"allOf": [{"exclusiveMinimum": 1}, {"const": 1.0}]},
            1,
            ["$: exclusiveMinimum"],
        ),
        ({"items": {"const": None}, "uniqueItems": True}, [None, 0], ["$[1]: const"]),
        ({"uniqueItems": True, "title": "harmless"}, [[1], [1]], ["$: uniqueItems"]),
        ({"items": {"pattern": "^a+b"}}, ["aabc", "b", 1], ["$[1]: pattern"]),
        (
            recursive_schema,
            {"a": {"a": {"a": {"a": {"a": {"a": {"b": 5}}}}}}},
            ["$.a.a.a.a.a.a.b: anyOf"],
        ),
        ({"anyOf": [{"multipleOf": 2}]}, 3, ["unsupported_keyword $: multipleOf"]),
        *(
            (schema, "a", ["malformed_schema $"])
            for schema in (
                5,
                {"minimum": "x"},
                {"pattern": "("},
                {"$ref": "#"},
                {"$ref": "b.json"},
            )
        ),
    ]
    rows = [(i, *map(json.dumps, case[:2])) for i, case in enumerate(cases)]
    df = make_df(spark, "at int, schema string, text string", "at schema text", *rows)
    violations = json_schema.find_schema_violations(
        F.to_json(json_schema.parse_json_strict(F.col("text"))), F.col("schema")
    )
    actual = collect_sorted(df.select("at", violations.alias("faults")))
    assert actual == [(i, expected) for i, (*_, expected) in enumerate(cases)]


def test_random_dependency_graphs_match_reference_topological_sort(spark):
    rng, rows, expected = random.Random(4), [], {}
    for conv_id in range(30):
        call_ids = rng.sample("abcdefg", rng.randint(1, 7))
        dependencies = {
            call_id: rng.sample(call_ids, rng.choice([0, 0, 1])) for call_id in call_ids
        }
        answered = rng.sample(call_ids, len(call_ids) - conv_id % 2)
        calls = (
            call(
                call_id,
                *dependencies[call_id],
                name="fussy" if call_id == "a" else "any",
            )
            for call_id in call_ids
        )
        rows += [tool_call_row(5, *calls, conv_id=conv_id)]
        rows += [
            tool_response_row(rng.randrange(10), call_id, conv_id=conv_id)
            for call_id in answered
        ]
        order, pending = [], call_ids
        problems = [
            f"unanswered_call {call_id}"
            for call_id in call_ids
            if call_id not in answered
        ]
        problems += ["unsupported_keyword a $: minProperties"] * ("a" in call_ids)
        while pending:
            ready = [
                call_id
                for call_id in pending
                if not set(dependencies[call_id]) & set(pending)
            ]
            problems += [
                f"dependency_cycle {call_id}" for call_id in pending if not ready
            ]
            batch = ready or pending
            order += [batch, *(call_id for call_id in batch if call_id in answered)]
            pending = [call_id for call_id in pending if call_id not in batch]
        expected[conv_id] = order, sorted(problems)
    records = formatted(spark, *rows).collect()
    assert {
        record.conv_id: (summarize_messages(record), record.problems)
        for record in records
    } == expected


def test_strict_parsing_returns_null_for_malformed_json(spark):
    malformed = [
        "",
        "{",
        "{} x",
        "{}{}",
        '{},""]',
        "{'a': 1}",
        '{"a": 1, "a": 2}',
        None,
    ]
    df = make_df(spark, "text string", "text", *zip(malformed))
    assert df.filter(json_schema.parse_json_strict(F.col("text")).isNotNull()).isEmpty()


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    calls = call("d", "b", "c"), call("c", "a"), call("b", "a"), call("a")
    records_df = formatted(
        spark,
        tool_response_row(0, "d"),
        (1, 1, "user", 'Wärme "𠮷"?\n', None, None),
        tool_call_row(2, *calls),
        tool_call_row(
            3,
            call(
                "e", "d", name="any", arguments='{ "z": [{"b": 1.50, "a": "\\u00e9"}]}'
            ),
        ),
        *(tool_response_row(4, call_id) for call_id in "ebca"),
    )
    (record,) = records_df.collect()
    assert summarize_messages(record) == [
        "user",
        ["a"],
        "a",
        ["c", "b"],
        "c",
        "b",
        ["d"],
        "d",
        ["e"],
        "e",
    ]
    assert record[:-1] == (1, 1, 1, 1, 10, 5, [])
    dump_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert record.json == json.dumps(json.loads(record.json), **dump_options)
    assert record.json.count("On it.") == 2
    assert not uses_python_udf(records_df) and "ShuffledHashJoin" in get_physical_plan(
        records_df
    )


def test_reports_all_problems_without_dropping_messages(spark):
    invalid_calls = [
        call("bad", arguments='{"city": 1}'),
        call("cut", arguments='{"ci'),
        call("who", name="nobody", arguments=None),
        call("x", "y"),
        call("y", "x"),
        call("early", "late", "never"),
    ]
    first, second = (
        formatted(
            spark,
            tool_call_row(0, *invalid_calls),
            *(tool_response_row(1, tool_call["id"]) for tool_call in invalid_calls),
            tool_call_row(2, call("late"), call("bad")),
            tool_response_row(3, "bad", "again"),
            tool_response_row(0, "late", conv_id=2),
        )
        .orderBy("conv_id")
        .collect()
    )
    assert first.problems == [
        "dependency_cycle x",
        "dependency_cycle y",
        "duplicate_call bad",
        "duplicate_result bad",
        "invalid_arguments bad $.city: type",
        "late_dependency early late",
        "malformed_arguments cut",
        "unanswered_call late",
        "unknown_dependency early never",
        "unknown_tool who",
    ]
    assert summarize_messages(first)[5:] == [
        ["x", "y"],
        "x",
        "y",
        ["late", "bad"],
        "bad",
    ]
    assert json.loads(first.json)["messages"][0]["tool_calls"][1]["arguments"] == '{"ci'
    assert (second.problems, summarize_messages(second)) == (
        ["orphan_result late"],
        ["late"],
    )


def test_edge_case_rows(spark):
    rows = [
        (None, None, None, None, None, None),
        *[(1, 0, "user", LONG_TEXT, [], None)] * 2,
        (1, 0, "user", "tied", [None], None),
        tool_call_row(1, {**call(None), "depends_on": None}),
        tool_response_row(2, None, None),
    ]
    records = collect_sorted(formatted(spark, *rows))
    assert [record[:-1] for record in records] == [
        (None, 1, 1, None, 1, 0, []),
        (1, 1, 1, 0, 4, 1, ["orphan_result", "unanswered_call"]),
    ]
    assert records[0][-1] == '{"messages":[{"content":"","role":"unknown"}]}'
    assert records[1][-1].count(LONG_TEXT) == 1
    assert collect_sorted(formatted(spark, *rows[::-1])) == records
    assert formatted(spark).isEmpty()


def test_long_conversation_is_split_into_bounded_records(spark):
    user_rows = [(1, turn, "user", "hi", None, None) for turn in (0, 2, 3, 4)]
    same_turn_rows = [(2, 0, "user", str(i), None, None) for i in range(5)]
    records_df = formatted(
        spark,
        *user_rows,
        tool_call_row(1, call("a")),
        tool_response_row(9, "a"),
        *same_turn_rows,
        turns_per_record=2,
    )
    assert collect_sorted(records_df, "conv_id first_turn n_messages") == [
        (1, 0, 3),
        (1, 2, 2),
        (1, 4, 1),
        (2, 0, 1),
        (2, 0, 2),
        (2, 0, 2),
    ]
    assert collect_sorted(records_df, "conv_id part n_parts n_messages")[3:] == [
        (2, 1, 3, 2),
        (2, 2, 3, 2),
        (2, 3, 3, 1),
    ]


def test_duplicate_null_and_sparse_turns_are_split_by_row_count(spark):
    turns_by_conv = {None: [None] * 9, 1: [0, 1] * 5, 2: [None, 0, 5000]}
    rows = [
        (conv_id, turn, "user", f"{conv_id}/{i}", None, None)
        for conv_id, turns in turns_by_conv.items()
        for i, turn in enumerate(turns)
    ]
    with configured(spark, {SLICE_ROWS: "5"}):
        records = collect_sorted(
            formatted(spark, *rows, turns_per_record=4), "conv_id n_messages json"
        )
    assert [record[:2] for record in records] == [
        (None, 1),
        (None, 4),
        (None, 4),
        (1, 2),
        (1, 4),
        (1, 4),
        (2, 3),
    ]
    texts = [
        message["content"]
        for *_, payload in records
        for message in json.loads(payload)["messages"]
    ]
    assert sorted(texts) == sorted(row[3] for row in rows)


def test_job_validates_stored_log_against_given_schemas(spark, tmp_path):
    rows = [
        tool_call_row(1, call("a"), call("b", arguments="{}")),
        tool_response_row(2, "a"),
        tool_response_row(3, "b"),
    ]
    log_df = make_df(
        spark, LOG_SCHEMA, "conv_id turn role text tool_calls tool_call_id", *rows
    )
    corpus = write_corpus(tmp_path, conversations=log_df)
    (record,) = queries.tool_call_records(
        spark, corpus, {"weather": WEATHER_TOOL_SCHEMA}
    ).collect()
    (problem,) = record.problems
    assert record.n_calls == 2 and problem.startswith("invalid_arguments b")
