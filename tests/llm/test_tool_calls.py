"""Linking of tool calls.  All calls and results here are made up for the tests."""

import json

import pytest

from mixline.llm.tool_calls import canonical_json, link_tool_calls, schema_errors, topological_order

CALLS = "conv_id long, turn long, calls array<struct<id:string,name:string,arguments:string>>, result string"
RESULTS = "conv_id long, turn long, call_id string, content string, name string"
SCHEMAS = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}, "b": {"type": "object"}}}}


def test_linking(spark):
    calls = [
        (1, 0, [("y", "add", '{"b": {"$result": "x"}, "a": 2.0}'), ("x", "add", '{"a": 1}')], "-"),
        (1, 2, [("x", "add", '{"a": "one"}'), ("z", "nope", "{}"), (None, "add", "{bad"), ("late", "add", None)], "-"),
        (2, 0, [("x", "add", '{"a": 1}')], "-"), (2, 1, [], "-"), (2, 2, None, "-"),
    ]
    results = [
        (1, 1, "x", "one", ""), (1, 3, "x", "two", ""), (1, 1, "y", None, ""), (1, 1, "late", "too early", ""), (3, 1, "x", "no call", ""),
        (1, 1, None, "no name", ""),
    ]
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).collect()
    rows = {(r.conv_id, r.turn, r.position): r for r in found}
    assert len(rows) == len(found) == 7
    assert [(k, r.call_id, r.status, r.result_turn, r.result) for k, r in sorted(rows.items())] == [
        ((1, 0, 0), "x", "linked", 1, "one"), ((1, 0, 1), "y", "linked", 1, None), ((1, 2, 0), "x", "repeated", None, None),
        ((1, 2, 1), "z", "open", None, None), ((1, 2, 2), None, "unnamed", None, None), ((1, 2, 3), "late", "open", None, None),
        ((2, 0, 0), "x", "open", None, None),
    ]
    assert rows[1, 0, 1].record == '{"arguments":{"a":2,"b":{"$result":"x"}},"id":"y","name":"add","result":null}'
    assert rows[1, 0, 1].errors == [] and rows[1, 2, 0].errors == ["$.a: not of type integer"]
    assert rows[1, 2, 1].errors == ["unknown tool"] and rows[1, 2, 2].errors == ["arguments are not valid JSON"]
    none = spark.createDataFrame([], CALLS)
    assert link_tool_calls(none, spark.createDataFrame([], RESULTS), SCHEMAS).count() == 0


def test_order_and_json():
    assert topological_order(["a", "b", "c"], [{"c"}, set(), {"b"}]) == [1, 2, 0]
    assert topological_order(["a", "b", "c"], [{"b"}, {"a"}, {"elsewhere"}]) == [2, 0, 1]
    assert topological_order(["a", "a", "b"], [{"a"}, set(), {"a"}]) == [1, 0, 2]
    chain = [str(i) for i in range(20_000)]
    assert topological_order(chain, [{str(i + 1)} for i in range(20_000)]) == list(range(20_000))[::-1]
    value = {"b": [1.0, True, None, "é"], "a": {"z": 0.5, "y": -0.0}}
    assert canonical_json(value) == '{"a":{"y":0,"z":0.5},"b":[1,true,null,"é"]}'
    assert json.loads(canonical_json(value)) == value
    with pytest.raises(ValueError):
        canonical_json(float("nan"))
    assert schema_errors([1, True], {"type": "array", "items": {"type": "integer"}}) == ["$[1]: not of type integer"]
    assert schema_errors({"x": 1}, {"additionalProperties": False, "enum": [3]}) == ["$: not an allowed value", "$.x: unknown"]


def test_half_a_surrogate_pair_is_reported(spark):
    calls = [(1, 0, [("x", "add", '{"a": 1, "b": {"c": "\\ud800"}}')], "-")]
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).collect()
    assert [r.errors for r in found] == [["arguments are not valid JSON"]]
