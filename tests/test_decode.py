"""Decoding rules, one field at a time, on small hand-made messages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from msgsql.operators.decode import decode, rejections, with_message_kind


def _decode(spark, token, messages, mode="permissive"):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "i int, value string")
    out = decode(df, {"x": token}, mode, keep=["i"]).orderBy("i").collect()
    return [r.x for r in out]


# More text follows the object, or it isn't closed.
NOT_ONE_VALUE = ['{"x":1}]', '{"x":1}] y', '{"x":1}, 5', '{"x":1},"b":1', '{"x":1}{"x":2}', '{"x":1}}', '{"x":1},', '{"x":{"b":1}', '{"x":[1', "5]"]
BAD = ["{bad", "[1]", "", None, "null", '"ping"', "   ", *NOT_ONE_VALUE]


@pytest.mark.parametrize("token,messages,expected", [
    ("int", ['{"x":"7"}', '{"x":7.9}', '{"x":"1,234"}', '{"x":true}', '{"x":false}', '{"x":-7.9}', '{"x":"49.9"}'],
     [7, 7, 1234, 1, 0, -7, 49]),
    ("int", ['{"x":"abc"}', '{"x":3000000000}', '{}', '{"x":null}', '{"x":""}', '{"X":1}', '{"x":[1]}', '{"x":{"a":1}}'],
     [None] * 8),
    ("long", ['{"x":9007199254740993}', '{"x":"6443276365876065942"}', '{"x":"99999999999999999999"}', '{"x":1.9}'],
     [9007199254740993, 6443276365876065942, None, 1]),
    ("boolean", ['{"x":"Y"}', '{"x":1}', '{"x":"T"}', '{"x":"1"}', '{"x":true}', '{"x":"true"}'], [True] * 6),
    ("boolean", ['{"x":"N"}', '{"x":2}', '{"x":0}', '{"x":"F"}', '{"x":"0"}', '{"x":false}'], [False] * 6),
    ("boolean", ['{"x":"yes"}', '{"x":null}', '{}', '{"x":"maybe"}'], [None] * 4),
    ("string", ['{"x":{"b":1, "a": [1, 2]}}', '{"x":5}', '{"x":"a\\"b"}', '{"x":"  Zoë  "}', '{"x":true}'],
     ['{"b":1,"a":[1,2]}', "5", 'a"b', "  Zoë  ", "true"]),
    ("double", ['{"x":"1,234.5"}', '{"x":1e3}', '{"x":"NaN"}', '{"x":true}', '{"x":2}'], [1234.5, 1000.0, None, None, 2.0]),
    ("date", ['{"x":"2024-01-02 03:04:05"}', '{"x":1704153600000}', '{"x":"2024-01-02"}'],
     [dt.date(2024, 1, 2)] * 3),
    ("date", ['{"x":"2024/01/02"}', '{"x":""}', '{"x":"2024"}', '{"x":"2024-01-02T03:04:05"}', '{"x":1.5}'], [None] * 5),
    ("array<int>", ['{"x":[1,"2",null,7.9,"a"]}', '{"x":[]}', '{"x":"1,2"}', '{"x":null}'],
     [[1, 2, None, 7, None], [], None, None]),
    ("array<string>", ['{"x":["a",13,true,null,{"b":1}]}', '{"x":"a"}'], [["a", "13", "true", None, '{"b":1}'], None]),
    ("varchar", ['{"x":5}'], ["5"]),
])
def test_field_rules(spark, token, messages, expected):
    assert _decode(spark, token, messages) == expected


def test_non_objects_give_nulls(spark):
    assert _decode(spark, "int", BAD) == [None] * len(BAD)


def test_messages_that_go_on_are_malformed(spark):
    df = spark.createDataFrame([(m,) for m in NOT_ONE_VALUE], "value string")
    assert {r.message_kind for r in with_message_kind(df).collect()} == {"malformed"}
    assert {r.reason for r in rejections(df, {"x": "int"}).collect()} == {"malformed"}


def test_one_parse_per_message(spark):
    plan = decode(spark.range(1).selectExpr("'{}' || id as value"), {"x": "int", "y": "string"}, with_kind=True)
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json(") == 1


def test_maps(spark):
    got = _decode(spark, "map<string, string>", ['{"x":{"a":1,"b":"s","c":null,"d":{"z":1}}}', '{"x":{}}', "{}"])
    assert got == [{"a": "1", "b": "s", "c": None, "d": '{"z":1}'}, None, None]
    got = _decode(spark, "map<string,int>", ['{"x":{"a":1,"b":"2,000","c":null,"d":"x","e":2.5}}'])
    assert got == [{"a": 1, "b": 2000, "c": None, "d": None, "e": 2}]


def test_array_of_maps(spark):
    got = _decode(spark, "array<map<string, string>>", ['{"x":[{"sku":13,"q":"1"},5,null,{}]}', '{"x":[]}', '{"x":{}}'])
    assert got == [[{"sku": "13", "q": "1"}, None, None, {}], [], None]


def test_objects_keep_json_values(spark):
    df = spark.createDataFrame([(1, '{"x":{"a":[1,"x"]},"m":{"k":1,"l":[true]}}'), (2, '{"x":null,"m":{}}'),
                                (3, '{"x":5}')], "i int, value string")
    out = decode(df, [("x", "object"), ("m", "map<string,object>")], keep=["i"])
    rows = out.select("i", F.to_json("x").alias("x"), F.to_json("m").alias("m")).orderBy("i").collect()
    assert json.loads(rows[0].x) == {"a": [1, "x"]}
    assert json.loads(rows[0].m) == {"k": 1, "l": [True]}
    assert rows[1].x is None and rows[1].m is None
    assert rows[2].x == "5"


def test_null_token_is_always_null(spark):
    df = spark.createDataFrame([('{"n":5}',), ('{"n":null}',), ("{bad",)], "value string")
    out = decode(df, {"n": "null"})
    assert out.schema["n"].dataType.simpleString() == "void"
    assert [r.n for r in out.collect()] == [None, None, None]


def test_only_declared_fields(spark):
    df = spark.createDataFrame([('{"name":"a","value":1,"extra":2}',)], "value string")
    out = decode(df, '{"name": "string"}')
    assert out.columns == ["name"]


def test_strict_mode_fails_on_rejected_record(spark):
    df = spark.createDataFrame([('{"x":1}',), ('{"x":"abc"}',)], "value string")
    with pytest.raises(Exception, match="strict decoding rejected"):
        decode(df, {"x": "int"}, "strict").collect()
    ok = spark.createDataFrame([('{"x":1}',)], "value string")
    assert decode(ok, {"x": "int"}, "strict").collect()[0].x == 1


def test_strict_check_survives_pruning(spark):
    df = spark.createDataFrame([('{"x":1}',), ("{bad",)], "value string")
    with pytest.raises(Exception, match="strict decoding rejected"):
        decode(df, {"x": "int"}, "strict").count()


def test_rejections_report(spark):
    df = spark.createDataFrame(
        [(1, '{"name":"a","age":1,"score":[1]}'), (2, '{"name":null,"age":"x","score":"1"}'), (3, "{bad"),
         (4, "[1]"), (5, ""), (6, None), (7, '{"Name":"a","age":1,"score":[]}'), (8, '{"name":5,"age":true,"score":[null]}')],
        "i int, value string")
    rows = {r.i: r for r in rejections(df, '{"name":"string","age":"int","score":"array<int>"}', keep=["i"]).collect()}
    assert set(rows) == {2, 3, 4, 5, 6, 7}
    assert rows[2].failed_fields == ["name", "age", "score"] and not rows[2].bad_message
    assert rows[7].failed_fields == ["name"]
    assert (rows[3].reason, rows[4].reason, rows[5].reason, rows[6].reason) == ("malformed", "not_object", "empty", "null_value")
    assert all(rows[i].failed_fields == [] for i in (3, 4, 5, 6))


def test_message_kinds(spark):
    # Made-up message texts covering each reason.
    vals = ['{"a":1}', None, "", " \t\n", "{bad", "ping", '{"name":"A', "[1]", "5", '"s"', "null", "true"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, value string")
    kinds = [r.message_kind for r in with_message_kind(df).orderBy("i").collect()]
    assert kinds == ["object", "null_value", "empty", "empty", "malformed", "malformed", "malformed",
                     "not_object", "not_object", "not_object", "not_object", "not_object"]


def test_single_parse_in_plan(spark):
    df = spark.createDataFrame([('{"name":"a","age":20,"score":[1]}',)], "value string")
    out = decode(df, '{"name":"string","age":"int","score":"array<int>"}').filter("age >= 18 and size(score) > 0")
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    physical = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in physical


def test_long_fractions_truncate(spark):
    # Eleven nines: a narrower decimal would round this up to 8.
    assert _decode(spark, "int", ['{"x":7.99999999999}', '{"x":"-7.99999999999"}']) == [7, -7]


def test_text_that_is_not_exactly_one_object(spark):
    texts = ["{'x': 'a'}", '{"x": "a"} trailing', '{"x": NaN}', '{"x": "a"}{"x": "b"}', '{"x": "a"},{"x": "b"}', '{"x": "a"}}', '{"x": "a"},',
             '{"x": "a"}', '{"x": "} b"}', '{"x": {"y": {"z": 1}}}', '{"x": [{"y": 1}, {"y": 2}]} ', "[1]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r["i"]: (r["x"], r["message_kind"]) for r in decode(df, '{"x": "string"}', "permissive", keep=["i"], with_kind=True).collect()}
    assert [got[i] for i in range(7)] == [(None, "malformed")] * 7
    assert [got[i][0] for i in range(7, 11)] == ["a", "} b", '{"y":{"z":1}}', '[{"y":1},{"y":2}]']
    assert got[11] == (None, "not_object")


def test_values_out_of_range_and_other_texts(spark):
    texts = ['{"d": 200000000000000000, "b": "y", "f": "1e400"}', '{"d": 86400000, "b": "TRUE", "f": 1e3}', '{"d": null, "b": 1e30, "f": "2"}', '{"b": "Y"}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = sorted(map(tuple, decode(df, '{"d": "date", "b": "boolean", "f": "double"}', "permissive", keep=["i"]).collect()))
    assert [r[2] for r in got] == [None, None, False, True]
    assert [r[3] for r in got] == [None, 1000.0, 2.0, None]
    assert [str(r[1]) for r in got] == ["None", "1970-01-02", "None", "None"]


def test_texts_in_lists_and_maps_are_as_written(spark):
    from msgsql.operators.decode import decode

    message = ('{"tags": [{"b": 1, "a": 2}, 80.0, "x", null, 7], "attrs": {"k": {"b": 1, "a": [2]}, "n": 80.0, "z": null}, '
               '"items": [{"p": {"b": 1, "a": 2}}, 3, {}, {"q": "t"}]}')
    plain = '{"tags": ["[1]", true], "attrs": {"k": "{}"}, "items": [{"p": 1}]}'
    schema = [("tags", "array<string>"), ("attrs", "map<string,string>"), ("items", "array<map<string,string>>")]
    rows = decode(spark.createDataFrame([(message,), (plain,), ('{"tags": "[1.5]", "attrs": [1.5], "items": {"a": 1.5}}',)],
                                        "value string"), schema).collect()
    assert rows[0].tags == ['{"b":1,"a":2}', "80.0", "x", None, "7"]
    assert rows[0].attrs == {"k": '{"b":1,"a":[2]}', "n": "80.0", "z": None}
    assert rows[0]["items"] == [{"p": '{"b":1,"a":2}'}, None, {}, {"q": "t"}]
    assert tuple(rows[1]) == (["[1]", "true"], {"k": "{}"}, [{"p": "1"}])
    assert tuple(rows[2]) == (None, None, None)
