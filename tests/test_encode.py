"""Encoding and the sink projection; decode(encode(rows)) returns the rows."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from msgsql.operators.decode import decode
from msgsql.operators.encode import encode, project_sink
from msgsql.spec import SpecError

# One field per type token, with a sample value each.
ALL_TYPES = [
    ("s", "string", "x"), ("i", "int", 7), ("d", "double", 1.5), ("f", "float", 0.25), ("b", "boolean", True),
    ("l", "long", 9007199254740993), ("n", "null", 5), ("o", "object", {"a": [1, "x"]}),
    ("dt", "date", "2024-01-02"), ("ai", "array<int>", [1, 2]), ("astr", "array<string>", ["a", "b"]),
    ("mss", "map<string, string>", {"k": "v"}), ("msi", "map<string, int>", {"k": 1}),
    ("mso", "map<string, object>", {"k": 1, "l": "s"}), ("ams", "array<map<string, string>>", [{"k": "v"}]),
]


def test_all_types_round_trip(spark):
    message = json.dumps({n: v for n, _, v in ALL_TYPES})
    schema = json.dumps({n: t for n, t, _ in ALL_TYPES})
    df = spark.createDataFrame([(message,)], "value string")
    out = encode(decode(df, schema), schema).collect()[0].value
    expected = {n: v for n, t, v in ALL_TYPES if t != "null"}
    assert json.loads(out) == expected
    assert list(json.loads(out)) == [n for n, t, _ in ALL_TYPES if t != "null"]


def test_null_values_omit_keys(spark):
    df = spark.createDataFrame([('{"a":null,"b":1}',), ("{bad",)], "value string")
    out = [r.value for r in encode(decode(df, '{"a":"string","b":"int","c":"null"}'), '{"a":"string","b":"int","c":"null"}').collect()]
    assert sorted(out) == ['{"b":1}', "{}"]


def test_map_null_values_are_written(spark):
    df = spark.createDataFrame([('{"m":{"k":null,"j":"x"}}',)], "value string")
    out = encode(decode(df, '{"m":"map<string,string>"}'), '{"m":"map<string,string>"}').collect()[0].value
    assert json.loads(out) == {"m": {"k": None, "j": "x"}}


def test_epoch_millis_dates(spark):
    df = spark.createDataFrame([('{"d":"2024-01-02"}',)], "value string")
    out = encode(decode(df, '{"d":"date"}'), '{"d":"date"}', date_format="epoch_millis").collect()[0].value
    assert json.loads(out) == {"d": 1704153600000}


def test_sink_projection_orders_casts_and_drops(spark):
    df = spark.createDataFrame([(1, "2", 3.5, "x")], "a int, b string, c double, extra string")
    out = project_sink(df, '{"c": "string", "b": "int", "a": "long"}')
    assert out.columns == ["c", "b", "a"]
    assert [f.dataType.simpleString() for f in out.schema] == ["string", "int", "bigint"]
    assert out.collect()[0] == ("3.5", 2, 1)


def test_missing_sink_column_fails_before_writing(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(SpecError, match="missing_col"):
        project_sink(df, '{"a": "int", "missing_col": "int"}')


_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
_int = st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1)
_row = st.fixed_dictionaries({}, optional={
    "s": _text, "i": _int, "l": st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
    "b": st.booleans(), "ai": st.lists(st.one_of(st.none(), _int), max_size=4),
    "astr": st.lists(st.one_of(st.none(), _text), max_size=4),
    "mss": st.dictionaries(_text, st.one_of(st.none(), _text), min_size=1, max_size=3),
})
_SCHEMA = '{"s":"string","i":"int","l":"long","b":"boolean","ai":"array<int>","astr":"array<string>","mss":"map<string,string>"}'


@settings(max_examples=25, deadline=None)
@given(st.lists(_row, min_size=1, max_size=5))
def test_round_trip_property(spark, rows):
    texts = [json.dumps(r, ensure_ascii=False) for r in rows]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "rid int, value string")
    decoded = decode(df, _SCHEMA, keep=["rid"])
    again = encode(decode(encode(decoded, _SCHEMA, keep=("rid",)), _SCHEMA, keep=["rid"]), _SCHEMA, keep=("rid",))
    got = {r.rid: json.loads(r.value) for r in again.collect()}
    for i, r in enumerate(rows):
        assert got[i] == r


def test_field_names_with_dots_and_spaces(spark):
    schema = '{"a.b": "int", "x y": "string", "c-d": "array<int>"}'
    df = spark.createDataFrame([('{"a.b": "7", "x y": "z", "c-d": [1], "a": {"b": 9}}',)], "value string")
    decoded = decode(df, schema)
    assert decoded.columns == ["a.b", "x y", "c-d"]
    out = encode(decoded, schema).collect()[0].value
    assert json.loads(out) == {"a.b": 7, "x y": "z", "c-d": [1]}
