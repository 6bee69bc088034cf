"""Job settings: schemas, tokens, function lists and the settings check."""

import pytest

from msgsql.spec import (SpecError, known_token, parse_function_entries_loose, parse_function_info,
                         parse_schema, spec_from_row, token_type, validate_spec_row)


def test_schema_keeps_declaration_order_and_normalizes_tokens():
    assert parse_schema('{"b": "INT", "a": "map<string,string>", "c": "Map<String, Int>", "d": "varchar"}') == [
        ("b", "int"), ("a", "map<string,string>"), ("c", "map<string,int>"), ("d", "string")]


@pytest.mark.parametrize("text", ['{"name": "string",', "{}", "[1]", "null", ""])
def test_bad_schemas(text):
    with pytest.raises(SpecError):
        parse_schema(text)


def test_tokens():
    assert known_token(" Array<Map<String, String>> ")
    assert not known_token("timestamp")
    assert token_type("decimal").simpleString() == "string"


def test_function_lists():
    assert parse_function_info(None) == [] and parse_function_info("") == [] and parse_function_info("[]") == []
    with pytest.raises(SpecError):
        parse_function_info('[{"funcName":"f"}')
    with pytest.raises(SpecError):
        parse_function_info('[{"funcName":"f","mainClass":"m","inParams":"a"}]')
    loose = parse_function_entries_loose('[{"funcName":"f","mainClass":"m","inParams":"a"}]')
    assert loose[0].declared_return is None and loose[0].return_type == "string"


ROW = {"job_name": "j", "source_topic": "t", "sink_topic": "o", "group_id": "g", "trigger_seconds": 1,
       "source_schema": '{"name": "string"}', "sink_schema": '{"name": "string"}', "function_info": "",
       "sql_text": "select * from source", "decode_mode": None}


@pytest.mark.parametrize("change,problems", [
    ({}, []),
    ({"source_schema": '{"name": "string",'}, ["source_schema_json"]),
    ({"sink_schema": "{}"}, ["sink_schema_json"]),
    ({"source_schema": '{"a": "timestamp", "b": "Int "}'}, ["unknown_token"]),
    ({"function_info": '[{"funcName":"f"}'}, ["function_info_json"]),
    ({"sink_topic": ""}, ["empty_sink_topic"]),
    ({"sink_topic": None, "trigger_seconds": 0, "decode_mode": "lenient"}, ["bad_decode_mode", "bad_trigger", "empty_sink_topic"]),
    ({"trigger_seconds": None}, ["bad_trigger"]),
    ({"decode_mode": "PERMISSIVE"}, []),
])
def test_settings_check(change, problems):
    assert validate_spec_row({**ROW, **change}) == problems


def test_spec_from_row():
    spec = spec_from_row({**ROW, "decode_mode": None})
    assert spec.decode_mode == "strict" and spec.source_schema == [("name", "string")]
    with pytest.raises(SpecError):
        spec_from_row({**ROW, "sink_topic": ""})
