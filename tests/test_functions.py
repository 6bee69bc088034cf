"""The built-in and plug-in functions, registration, and the default job (F1)."""

import json
import re

import pytest

from msgsql.functions.registry import function_registry, register_functions
from msgsql.plans.jobs import DEFAULT_JOB, DETERMINISTIC
from msgsql.spec import FunctionEntry, parse_function_info
from msgsql.streaming.runner import job_output, prepare


def test_builtin_suffix(spark):
    register_functions(spark, [])
    df = spark.createDataFrame([("a",), ("",), (None,)], "s string")
    df.createOrReplaceTempView("t_suffix")
    got = [r[0] for r in spark.sql("select myudf(s) from t_suffix").collect()]
    assert got == ["a_new", "_new", "null_new"]


def test_builtin_suffix_runs_in_jvm(spark):
    register_functions(spark, [])
    df = spark.createDataFrame([("a",)], "s string")
    df.createOrReplaceTempView("t_suffix_plan")
    plan = spark.sql("select myudf(s) from t_suffix_plan")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_listed_entry_replaces_builtin(spark):
    entries = parse_function_info('[{"funcName":"MyUdf","mainClass":"udfs.shout","inParams":"string","returnType":"string"}]')
    reg = register_functions(spark, entries)
    assert [(r["func_name"], r["origin"]) for r in reg] == [("myudf", "list")]
    spark.createDataFrame([("ab",)], "s string").createOrReplaceTempView("t_override")
    assert spark.sql("select myudf(s) from t_override").collect()[0][0] == "AB!"
    register_functions(spark, [])
    assert spark.sql("select myudf(s) from t_override").collect()[0][0] == "ab_new"


def test_joining_function_of_three_arguments(spark):
    register_functions(spark, [FunctionEntry("joinargs", "udfs.join_args", "string,string,string", "string")])
    row = spark.sql("select joinargs('a', null, 'c')").collect()[0][0]
    assert row == "a,null,c"


def test_many_arguments_have_no_upper_limit(spark):
    entry = FunctionEntry("wide", "udfs.wide", "a,b,c,d,e,f,g,h,i", "decimal")
    assert entry.arity == 9 and entry.return_type == "string"
    register_functions(spark, [entry])
    args = ", ".join(f"'{c}'" for c in "abcdefghi")
    assert spark.sql(f"select wide({args})").collect()[0][0] == "a,b,c,d,e,f,g,h,i"


@pytest.mark.parametrize("token,expected", [
    ("string", "string"), ("int", "int"), ("float", "float"), ("double", "double"), ("long", "bigint"),
    ("boolean", "boolean"), ("null", "void"), ("date", "date"), (" LONG ", "bigint"), ("decimal", "string"),
    (None, "string"),
])
def test_return_types(token, expected):
    assert FunctionEntry("f", "m.f", "x", token).return_type == expected


def test_registry_without_session():
    entries = parse_function_info(
        '[{"funcName":"joinargs","mainClass":"udfs.join_args","inParams":"string,string,string","returnType":"STRING"},'
        '{"funcName":"myudf","mainClass":"udfs.shout","inParams":"string","returnType":"string"}]')
    reg = {r["func_name"]: r for r in function_registry(entries)}
    assert reg["joinargs"]["arity"] == 3 and reg["myudf"]["origin"] == "list"
    assert function_registry([]) == [{"func_name": "myudf", "arity": 1, "return_type": "string", "origin": "builtin"}]


def test_default_job_fixture(spark):
    """The default job on three messages in deterministic mode."""
    prepare(spark, DEFAULT_JOB, DETERMINISTIC)
    msgs = ['{"name":"tom","age":18,"score":[90,85]}', '{"name":"张三","age":20,"score":[]}',
            '{"name":"a\\"b","age":1,"score":[1],"x":0}']
    df = spark.createDataFrame([(m,) for m in msgs], "value string")
    got = sorted(json.loads(r.value)["newname"] for r in job_output(df, DEFAULT_JOB).collect())
    assert got == ['a"b0', "tom6", "张三8"]
    out = {json.loads(r.value)["newname"]: r.value for r in job_output(df, DEFAULT_JOB).collect()}
    assert json.loads(out["tom6"]) == {"newname": "tom6", "city": "bj6", "age": 18, "score": [90, 85]}
    assert list(json.loads(out["tom6"])) == ["newname", "city", "age", "score"]
    assert json.loads(out["张三8"]) == {"newname": "张三8", "city": "bj8", "age": 20, "score": []}


def test_function_of_one_value(spark):
    register_functions(spark, [FunctionEntry("luhn", "udfs.luhn", "string", "boolean")])
    row = spark.sql("select luhn('79927398713'), luhn(79927398710), luhn(-18L), luhn(null), luhn('')").first()
    assert tuple(row) == (True, False, True, None, True)


def test_compiled_class_is_looked_up_on_the_class_path(spark):
    with pytest.raises(Exception, match="org.example.NoSuchFunction"):
        register_functions(spark, [FunctionEntry("f", "org.example.NoSuchFunction", "string", "string")])
