"""Stops and repeats of jobs, moving frames, band pairs and the paths of untyped messages."""

import datetime as dt
import json
import random

import pytest

from msgsql.operators.bands import pairs_in_band
from msgsql.plans import activity, conformance, inventory, jobs
from msgsql.spec import JobSpec, parse_schema

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
JOB = JobSpec(name="names", source_topic="t", sink_topic="o", group_id="g", trigger_seconds=1,
              source_schema=parse_schema('{"name": "string"}'), sink_schema=parse_schema('{"name": "string"}'),
              sql="select msg_offset, name from source", decode_mode="permissive")


def _topic(spark, folder, offsets):
    rows = [("t", o % 2, o, None, None, START + dt.timedelta(seconds=o), "junk" if o == 7 else json.dumps({"name": f"n{o}"})) for o in offsets]
    spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, msg_key string, msg_ts timestamp, ingest_ts timestamp, "
                                "value string").coalesce(1).write.mode("append").parquet(f"{folder}/records.parquet")


def test_pairs_in_band_equal_a_nested_loop(spark):
    dice = random.Random(2)
    left, right = ([(i, dice.choice(["a", "b", None]), START + dt.timedelta(seconds=dice.randrange(300) / 2)) for i in range(150)] for _ in range(2))
    one, two = (spark.createDataFrame(rows, f"{name} int, k string, t timestamp") for rows, name in ((left, "l"), (right, "r")))
    pairs = pairs_in_band(one, two, "k", "t", 20)
    want = [(a, b) for a, k, t in left for b, k2, t2 in right if k and k == k2 and 0 <= (t - t2).total_seconds() <= 20]
    assert sorted((r["l"], r["r"]) for r in pairs.collect()) == sorted(want)


def test_pairs_are_joined_on_keys(spark, sf001):
    pairs = conformance.activity_profile_pairs(spark, sf001)
    plan = pairs._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    counts = {(r[0], r[1]): r[2] for r in pairs.groupBy("activity_partition", "activity_offset").count().collect()}
    assert counts == {(r[0], r[1]): r[2] for r in conformance.sql_theta_join(spark, sf001).collect() if r[2]}


def test_paths_of_messages(spark):
    # Made up for the test: keys with quotes, backslashes and halves of surrogate pairs, repeated keys, long numbers.
    messages = ['{"a":[1,2.0,"3",null,true,{"b":{}}],"A":1e2}', r'''{"it's":1,"b\\s":-0,"a":1,"a":[]}''', '{"n":' + "9" * 5000 + r',"\ud800":1}', "{}", '{"a":' + "[" * 90 + "]" * 90 + "}"]
    got = {(r.path, r.json_type): r.messages for r in inventory.path_counts(spark.createDataFrame([(m,) for m in messages], "value string")).collect()}
    assert got[("$", "object")] == 5 and got[("$['a']", "array")] == 3 and ("$['a']", "integer") not in got
    assert {k for (p, k) in got if p == "$['a'][*]"} == {"integer", "decimal", "string", "null", "boolean", "object", "array"}
    for path, kind in [("$['A']", "decimal"), ("$['it\\'s']", "integer"), ("$['b\\\\s']", "integer"), ("$['n']", "integer"), ("$['?']", "integer"), ("$['a'][*]['b']", "object"), ("$['a']" + "[*]" * 89, "array")]:
        assert got[(path, kind)] == 1


def test_too_many_channels_are_an_error(spark, sf001):
    with pytest.raises(ValueError, match="channels"):
        activity.user_channel_spend(spark, sf001, most_channels=1)
