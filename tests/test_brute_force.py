"""Jobs without a reference statement, checked against brute-force Python over
the same tables (read with pyarrow), or against their stated error bounds."""

import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from msgsql.plans.catalog import JOBS
from msgsql.spec import SpecError, parse_function_entries_loose, parse_function_info, validate_spec_row


def _records(folder, table):
    t = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
    seen, out = set(), []
    for r in t:
        k = (r["topic"], r["kafka_partition"], r["msg_offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _obj(value):
    try:
        o = json.loads(value)
    except (TypeError, ValueError):
        return None
    return o if isinstance(o, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _int(v):
    import decimal
    if isinstance(v, bool):
        return int(v)
    try:
        if isinstance(v, str):
            d = decimal.Decimal(v.replace(",", ""))
        elif isinstance(v, (int, float)):
            d = decimal.Decimal(str(v))
        else:
            return None
    except decimal.InvalidOperation:
        return None
    if not d.is_finite():
        return None
    i = int(d)
    return i if -(2 ** 31) <= i < 2 ** 31 else None


def _text_map(v):
    if not isinstance(v, dict) or not v:
        return None
    return {k: _text(x) for k, x in v.items()}


def _int_map(v):
    if not isinstance(v, dict) or not v:
        return None
    return {k: _int(x) for k, x in v.items()}


def _folders():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        return []
    return [os.path.join(root, s) for s in ("sf0.01", "odd") if os.path.isdir(os.path.join(root, s))]


@pytest.fixture(params=_folders() or [None])
def folder(request):
    if request.param is None:
        pytest.skip("TEST_DATA_DIR is not set")
    return request.param


def test_decode_maps(spark, folder):
    want = {}
    for r in _records(folder, "activity_messages"):
        o = _obj(r["value"]) or {}
        want[(r["kafka_partition"], r["msg_offset"])] = (_text_map(o.get("attrs")), _int_map(o.get("counts")))
    got = {(r.kafka_partition, r.msg_offset): (r.attrs, r.counts) for r in JOBS["decode_maps"](spark, folder).collect()}
    assert got == want


def test_decode_array_of_maps(spark, folder):
    want = {}
    for r in _records(folder, "activity_messages"):
        o = _obj(r["value"]) or {}
        items = o.get("items")
        want[(r["kafka_partition"], r["msg_offset"])] = (
            [({k: _text(x) for k, x in e.items()} if isinstance(e, dict) else None) for e in items]
            if isinstance(items, list) else None)
    got = {(r.kafka_partition, r.msg_offset): r.items for r in JOBS["decode_array_of_maps"](spark, folder).collect()}
    assert got == want


def test_decode_object(spark, folder):
    want = {}
    for r in _records(folder, "activity_messages"):
        o = _obj(r["value"]) or {}
        meta = o.get("meta")
        want[(r["kafka_partition"], r["msg_offset"])] = (o.get("extra"), meta if isinstance(meta, dict) and meta else None)
    df = JOBS["decode_object"](spark, folder).select(
        "kafka_partition", "msg_offset", F.to_json("extra").alias("extra"), F.to_json("meta").alias("meta"))
    got = {(r.kafka_partition, r.msg_offset): (json.loads(r.extra) if r.extra is not None else None,
                                               json.loads(r.meta) if r.meta is not None else None)
           for r in df.collect()}
    assert got == want


def test_encode_maps(spark, folder):
    want = Counter()
    for r in _records(folder, "activity_messages"):
        o = _obj(r["value"]) or {}
        items = o.get("items")
        meta = o.get("meta")
        msg = {"attrs": _text_map(o.get("attrs")), "counts": _int_map(o.get("counts")),
               "meta": meta if isinstance(meta, dict) and meta else None,
               "items": [({k: _text(x) for k, x in e.items()} if isinstance(e, dict) else None) for e in items]
               if isinstance(items, list) else None}
        want[json.dumps({k: v for k, v in msg.items() if v is not None}, sort_keys=True)] += 1
    got = Counter(json.dumps(json.loads(r.value), sort_keys=True) for r in JOBS["encode_maps"](spark, folder).collect())
    assert got == want


def test_job_spec_validation(spark, folder):
    rows = pq.read_table(os.path.join(folder, "job_specs.parquet")).to_pylist()
    got = {r.job_name: (r.valid, r.problems) for r in JOBS["job_spec_validation"](spark, folder).collect()}
    assert got == {r["job_name"]: (not validate_spec_row(r), validate_spec_row(r)) for r in rows}
    # Known rows of the settings table and their problems.
    if "broken_spec" in got:
        assert got["broken_spec"][1] == ["bad_decode_mode", "bad_trigger", "empty_sink_topic",
                                          "function_info_json", "sink_schema_json", "source_schema_json"]
    if "bad_tokens" in got:
        assert got["bad_tokens"][1] == ["unknown_token"]


def test_udf_register_and_return_types(spark, folder):
    rows = pq.read_table(os.path.join(folder, "job_specs.parquet")).to_pylist()
    reg = defaultdict(dict)
    for r in JOBS["udf_register"](spark, folder).collect():
        reg[r.job_name][r.func_name] = (r.arity, r.return_type, r.origin)
    for r in rows:
        try:
            entries = parse_function_info(r["function_info"])
        except SpecError:
            assert r["job_name"] not in reg
            continue
        expected = {"myudf": (1, "string", "builtin")}
        for e in entries:
            expected[e.func_name.lower()] = (e.arity, e.return_type, "list")
        assert reg[r["job_name"]] == expected
    types = {(r.job_name, r.position): (r.func_name, r.declared, r.return_type)
             for r in JOBS["udf_return_types"](spark, folder).collect()}
    want = {(r["job_name"], e.position): (e.func_name, e.declared_return, e.return_type)
            for r in rows for e in parse_function_entries_loose(r["function_info"])}
    assert types == want
    if "activity_join" in reg:
        assert reg["activity_join"]["myudf"] == (1, "string", "list")


def test_udf_morefield_over_capture(spark, folder):
    import re
    digits = Counter()
    for r in JOBS["udf_morefield"](spark, folder).collect():
        m = re.fullmatch(r"bj(\d)", r.city)
        assert m and r.newname == (r.name if r.name is not None else "null") + m.group(1)
        digits[m.group(1)] += 1
    total = sum(digits.values())
    assert len(digits) == 10
    assert all(abs(c / total - 0.1) < 0.05 for c in digits.values())


def test_activity_typed_job(spark, folder):
    import datetime as dt
    want = Counter()
    for r in _records(folder, "activity_messages"):
        o = _obj(r["value"]) or {}
        want[json.dumps({k: v for k, v in {"user": _text(o.get("user")), "attrs": _text_map(o.get("attrs"))}.items()
                         if v is not None}, sort_keys=True)] += 1
    got = Counter()
    for r in JOBS["activity_typed_job"](spark, folder).collect():
        msg = json.loads(r.value)
        assert list(msg) == [k for k in ("user", "qty", "amount", "paid", "day", "attrs") if k in msg]
        if "day" in msg:
            dt.date.fromisoformat(msg["day"])
        got[json.dumps({k: v for k, v in msg.items() if k in ("user", "attrs")}, sort_keys=True)] += 1
    assert got == want


def test_sink_projection(spark, folder):
    df = JOBS["sink_projection"](spark, folder)
    assert df.columns == ["user", "qty", "amount", "paid", "day", "attrs"]
    assert [f.dataType.simpleString() for f in df.schema] == ["string", "int", "double", "boolean", "date", "map<string,string>"]
    # The same values as the single-purpose decoders (each checked against reference SQL).
    key = ["kafka_partition", "msg_offset"]
    parts = (JOBS["decode_scalars"](spark, folder)
             .join(JOBS["decode_date"](spark, folder), key).join(JOBS["decode_maps"](spark, folder), key))
    def rows(d):
        return Counter((r.user, r.qty, r.amount, r.paid, r.day, tuple(sorted((r.attrs or {}).items())) if r.attrs else None)
                       for r in d.collect())
    assert rows(df) == rows(parts)
