"""Compare a Spark result with a DuckDB reference statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

TABLES = ("inbound_messages", "activity_messages", "consumer_offsets", "http_requests", "endpoints", "job_specs", "replay_deliveries")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _round(x: float) -> float:
    if x == 0 or math.isnan(x) or math.isinf(x):
        return x
    return float(f"{x:.9g}")


def _json_norm(v):
    if isinstance(v, dict):
        return {k: _json_norm(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [_json_norm(x) for x in v]
    if isinstance(v, float):
        return float(f"{v:.6g}")
    return v


def norm(v, as_json: bool = False):
    if v is None:
        return None
    if as_json:
        return json.dumps(_json_norm(json.loads(v)), sort_keys=True, ensure_ascii=False)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return _round(float(v))
    if isinstance(v, float):
        return None if math.isnan(v) else _round(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(e, tuple) and len(e) == 2 for e in v) and not isinstance(v, tuple):
            pass
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df, columns, json_cols=()):
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(norm(r[c], c in json_cols) for c in columns))
    return out


def rows_of_duck(con, sql, columns, json_cols=()):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(norm(row[i], c in json_cols) for i, c in zip(idx, columns)) for row in res.fetchall()]


def diff(got, want, limit: int = 8) -> str:
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    if not extra and not missing:
        return ""
    return (f"{len(got)} rows vs {len(want)} expected\n  unexpected: "
            + "\n    ".join(map(repr, extra)) + "\n  missing: " + "\n    ".join(map(repr, missing)))
