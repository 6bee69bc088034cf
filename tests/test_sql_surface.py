"""Relational operators a job statement reaches through the SQL step, on one
small batch of decoded messages."""

import datetime as dt
import json

import pytest

from msgsql.operators.decode import decode
from msgsql.operators.transform import sql_transform

# Made-up profile messages for one batch, with repeats, nulls and a hot name.
MESSAGES = [
    {"name": "ann", "age": 30, "score": [1, 2], "t": "2026-03-02 00:00:01"},
    {"name": "ann", "age": 40, "score": [], "t": "2026-03-02 00:04:00"},
    {"name": "ann", "age": None, "score": [3], "t": "2026-03-02 00:09:30"},
    {"name": "bob", "age": 20, "score": None, "t": "2026-03-02 00:06:00"},
    {"name": "bob", "age": 20, "score": [5, None], "t": "2026-03-02 00:12:00"},
    {"name": None, "age": 50, "score": [7], "t": "2026-03-02 00:13:00"},
    {"name": "cy", "age": 60, "score": [8, 9, 10], "t": "2026-03-02 00:14:59"},
]
SCHEMA = '{"name": "string", "age": "int", "score": "array<int>", "t": "string"}'


@pytest.fixture(scope="module")
def batch(spark):
    df = spark.createDataFrame([(json.dumps(m),) for m in MESSAGES], "value string")
    return decode(df, SCHEMA).selectExpr("name", "age", "score", "to_timestamp(t) as ts")


def run(batch, sql):
    return [tuple(r) for r in sql_transform(batch, sql).collect()]


def test_rollup_and_cube(batch):
    got = set(run(batch, "select name, count(*) from source where name is not null group by rollup(name)"))
    assert got == {("ann", 3), ("bob", 2), ("cy", 1), (None, 6)}
    got = run(batch, "select count(*) from source group by cube(name, age)")
    # Groups: () once, 4 names (null included), 6 ages (null included), 6 (name, age) pairs.
    assert len(got) == 1 + 4 + 6 + 6


def test_pivot(batch):
    got = run(batch, "select * from (select name, age from source where name is not null) "
                     "pivot (count(age) for name in ('ann' as ann, 'bob' as bob))")
    assert got == [(2, 2)]


def test_set_operations(batch):
    assert sorted(run(batch, "select age from source where name = 'bob' intersect all select age from source")) == [(20,), (20,)]
    assert run(batch, "select age from source where name = 'bob' except all select 20") == [(20,)]
    assert sorted(run(batch, "select name from source where age > 35 union select name from source where age < 25"),
                  key=str) == sorted([("ann",), ("bob",), ("cy",), (None,)], key=str)


def test_subqueries_and_ctes(batch):
    got = run(batch, "with m as (select avg(age) a from source) select count(*) from source, m where age > m.a")
    assert got == [(3,)]  # ages 40, 50 and 60 exceed the mean 36.7
    got = run(batch, "select distinct name from source s where exists "
                     "(select 1 from source t where t.name = s.name and t.age is null)")
    assert got == [("ann",)]
    got = run(batch, "select count(*) from source where name in (select name from source where age >= 60)")
    assert got == [(1,)]


def test_outer_explode_and_frames(batch):
    got = run(batch, "select count(*) from source lateral view outer explode(score) e as s")
    assert got == [(11,)]  # 9 elements, plus one row each for the empty and the null list
    got = run(batch, "select name, sum(age) over (partition by name order by ts rows between 1 preceding and current row) "
                     "from source where name = 'ann' order by ts")
    assert got == [("ann", 30), ("ann", 70), ("ann", 40)]


def test_sliding_time_buckets(batch):
    got = run(batch, "select window.start, count(*) from source group by window(ts, '10 minutes', '5 minutes') "
                     "order by 1")
    starts = [(r[0].replace(tzinfo=None) if r[0].tzinfo else r[0], r[1]) for r in got]
    assert starts[0] == (dt.datetime(2026, 3, 1, 23, 55), 2)
    assert sum(n for _, n in starts) == 2 * len(MESSAGES)


def test_approximate_and_exact_distinct(batch):
    got = run(batch, "select count(distinct name), approx_count_distinct(name) from source")
    assert got == [(3, 3)]
