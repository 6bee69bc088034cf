"""Sessions, profile lookups and replays against plain Python over the same records."""

import os
from collections import Counter, defaultdict
from datetime import timedelta

import duckdb
import pytest

from msgsql.plans import activity, jobs, messages


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from conftest import data_root

    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def test_sessions(spark, folder):
    rows = messages.activity(spark, folder, ["user", "amount"], keep=("msg_ts", "ingest_ts")).collect()
    by_user = defaultdict(list)
    for r in rows:
        if r.user is not None:
            by_user[r.user].append((r.msg_ts or r.ingest_ts, r.amount))
    want = {}
    for user, records in by_user.items():
        session = []
        for at, amount in sorted(records, key=lambda r: r[0]):
            if session and at - session[-1][0] >= timedelta(minutes=30):
                want[user, session[0][0]] = session
                session = []
            session.append((at, amount))
        want[user, session[0][0]] = session
    got = activity.activity_sessions(spark, folder).collect()
    assert {(r.user, r.session_start) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        session = want[r.user, r.session_start]
        amounts = [a for _, a in session if a is not None]
        assert (r.session_end, r.n) == (session[-1][0], len(session))
        assert r.spend == (pytest.approx(sum(amounts)) if amounts else None)


def test_profile_as_it_stood(spark, folder):
    position = ("kafka_partition", "msg_offset", "ingest_ts")
    by_name = defaultdict(list)
    for r in messages.profiles(spark, folder, keep=position).collect():
        by_name[r.name].append(((r.ingest_ts, r.kafka_partition, r.msg_offset), r.age, r.score))
    want = {}
    for r in messages.activity(spark, folder, ["user"], keep=position).collect():
        known = [p for p in by_name[r.user] if p[0][0] <= r.ingest_ts] if r.user is not None else []
        key, age, score = max(known, key=lambda p: p[0], default=((None,), None, None))
        want[r.kafka_partition, r.msg_offset] = (r.user, age, score, key[0])
    got = activity.activity_with_profile(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r.kafka_partition, r.msg_offset): (r.user, r.age, r.score, r.profile_at) for r in got} == want


def test_lookup_answers_every_record_with_a_user(spark, folder):
    users = messages.activity(spark, folder, ["user"]).filter("user is not null")
    got = activity.activity_lookup(spark, folder)
    assert got.count() == users.count() == got.select("kafka_partition", "msg_offset").distinct().count()
    assert got.filter("request_url not like '%/v1/lookup?user=%'").isEmpty()
    unknown = activity.activity_lookup(spark, folder, url="http://nobody.invalid/x")
    assert [tuple(r) for r in unknown.select("status", "response").distinct().collect()] == [(None, "")]


def test_strict_job_sets_rejected_records_aside(spark, folder):
    got = jobs.strict_job_quarantine(spark, folder)
    position = ["kafka_partition", "msg_offset"]
    rejected = messages.records(spark, folder, "inbound_messages").join(messages.decode_required(spark, folder), position)
    assert Counter(r.value for r in got.filter("target = 'side'").collect()) == Counter(r.value for r in rejected.collect())
    assert got.count() == messages.message_value(spark, folder).count()
