"""Latest profile per name, and merging new messages into that state."""

import datetime as dt

from msgsql.plans import profiles
from msgsql.plans.profiles import PROFILE_STATE_COLUMNS, latest_profiles, merge_profiles, upsert_profiles

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
SCHEMA = "kafka_partition int, msg_offset long, ingest_ts timestamp, name string, age int, score array<int>"


def _rows(spark):
    rows = [
        (0, 1, T0, "ann", 30, [1]),
        (1, 7, T0, "ann", 31, None),             # same time, higher partition wins
        (0, 2, T0 + dt.timedelta(seconds=5), "bob", 20, [2]),
        (0, 3, T0 + dt.timedelta(seconds=9), "bob", None, None),   # a later null replaces the age
        (0, 4, T0 + dt.timedelta(seconds=1), None, 50, [3]),      # no name: left out
        (2, 9, T0 + dt.timedelta(seconds=30), "ann", 32, [4, 5]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _as_dict(df):
    return {r.name: tuple(r[c] for c in PROFILE_STATE_COLUMNS) for r in df.collect()}


def test_latest_profile_per_name(spark):
    got = _as_dict(latest_profiles(_rows(spark)).select(*PROFILE_STATE_COLUMNS))
    assert got["ann"][1:] == (32, [4, 5], T0 + dt.timedelta(seconds=30), 2, 9, 3)
    assert got["bob"][1:] == (None, None, T0 + dt.timedelta(seconds=9), 0, 3, 2)
    assert set(got) == {"ann", "bob"}


def test_merge_is_idempotent_and_incremental(spark):
    rows = _rows(spark)
    whole = latest_profiles(rows).select(*PROFILE_STATE_COLUMNS)
    assert _as_dict(merge_profiles(whole, rows)) == _as_dict(whole)
    early = rows.filter("ingest_ts < timestamp'2026-03-02 00:00:06'")
    late = rows.filter("ingest_ts >= timestamp'2026-03-02 00:00:06'")
    state = latest_profiles(early).select(*PROFILE_STATE_COLUMNS)
    merged = merge_profiles(state, late)
    assert _as_dict(merged) == _as_dict(whole)
    assert _as_dict(merge_profiles(merged, late)) == _as_dict(whole)


def test_stored_table_counts_late_records_once(spark, tmp_path):
    rows = _rows(spark)
    whole = latest_profiles(rows).select(*PROFILE_STATE_COLUMNS)
    late = rows.filter("ingest_ts < timestamp'2026-03-02 00:00:06'")
    early = rows.filter("ingest_ts >= timestamp'2026-03-02 00:00:06'")
    table = str(tmp_path / "profiles")
    upsert_profiles(early, table, 0)
    # Older records come second, and the batch is repeated.
    for _ in range(2):
        assert _as_dict(upsert_profiles(late, table, 1)) == _as_dict(whole)
    assert _as_dict(upsert_profiles(rows, table, 2)) == _as_dict(whole)


def test_capture_is_merged_into_stored_profiles(spark, sf001, monkeypatch):
    merges = []
    monkeypatch.setattr(profiles, "merge_profiles", lambda *a, **b: merges.append(1) or merge_profiles(*a, **b))
    got = profiles.profile_upsert(spark, sf001).select(*PROFILE_STATE_COLUMNS)
    want = latest_profiles(profiles._profile_rows(spark, sf001)).select(*PROFILE_STATE_COLUMNS)
    assert merges and _as_dict(got) == _as_dict(want)
