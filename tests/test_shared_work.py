"""Jobs that use their records more than once decode or read them once."""

import datetime as dt

import pytest

from msgsql.plans import conformance, jobs
from msgsql.streaming.runner import run_static, run_static_strict


@pytest.fixture(scope="module")
def capture(spark, tmp_path_factory):
    # Messages made up for the test.
    values = ['{"name": "a", "age": 1, "score": []}', '{"name": "a", "age": 3, "score": [1]}', '{"name": "b", "age": 5}', "[]", None]
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    folder = str(tmp_path_factory.mktemp("capture"))
    rows = [("profile-updates", 0, i, at, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, ingest_ts timestamp, value string").write.parquet(
        f"{folder}/inbound_messages.parquet")
    return folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ages_above_the_mean_are_found_in_rows_decoded_once(spark, capture):
    got = conformance.sql_subquery(spark, capture)
    assert "from_json" not in _plan(got)
    assert [tuple(r) for r in got.collect()] == [(0, 1, "a", 3, 2.0)]


def test_strict_run_decodes_once_for_both_outputs(spark, capture):
    run = run_static_strict(spark, jobs.DEFAULT_JOB, jobs.topic_records(spark, capture, "profile-updates"), jobs.DETERMINISTIC)
    try:
        assert "InMemoryTableScan" in _plan(run.output) and "InMemoryTableScan" in _plan(run.quarantined)
        assert run.output.count() == 2 and run.quarantined.count() == 3
    finally:
        run.kept.unpersist()


def test_jobs_of_one_topic_share_its_records(spark, capture):
    settings = {"job_name": "echo", "source_topic": "profile-updates", "sink_topic": "out", "group_id": "g", "trigger_seconds": 1,
                "source_schema": '{"name": "string"}', "sink_schema": '{"name": "string"}', "function_info": None,
                "sql_text": "select name from source", "decode_mode": "permissive"}
    shared = jobs._shared_records(spark, capture, [settings])
    run = run_static(spark, jobs.spec_from_row(settings), jobs.topic_records(spark, capture, "profile-updates"), quarantine=True)
    try:
        assert "InMemoryTableScan" in _plan(run.output) and "InMemoryTableScan" in _plan(run.quarantined)
        assert run.output.count() == 3 and run.quarantined.count() == 2
    finally:
        for df in shared:
            df.unpersist()
