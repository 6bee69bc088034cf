"""Running every declared job: statuses follow the settings and the data."""

import pytest

from msgsql.plans.jobs import job_run


@pytest.mark.parametrize("streaming", [False, True])
def test_job_run_report(spark, sf001, streaming):
    rows = {r.job_name: r for r in job_run(spark, sf001, streaming=streaming).collect()}
    # Invalid settings are reported and never started.
    assert rows["broken_spec"].status == "invalid" and not rows["broken_spec"].valid
    assert rows["bad_tokens"].status == "invalid" and rows["bad_tokens"].error == "unknown_token"
    # Strict decoding meets records with missing fields and fails that job alone.
    assert rows["profile_split"].status == "failed" and "strict decoding rejected" in rows["profile_split"].error
    # Permissive jobs write their messages.
    for name in ("profile_tag", "profile_counts", "activity_flat", "activity_types", "activity_join", "null_fields"):
        assert rows[name].status == "ok" and rows[name].output_rows > 0, name
    tagged = spark.read.text(rows["profile_tag"].output_path)
    assert tagged.count() == rows["profile_tag"].output_rows
