"""Every job with a reference statement returns the same multiset of rows."""

import pytest
from compare import diff, duck, rows_of_duck, rows_of_spark

from msgsql.plans.catalog import JOBS
from msgsql.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", ["sql_aggregate", "sql_collection_functions", "sql_project_filter", "json_decode"])
def test_matches_reference_without_ansi(spark, name):
    """The jobs do not depend on the session's ANSI setting."""
    from conftest import data_root
    import os

    folder = os.path.join(data_root(), "sf0.01")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = JOBS[name](spark, folder)
        got = rows_of_spark(df, df.columns)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    want = rows_of_duck(duck(folder), REFERENCE_SQL[name], df.columns)
    assert not diff(got, want)
