"""Bucketed per-key sequences equal the one-window form, hot keys included."""

import random
from pyspark.sql import functions as F

from msgsql.operators.bands import pairs_in_band
from msgsql.operators.decode import decode


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice([None, "a", "b", "c", "d"])
        # Times spread over a few seconds with many exact ties.
        ts = 1_700_000_000_000_000 + rnd.randrange(0, 5_000_000, 250_000)
        rows.append((key, ts, i, rnd.choice([None, 1, 2, 3]), rnd.choice([0, 1, 1])))
    return rows


def test_join_per_key_splits_hot_keys(spark):
    from msgsql.operators.skew import join_per_key

    rows = spark.createDataFrame(_rows(), "k string, us long, tie int, v int, w int")
    per_key = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("mx"))
    got = join_per_key(rows, per_key, "k", "n", how="left", hot_share=0.2)
    want = rows.join(per_key, "k", "left")
    cols = ["tie", "k", "n", "mx"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    inner = join_per_key(rows, per_key, "k", "n", hot_share=0.2)
    assert inner.count() == rows.filter("k is not null").count()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "__salt" in plan


def test_join_in_parts_splits_keys_that_are_hot_among_the_rows_alone(spark):
    from msgsql.operators.skew import join_in_parts

    rows = spark.createDataFrame([(i, None if i % 3 == 0 else "hot" if i % 3 == 1 else f"k{i}") for i in range(600)], "i int, k string")
    per_key = spark.createDataFrame([("hot", 1), ("k2", 5), ("unseen", 7)], "k string, n int")
    for how in ("left", "inner"):
        got, want = join_in_parts(rows, per_key, "k", how), rows.join(per_key, "k", how)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.select("i", "k", "n").collect()))
    # The join's rows are dealt by key and part, not by key alone.
    assert "__part" in join_in_parts(rows, per_key, "k", "left")._jdf.queryExecution().executedPlan().toString()


def _decoded(spark, path, names, field="name"):
    # Messages made up for the test.
    recs = [(i, f'{{"{field}": "{n}", "age": {i}}}') for i, n in enumerate(names)]
    spark.createDataFrame(recs, "i long, value string").write.parquet(path)
    rows = decode(spark.read.parquet(path), f'{{"{field}": "string", "age": "int"}}', keep=["i"])
    return rows.withColumn("ts", F.timestamp_seconds("i"))


def _broadcasts(df) -> bool:
    return "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_pairs_in_band_do_not_broadcast_decoded_rows(spark, tmp_path):
    left = _decoded(spark, f"{tmp_path}/left", ["a", "b", "a"], "user").select("user", "ts", F.col("i").alias("li"))
    right = _decoded(spark, f"{tmp_path}/right", ["a", "a", "b"]).select(F.col("name").alias("user"), "ts", F.col("i").alias("ri"))
    pairs = pairs_in_band(left, right, "user", "ts", 1)
    assert not _broadcasts(pairs)
    assert sorted((r.li, r.ri) for r in pairs.collect()) == [(0, 0), (2, 1)]
