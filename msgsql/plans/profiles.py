"""Profile state kept from the profile stream.

The latest profile per name is a keyed upsert: a newer message replaces the
stored age and score of its name.  It is computed as one ``max_by`` aggregate
per name, which Spark combines map-side before shuffling, so a name that
holds a large share of all messages costs one partial row per input split.
Merging new messages into existing state uses the same rule, so re-running a
merge on the same input leaves the state unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsql.plans.messages import POSITION, activity, profiles
from msgsql.session import run_dir
from msgsql.sources.sinks import FolderSink, batch_path

PROFILE_STATE_COLUMNS = ["name", "age", "score", "updated_at", "kafka_partition", "msg_offset", "versions"]


def latest_profiles(rows: DataFrame) -> DataFrame:
    """Latest row per non-null name by (ingest_ts, kafka_partition, msg_offset)."""
    rows = rows.filter(F.col("name").isNotNull())
    order = F.struct("ingest_ts", "kafka_partition", "msg_offset")
    latest = F.max_by(F.struct("age", "score", "ingest_ts", "kafka_partition", "msg_offset"), order)
    return (rows.groupBy("name").agg(latest.alias("w"), F.count(F.lit(1)).alias("versions"))
            .select("name", "w.age", "w.score", F.col("w.ingest_ts").alias("updated_at"),
                    "w.kafka_partition", "w.msg_offset", "versions"))


def merge_profiles(state: DataFrame, updates: DataFrame, all_new: bool = False) -> DataFrame:
    """Merge decoded profile rows into a profile state table keyed by name.

    ``state`` has ``PROFILE_STATE_COLUMNS``; ``updates`` has kafka_partition,
    msg_offset, ingest_ts, name, age and score.  Versions add up only for
    records the state has not seen (records after its row for the name); a
    record already merged does not change the result.  With ``all_new`` the
    caller has left out merged records, and late ones count as well.
    """
    order = F.struct("ingest_ts", "kafka_partition", "msg_offset")
    known = state.select("name", F.struct(F.col("updated_at").alias("ingest_ts"), "kafka_partition",
                                          "msg_offset").alias("seen"))
    fresh = updates.filter(F.col("name").isNotNull())
    if not all_new:
        fresh = (fresh.join(known, "name", "left")
                 .filter(F.col("seen").isNull() | (order > F.col("seen"))).drop("seen"))
    new_state = latest_profiles(fresh)
    both = state.withColumn("__old", F.lit(True)).unionByName(new_state.withColumn("__old", F.lit(False)))
    w = F.struct("updated_at", "kafka_partition", "msg_offset")
    return (both.groupBy("name").agg(
        F.max_by(F.struct("age", "score", "updated_at", "kafka_partition", "msg_offset"), w).alias("s"),
        F.sum("versions").alias("versions"))
        .select("name", "s.age", "s.score", "s.updated_at", "s.kafka_partition", "s.msg_offset",
                F.col("versions").cast("bigint").alias("versions")))


def upsert_profiles(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Merge a batch of decoded profile rows into the stored table ``table``.

    Batches are numbered from 0.  Beside the profiles the table keeps the keys
    of the records merged so far, so a record counts once however late or often
    it comes, and a repeated batch replaces itself.  Returns the new state.
    """
    spark = rows.sparkSession
    keys, states = FolderSink(f"{table}/records", fmt="parquet"), FolderSink(f"{table}/profiles", fmt="parquet")
    keys.write(rows.select(*POSITION), batch_id)
    if batch_id == 0:
        state = latest_profiles(rows)
    else:
        merged = spark.read.parquet(keys.root).filter(F.col("batch_id") < batch_id).select(*POSITION)
        state = merge_profiles(spark.read.parquet(batch_path(states.root, batch_id - 1)),
                               rows.join(merged, POSITION, "left_anti"), all_new=True)
    states.write(state.select(*PROFILE_STATE_COLUMNS), batch_id)
    return spark.read.parquet(batch_path(states.root, batch_id))


def _profile_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiles(spark, folder, keep=("kafka_partition", "msg_offset", "ingest_ts"))


def profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The capture's profiles merged into a new table keyed by name, in two batches."""
    rows, table = _profile_rows(spark, folder), run_dir(spark, "profiles")
    second = F.coalesce(F.col("msg_offset") % 2 == 1, F.lit(False))
    upsert_profiles(rows.filter(~second), table, 0)
    return upsert_profiles(rows.filter(second), table, 1)


def profile_activity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity user: orders, spend and the age of the latest profile."""
    acts = (activity(spark, folder, ["user", "amount"]).filter(F.col("user").isNotNull())
            .groupBy("user").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("spend")))
    latest = latest_profiles(_profile_rows(spark, folder)).select(F.col("name").alias("user"), F.col("age").alias("latest_age"))
    return acts.join(latest, "user", "left").select("user", "orders", "spend", "latest_age")
