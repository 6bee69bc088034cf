"""Activity enriched by other data, and grouped into sessions.

A few users may hold much of all activity.  Sessions are built from per-user
half-hour totals that Spark combines before shuffling, and the profile lookup
splits each user's timeline into short buckets (``sequence``), so no task
receives all records of one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgsql.operators.http import catalogue_transport, http_enrich, url_host, url_path
from msgsql.operators.sequence import last_known
from msgsql.plans.http import written_once
from msgsql.plans.messages import POSITION, activity, profiles
from msgsql.sources.tables import ENDPOINTS, read_table

LOOKUP_URL = "http://api.lanternbay.invalid/v1/lookup"


def activity_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's activity in sessions that ``gap_minutes`` of silence separate.

    Records within one span of ``gap_minutes`` always share a session, so a
    user's records are first summed up per span.  Only those sums are put in
    order; how many a user has depends on the time covered, not on the traffic.
    """
    gap = gap_minutes * 60_000_000
    rows = (activity(spark, folder, ["user", "amount"], keep=("msg_ts", "ingest_ts"))
            .filter(F.col("user").isNotNull())
            .select("user", "amount", F.coalesce("msg_ts", "ingest_ts").alias("at")))
    spans = rows.groupBy("user", F.floor(F.unix_micros("at") / F.lit(gap)).alias("span")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("spend"))
    in_order = Window.partitionBy("user").orderBy("span")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    return (spans.withColumn("starts", F.coalesce(silence >= gap, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("starts").over(in_order))
            .groupBy("user", "session").agg(
                F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                F.sum("n").alias("n"), F.sum("spend").alias("spend"))
            .drop("session"))


def activity_with_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each activity record with its user's profile as it stood on arrival.

    Both topics go into one timeline per name, and each activity record takes
    the last profile before it.  A profile that arrives at the same moment counts.
    """
    acts = activity(spark, folder, ["user"], keep=(*POSITION, "ingest_ts")).select(
        F.col("user").alias("name"), "ingest_ts", F.lit(1).alias("kind"), *POSITION,
        F.lit(None).cast("struct<age:int,score:array<int>,profile_at:timestamp>").alias("profile"))
    known = (profiles(spark, folder, keep=(*POSITION, "ingest_ts")).filter(F.col("name").isNotNull())
             .select("name", "ingest_ts", F.lit(0).alias("kind"), *POSITION,
                     F.struct("age", "score", F.col("ingest_ts").alias("profile_at")).alias("profile")))
    timeline = last_known(known.unionByName(acts), ["name"], "ingest_ts", ["kind", *POSITION], "profile", out="current")
    return timeline.filter(F.col("kind") == 1).select(
        *POSITION, F.col("name").alias("user"), "current.age", "current.score", "current.profile_at")


def activity_lookup(spark: SparkSession, folder: str, url: str = LOOKUP_URL, timeout: float = 10.0) -> DataFrame:
    """Each activity record with what a remote service answers about its user.

    The endpoint catalogue stands in for the service: its first entry for the
    address answers every call.  The answers are written before they are
    returned, so reading the result again makes no call twice.
    """
    target = F.lit(url)
    entries = (read_table(spark, folder, ENDPOINTS)
               .filter((F.upper("method") == "GET") & (F.lower("host") == url_host(target))
                       & (F.col("path") == url_path(target)))
               .orderBy("endpoint_id").limit(1).collect())
    requests = activity(spark, folder, ["user"]).filter(F.col("user").isNotNull()).select(
        *POSITION, F.lit("GET").alias("method"), target.alias("url"), F.create_map(F.lit("user"), "user").alias("params"),
        F.lit(None).cast("map<string,string>").alias("headers"), F.lit("none").alias("body_kind"),
        F.lit(None).cast("string").alias("body"))
    answers = http_enrich(requests, catalogue_transport(entries), timeout, keep=tuple(POSITION))
    return written_once(answers.select(*POSITION, "request_url", "status", "response"), "activity_lookup")


def user_channel_spend(spark: SparkSession, folder: str, most_channels: int = 10_000) -> DataFrame:
    """Each user's spend per sales channel, through a table with a column per channel.

    The channels come from the data, a missing one included.  More than
    ``most_channels`` are an error, as a table can't have that many columns.
    """
    rows = (activity(spark, folder, ["user", "attrs", "amount"], keep=())
            .select("user", F.try_element_at("attrs", F.lit("channel")).alias("channel"), "amount"))
    sums = written_once(rows.groupBy("user", "channel").agg(F.sum("amount").alias("spend")), "channel_sums")
    found = [r["channel"] for r in sums.select("channel").distinct().orderBy("channel").limit(most_channels + 1).collect()]
    if len(found) > most_channels:
        raise ValueError(f"more than {most_channels} sales channels")
    channels = F.broadcast(spark.createDataFrame(list(enumerate(found)), "no int, channel string"))
    numbers = [str(i) for i in range(len(found))]
    wide = written_once(sums.join(channels, sums["channel"].eqNullSafe(channels["channel"])).groupBy("user").pivot("no", list(range(len(found))))
                        .agg(F.sum("spend")).select("user", *[F.col(n).alias(f"spend_{n}") for n in numbers]), "user_channel_spend")
    cells = F.array(*[f"spend_{n}" for n in numbers]).cast("array<double>")
    return wide.select("user", F.posexplode(cells).alias("no", "spend")).join(channels, "no").select("user", "channel", "spend")
