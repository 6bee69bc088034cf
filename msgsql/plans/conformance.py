"""Relational jobs over decoded captures: the SQL a user hands to the engine.

Single-input jobs are SQL statements over the view ``source``, run through the
engine's SQL step exactly as a job's statement would be.  Jobs that combine the
two topics use the DataFrame API with both sides aggregated to one row per key
before they meet, so no join multiplies rows or gathers a hot name in one task.
Ordered per-name sequences use the bucketed operators of ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsql.operators.bands import pairs_in_band
from msgsql.operators.sequence import moving_extremes, running_totals, sequence_with_previous
from msgsql.operators.skew import join_in_parts, join_per_key
from msgsql.operators.transform import sql_transform
from msgsql.plans.messages import activity, profiles
from msgsql.session import run_dir

# Age bands of working-age profiles, and how many scores each record carries.
PROJECT_FILTER_SQL = """
select name, age,
       case when age <= 29 then 'young' when age <= 49 then 'mid' else 'older' end as band,
       case when score is null then null else size(score) end as n_scores
from source
where name is not null and age between 18 and 65
"""

EXPLODE_SQL = """
select kafka_partition, msg_offset, pos, score_value
from source lateral view posexplode(score) e as pos, score_value
"""

AGGREGATE_SQL = """
select name, count(*) as n, count(age) as n_age, avg(age) as avg_age, max(age) as max_age,
       sum(case when score is null then 0 else size(score) end) as score_elems
from source group by name
"""

DISTINCT_SQL = """
select count(distinct name) as distinct_names,
       count(distinct case when name is not null then struct(name, age) end) as distinct_pairs,
       count(*) as rows
from source
"""

# Top-k: the limit is part of the report.  Spark plans it as a per-partition
# top-k followed by a merge, so no task sees more than k rows per partition.
SORT_LIMIT_SQL = """
select cast(row_number() over (order by n desc, name) as int) as rank, name, n
from (select name, count(*) as n from source where name is not null
      group by name order by n desc, name limit 20)
"""

TIME_BUCKET_SQL = """
select timestamp_micros(b * 600000000) as bucket_start, count(*) as n, count(distinct name) as names
from (select floor(unix_micros(msg_ts) / 600000000) as b, name from source where msg_ts is not null)
group by b
"""

# Overlapping windows: ten minutes long, starting every five minutes, aligned
# to the Unix epoch; each message counts in the two windows holding it.
SLIDING_BUCKETS_SQL = """
select window.start as window_start, window.end as window_end, count(*) as n, count(distinct name) as names
from source where msg_ts is not null
group by window(msg_ts, '10 minutes', '5 minutes')
"""

SCALAR_FUNCTIONS_SQL = """
select kafka_partition, msg_offset,
       char_length(name) as name_chars,
       lower(regexp_replace(trim(name), ' +', ' ')) as name_key,
       cast(floor(age / 10) * 10 as int) as age_decade,
       timestamp_micros(unix_micros(ingest_ts) - pmod(unix_micros(ingest_ts), 3600000000)) as ingest_hour
from source
"""

COLLECTION_FUNCTIONS_SQL = """
select kafka_partition, msg_offset,
       case when codes is null then null else size(codes) end as n_codes,
       array_max(codes) as max_code,
       array_sort(array_distinct(filter(tags, t -> t is not null))) as tag_set,
       array_sort(map_keys(attrs)) as attr_keys,
       try_element_at(counts, 'views') as views,
       try_element_at(try_element_at(items, 1), 'sku') as first_sku,
       case when message_kind <> 'malformed' then get_json_object(value, '$.extra.b.c') end as extra_c
from source
"""

GROUPING_SETS_SQL = """
select cast(case grouping_id(channel, paid) when 0 then 0 when 1 then 1 else 2 end as int) as level,
       channel, paid, count(*) as n, sum(amount) as total
from (select try_element_at(attrs, 'channel') as channel, paid, amount from source)
group by grouping sets ((channel, paid), (channel), ())
"""


def sql_project_filter(spark: SparkSession, folder: str) -> DataFrame:
    return sql_transform(profiles(spark, folder, keep=()), PROJECT_FILTER_SQL)


def sql_explode(spark: SparkSession, folder: str) -> DataFrame:
    return sql_transform(profiles(spark, folder), EXPLODE_SQL)


def sql_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    return sql_transform(profiles(spark, folder, keep=()), AGGREGATE_SQL)


def sql_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return sql_transform(profiles(spark, folder, keep=()), DISTINCT_SQL)


def sql_sort_limit(spark: SparkSession, folder: str) -> DataFrame:
    return sql_transform(profiles(spark, folder, keep=()), SORT_LIMIT_SQL)


def sql_time_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return sql_transform(profiles(spark, folder, keep=("msg_ts",)), TIME_BUCKET_SQL)


def sql_sliding_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Profile messages and distinct names per sliding ten-minute window of
    producer time, a new window every five minutes."""
    return sql_transform(profiles(spark, folder, keep=("msg_ts",)), SLIDING_BUCKETS_SQL)


def sql_scalar_functions(spark: SparkSession, folder: str) -> DataFrame:
    return sql_transform(profiles(spark, folder, keep=("kafka_partition", "msg_offset", "ingest_ts")),
                         SCALAR_FUNCTIONS_SQL)


def sql_collection_functions(spark: SparkSession, folder: str) -> DataFrame:
    rows = activity(spark, folder, ["codes", "tags", "attrs", "counts", "items"],
                    keep=("kafka_partition", "msg_offset", "value"), with_kind=True)
    return sql_transform(rows, COLLECTION_FUNCTIONS_SQL)


def sql_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    return sql_transform(activity(spark, folder, ["attrs", "paid", "amount"], keep=()), GROUPING_SETS_SQL)


def sql_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile message's position in its name's arrival order, and the age
    of the message before it."""
    rows = profiles(spark, folder, keep=("kafka_partition", "msg_offset", "ingest_ts"))
    seq = sequence_with_previous(rows, ["name"], "ingest_ts", ["kafka_partition", "msg_offset"], "age",
                                 seq="seq", prev="prev_age")
    return seq.select("kafka_partition", "msg_offset", "name", "seq", "prev_age")


def sql_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose age is above the mean age of their name.

    The per-name means (one row per name, combined map-side) are joined back
    to the records; names holding a large share of the records are spread
    so none lands whole in one task (``join_per_key``).  That reads the records
    several times, so they are decoded once and stored.
    """
    stored = f"{run_dir(spark, 'sql_subquery')}/rows"
    decoded = (profiles(spark, folder).filter(F.col("name").isNotNull() & F.col("age").isNotNull())
               .select("kafka_partition", "msg_offset", "name", "age"))
    decoded.write.parquet(stored)
    rows = spark.read.schema(decoded.schema).parquet(stored)
    means = rows.groupBy("name").agg(F.avg("age").alias("name_avg"), F.count(F.lit(1)).alias("__n"))
    return (join_per_key(rows, means, "name", "__n")
            .filter(F.col("age") > F.col("name_avg"))
            .select("kafka_partition", "msg_offset", "name", "age", "name_avg"))


def _activity_users(spark: SparkSession, folder: str) -> DataFrame:
    return activity(spark, folder, ["user"])


def sql_equi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each activity record with the number of profile messages of its user."""
    counts = (profiles(spark, folder, keep=()).filter(F.col("name").isNotNull())
              .groupBy(F.col("name").alias("user")).agg(F.count(F.lit(1)).alias("profile_msgs")))
    # A user may be frequent in activity but rare among profiles.
    joined = join_in_parts(_activity_users(spark, folder), counts, "user", how="left")
    return joined.select("kafka_partition", "msg_offset", "user",
                         F.coalesce(F.col("profile_msgs"), F.lit(0)).alias("profile_msgs"))


def sql_semi_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    users = _activity_users(spark, folder).filter(F.col("user").isNotNull()).select("user").distinct()
    names = (profiles(spark, folder, keep=()).filter(F.col("name").isNotNull())
             .select(F.col("name").alias("user")).distinct().withColumn("in_profiles", F.lit(True)))
    return (users.join(names, "user", "left")
            .select("user", F.coalesce(F.col("in_profiles"), F.lit(False)).alias("in_profiles")))


def sql_set_ops(spark: SparkSession, folder: str) -> DataFrame:
    a = (_activity_users(spark, folder).filter(F.col("user").isNotNull())
         .select(F.col("user").alias("name")).distinct().withColumn("in_a", F.lit(True)))
    b = (profiles(spark, folder, keep=()).filter(F.col("name").isNotNull())
         .select("name").distinct().withColumn("in_b", F.lit(True)))
    both = a.join(b, "name", "full")
    side = (F.when(F.col("in_a") & F.col("in_b"), F.lit("both"))
            .when(F.col("in_a"), F.lit("activity_only")).otherwise(F.lit("profile_only")))
    return both.select("name", side.alias("side"))


def sql_theta_join(spark: SparkSession, folder: str, window_seconds: int = 60) -> DataFrame:
    """For each activity record, the profile messages of its user that arrived
    within the minute before it (both ends included).

    Counted without pairing rows: profile messages and two probes per activity
    record (at t, and just before t - 60 s) go into one ordered stream per
    name; the running count of profile messages at the two probes differs by
    the band count.  The running count is balanced for hot names
    (``sequence``).  Records without a user probe a name no message has, so
    they count 0, and every record gets its row from its own probes.
    """
    left = activity(spark, folder, ["user"], keep=("kafka_partition", "msg_offset", "ingest_ts"))
    right = (profiles(spark, folder, keep=("kafka_partition", "msg_offset", "ingest_ts"))
             .filter(F.col("name").isNotNull()))
    shift = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(window_seconds))
    # ord orders equal times: the lower probe sees only earlier messages, the
    # upper probe sees messages at its own time.
    msgs = right.select(F.col("name").alias("k"), F.col("ingest_ts").alias("t"), F.lit(0).alias("ord"),
                        F.lit(1).alias("w"), F.lit(None).cast("int").alias("lp"),
                        F.lit(None).cast("bigint").alias("lo"), F.lit(0).alias("sign"),
                        F.col("kafka_partition").alias("tp"), F.col("msg_offset").alias("to"))
    probe = F.explode(F.array(
        F.struct(F.col("ingest_ts").alias("t"), F.lit(1).alias("ord"), F.lit(1).alias("sign")),
        F.struct((F.col("ingest_ts") - shift).alias("t"), F.lit(-1).alias("ord"), F.lit(-1).alias("sign")),
    )).alias("p")
    probes = left.select(F.col("user").alias("k"), F.col("kafka_partition").alias("lp"),
                         F.col("msg_offset").alias("lo"), probe).select(
        "k", "p.t", "p.ord", F.lit(0).alias("w"), "lp", "lo", "p.sign",
        F.lit(None).cast("int").alias("tp"), F.lit(None).cast("bigint").alias("to"))
    stream = msgs.unionByName(probes)
    counted = running_totals(stream, ["k"], "t", ["ord", "tp", "to", "lp", "lo", "sign"], "w", out="c")
    return (counted.filter(F.col("sign") != 0)
            .groupBy(F.col("lp").alias("kafka_partition"), F.col("lo").alias("msg_offset"))
            .agg(F.sum(F.col("sign") * F.col("c")).cast("bigint").alias("recent_profile_msgs")))


def activity_profile_pairs(spark: SparkSession, folder: str, window_seconds: int = 60) -> DataFrame:
    """Each activity record with every profile message of its user from the minute before it."""
    position = ("kafka_partition", "msg_offset", "ingest_ts")
    acts = activity(spark, folder, ["user"], keep=position).select(
        F.col("kafka_partition").alias("activity_partition"), F.col("msg_offset").alias("activity_offset"), "ingest_ts", "user")
    known = profiles(spark, folder, keep=position).select(
        F.col("kafka_partition").alias("profile_partition"), F.col("msg_offset").alias("profile_offset"), "ingest_ts", F.col("name").alias("user"), "age")
    return pairs_in_band(acts, known, "user", "ingest_ts", window_seconds).select(
        "activity_partition", "activity_offset", "profile_partition", "profile_offset", "user", "age")


def profile_recent_ages(spark: SparkSession, folder: str, minutes: int = 10) -> DataFrame:
    """For each profile message, the lowest and highest age under its name in the last ten minutes."""
    rows = profiles(spark, folder, keep=("kafka_partition", "msg_offset", "ingest_ts"))
    frames = moving_extremes(rows, ["name"], "ingest_ts", ["kafka_partition", "msg_offset"], "age", 60 * minutes)
    return frames.select("kafka_partition", "msg_offset", "name", F.col("lowest").alias("min_age"), F.col("highest").alias("max_age"), F.col("rows").alias("messages"))
