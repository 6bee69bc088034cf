"""Message-level jobs: raw records, decoding, encoding and functions.

Each function takes a session and the folder holding the capture tables and
returns a DataFrame.  Decoding is always preceded by one row per record
(redelivered copies collapse), and every plan stays in JVM expressions except
where a user function is the point of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsql.functions.registry import register_builtins, register_functions
from msgsql.functions.udfs import join_args, more_field
from msgsql.operators.decode import decode, rejections, with_message_kind
from msgsql.operators.encode import encode, project_sink
from msgsql.operators.records import distinct_records
from msgsql.operators.transform import sql_transform
from msgsql.session import run_dir
from msgsql.sources.tables import ACTIVITY, INBOUND, read_table
from msgsql.spec import FunctionEntry

# The profile topic's declared source schema.
PROFILE_SCHEMA = [("name", "string"), ("age", "int"), ("score", "array<int>")]

# The activity topic's fifteen declared fields.
ACTIVITY_SCHEMA = [
    ("user", "string"), ("qty", "int"), ("amount", "double"), ("ratio", "float"),
    ("paid", "boolean"), ("order_no", "long"), ("note", "null"), ("extra", "object"),
    ("day", "date"), ("codes", "array<int>"), ("tags", "array<string>"),
    ("attrs", "map<string,string>"), ("counts", "map<string,int>"),
    ("meta", "map<string,object>"), ("items", "array<map<string,string>>"),
]

POSITION = ["kafka_partition", "msg_offset"]


def _fields(schema: list[tuple[str, str]], names: list[str]) -> list[tuple[str, str]]:
    by_name = dict(schema)
    return [(n, by_name[n]) for n in names]


def records(spark: SparkSession, folder: str, table: str, columns=("value",)) -> DataFrame:
    """One row per record of a capture, with the record key and ``columns``."""
    return distinct_records(read_table(spark, folder, table), list(columns))


def decoded(spark: SparkSession, folder: str, table: str, schema, keep=("kafka_partition", "msg_offset"),
            mode: str = "permissive", with_kind: bool = False) -> DataFrame:
    """Records of a capture decoded by ``schema``, with ``keep`` columns in front."""
    extra = [k for k in keep if k not in ("topic", "kafka_partition", "msg_offset", "value")]
    return decode(records(spark, folder, table, ["value", *extra]), schema, mode, keep=list(keep),
                  with_kind=with_kind)


def profiles(spark: SparkSession, folder: str, keep=("kafka_partition", "msg_offset")) -> DataFrame:
    """Decoded profile rows: ``keep`` plus name, age and score, one per record."""
    return decoded(spark, folder, INBOUND, PROFILE_SCHEMA, keep)


def activity(spark: SparkSession, folder: str, names: list[str], keep=("kafka_partition", "msg_offset"),
             with_kind: bool = False) -> DataFrame:
    """Decoded activity rows with the named fields, one per record."""
    return decoded(spark, folder, ACTIVITY, _fields(ACTIVITY_SCHEMA, names), keep, with_kind=with_kind)


# --- raw records -----------------------------------------------------------

def message_value(spark: SparkSession, folder: str) -> DataFrame:
    """The message text of every record, nothing else."""
    return records(spark, folder, INBOUND).select("value")


def bad_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose message cannot become a row at all, with the reason.

    They are written to a side folder with their original value.
    """
    side = f"{run_dir(spark, 'quarantine')}/records"
    kinds = with_message_kind(records(spark, folder, INBOUND))
    (kinds.filter(F.col("message_kind") != "object")
     .select(*POSITION, F.col("message_kind").alias("reason"), "value").write.parquet(side))
    return spark.read.parquet(side).select(*POSITION, "reason")


# --- decoding --------------------------------------------------------------

def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    return profiles(spark, folder)


def decode_scalars(spark: SparkSession, folder: str) -> DataFrame:
    return activity(spark, folder, ["user", "qty", "order_no", "amount", "ratio", "paid"])


def decode_null(spark: SparkSession, folder: str) -> DataFrame:
    return activity(spark, folder, ["note"])


def decode_date(spark: SparkSession, folder: str) -> DataFrame:
    return activity(spark, folder, ["day"])


def decode_arrays(spark: SparkSession, folder: str) -> DataFrame:
    return activity(spark, folder, ["codes", "tags"])


def decode_maps(spark: SparkSession, folder: str) -> DataFrame:
    return activity(spark, folder, ["attrs", "counts"])


def decode_array_of_maps(spark: SparkSession, folder: str) -> DataFrame:
    return activity(spark, folder, ["items"])


def decode_object(spark: SparkSession, folder: str) -> DataFrame:
    return activity(spark, folder, ["extra", "meta"])


def decode_required(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile record strict decoding rejects, and which fields fail."""
    rej = rejections(records(spark, folder, INBOUND), PROFILE_SCHEMA, keep=POSITION)
    return rej.select(*POSITION, "bad_message", "failed_fields")


# --- projection and encoding -----------------------------------------------

def sink_projection(spark: SparkSession, folder: str) -> DataFrame:
    rows = activity(spark, folder, [n for n, _ in ACTIVITY_SCHEMA], keep=())
    sink = _fields(ACTIVITY_SCHEMA, ["user", "qty", "amount", "paid", "day", "attrs"])
    return project_sink(rows, sink)


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    names = ["user", "qty", "amount", "ratio", "paid", "order_no"]
    return encode(activity(spark, folder, names, keep=()), _fields(ACTIVITY_SCHEMA, names))


def encode_null(spark: SparkSession, folder: str) -> DataFrame:
    src = [("name", "string"), ("age", "null"), ("score", "array<int>")]
    rows = decoded(spark, folder, INBOUND, src, keep=())
    return encode(rows, [("name", "string"), ("age", "null")])


def encode_date(spark: SparkSession, folder: str) -> DataFrame:
    names = ["user", "day"]
    return encode(activity(spark, folder, names, keep=()), _fields(ACTIVITY_SCHEMA, names))


def encode_arrays(spark: SparkSession, folder: str) -> DataFrame:
    names = ["codes", "tags"]
    return encode(activity(spark, folder, names, keep=()), _fields(ACTIVITY_SCHEMA, names))


def encode_maps(spark: SparkSession, folder: str) -> DataFrame:
    names = ["attrs", "counts", "meta", "items"]
    return encode(activity(spark, folder, names, keep=()), _fields(ACTIVITY_SCHEMA, names))


# --- SQL and functions -----------------------------------------------------

def sql_transform_all(spark: SparkSession, folder: str) -> DataFrame:
    """``select * from source`` over decoded profiles: only the declared fields."""
    return sql_transform(profiles(spark, folder, keep=()), "select * from source")


def json_tuple_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys name and age of each message as text columns."""
    recs = with_message_kind(records(spark, folder, INBOUND))
    usable = F.when(F.col("message_kind") == "object", F.col("value"))
    return recs.select(*POSITION, F.json_tuple(usable, "name", "age").alias("name_text", "age_text"))


def udf_suffix(spark: SparkSession, folder: str) -> DataFrame:
    register_builtins(spark)
    return sql_transform(
        profiles(spark, folder),
        "select kafka_partition, msg_offset, myudf(name) as tagged from source",
    )


def udf_morefield(spark: SparkSession, folder: str) -> DataFrame:
    """The random digit function, expanded into name and city beside the input."""
    spark.udf.register("morefield", more_field)
    return sql_transform(
        profiles(spark, folder),
        "select a.kafka_partition, a.msg_offset, a.name, b.newname, b.city from source a "
        "lateral view json_tuple(morefield(a.name), 'name', 'city') b as newname, city",
    )


def udf_multi_arg(spark: SparkSession, folder: str) -> DataFrame:
    register_functions(spark, [FunctionEntry("joinargs", "udfs.join_args", "string,string,string", "string")],
                       overrides={"joinargs": join_args})
    rows = activity(spark, folder, ["user", "attrs", "items"])
    return sql_transform(
        rows,
        "select kafka_partition, msg_offset, joinargs(user, try_element_at(attrs, 'channel'), "
        "try_element_at(try_element_at(items, 1), 'sku')) as joined from source",
    )


def undeclared_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Schema drift of the profile topic: every top-level key seen in its JSON
    object messages, whether the declared schema has it (exactly, case
    included), and how many messages carry it."""
    declared = [n for n, _ in PROFILE_SCHEMA]
    recs = with_message_kind(records(spark, folder, INBOUND)).filter(F.col("message_kind") == "object")
    keys = recs.select(F.explode(F.array_distinct(F.json_object_keys("value"))).alias("key"))
    return (keys.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
            .select("key", F.col("key").isin(declared).alias("declared"), "messages"))
