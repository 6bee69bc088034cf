"""Declared jobs: checking their settings, their functions, and running them.

Job settings rows are read from a settings table.  Checks and function lists
are evaluated per row by small Python helpers inside Spark tasks (the rules
are those of ``msgsql.spec``); a job itself runs as Spark SQL over its
topic's captured records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from msgsql.functions.registry import function_registry
from msgsql.functions.udfs import more_field_md5
from msgsql.operators.decode import decode
from msgsql.operators.encode import project_sink
from msgsql.operators.records import distinct_records
from msgsql.operators.transform import sql_transform
from msgsql.session import run_dir
from msgsql.sources.sinks import FolderSink
from msgsql.sources.streams import capture_stream
from msgsql.sources.tables import JOB_SPECS, TOPIC_TABLES, read_table
from msgsql.spec import (JobSpec, SpecError, parse_function_entries_loose, parse_function_info,
                         parse_schema, spec_from_row, validate_spec_row)
from msgsql.streaming.runner import prepare, run_static, run_static_strict, run_stream, unusable_records

# The engine's default job: profiles in, each name split by the digit
# function into a suffixed name and a matching city, age and score carried.
DEFAULT_JOB = JobSpec(
    name="default_profile_job",
    source_topic="profile-updates",
    sink_topic="profile-out",
    group_id="profile-enricher",
    trigger_seconds=1,
    source_schema=parse_schema('{"name": "string", "age": "int", "score": "array<int>"}'),
    sink_schema=parse_schema('{"newname": "string", "city": "string", "age": "int", "score": "array<int>"}'),
    functions=parse_function_info(
        '[{"funcName":"morefield", "mainClass":"udfs.more_field", "inParams": "string", "returnType": "string"}]'),
    sql=("select b.newname, b.city, a.age, a.score from source a "
         "lateral view json_tuple(morefield(name), 'name', 'city') b as newname, city"),
    decode_mode="permissive",
)

# The tagging job: adults' names suffixed by the built-in function.
TAG_JOB = JobSpec(
    name="profile_tag", source_topic="profile-updates", sink_topic="profile-tagged", group_id="audit-mirror",
    trigger_seconds=1,
    source_schema=parse_schema('{"name": "string", "age": "int"}'),
    sink_schema=parse_schema('{"tagged": "string", "age": "int"}'),
    sql="select myudf(name) as tagged, age from source where age >= 18",
    decode_mode="permissive",
)

# The item-flattening job: one message per item of each activity order.
ITEMS_JOB = JobSpec(
    name="activity_flat", source_topic="activity-feed", sink_topic="activity-items", group_id="activity-shaper",
    trigger_seconds=2,
    source_schema=parse_schema('{"user": "string", "order_no": "long", "items": "array<map<string, string>>", '
                               '"day": "date"}'),
    sink_schema=parse_schema('{"user": "string", "order_no": "long", "sku": "string", "day": "date"}'),
    sql="select user, order_no, it['sku'] as sku, day from source lateral view explode(items) e as it",
    decode_mode="permissive",
)

# Counts what the item-flattening job sends.
ITEM_COUNTS_JOB = JobSpec(
    name="item_counts", source_topic="activity-items", sink_topic="item-counts", group_id="item-counter",
    trigger_seconds=2,
    source_schema=parse_schema('{"order_no": "long", "sku": "string", "day": "date"}'),
    sink_schema=parse_schema('{"sku": "string", "day": "date", "items": "long", "orders": "long"}'),
    sql="select sku, day, count(*) as items, count(distinct order_no) as orders from source group by sku, day",
    decode_mode="permissive",
)

# The typed activity job: all fifteen field types decoded, six re-emitted.
TYPED_JOB = JobSpec(
    name="activity_types", source_topic="activity-feed", sink_topic="activity-typed", group_id="activity-shaper",
    trigger_seconds=1,
    source_schema=parse_schema(
        '{"user": "string", "qty": "int", "amount": "double", "ratio": "float", "paid": "boolean", '
        '"order_no": "long", "note": "null", "extra": "object", "day": "date", "codes": "array<int>", '
        '"tags": "array<string>", "attrs": "map<string, string>", "counts": "map<string, int>", '
        '"meta": "map<string, object>", "items": "array<map<string, string>>"}'),
    sink_schema=parse_schema('{"user": "string", "qty": "int", "amount": "double", "paid": "boolean", '
                             '"day": "date", "attrs": "map<string, string>"}'),
    sql="select * from source",
    decode_mode="permissive",
)

# The per-user totals job; its function list replaces the built-in suffix function.
USER_TOTALS_JOB = JobSpec(
    name="activity_join", source_topic="activity-feed", sink_topic="activity-joined", group_id="activity-shaper",
    trigger_seconds=1,
    source_schema=parse_schema('{"user": "string", "amount": "DOUBLE", "paid": "Boolean"}'),
    sink_schema=parse_schema('{"user": "string", "total": "double", "paid_n": "long"}'),
    functions=parse_function_info(
        '[{"funcName":"joinargs", "mainClass":"udfs.join_args", "inParams": "string,string,string", '
        '"returnType": "STRING"}, {"funcName":"myudf", "mainClass":"udfs.shout", "inParams": "string", '
        '"returnType": "string"}]'),
    sql="select user, sum(amount) as total, count_if(paid) as paid_n from source group by user",
    decode_mode="permissive",
)

# The order-number check: is each order number's last digit its right check digit?
ORDER_CHECK_JOB = JobSpec(
    name="order_number_check", source_topic="activity-feed", sink_topic="order-checks", group_id="activity-shaper",
    trigger_seconds=1,
    source_schema=parse_schema('{"user": "string", "order_no": "long"}'),
    sink_schema=parse_schema('{"user": "string", "order_no": "long", "ok": "boolean"}'),
    functions=parse_function_info(
        '[{"funcName":"luhn", "mainClass":"udfs.luhn", "inParams": "string", "returnType": "boolean"}]'),
    sql="select user, order_no, luhn(order_no) as ok from source",
    decode_mode="permissive",
)

# Reproducible runs use the digit function's deterministic form.
DETERMINISTIC = {"morefield": more_field_md5}


def job_rows(spark: SparkSession, folder: str) -> list[dict]:
    """The settings rows, on the Spark driver (jobs are planned there)."""
    return [r.asDict() for r in read_table(spark, folder, JOB_SPECS).collect()]


def job_spec(spark: SparkSession, folder: str, name: str) -> JobSpec:
    for row in job_rows(spark, folder):
        if row["job_name"] == name:
            return spec_from_row(row)
    raise SpecError(f"no job named {name!r}")


def topic_records(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return read_table(spark, folder, TOPIC_TABLES[topic])


# --- settings checks -------------------------------------------------------

def _validate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = pdf.to_dict("records")
        problems = [validate_spec_row({k: (None if pd.isna(v) else v) for k, v in r.items()}) for r in rows]
        yield pd.DataFrame({
            "job_name": pdf["job_name"],
            "valid": [not p for p in problems],
            "problems": problems,
        })


def job_spec_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's settings problems (sorted codes) and whether it is valid."""
    specs = read_table(spark, folder, JOB_SPECS)
    return specs.mapInPandas(_validate, "job_name string, valid boolean, problems array<string>")


def _registry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for job, info in zip(pdf["job_name"], pdf["function_info"]):
            try:
                entries = parse_function_info(None if info is None or pd.isna(info) else info)
            except SpecError:
                continue
            for f in function_registry(entries):
                out.append({"job_name": job, **f})
        yield pd.DataFrame(out, columns=["job_name", "func_name", "arity", "return_type", "origin"])


def udf_register(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's callable functions: the built-in, then its list, later names winning."""
    specs = read_table(spark, folder, JOB_SPECS).select("job_name", "function_info")
    return specs.mapInPandas(_registry, "job_name string, func_name string, arity int, return_type string, origin string")


def _return_types(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for job, info in zip(pdf["job_name"], pdf["function_info"]):
            for e in parse_function_entries_loose(None if info is None or pd.isna(info) else info):
                out.append({"job_name": job, "position": e.position, "func_name": e.func_name,
                            "declared": e.declared_return, "return_type": e.return_type})
        yield pd.DataFrame(out, columns=["job_name", "position", "func_name", "declared", "return_type"])


def udf_return_types(spark: SparkSession, folder: str) -> DataFrame:
    specs = read_table(spark, folder, JOB_SPECS).select("job_name", "function_info")
    return specs.mapInPandas(_return_types, "job_name string, position int, func_name string, declared string, return_type string")


# --- running declared jobs -------------------------------------------------

def default_job_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The default profile job over the whole capture, once.

    Records that are not JSON objects go to a side folder (see
    ``bad_message_quarantine``) and give no output.  Returns the messages
    written to the output folder.
    """
    run = run_static(spark, DEFAULT_JOB, topic_records(spark, folder, DEFAULT_JOB.source_topic),
                     quarantine=True, overrides=DETERMINISTIC)
    root = run_dir(spark, "default_job_batch")
    run.output.write.text(f"{root}/out")
    run.quarantined.write.parquet(f"{root}/quarantine")
    return spark.read.text(f"{root}/out")


def strict_job_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The default profile job in strict mode, which sets rejected records aside.

    Messages of accepted records go to the output folder and the original
    values of rejected ones, unchanged, to a side folder.  Returns what was
    written to both.
    """
    run = run_static_strict(spark, DEFAULT_JOB, topic_records(spark, folder, DEFAULT_JOB.source_topic),
                            overrides=DETERMINISTIC)
    root = run_dir(spark, "strict_job_quarantine")
    try:
        run.output.write.text(f"{root}/out")
        run.quarantined.write.parquet(f"{root}/side")
    finally:
        run.kept.unpersist()
    side = spark.read.schema("value string").parquet(f"{root}/side")
    return (spark.read.text(f"{root}/out").select(F.lit("output").alias("target"), "value")
            .unionByName(side.select(F.lit("side").alias("target"), "value")))


def _job(spark: SparkSession, folder: str, spec: JobSpec) -> DataFrame:
    return run_static(spark, spec, topic_records(spark, folder, spec.source_topic)).output


def profile_tag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Adults' names suffixed by the built-in function, with their age."""
    return _job(spark, folder, TAG_JOB)


def activity_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """One message per item of each activity order."""
    return _job(spark, folder, ITEMS_JOB)


def item_counts_chained(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered items per SKU and day, by a second job that reads what the item-flattening job wrote."""
    topic = f"{run_dir(spark, 'item_counts')}/{ITEMS_JOB.sink_topic}"
    _job(spark, folder, ITEMS_JOB).write.text(topic)
    spec = ITEM_COUNTS_JOB
    prepare(spark, spec)
    return project_sink(sql_transform(decode(spark.read.text(topic), spec.source_schema, spec.decode_mode), spec.sql), spec.sink_schema)


def order_number_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each activity record's order number has the right check digit."""
    return _job(spark, folder, ORDER_CHECK_JOB)


def activity_typed_job(spark: SparkSession, folder: str) -> DataFrame:
    """All fifteen field types decoded, six re-emitted."""
    return _job(spark, folder, TYPED_JOB)


def activity_user_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user totals, as the typed rows the job writes."""
    spec = USER_TOTALS_JOB
    prepare(spark, spec)
    recs = distinct_records(topic_records(spark, folder, spec.source_topic))
    result = sql_transform(decode(recs, spec.source_schema, spec.decode_mode), spec.sql)
    return project_sink(result, spec.sink_schema)


def job_run(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Run every declared job once over its topic's capture; report each outcome.

    Valid jobs write their output messages under a run folder (one folder per
    job) and records that are not JSON objects to a side folder.  With
    ``streaming`` each job runs as a stream over the capture (checkpoint,
    one directory per batch id, processing what is there and stopping);
    otherwise as one static batch.  Jobs with invalid settings are not
    started; a job whose run fails (for example strict decoding meeting a bad
    record) is reported with the error, and the others still run.
    """
    root = run_dir(spark, "job_run")
    report = []
    rows = job_rows(spark, folder)
    shared = [] if streaming else _shared_records(spark, folder, rows)
    for row in rows:
        problems = validate_spec_row(row)
        entry = {"job_name": row["job_name"], "valid": not problems, "status": "invalid",
                 "output_rows": None, "output_path": None, "error": ", ".join(problems) or None}
        if not problems:
            spec = spec_from_row(row)
            out_path = f"{root}/{spec.name}"
            try:
                if streaming:
                    _run_job_stream(spark, folder, spec, out_path, f"{root}/_quarantine/{spec.name}",
                                    f"{root}/_checkpoints/{spec.name}")
                else:
                    run = run_static(spark, spec, topic_records(spark, folder, spec.source_topic), quarantine=True)
                    run.output.write.mode("overwrite").text(out_path)
                    run.quarantined.write.mode("overwrite").parquet(f"{root}/_quarantine/{spec.name}")
                n = spark.read.text(out_path).count()
                entry.update(status="ok", output_rows=n, output_path=out_path, error=None)
            except Exception as exc:  # report the failure of this job and go on with the next
                entry.update(status="failed", error=_error_summary(exc))
        report.append(entry)
    for df in shared:
        df.unpersist()
    schema = ("job_name string, valid boolean, status string, output_rows bigint, "
              "output_path string, error string")
    return spark.createDataFrame([Row(**r) for r in report], schema)


def _shared_records(spark: SparkSession, folder: str, rows: list[dict]) -> list[DataFrame]:
    """Keeps what static runs of several jobs read from the same topic, so that it
    is computed once: its records, and those that cannot become rows."""
    topics = {spec_from_row(r).source_topic for r in rows if not validate_spec_row(r)}
    shared = []
    for topic in sorted(topics & TOPIC_TABLES.keys()):
        records = distinct_records(topic_records(spark, folder, topic), ["value"]).persist()
        shared += [unusable_records(records).persist(), records]
    return shared


def _error_summary(exc: Exception) -> str:
    """The line of an error that says what went wrong, not where.

    Streams wrap a batch's failure in their own error; the cause (such as a
    record strict decoding rejected) is further down the message.
    """
    lines = [ln.strip() for ln in str(exc).splitlines() if ln.strip()]
    for ln in lines:
        if "USER_RAISED_EXCEPTION" in ln or "rejected a message" in ln:
            return ln
    return (lines[0] if lines else type(exc).__name__)


def _run_job_stream(spark: SparkSession, folder: str, spec: JobSpec, out_path: str, quarantine_path: str,
                    checkpoint: str) -> None:
    query = run_stream(spark, spec, capture_stream(spark, folder, TOPIC_TABLES[spec.source_topic]),
                       FolderSink(out_path, fmt="text"), checkpoint,
                       quarantine_sink=FolderSink(quarantine_path, fmt="parquet"), available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
