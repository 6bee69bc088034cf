"""Running a job: decode, SQL, encode, write, as a batch or as a stream.

The job's work is one function from records to output messages,
``job_output``.  A static run applies it once to a table of records.  A
streaming run applies it inside ``foreachBatch`` to each micro-batch on its
own, so the SQL sees one batch at a time and carries nothing across batches.

Streaming runs keep their source positions in a checkpoint and the record keys
of past batches beside it, register functions once before the stream starts, and write
each batch to a sink idempotently by batch id.  A batch's positions are
committed only after its output is written, so a stop and restart neither
loses nor repeats output.

Replaying a capture: records carry their arrival time, so a replay can cut the
capture into the batches a live job would have seen (``batch_seconds``).  The
batch start is then exposed to the SQL as the column ``batch_start`` of the
view ``source``; statements that aggregate write ``group by batch_start`` to
keep each batch's result separate.  A whole replay then runs as a few large
Spark batches instead of one tiny job per second.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgsql.functions.registry import register_functions
from msgsql.operators.decode import decode, with_message_kind
from msgsql.operators.encode import check_sink_columns, encode
from msgsql.operators.records import RECORD_KEY, batch_start, distinct_records
from msgsql.operators.transform import sql_transform
from msgsql.sources.sinks import FolderSink
from msgsql.spec import JobSpec

BATCH_START = "batch_start"


def prepare(spark: SparkSession, spec: JobSpec, overrides: dict[str, Callable] | None = None) -> list[dict]:
    """Register the job's functions in the session; returns the registry."""
    return register_functions(spark, spec.functions, overrides)


def job_output(records: DataFrame, spec: JobSpec, batch_seconds: int | None = None,
               quarantine: bool = False, date_format: str = "iso", keep: tuple[str, ...] = ()) -> DataFrame:
    """Output messages of a job for a set of records (one row per record).

    ``quarantine`` leaves out records whose message is not a JSON object
    (they go to the side output, see ``unusable_records``).  With
    ``batch_seconds`` the view has a ``batch_start`` column, and the output
    keeps it when the statement returns it.  So it does with the record columns
    that ``keep`` names.
    """
    keep = list(keep)
    if batch_seconds:
        records = records.withColumn(BATCH_START, batch_start("ingest_ts", batch_seconds))
        keep.append(BATCH_START)
    if not quarantine:
        rows = decode(records, spec.source_schema, spec.decode_mode, keep=keep)
    elif spec.decode_mode == "strict":
        rows = _strict_objects(records, spec, keep)
    else:
        rows = (decode(records, spec.source_schema, "permissive", keep=keep, with_kind=True)
                .filter(F.col("message_kind") == "object").drop("message_kind"))
    result = sql_transform(rows, spec.sql)
    check_sink_columns(result, spec.sink_schema)
    carry = tuple(k for k in keep if k in result.columns)
    return encode(result, spec.sink_schema, date_format=date_format, keep=carry)


def _strict_objects(records: DataFrame, spec: JobSpec, keep: list[str]) -> DataFrame:
    """Strict decoding of the records that are JSON objects."""
    objects = with_message_kind(records).filter(F.col("message_kind") == "object").drop("message_kind")
    return decode(objects, spec.source_schema, "strict", keep=keep)


def unusable_records(records: DataFrame) -> DataFrame:
    """Records whose message cannot become a row, with the reason and the text."""
    return (with_message_kind(records).filter(F.col("message_kind") != "object")
            .select(*RECORD_KEY, F.col("message_kind").alias("reason"), "value"))


@dataclass
class FirstDeliveries:
    """Leaves out records that earlier batches held, by the record keys they wrote.

    Copies of a record are identical, arrival time included, so a batch looks
    only at earlier keys of its own span of arrival times.  A repeated batch
    replaces its keys.
    """

    folder: str

    def of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row for each record that this batch is the first to hold."""
        keys = [*RECORD_KEY, "ingest_ts"]
        batch = distinct_records(batch)
        FolderSink(self.folder, fmt="parquet").write(batch.select(*keys), batch_id)
        seen = batch.sparkSession.read.parquet(self.folder)
        first, last = seen.filter(F.col("batch_id") == batch_id).agg(F.min("ingest_ts"), F.max("ingest_ts")).first()
        earlier = seen.filter(F.col("batch_id") < batch_id)
        if first is not None:
            earlier = earlier.filter(F.col("ingest_ts").between(F.lit(first), F.lit(last)))
        return batch.join(earlier.select(*RECORD_KEY), list(RECORD_KEY), "left_anti")


@dataclass
class StaticRun:
    output: DataFrame
    quarantined: DataFrame | None
    # Rows that are kept for both outputs, to be unpersisted when these are written.
    kept: DataFrame | None = None


def run_static(spark: SparkSession, spec: JobSpec, captured: DataFrame, quarantine: bool = False,
               overrides: dict[str, Callable] | None = None, batch_seconds: int | None = None) -> StaticRun:
    """A job over a whole table of captured records, once."""
    prepare(spark, spec, overrides)
    # One row per record, carrying only what the job reads.
    recs = distinct_records(captured, ["value", "ingest_ts"] if batch_seconds else ["value"])
    out = job_output(recs, spec, batch_seconds=batch_seconds, quarantine=quarantine)
    return StaticRun(out, unusable_records(recs) if quarantine else None)


def run_static_strict(spark: SparkSession, spec: JobSpec, captured: DataFrame,
                      overrides: dict[str, Callable] | None = None) -> StaticRun:
    """A job over a whole table in strict mode: records that it rejects are set
    aside with their original value instead of failing the run.  Both outputs
    come from one decoding."""
    prepare(spark, spec, overrides)
    recs = distinct_records(captured, ["value"]).withColumnRenamed("value", "__original")
    rows = decode(recs, spec.source_schema, "strict", value_col="__original", keep=["__original"], flag_rejected=True).persist()
    accepted = rows.filter(~F.col("rejected")).drop("__original", "rejected")
    result = sql_transform(accepted, spec.sql)
    return StaticRun(encode(result, spec.sink_schema),
                     rows.filter("rejected").select(F.col("__original").alias("value")), rows)


def run_stream(spark: SparkSession, spec: JobSpec, stream: DataFrame, sink, checkpoint: str,
               quarantine_sink=None, available_now: bool = False, batch_seconds: int | None = None,
               overrides: dict[str, Callable] | None = None, across_batches: bool = True) -> StreamingQuery:
    """Start a job as a stream of micro-batches.

    ``stream`` has the record columns (``sources.streams``).  Each micro-batch
    is decoded, transformed and written to ``sink`` (an object with
    ``write(df, batch_id)``), and unusable records to ``quarantine_sink`` when
    given.  ``available_now`` processes what is there and stops; otherwise the
    trigger is the job's interval.

    Records are always taken once per batch.  With
    ``across_batches`` a record that an earlier batch held is left out too,
    however late it comes (``FirstDeliveries``).  Captures that hold redelivered
    copies need that.  A Kafka topic read under a checkpoint delivers each
    offset once and doesn't.
    """
    prepare(spark, spec, overrides)
    first = FirstDeliveries(f"{checkpoint.rstrip('/')}-records") if across_batches else None

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds two outputs (and a random function must give both the
        # same draw), so it is computed once.  Batches without records write
        # nothing.
        batch = (first.of(batch, batch_id) if first else distinct_records(batch)).persist()
        try:
            if batch.isEmpty():
                return
            if quarantine_sink is not None:
                quarantine_sink.write(unusable_records(batch), batch_id)
            sink.write(job_output(batch, spec, batch_seconds=batch_seconds,
                                  quarantine=quarantine_sink is not None), batch_id)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint).queryName(_query_name(spec.name)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{spec.trigger_seconds} seconds")
    return writer.start()


def _query_name(name: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in name)
