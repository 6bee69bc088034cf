"""Command line.

    python -m msgsql list
    python -m msgsql run NAME FOLDER OUTPUT [--format parquet|json] [--show N]
    python -m msgsql check SETTINGS_FOLDER
    python -m msgsql job JOB_NAME SETTINGS_FOLDER --checkpoint PATH
          [--servers HOSTS | --capture FOLDER] [--output FOLDER] [--once]

``run`` writes the result of a named job over a capture folder.  ``check``
reports the problems of every declared job.  ``job`` runs one declared job
from the settings table as a stream: from its Kafka topic (``--servers``) or
a capture folder (``--capture``), to its Kafka sink topic or to ``--output``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from msgsql.plans.catalog import JOBS
from msgsql.plans.jobs import job_spec, job_spec_validation
from msgsql.sources.sinks import FolderSink, KafkaSink
from msgsql.sources.streams import capture_stream, kafka_stream
from msgsql.sources.tables import TOPIC_TABLES
from msgsql.spec import SpecError
from msgsql.streaming.runner import run_stream


def _parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="msgsql")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("folder")
    run.add_argument("output")
    run.add_argument("--format", default="parquet")
    run.add_argument("--show", type=int, default=0)
    check = sub.add_parser("check")
    check.add_argument("settings")
    job = sub.add_parser("job")
    job.add_argument("job_name")
    job.add_argument("settings")
    job.add_argument("--checkpoint", required=True)
    job.add_argument("--servers")
    job.add_argument("--capture")
    job.add_argument("--output")
    job.add_argument("--once", action="store_true", help="process what is available, then stop")
    return ap


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.cmd == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    spark = SparkSession.builder.appName(f"msgsql-{args.cmd}").getOrCreate()
    if args.cmd == "run":
        df = JOBS[args.name](spark, args.folder)
        df.write.mode("overwrite").format(args.format).save(args.output)
        if args.show:
            spark.read.format(args.format).load(args.output).show(args.show, truncate=False)
        return 0
    if args.cmd == "check":
        job_spec_validation(spark, args.settings).show(truncate=False)
        return 0
    try:
        spec = job_spec(spark, args.settings, args.job_name)
    except SpecError as exc:
        print(exc, file=sys.stderr)
        return 2
    if args.servers:
        source = kafka_stream(spark, args.servers, spec.source_topic, spec.group_id)
        sink = FolderSink(args.output) if args.output else KafkaSink(args.servers, spec.sink_topic)
    elif args.capture and args.output:
        source = capture_stream(spark, args.capture, TOPIC_TABLES.get(spec.source_topic, spec.source_topic))
        sink = FolderSink(args.output)
    else:
        print("give --servers, or --capture with --output", file=sys.stderr)
        return 2
    # A topic under a checkpoint delivers each offset once; a capture folder
    # may hold redelivered copies across files.
    query = run_stream(spark, spec, source, sink, args.checkpoint, available_now=args.once, 
                       across_batches=not args.servers)
    query.awaitTermination()
    return 0 if query.exception() is None else 1


if __name__ == "__main__":
    sys.exit(main())
