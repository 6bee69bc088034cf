"""Tables of a capture folder: topic captures, offset commits, job settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INBOUND = "inbound_messages"
ACTIVITY = "activity_messages"
OFFSETS = "consumer_offsets"
HTTP_REQUESTS = "http_requests"
ENDPOINTS = "endpoints"
JOB_SPECS = "job_specs"
DELIVERIES = "replay_deliveries"

# Which capture holds which topic.
TOPIC_TABLES = {"profile-updates": INBOUND, "activity-feed": ACTIVITY}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
