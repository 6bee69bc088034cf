"""Enrichment requests: the exact requests, and their answers.

The endpoint catalogue stands in for the remote services: each request is
answered by the catalogue row with its method, host (case aside) and path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsql.operators.http import (catalogue_transport, http_enrich, request_columns, service_table_enrich, url_host,
                                   url_path)
from msgsql.session import run_dir
from msgsql.sources.tables import ENDPOINTS, HTTP_REQUESTS, read_table

# The largest catalogue that is sent to every task.
CATALOGUE_ROWS = 10_000


def http_request_build(spark: SparkSession, folder: str) -> DataFrame:
    req = request_columns(read_table(spark, folder, HTTP_REQUESTS))
    return req.select("req_id", F.col("request_method").alias("method"), "request_url", "request_body",
                      "content_type", "sent_headers")


def written_once(answers: DataFrame, name: str) -> DataFrame:
    """Answers of calls, written before anyone reads them, so no later read
    makes a call again."""
    out = f"{run_dir(answers.sparkSession, name)}/answers"
    answers.write.parquet(out)
    return answers.sparkSession.read.parquet(out)


def _answered(spark: SparkSession, folder: str, requests: DataFrame, columns: list[str], name: str, timeout: float) -> DataFrame:
    """``columns`` of the requests after each was called once, from the tasks.

    The catalogue stands in for the services and goes to every task, so it must be small.
    """
    entries = read_table(spark, folder, ENDPOINTS).orderBy("endpoint_id").limit(CATALOGUE_ROWS + 1).collect()
    if len(entries) > CATALOGUE_ROWS:
        raise ValueError(f"a catalogue of more than {CATALOGUE_ROWS} endpoints can't stand in for the services")
    answers = http_enrich(requests, catalogue_transport(entries), timeout, keep=("req_id",))
    return written_once(answers.select(*columns), name)


def http_get_enrich(spark: SparkSession, folder: str, timeout: float = 10.0) -> DataFrame:
    """The answer to every GET request, each given ``timeout`` seconds."""
    requests = read_table(spark, folder, HTTP_REQUESTS).filter(F.upper("method") == "GET")
    return _answered(spark, folder, requests, ["req_id", "request_url", "status", "response"], "http_get_enrich", timeout)


def http_post_form_enrich(spark: SparkSession, folder: str, timeout: float = 10.0) -> DataFrame:
    """The answer to every POST request with a form or without a body."""
    requests = read_table(spark, folder, HTTP_REQUESTS).filter((F.upper("method") == "POST") & F.lower("body_kind").isin("form", "none"))
    return _answered(spark, folder, requests, ["req_id", "request_body", "status", "response"], "http_post_form_enrich", timeout)


def http_post_json_enrich(spark: SparkSession, folder: str, timeout: float = 10.0) -> DataFrame:
    """The answer to every POST request that carries a JSON body."""
    requests = read_table(spark, folder, HTTP_REQUESTS).filter((F.upper("method") == "POST") & (F.lower("body_kind") == "json"))
    return _answered(spark, folder, requests, ["req_id", "status", "response"], "http_post_json_enrich", timeout)


def endpoint_health(spark: SparkSession, folder: str) -> DataFrame:
    """How enrichment requests fare per target: requests, answered calls,
    error statuses (400 and above), I/O failures and requests no endpoint serves.

    Targets are the requests' method (upper case), host (lower case) and path.
    """
    req = read_table(spark, folder, HTTP_REQUESTS)
    answered = service_table_enrich(req, read_table(spark, folder, ENDPOINTS))
    ep = read_table(spark, folder, ENDPOINTS).select(
        F.upper("method").alias("m"), F.lower("host").alias("h"), F.col("path").alias("p"), "io_error")
    target = answered.select("req_id", F.col("request_method").alias("method"),
                             url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "status")
    routed = target.join(ep, (target["method"] == ep["m"]) & (target["host"] == ep["h"])
                         & (target["path"] == ep["p"]), "left")
    return routed.groupBy("method", "host", "path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("status").alias("answered"),
        F.count_if(F.col("status") >= 400).alias("error_status"),
        F.count_if(F.coalesce(F.col("io_error"), F.lit(False))).alias("io_errors"),
        F.count_if(F.col("m").isNull()).alias("unrouted"),
    )
