"""HTTP enrichment of rows.

``request_columns`` forms, as Spark expressions, the exact request each row
asks for: upper-case method, final URL, body, content type and headers.
Parameters and form bodies are UTF-8 form-encoded by Spark's ``url_encode``
(letters, digits and ``-_.*`` kept, space as ``+``, other bytes ``%XX``),
pairs ``key=value`` joined by ``&`` in the map's order, a null value sent as
the text ``null``.  GET parameters replace the URL's query string and keep
its fragment.

``http_enrich`` then makes the calls from executors (``mapInPandas``, one
transport per partition, a timeout per call) and adds ``status`` and
``response``: the body whatever the status, ``""`` when there is none or the
call fails.  ``service_table_enrich`` answers the same requests from a table
of endpoints instead of the network, for replays and tests.
"""

from __future__ import annotations

import re
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORM_TYPE = "application/x-www-form-urlencoded"
JSON_TYPE = "application/json"

_SCHEME_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"


def form_encode(params: Column) -> Column:
    """``k=v&...`` of a string map, form-encoded; null values as ``null``."""
    pairs = F.transform(
        F.map_entries(params),
        lambda e: F.concat(F.url_encode(e["key"]), F.lit("="), F.url_encode(F.coalesce(e["value"], F.lit("null")))),
    )
    return F.array_join(pairs, "&")


def url_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, _SCHEME_HOST, 1))


def url_path(url: Column) -> Column:
    path = F.regexp_extract(url, _SCHEME_HOST + r"([^?#]*)", 2)
    return F.when(path == "", F.lit("/")).otherwise(path)


def request_columns(df: DataFrame) -> DataFrame:
    """Add method (upper case), request_url, request_body, content_type and
    sent_headers from url, params, headers, body_kind and body."""
    method = F.upper(F.col("method"))
    params = F.col("params")
    has_params = F.coalesce(F.size(params) > 0, F.lit(False))
    base = F.regexp_extract(F.col("url"), r"^([^?#]*)", 1)
    fragment = F.regexp_extract(F.col("url"), r"(#.*)$", 1)
    get_url = F.when(has_params, F.concat(base, F.lit("?"), form_encode(params), fragment)).otherwise(F.col("url"))
    kind = F.lower(F.col("body_kind"))
    is_post = method == "POST"
    body = (F.when(is_post & (kind == "form"), F.when(has_params, form_encode(params)).otherwise(F.lit("")))
            .when(is_post & (kind == "json"), F.col("body")))
    ctype = (F.when(is_post & (kind == "form"), F.lit(FORM_TYPE))
             .when(is_post & (kind == "json"), F.lit(JSON_TYPE)))
    headers = F.transform_values(F.col("headers"), lambda k, v: F.coalesce(v, F.lit("null")))
    return df.select(
        "*",
        method.alias("request_method"),
        F.when(method == "GET", get_url).otherwise(F.col("url")).alias("request_url"),
        body.alias("request_body"),
        ctype.alias("content_type"),
        headers.alias("sent_headers"),
    )


Transport = Callable[[str, str, "str | None", "dict | None", float], "tuple[int | None, str]"]


def urllib_transport(method: str, url: str, body: str | None, headers: dict | None,
                     timeout: float) -> tuple[int | None, str]:
    """One blocking call; returns (status, body text).  Errors give (None, "")."""
    data = body.encode("utf-8") if body is not None else None
    req = urllib.request.Request(url, data=data, method=method, headers=dict(headers or {}))
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            charset = resp.headers.get_content_charset() or "utf-8"
            return resp.status, resp.read().decode(charset, errors="replace")
    except urllib.error.HTTPError as err:
        charset = err.headers.get_content_charset() if err.headers else None
        return err.code, (err.read() or b"").decode(charset or "utf-8", errors="replace")
    except (OSError, ValueError):
        return None, ""


def catalogue_transport(entries: list) -> Callable[[], Transport]:
    """Calls answered by catalogue rows (method, host, path, status, reply,
    io_error) instead of the network; the first row for an address counts."""
    answers: dict[tuple[str, str, str], tuple[int | None, str]] = {}
    for e in entries:
        answers.setdefault((e["method"].upper(), e["host"].lower(), e["path"]),
                           (None, "") if e["io_error"] else (e["status"], e["reply"] or ""))

    def answer(method: str, url: str, body: str | None, headers: dict | None, timeout: float) -> tuple[int | None, str]:
        address = re.match(_SCHEME_HOST + r"([^?#]*)", url)
        return answers.get((method, address[1].lower(), address[2] or "/"), (None, "")) if address else (None, "")

    return lambda: answer


def http_enrich(df: DataFrame, transport_factory: Callable[[], Transport] = lambda: urllib_transport,
                timeout: float = 10.0, keep: tuple[str, ...] = (), concurrency: int = 4) -> DataFrame:
    """Call each row's request (see ``request_columns``) and add status and response.

    ``transport_factory`` runs once per partition on the executor and returns
    the function making one call (it must be safe to call from several
    threads).  Each task keeps at most ``concurrency`` calls in flight; each
    call is bounded by ``timeout`` seconds and is not retried.  Results keep
    the rows' order.
    """
    req = request_columns(df)
    cols = list(keep) + ["request_method", "request_url", "request_body", "content_type", "sent_headers"]
    req = req.select(*cols)
    out_schema = T.StructType(req.schema.fields + [T.StructField("status", T.IntegerType()),
                                                   T.StructField("response", T.StringType())])

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()

        def one(m, u, b, ct, h):
            hdrs = dict(h) if h is not None else {}
            if ct is not None:
                hdrs["Content-Type"] = ct + "; charset=UTF-8"
            return transport(m, u, b, hdrs, timeout)

        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                results = list(pool.map(one, pdf["request_method"], pdf["request_url"], pdf["request_body"],
                                        pdf["content_type"], pdf["sent_headers"]))
                statuses = [st for st, _ in results]
                bodies = [text if text is not None else "" for _, text in results]
                yield pdf.assign(status=pd.array(statuses, dtype="Int32"), response=bodies)

    return req.mapInPandas(call, out_schema)


def service_table_enrich(requests: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Answer requests from a table of endpoints (method, host, path, status,
    reply, io_error) instead of the network.

    Spark broadcasts the catalogue where its measured size allows.  A request with no endpoint, or whose
    endpoint fails with an I/O error, gets a null status and an empty response.
    """
    req = request_columns(requests).withColumn("__host", url_host(F.col("url"))) \
        .withColumn("__path", url_path(F.col("url")))
    ep = endpoints.select(F.upper("method").alias("__m"), F.lower("host").alias("__h"),
                          F.col("path").alias("__p"), F.col("status").alias("__status"),
                          F.col("reply").alias("__reply"), F.col("io_error").alias("__io"))
    joined = req.join(ep, (req["request_method"] == ep["__m"]) & (req["__host"] == ep["__h"])
                      & (req["__path"] == ep["__p"]), "left")
    ok = F.col("__m").isNotNull() & ~F.coalesce(F.col("__io"), F.lit(False))
    return joined.select(
        *requests.columns, "request_method", "request_url", "request_body", "content_type", "sent_headers",
        F.when(ok, F.col("__status")).cast("int").alias("status"),
        F.when(ok, F.coalesce(F.col("__reply"), F.lit(""))).otherwise(F.lit("")).alias("response"),
    )
