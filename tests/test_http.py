"""Request forming and enrichment with a recording fake transport (no network)."""

from pyspark.sql import functions as F

from msgsql.operators.http import http_enrich, request_columns, service_table_enrich

SCHEMA = ("req_id long, method string, url string, params map<string,string>, headers map<string,string>, "
          "body_kind string, body string")


def _requests(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_get_parameters_replace_query_and_keep_fragment(spark):
    df = _requests(spark, [
        (1, "get", "http://h.invalid/p?old=1", {"q": "a b"}, None, None, None),
        (2, "GET", "http://h.invalid/p?old=1#frag", {"k": "x&y=z", "n": None}, None, None, None),
        (3, "GET", "http://h.invalid/p?", {}, None, None, None),
        (4, "GET", "http://h.invalid/p", {"t": "~tilde*", "c": "中", "p": "100%"}, None, None, None),
    ])
    # Map order as stored: build the two-key map in SQL rather than from a dict.
    df = df.withColumn("params", F.when(F.col("req_id") == 2, F.expr("map('k', 'x&y=z', 'n', cast(null as string))"))
                       .when(F.col("req_id") == 4, F.expr("map('t', '~tilde*', 'c', '中', 'p', '100%')"))
                       .otherwise(F.col("params")))
    got = {r.req_id: (r.request_method, r.request_url, r.request_body) for r in request_columns(df).collect()}
    assert got[1] == ("GET", "http://h.invalid/p?q=a+b", None)
    assert got[2][1] == "http://h.invalid/p?k=x%26y%3Dz&n=null#frag"
    assert got[3][1] == "http://h.invalid/p?"
    assert got[4][1] == "http://h.invalid/p?t=%7Etilde*&c=%E4%B8%AD&p=100%25"


def test_post_bodies_and_headers(spark):
    df = _requests(spark, [
        (1, "POST", "http://h.invalid/f?x=1", {"k": "中"}, {"X-Null": None, "A": "b"}, "form", None),
        (2, "POST", "http://h.invalid/f", None, None, "form", None),
        (3, "post", "http://h.invalid/j", None, None, "json", '{"id": 1, bad'),
        (4, "POST", "http://h.invalid/n", {"k": "v"}, None, "none", None),
    ])
    got = {r.req_id: r for r in request_columns(df).collect()}
    assert (got[1].request_url, got[1].request_body, got[1].content_type) == \
        ("http://h.invalid/f?x=1", "k=%E4%B8%AD", "application/x-www-form-urlencoded")
    assert got[1].sent_headers == {"X-Null": "null", "A": "b"}
    assert got[2].request_body == ""
    assert (got[3].request_body, got[3].content_type) == ('{"id": 1, bad', "application/json")
    assert (got[4].request_body, got[4].content_type) == (None, None)


def _fake_factory():
    def transport(method, url, body, headers, timeout):
        # A made-up service: one failing host, one empty reply, else an echo.
        if "down.invalid" in url:
            return None, ""
        if url.endswith("/empty"):
            return 204, None
        if url.endswith("/boom"):
            return 500, "boom body"
        return 200, f"{method} {url} {body} {headers.get('Content-Type')}"
    return lambda: transport


def test_enrich_with_fake_transport(spark):
    df = _requests(spark, [
        (1, "GET", "http://h.invalid/p?old=1", {"q": "a b"}, None, None, None),
        (2, "POST", "http://h.invalid/boom", None, None, "json", "{}"),
        (3, "GET", "http://down.invalid/x", None, None, None, None),
        (4, "GET", "http://h.invalid/empty", None, None, None, None),
    ])
    out = {r.req_id: (r.status, r.response) for r in http_enrich(df, _fake_factory(), keep=("req_id",)).collect()}
    assert out[1] == (200, "GET http://h.invalid/p?q=a+b None None")
    assert out[2] == (500, "boom body")
    assert out[3] == (None, "")
    assert out[4] == (204, "")


def test_service_table(spark):
    df = _requests(spark, [
        (1, "GET", "http://API.h.invalid/p?x=1#f", None, None, None, None),
        (2, "GET", "http://api.h.invalid/io", None, None, None, None),
        (3, "GET", "http://api.h.invalid/none", None, None, None, None),
        (4, "GET", "http://nowhere.invalid/p", None, None, None, None),
    ])
    ep = spark.createDataFrame([
        (1, "GET", "api.h.invalid", "/p", 500, "err body", False),
        (2, "GET", "api.h.invalid", "/io", 200, "x", True),
        (3, "GET", "api.h.invalid", "/none", 204, None, False),
    ], "endpoint_id int, method string, host string, path string, status int, reply string, io_error boolean")
    got = {r.req_id: (r.status, r.response) for r in service_table_enrich(df, ep).collect()}
    assert got == {1: (500, "err body"), 2: (None, ""), 3: (204, ""), 4: (None, "")}


def test_enrich_keeps_row_order_with_concurrent_calls(spark):
    import random
    import time

    def factory():
        def transport(method, url, body, headers, timeout):
            time.sleep(random.random() / 200)  # made-up service with uneven response times
            return 200, url.rsplit("/", 1)[-1]
        return transport

    rows = [(i, "GET", f"http://h.invalid/{i}", None, None, None, None) for i in range(200)]
    df = _requests(spark, rows).repartition(3)
    out = http_enrich(df, factory, keep=("req_id",), concurrency=8).collect()
    assert all(r.response == str(r.req_id) for r in out) and len(out) == 200


def test_catalogue_answers_by_method_host_and_path():
    from msgsql.operators.http import catalogue_transport

    rows = [("GET", "A.invalid", "/x", 200, "one", False), ("get", "a.invalid", "/x", 500, "two", False),
            ("GET", "a.invalid", "/", 404, None, False), ("GET", "b.invalid", "/x", 200, "lost", True)]
    call = catalogue_transport([dict(zip(("method", "host", "path", "status", "reply", "io_error"), r)) for r in rows])()
    urls = ["http://a.INVALID/x?q=1#f", "https://a.invalid?q", "http://b.invalid/x", "http://a.invalid/X", "no address"]
    assert [call("GET", u, None, None, 1.0) for u in urls] == [(200, "one"), (404, ""), (None, ""), (None, ""), (None, "")]


def test_a_call_that_runs_out_of_time_has_no_answer(monkeypatch):
    from msgsql.operators import http

    def slow(request, timeout):
        raise TimeoutError(timeout)

    monkeypatch.setattr(http.urllib.request, "urlopen", slow)
    assert http.urllib_transport("GET", "http://h.invalid/", None, None, 0.1) == (None, "")
