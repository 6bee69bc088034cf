"""Reference statements: what the jobs return, stated in DuckDB SQL.

Each constant is one DuckDB statement over the raw tables (as views named
after them) that states a job's result independently of the Spark plan.  The
tests compare each job with its statement.  The decoding rules are rendered in
DuckDB's JSON functions by the helpers below; they read the message as JSON
only when it is a valid JSON object.
"""

from __future__ import annotations


def _t(j: str, path: str) -> str:
    return f"json_type({j}, '{path}')"


def _x(j: str, path: str) -> str:
    return f"({j}->>'{path}')"


def int_rule(j: str, path: str, sql_type: str = "INTEGER") -> str:
    """Integer rule: integers in range, truncated fractions, numeric text with
    commas removed, booleans as 1/0, else null."""
    t, x = _t(j, path), _x(j, path)
    return (f"(CASE {t} WHEN 'BIGINT' THEN TRY_CAST({x} AS {sql_type}) "
            f"WHEN 'UBIGINT' THEN TRY_CAST({x} AS {sql_type}) "
            f"WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS {sql_type}) "
            f"WHEN 'VARCHAR' THEN TRY_CAST(trunc(TRY_CAST(replace({x}, ',', '') AS DECIMAL(38,10))) AS {sql_type}) "
            f"WHEN 'BOOLEAN' THEN CASE WHEN {x} = 'true' THEN 1 ELSE 0 END END)")


def num_rule(j: str, path: str, sql_type: str = "DOUBLE") -> str:
    t, x = _t(j, path), _x(j, path)
    txt = f"replace({x}, ',', '')"
    return (f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({x} AS {sql_type}) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({txt}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
            f"THEN TRY_CAST({txt} AS {sql_type}) END)")


def bool_rule(j: str, path: str) -> str:
    t, x = _t(j, path), _x(j, path)
    low = f"lower(trim({x}))"
    return (f"(CASE WHEN {t} = 'BOOLEAN' THEN {x} = 'true' "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({x} AS DOUBLE) = 1 "
            f"WHEN {t} = 'VARCHAR' THEN CASE WHEN {low} IN ('true', '1', 'y', 't') THEN true "
            f"WHEN {low} IN ('false', '0', 'n', 'f') THEN false END END)")


def date_rule(j: str, path: str) -> str:
    t, x = _t(j, path), _x(j, path)
    return (f"(CASE WHEN {t} = 'VARCHAR' THEN CASE "
            f"WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({x} AS DATE) "
            f"WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN CAST(TRY_STRPTIME({x}, '%Y-%m-%d %H:%M:%S') AS DATE) END "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT') THEN DATE '1970-01-01' + "
            f"CAST(floor(TRY_CAST({x} AS HUGEINT) / 86400000) AS INTEGER) END)")


def text_rule(j: str, path: str) -> str:
    return f"(CASE WHEN {_t(j, path)} = 'NULL' THEN NULL ELSE {_x(j, path)} END)"


def int_list_rule(j: str, path: str) -> str:
    return (f"(CASE WHEN {_t(j, path)} = 'ARRAY' THEN "
            f"list_transform(json_extract({j}, '{path}[*]'), lambda e: {int_rule('e', '$')}) END)")


def text_list_rule(j: str, path: str) -> str:
    return (f"(CASE WHEN {_t(j, path)} = 'ARRAY' THEN "
            f"list_transform(json_extract({j}, '{path}[*]'), lambda e: {text_rule('e', '$')}) END)")


# Records as JSON: one row per record, ``j`` the message when it is a JSON object.
_RECORDS = """
{name}_rec AS (SELECT DISTINCT * FROM {table}),
{name}_obj AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM {name}_rec)"""

DECODED_PROFILES_CTE = "WITH " + _RECORDS.format(name="p", table="inbound_messages") + f""",
profile_rows AS (
  SELECT kafka_partition, msg_offset, msg_key, msg_ts, ingest_ts, value, j,
         {text_rule('j', '$.name')} AS name,
         {int_rule('j', '$.age')} AS age,
         {int_list_rule('j', '$.score')} AS score
  FROM p_obj)"""

DECODED_ACTIVITY_CTE = _RECORDS.format(name="a", table="activity_messages") + f""",
activity_rows AS (
  SELECT kafka_partition, msg_offset, msg_ts, ingest_ts, value, j,
         {text_rule('j', '$.user')} AS "user",
         {int_rule('j', '$.qty')} AS qty,
         {int_rule('j', '$.order_no', 'BIGINT')} AS order_no,
         {num_rule('j', '$.amount')} AS amount,
         {num_rule('j', '$.ratio', 'FLOAT')} AS ratio,
         {bool_rule('j', '$.paid')} AS paid,
         {date_rule('j', '$.day')} AS day,
         {int_list_rule('j', '$.codes')} AS codes,
         {text_list_rule('j', '$.tags')} AS tags,
         CASE WHEN {_t('j', '$.attrs')} = 'OBJECT' THEN {text_rule('j', '$.attrs.channel')} END AS channel
  FROM a_obj)"""

BOTH_CTE = DECODED_PROFILES_CTE + "," + DECODED_ACTIVITY_CTE
ACTIVITY_CTE = "WITH " + DECODED_ACTIVITY_CTE

DECODED_PROFILES = DECODED_PROFILES_CTE + "\nSELECT kafka_partition, msg_offset, name, age, score FROM profile_rows"

ACTIVITY_SCALARS = ACTIVITY_CTE + """
SELECT kafka_partition, msg_offset, "user", qty, order_no, amount, ratio, paid FROM activity_rows"""

ACTIVITY_NULL_FIELD = ACTIVITY_CTE + "\nSELECT kafka_partition, msg_offset, NULL AS note FROM activity_rows"

ACTIVITY_DAYS = ACTIVITY_CTE + "\nSELECT kafka_partition, msg_offset, day FROM activity_rows"

ACTIVITY_LISTS = ACTIVITY_CTE + "\nSELECT kafka_partition, msg_offset, codes, tags FROM activity_rows"

PROFILE_VIEW = DECODED_PROFILES_CTE + "\nSELECT name, age, score FROM profile_rows"

RECORD_VALUES = "SELECT value FROM (SELECT DISTINCT * FROM inbound_messages)"

CAPTURED_RECORDS = ("SELECT topic, kafka_partition, msg_offset, msg_key, msg_ts, ingest_ts, value "
                    "FROM (SELECT DISTINCT * FROM inbound_messages)")

MIRRORED_MESSAGES = ("SELECT 'activity-mirror' AS topic, NULL AS msg_key, value "
                     "FROM (SELECT DISTINCT * FROM activity_messages) WHERE value IS NOT NULL")

TOP_LEVEL_TEXT = "WITH " + _RECORDS.format(name="p", table="inbound_messages") + f"""
SELECT kafka_partition, msg_offset, {text_rule('j', '$.name')} AS name_text, {text_rule('j', '$.age')} AS age_text
FROM p_obj"""

UNUSABLE_MESSAGES = """
SELECT kafka_partition, msg_offset,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN regexp_full_match(value, '\\s*') THEN 'empty'
            WHEN NOT json_valid(value) THEN 'malformed'
            ELSE 'not_object' END AS reason
FROM (SELECT DISTINCT * FROM inbound_messages)
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value::JSON) <> 'OBJECT'"""

STRICT_REJECTIONS_CTE = DECODED_PROFILES_CTE + f""",
checked AS (
  SELECT kafka_partition, msg_offset, ingest_ts, j IS NULL AS bad_message,
         CASE WHEN j IS NULL THEN []::VARCHAR[] ELSE list_filter([
           CASE WHEN name IS NULL THEN 'name' END,
           CASE WHEN age IS NULL THEN 'age' END,
           CASE WHEN score IS NULL THEN 'score' END], lambda f: f IS NOT NULL) END AS failed_fields
  FROM profile_rows)"""

STRICT_REJECTIONS = STRICT_REJECTIONS_CTE + """
SELECT kafka_partition, msg_offset, bad_message, failed_fields FROM checked
WHERE bad_message OR len(failed_fields) > 0"""

HOURLY_DECODE_ERRORS = STRICT_REJECTIONS_CTE + """
SELECT date_trunc('hour', ingest_ts) AS hour_start, count(*) AS n, count(*) FILTER (WHERE bad_message) AS n_bad,
       count(*) FILTER (WHERE bad_message OR len(failed_fields) > 0) AS n_rejected
FROM checked GROUP BY 1"""

SUFFIXED_NAMES = DECODED_PROFILES_CTE + """
SELECT kafka_partition, msg_offset, coalesce(name, 'null') || '_new' AS tagged FROM profile_rows"""

JOINED_ARGUMENTS = "WITH " + _RECORDS.format(name="a", table="activity_messages") + f"""
SELECT kafka_partition, msg_offset,
       coalesce({text_rule('j', '$.user')}, 'null') || ',' ||
       coalesce(CASE WHEN {_t('j', '$.attrs')} = 'OBJECT' THEN {text_rule('j', '$.attrs.channel')} END, 'null') || ',' ||
       coalesce(CASE WHEN {_t('j', '$.items')} = 'ARRAY' AND {_t('j', '$.items[0]')} = 'OBJECT'
                     THEN {text_rule('j', '$.items[0].sku')} END, 'null') AS joined
FROM a_obj"""

WORKING_AGE_PROFILES = DECODED_PROFILES_CTE + """
SELECT name, age,
       CASE WHEN age <= 29 THEN 'young' WHEN age <= 49 THEN 'mid' ELSE 'older' END AS band,
       len(score) AS n_scores
FROM profile_rows WHERE name IS NOT NULL AND age BETWEEN 18 AND 65"""

SCORE_ELEMENTS = DECODED_PROFILES_CTE + """
SELECT kafka_partition, msg_offset, pos - 1 AS pos, score[pos] AS score_value
FROM profile_rows, range(1, len(score) + 1) AS r(pos)
WHERE len(score) > 0"""

NAME_AGGREGATES = DECODED_PROFILES_CTE + """
SELECT name, count(*) AS n, count(age) AS n_age, avg(age) AS avg_age, max(age) AS max_age,
       sum(coalesce(len(score), 0)) AS score_elems
FROM profile_rows GROUP BY name"""

DISTINCT_COUNTS = DECODED_PROFILES_CTE + """
SELECT (SELECT count(DISTINCT name) FROM profile_rows) AS distinct_names,
       (SELECT count(*) FROM (SELECT DISTINCT name, age FROM profile_rows WHERE name IS NOT NULL)) AS distinct_pairs,
       (SELECT count(*) FROM profile_rows) AS "rows" """

TOP_NAMES = DECODED_PROFILES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, name) AS INTEGER) AS rank, name, n
FROM (SELECT name, count(*) AS n FROM profile_rows WHERE name IS NOT NULL GROUP BY name)
ORDER BY n DESC, name LIMIT 20"""

TEN_MINUTE_BUCKETS = DECODED_PROFILES_CTE + """
SELECT make_timestamp(CAST(floor(epoch_us(msg_ts) / 600000000) AS BIGINT) * 600000000) AS bucket_start,
       count(*) AS n, count(DISTINCT name) AS names
FROM profile_rows WHERE msg_ts IS NOT NULL GROUP BY 1"""

NAME_SEQUENCES = DECODED_PROFILES_CTE + """
SELECT kafka_partition, msg_offset, name,
       CAST(row_number() OVER w AS INTEGER) AS seq, lag(age) OVER w AS prev_age
FROM profile_rows WINDOW w AS (PARTITION BY name ORDER BY ingest_ts, kafka_partition, msg_offset)"""

ABOVE_NAME_AVERAGE = DECODED_PROFILES_CTE + """
SELECT p.kafka_partition, p.msg_offset, p.name, p.age, a.name_avg
FROM profile_rows p JOIN (SELECT name, avg(age) AS name_avg FROM profile_rows
                          WHERE name IS NOT NULL AND age IS NOT NULL GROUP BY name) a USING (name)
WHERE p.age IS NOT NULL AND p.age > a.name_avg"""

DERIVED_PROFILE_FIELDS = DECODED_PROFILES_CTE + """
SELECT kafka_partition, msg_offset, CAST(length(name) AS INTEGER) AS name_chars,
       lower(regexp_replace(trim(name, ' '), ' +', ' ', 'g')) AS name_key,
       CAST(floor(age / 10) * 10 AS INTEGER) AS age_decade,
       date_trunc('hour', ingest_ts) AS ingest_hour
FROM profile_rows"""

PROFILE_MESSAGES_PER_USER = BOTH_CTE + """
SELECT a.kafka_partition, a.msg_offset, a."user", coalesce(c.n, 0) AS profile_msgs
FROM activity_rows a LEFT JOIN (SELECT name, count(*) AS n FROM profile_rows WHERE name IS NOT NULL GROUP BY name) c
  ON a."user" = c.name"""

USERS_WITH_PROFILES = BOTH_CTE + """
SELECT u."user", EXISTS (SELECT 1 FROM profile_rows p WHERE p.name = u."user") AS in_profiles
FROM (SELECT DISTINCT "user" FROM activity_rows WHERE "user" IS NOT NULL) u"""

USER_NAME_SETS = BOTH_CTE + """
SELECT coalesce(a.name, b.name) AS name,
       CASE WHEN a.name IS NOT NULL AND b.name IS NOT NULL THEN 'both'
            WHEN a.name IS NOT NULL THEN 'activity_only' ELSE 'profile_only' END AS side
FROM (SELECT DISTINCT "user" AS name FROM activity_rows WHERE "user" IS NOT NULL) a
FULL OUTER JOIN (SELECT DISTINCT name FROM profile_rows WHERE name IS NOT NULL) b ON a.name = b.name"""

RECENT_PROFILE_MESSAGES = BOTH_CTE + """
SELECT a.kafka_partition, a.msg_offset, count(p.msg_offset) AS recent_profile_msgs
FROM activity_rows a LEFT JOIN profile_rows p
  ON p.name = a."user" AND p.ingest_ts BETWEEN a.ingest_ts - INTERVAL 60 SECOND AND a.ingest_ts
GROUP BY a.kafka_partition, a.msg_offset"""

SPEND_ROLLUP = ACTIVITY_CTE + """
SELECT CAST(CASE grouping(channel, paid) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       channel, paid, count(*) AS n, sum(amount) AS total
FROM activity_rows GROUP BY GROUPING SETS ((channel, paid), (channel), ())"""

RETRY_GROUPS = """
SELECT kafka_partition, min(msg_offset) AS msg_offset, count(*) AS copies
FROM (SELECT DISTINCT * FROM inbound_messages)
GROUP BY kafka_partition, msg_key, msg_ts, value,
         CASE WHEN value IS NULL OR msg_ts IS NULL THEN msg_offset END"""

LATE_MESSAGES = """
SELECT kafka_partition, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(msg_ts) > 60000000) AS n_late,
       count(*) FILTER (WHERE msg_ts > ingest_ts) AS n_ahead,
       count(*) FILTER (WHERE msg_ts IS NULL) AS n_no_time,
       max((epoch_us(ingest_ts) - epoch_us(msg_ts)) / 1e6) AS max_delay_s
FROM (SELECT DISTINCT * FROM inbound_messages) GROUP BY kafka_partition"""

GROUP_LAG = """
WITH latest AS (
  SELECT group_id, topic, kafka_partition,
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
         max(committed_at) AS last_commit_at
  FROM consumer_offsets GROUP BY ALL),
ends AS (
  SELECT topic, kafka_partition, max(msg_offset) + 1 AS log_end_offset FROM (
    SELECT topic, kafka_partition, msg_offset FROM inbound_messages
    UNION ALL SELECT topic, kafka_partition, msg_offset FROM activity_messages) GROUP BY ALL)
SELECT l.group_id, l.topic, l.kafka_partition, l.committed_offset, l.last_commit_at, e.log_end_offset,
       e.log_end_offset - l.committed_offset AS lag
FROM latest l LEFT JOIN ends e USING (topic, kafka_partition)"""

OFFSET_GAPS = """
SELECT kafka_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) AS records,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing,
       count(*) - count(DISTINCT msg_offset) AS redelivered
FROM inbound_messages GROUP BY kafka_partition"""

REPLAY_STARTS = """
WITH r AS (SELECT DISTINCT kafka_partition, msg_offset, ingest_ts FROM inbound_messages),
s AS (SELECT kafka_partition, min(msg_offset) AS start_offset FROM r
      WHERE ingest_ts >= TIMESTAMPTZ '2026-03-03 00:00:00+00' GROUP BY ALL)
SELECT s.kafka_partition, s.start_offset, count(*) AS n_records
FROM s JOIN r ON r.kafka_partition = s.kafka_partition AND r.msg_offset >= s.start_offset GROUP BY ALL"""

RESUME_POSITIONS = """
WITH c AS (
  SELECT kafka_partition, arg_max(committed_offset, (committed_at, committed_offset)) AS resume_offset
  FROM consumer_offsets WHERE group_id = 'profile-enricher' AND topic = 'profile-updates' GROUP BY ALL),
r AS (SELECT DISTINCT kafka_partition, msg_offset FROM inbound_messages WHERE topic = 'profile-updates')
SELECT c.kafka_partition, c.resume_offset, count(r.msg_offset) AS n_records
FROM c LEFT JOIN r ON r.kafka_partition = c.kafka_partition AND r.msg_offset >= c.resume_offset GROUP BY ALL"""

LATEST_PROFILES = DECODED_PROFILES_CTE + """
SELECT name, age, score, ingest_ts AS updated_at, kafka_partition, msg_offset, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY ingest_ts DESC, kafka_partition DESC, msg_offset DESC) AS rn,
         count(*) OVER (PARTITION BY name) AS versions
  FROM profile_rows WHERE name IS NOT NULL) WHERE rn = 1"""

USER_ACTIVITY_WITH_AGE = BOTH_CTE + """,
latest AS (SELECT name, age FROM (
  SELECT name, age, row_number() OVER (PARTITION BY name ORDER BY ingest_ts DESC, kafka_partition DESC, msg_offset DESC) AS rn
  FROM profile_rows WHERE name IS NOT NULL) WHERE rn = 1)
SELECT a."user", count(*) AS orders, sum(a.amount) AS spend, l.age AS latest_age
FROM activity_rows a LEFT JOIN latest l ON l.name = a."user"
WHERE a."user" IS NOT NULL GROUP BY a."user", l.age"""

SECOND_BATCH_STATS = DECODED_PROFILES_CTE + """
SELECT date_trunc('second', ingest_ts) AS batch_start, count(*) AS n, count(DISTINCT name) AS names,
       max(age) AS max_age
FROM profile_rows GROUP BY 1"""

FIVE_SECOND_NAME_COUNTS = DECODED_PROFILES_CTE + """
SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 5000000) AS BIGINT) * 5000000) AS batch_start,
       name, count(*) AS n
FROM profile_rows GROUP BY 1, 2"""

def message(*pairs: tuple[str, str]) -> str:
    """Compact JSON object of (key, expression) pairs in order, null values left out."""
    entries = ", ".join(f"{{'k': '{k}', 'v': to_json({e})}}" for k, e in pairs)
    return f"to_json(map_from_entries(list_filter([{entries}], lambda e: e.v IS NOT NULL)))::VARCHAR"


DEFAULT_JOB_MESSAGES = DECODED_PROFILES_CTE + """,
d AS (SELECT *, CAST(('0x' || substr(md5(coalesce(name, 'null')), 1, 8)) AS BIGINT) % 10 AS digit
      FROM profile_rows WHERE j IS NOT NULL)
SELECT """ + message(("newname", "coalesce(name, 'null') || digit"), ("city", "'bj' || digit"),
                      ("age", "age"), ("score", "score")) + """ AS value
FROM d"""

TAGGED_ADULTS = DECODED_PROFILES_CTE + """
SELECT """ + message(("tagged", "coalesce(name, 'null') || '_new'"), ("age", "age")) + """ AS value
FROM profile_rows WHERE age >= 18"""

TAGGED_ADULTS_BY_SECOND = DECODED_PROFILES_CTE + """
SELECT date_trunc('second', ingest_ts) AS batch_start,
       """ + message(("tagged", "coalesce(name, 'null') || '_new'"), ("age", "age")) + """ AS value
FROM profile_rows WHERE age >= 18"""

USER_TOTALS = ACTIVITY_CTE + """
SELECT "user", sum(amount) AS total, count(*) FILTER (WHERE paid) AS paid_n
FROM activity_rows GROUP BY "user" """

ACTIVITY_ITEM_MESSAGES = ACTIVITY_CTE + f""",
items AS (SELECT "user", order_no, day, unnest(json_extract(j, '$.items[*]')) AS it
          FROM activity_rows WHERE {_t('j', '$.items')} = 'ARRAY')
SELECT """ + message(("user", '"user"'), ("order_no", "order_no"),
                      ("sku", f"CASE WHEN json_type(it) = 'OBJECT' THEN {text_rule('it', '$.sku')} END"),
                      ("day", "strftime(day, '%Y-%m-%d')")) + """ AS value
FROM items"""

# A float is written by its shortest decimal form, as the engine writes it.
SCALAR_MESSAGES = ACTIVITY_CTE + """
SELECT """ + message(("user", '"user"'), ("qty", "qty"), ("amount", "amount"),
                      ("ratio", "TRY_CAST(CAST(ratio AS VARCHAR) AS DOUBLE)"), ("paid", "paid"),
                      ("order_no", "order_no")) + """ AS value FROM activity_rows"""

DAY_MESSAGES = ACTIVITY_CTE + """
SELECT """ + message(("user", '"user"'), ("day", "strftime(day, '%Y-%m-%d')")) + """ AS value FROM activity_rows"""

LIST_MESSAGES = ACTIVITY_CTE + """
SELECT """ + message(("codes", "codes"), ("tags", "tags")) + """ AS value FROM activity_rows"""

NAME_ONLY_MESSAGES = DECODED_PROFILES_CTE + """
SELECT """ + message(("name", "name")) + """ AS value FROM profile_rows"""

COLLECTION_DERIVATIONS = "WITH " + _RECORDS.format(name="a", table="activity_messages") + f"""
SELECT kafka_partition, msg_offset,
       CAST(len(codes) AS INTEGER) AS n_codes, list_max(codes) AS max_code,
       list_sort(list_distinct(list_filter(tags, lambda x: x IS NOT NULL))) AS tag_set,
       CASE WHEN {_t('j', '$.attrs')} = 'OBJECT' AND len(json_keys(j, '$.attrs')) > 0
            THEN list_sort(json_keys(j, '$.attrs')) END AS attr_keys,
       CASE WHEN {_t('j', '$.counts')} = 'OBJECT' THEN {int_rule('j', '$.counts.views')} END AS views,
       CASE WHEN {_t('j', '$.items')} = 'ARRAY' AND {_t('j', '$.items[0]')} = 'OBJECT'
            THEN {text_rule('j', '$.items[0].sku')} END AS first_sku,
       CASE WHEN json_valid(value) THEN json_extract_string(value, '$.extra.b.c') END AS extra_c
FROM (SELECT *, {int_list_rule('j', '$.codes')} AS codes, {text_list_rule('j', '$.tags')} AS tags FROM a_obj)"""

# Java-style form encoding from DuckDB's url_encode: space as +, * kept, ~ encoded.
_FORM = "replace(replace(replace(url_encode({x}), '%20', '+'), '%2A', '*'), '~', '%7E')"


def _form_pairs(m: str) -> str:
    k = _FORM.format(x="e.key")
    v = _FORM.format(x="coalesce(e.value, 'null')")
    return f"array_to_string(list_transform(map_entries({m}), lambda e: {k} || '=' || {v}), '&')"


REQUESTS_CTE = f"""
WITH q AS (
  SELECT *, upper(method) AS m, lower(body_kind) AS kind, coalesce(cardinality(params) > 0, false) AS has_params,
         {_form_pairs('params')} AS form,
         regexp_extract(url, '^([^?#]*)', 1) AS base, regexp_extract(url, '(#.*)$', 1) AS fragment,
         lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)) AS host,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS raw_path
  FROM http_requests),
r AS (
  SELECT *, CASE WHEN m = 'GET' AND has_params THEN base || '?' || form || fragment ELSE url END AS request_url,
         CASE WHEN m = 'POST' AND kind = 'form' THEN CASE WHEN has_params THEN form ELSE '' END
              WHEN m = 'POST' AND kind = 'json' THEN body END AS request_body,
         CASE WHEN m = 'POST' AND kind = 'form' THEN 'application/x-www-form-urlencoded'
              WHEN m = 'POST' AND kind = 'json' THEN 'application/json' END AS content_type,
         CASE WHEN raw_path = '' THEN '/' ELSE raw_path END AS path
  FROM q),
a AS (
  SELECT r.*, e.status AS ep_status, e.reply, e.io_error, e.endpoint_id
  FROM r LEFT JOIN endpoints e ON upper(e.method) = r.m AND lower(e.host) = r.host AND e.path = r.path),
answered AS (
  SELECT *, CASE WHEN endpoint_id IS NOT NULL AND NOT io_error THEN ep_status END AS status,
         CASE WHEN endpoint_id IS NOT NULL AND NOT io_error THEN coalesce(reply, '') ELSE '' END AS response
  FROM a)"""

BUILT_REQUESTS = REQUESTS_CTE + """
SELECT req_id, m AS method, request_url, request_body, content_type,
       map_from_entries(list_transform(map_entries(headers), lambda e: {'key': e.key, 'value': coalesce(e.value, 'null')})) AS sent_headers
FROM answered"""

GET_ANSWERS = REQUESTS_CTE + "\nSELECT req_id, request_url, status, response FROM answered WHERE m = 'GET'"

FORM_POST_ANSWERS = REQUESTS_CTE + """
SELECT req_id, request_body, status, response FROM answered WHERE m = 'POST' AND kind IN ('form', 'none')"""

JSON_POST_ANSWERS = REQUESTS_CTE + "\nSELECT req_id, status, response FROM answered WHERE m = 'POST' AND kind = 'json'"

SLIDING_TEN_MINUTE_WINDOWS = DECODED_PROFILES_CTE + """,
b AS (SELECT name, CAST(floor(epoch_us(msg_ts) / 300000000) AS BIGINT) AS s FROM profile_rows WHERE msg_ts IS NOT NULL),
w AS (SELECT name, s AS ws FROM b UNION ALL SELECT name, s - 1 FROM b)
SELECT make_timestamp(ws * 300000000) AS window_start, make_timestamp(ws * 300000000 + 600000000) AS window_end,
       count(*) AS n, count(DISTINCT name) AS names
FROM w GROUP BY ws"""

ENDPOINT_HEALTH = REQUESTS_CTE + """
SELECT m AS method, host, path, count(*) AS requests, count(status) AS answered,
       count(*) FILTER (WHERE status >= 400) AS error_status,
       count(*) FILTER (WHERE coalesce(io_error, false)) AS io_errors,
       count(*) FILTER (WHERE endpoint_id IS NULL) AS unrouted
FROM answered GROUP BY ALL"""

TOP_LEVEL_KEYS = """
SELECT key, key IN ('name', 'age', 'score') AS declared, count(*) AS messages
FROM (SELECT unnest(json_keys(value::JSON)) AS key
      FROM (SELECT DISTINCT * FROM inbound_messages)
      WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT')
GROUP BY key"""

ACTIVITY_PROFILE_PAIRS = BOTH_CTE + """
SELECT a.kafka_partition AS activity_partition, a.msg_offset AS activity_offset, p.kafka_partition AS profile_partition,
       p.msg_offset AS profile_offset, a."user", p.age
FROM activity_rows a JOIN profile_rows p
  ON p.name = a."user" AND p.ingest_ts BETWEEN a.ingest_ts - INTERVAL 60 SECOND AND a.ingest_ts"""

RECENT_AGE_RANGES = DECODED_PROFILES_CTE + """
SELECT kafka_partition, msg_offset, name, min(age) OVER w AS min_age, max(age) OVER w AS max_age, count(*) OVER w AS messages
FROM profile_rows
WINDOW w AS (PARTITION BY name ORDER BY ingest_ts RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW)"""

CHANNEL_SPEND = ACTIVITY_CTE + """
SELECT u."user", c.channel, sum(a.amount) AS spend
FROM (SELECT DISTINCT "user" FROM activity_rows) u CROSS JOIN (SELECT DISTINCT channel FROM activity_rows) c
LEFT JOIN activity_rows a ON a."user" IS NOT DISTINCT FROM u."user" AND a.channel IS NOT DISTINCT FROM c.channel
GROUP BY u."user", c.channel"""

ITEM_COUNTS = ACTIVITY_CTE + f""",
items AS (SELECT order_no, day, unnest(json_extract(j, '$.items[*]')) AS it
          FROM activity_rows WHERE {_t('j', '$.items')} = 'ARRAY'),
sold AS (SELECT order_no, day, CASE WHEN json_type(it) = 'OBJECT' THEN {text_rule('it', '$.sku')} END AS sku FROM items)
SELECT sku, day, count(*) AS items, count(DISTINCT order_no) AS orders FROM sold GROUP BY sku, day"""

CAPTURE_DIFFERENCES = DECODED_PROFILES_CTE + f""",
first_delivery AS (
  SELECT arg_min(value, (segment_no, delivery_id)) FILTER (WHERE true) AS v, arg_min(value IS NULL, (segment_no, delivery_id)) AS no_value
  FROM replay_deliveries GROUP BY topic, kafka_partition, msg_offset),
history AS (
  SELECT CASE WHEN NOT no_value AND json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS j FROM first_delivery),
sides AS (
  SELECT name, age, score, 1 AS live, 0 AS history FROM profile_rows
  UNION ALL
  SELECT {text_rule('j', '$.name')}, {int_rule('j', '$.age')}, {int_list_rule('j', '$.score')}, 0, 1 FROM history)
SELECT name, age, score, sum(live) AS live_n, sum(history) AS history_n FROM sides
GROUP BY name, age, score HAVING sum(live) <> sum(history)"""

RESUMED_MESSAGES = DECODED_PROFILES_CTE + """,
c AS (
  SELECT kafka_partition, arg_max(committed_offset, (committed_at, committed_offset)) AS resume_offset
  FROM consumer_offsets WHERE group_id = 'profile-enricher' AND topic = 'profile-updates' GROUP BY ALL),
d AS (SELECT p.*, CAST(('0x' || substr(md5(coalesce(name, 'null')), 1, 8)) AS BIGINT) % 10 AS digit
      FROM profile_rows p JOIN c ON c.kafka_partition = p.kafka_partition AND p.msg_offset >= c.resume_offset
      WHERE j IS NOT NULL)
SELECT kafka_partition, msg_offset, """ + message(("newname", "coalesce(name, 'null') || digit"), ("city", "'bj' || digit"),
                                                  ("age", "age"), ("score", "score")) + """ AS value
FROM d"""

# Job name -> reference statement.
REFERENCE_SQL: dict[str, str] = {
    "message_value": RECORD_VALUES,
    "json_decode": DECODED_PROFILES,
    "decode_scalars": ACTIVITY_SCALARS,
    "decode_null": ACTIVITY_NULL_FIELD,
    "decode_date": ACTIVITY_DAYS,
    "decode_arrays": ACTIVITY_LISTS,
    "decode_required": STRICT_REJECTIONS,
    "json_encode": SCALAR_MESSAGES,
    "encode_null": NAME_ONLY_MESSAGES,
    "encode_date": DAY_MESSAGES,
    "encode_arrays": LIST_MESSAGES,
    "sql_transform": PROFILE_VIEW,
    "json_tuple_expand": TOP_LEVEL_TEXT,
    "udf_suffix": SUFFIXED_NAMES,
    "udf_multi_arg": JOINED_ARGUMENTS,
    "http_request_build": BUILT_REQUESTS,
    "http_get_enrich": GET_ANSWERS,
    "http_post_form_enrich": FORM_POST_ANSWERS,
    "http_post_json_enrich": JSON_POST_ANSWERS,
    "profile_upsert": LATEST_PROFILES,
    "profile_activity_join": USER_ACTIVITY_WITH_AGE,
    "sql_window": NAME_SEQUENCES,
    "sql_time_bucket": TEN_MINUTE_BUCKETS,
    "sql_sort_limit": TOP_NAMES,
    "sql_set_ops": USER_NAME_SETS,
    "sql_subquery": ABOVE_NAME_AVERAGE,
    "sql_scalar_functions": DERIVED_PROFILE_FIELDS,
    "sql_collection_functions": COLLECTION_DERIVATIONS,
    "sql_project_filter": WORKING_AGE_PROFILES,
    "sql_explode": SCORE_ELEMENTS,
    "sql_equi_join": PROFILE_MESSAGES_PER_USER,
    "sql_semi_anti_join": USERS_WITH_PROFILES,
    "sql_theta_join": RECENT_PROFILE_MESSAGES,
    "sql_aggregate": NAME_AGGREGATES,
    "sql_distinct": DISTINCT_COUNTS,
    "sql_grouping_sets": SPEND_ROLLUP,
    "default_job_batch": DEFAULT_JOB_MESSAGES,
    "profile_tag_job": TAGGED_ADULTS,
    "activity_items_job": ACTIVITY_ITEM_MESSAGES,
    "activity_user_totals_job": USER_TOTALS,
    "bad_message_quarantine": UNUSABLE_MESSAGES,
    "sql_sliding_buckets": SLIDING_TEN_MINUTE_WINDOWS,
    "endpoint_health": ENDPOINT_HEALTH,
    "undeclared_keys": TOP_LEVEL_KEYS,
    "activity_profile_pairs": ACTIVITY_PROFILE_PAIRS,
    "profile_recent_ages": RECENT_AGE_RANGES,
    "user_channel_spend": CHANNEL_SPEND,
    "item_count_chain_job": ITEM_COUNTS,
    "capture_reconciliation_job": CAPTURE_DIFFERENCES,
}
