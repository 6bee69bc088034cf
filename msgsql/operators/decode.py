"""JSON messages to typed rows.

``decode`` turns a column of message text into one typed column per declared
field.  The text is parsed exactly once per row by ``from_json`` into a struct
whose text fields are ``string`` (nested values come back as their compact JSON
text, key order kept) and whose other fields are ``variant`` (the exact JSON
type is kept for the coercion rules in ``coerce``).  Keys match exactly and
case-sensitively; undeclared keys are skipped by the parser.

Two modes:

* ``permissive``: a value that is null, empty, malformed or not a JSON object
  gives nulls in every field; a field that does not convert is null.
* ``strict``: such a record is rejected, and so is a record whose declared
  field is missing, JSON null or does not convert.  Rejection fails the job
  (``decode``) or is reported (``rejections``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msgsql.operators import coerce
from msgsql.spec import parse_schema

PARSED = "__msg"
VALUES = "__values"

# Follows the message in the text that is parsed. A parser stops at the end of a
# list, so only a list that ends with this mark shows that the message is one
# whole value with nothing after it.
END = "~end~"

# Reasons a message cannot become a row at all.
NULL_VALUE = "null_value"
EMPTY = "empty"
MALFORMED_TEXT = "malformed"
NOT_OBJECT = "not_object"


def _schema(schema) -> list[tuple[str, str]]:
    return schema if isinstance(schema, list) else parse_schema(schema)


def parse_struct(schema) -> T.StructType:
    """The struct ``from_json`` reads: text fields as string, others as variant."""
    fields = []
    for name, tok in _schema(schema):
        if tok == "null":
            continue
        dt = T.StringType() if tok == "string" else T.VariantType()
        fields.append(T.StructField(name, dt, True))
    fields.append(T.StructField(END, T.StringType(), True))
    return T.StructType(fields)


def parse_values(value: Column | str, schema) -> Column:
    """The message text and the end mark as a list of structs (``parse_struct``), in one parse."""
    value = value if isinstance(value, Column) else F.col(value)
    return F.from_json(
        F.concat(F.lit("["), value, F.lit(f',{{"{END}":"1"}}]')),
        T.ArrayType(parse_struct(schema)),
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )


def one_object(values: Column) -> Column:
    """The message's struct; null unless the message is exactly one JSON object."""
    return F.when((F.size(values) == 2) & (values[1][END] == "1"), values[0])


def one_value(value: Column) -> Column:
    """Whether the text is exactly one JSON value."""
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{END}"]'))), "$", "array<string>")
    return F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == END), F.lit(False))


def message_kind(value: Column, parsed: Column) -> Column:
    """``object`` for a JSON object, else why the message cannot become a row.

    The single parse flags both malformed text and valid JSON that is not an
    object; only those rare rows are parsed again to tell them apart.
    """
    return (
        F.when(parsed.isNotNull(), F.lit("object"))
        .when(value.isNull(), F.lit(NULL_VALUE))
        .when(value.rlike(r"^\s*$"), F.lit(EMPTY))
        .when(one_value(value), F.lit(NOT_OBJECT))
        .otherwise(F.lit(MALFORMED_TEXT))
    )


def field_value(parsed: Column, name: str, token: str, kind: Column | None = None) -> Column:
    """Typed value of one declared field from the parsed struct.

    ``kind`` is the field's JSON kind when it was computed beforehand.
    """
    if token == "null":
        return F.lit(None).cast("void")
    raw = parsed[name]
    if token == "string":
        return raw
    if kind is not None and token in coerce.SCALAR_TOKENS:
        return coerce.RULES[token](raw, kind)
    return coerce.RULES[token](raw)


def _with_kinds(parsed: DataFrame, fields: list[tuple[str, str]]) -> tuple[DataFrame, dict[str, Column]]:
    """Add each scalar field's JSON kind as a column of its own.

    The rules consult the kind several times; as a column it is computed once
    per row, and the generated code stays small.
    """
    p = F.col(PARSED)
    kinds = {n: f"__kind_{i}" for i, (n, t) in enumerate(fields) if t in coerce.SCALAR_TOKENS}
    if not kinds:
        return parsed, {}
    out = parsed.select("*", *[coerce.json_kind(p[n]).alias(c) for n, c in kinds.items()])
    return out, {n: F.col(c) for n, c in kinds.items()}


def field_fails(parsed: Column, name: str, token: str, typed: Column) -> Column:
    """True when a required field is missing, JSON null or does not convert."""
    if token == "null":
        return F.lit(False)
    if token == "string":
        return parsed[name].isNull()
    return parsed[name].isNull() | typed.isNull()


def _parsed_frame(df: DataFrame, schema, value_col: str) -> DataFrame:
    # The parse is bound to a row by a generator, so that later filters and
    # projections reference its result instead of copying the parse into each
    # expression that uses a field.
    bound = df.select("*", F.inline(F.array(F.struct(parse_values(value_col, schema).alias(VALUES)))))
    # Spark takes fields chosen from a parsed message for many times smaller than
    # they are, and so would broadcast decoded tables of hundreds of MB in joins.
    return bound.withColumn(PARSED, one_object(F.col(VALUES))).drop(VALUES).hint("merge")


def decode(df: DataFrame, schema, mode: str = "permissive", value_col: str = "value",
           keep: list[str] | tuple[str, ...] = (), with_kind: bool = False, flag_rejected: bool = False) -> DataFrame:
    """Decode message text into the declared typed columns.

    ``schema`` is the schema setting (JSON text, dict or parsed pairs).  ``keep``
    names input columns carried along in front of the decoded fields.  In
    ``strict`` mode the job fails on the first rejected record.  ``with_kind``
    adds ``message_kind`` (``object``, or why the message is unusable) from the
    same parse.  ``flag_rejected`` adds ``rejected``, whether strict mode would
    reject the record, instead of failing.
    """
    fields = _schema(schema)
    mode = (mode or "strict").lower()
    if mode not in ("strict", "permissive"):
        raise ValueError(f"unknown decode mode {mode!r}")
    parsed, kinds = _with_kinds(_parsed_frame(df, fields, value_col), fields)
    p = F.col(PARSED)
    typed = {n: field_value(p, n, t, kinds.get(n)) for n, t in fields}
    for n, t in fields:
        if t in coerce.TEXT_TOKENS:
            typed[n] = coerce.text_as_written(F.col(value_col), n, t, p[n], typed[n])
    extra = []
    if with_kind:
        extra.append(message_kind(F.col(value_col), p).alias("message_kind"))
    if mode == "strict" or flag_rejected:
        bad = message_kind(F.col(value_col), p) != "object"
        for n, t in fields:
            bad = bad | field_fails(p, n, t, typed[n])
        extra.append(bad.alias("__rejected"))
    out = parsed.select(*[F.col(k) for k in keep], F.col(value_col).alias("__value"),
                        *[typed[n].alias(n) for n, _ in fields], *extra)
    if mode == "strict" and not flag_rejected:
        message = F.concat(F.lit("strict decoding rejected a message: "), F.coalesce(F.col("__value"), F.lit("null")))
        out = out.filter(F.when(F.col("__rejected"), F.raise_error(message)).otherwise(F.lit(True)))
    cols = [F.col(k) for k in keep] + [F.col(f"`{n}`") for n, _ in fields]
    if with_kind:
        cols.append(F.col("message_kind"))
    if flag_rejected:
        cols.append(F.col("__rejected").alias("rejected"))
    return out.select(*cols)


def rejections(df: DataFrame, schema, value_col: str = "value",
               keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Every record strict decoding rejects, with the reason.

    Columns: ``keep``, ``bad_message`` (the value cannot become a row at all),
    ``reason`` (why, for bad messages) and ``failed_fields`` (declared fields
    that fail, in declaration order; empty for bad messages).
    """
    fields = _schema(schema)
    parsed = _parsed_frame(df, fields, value_col)
    p = F.col(PARSED)
    kind = message_kind(F.col(value_col), p)
    failed = F.filter(
        F.array(*[F.when(field_fails(p, n, t, field_value(p, n, t)), F.lit(n)) for n, t in fields]),
        lambda x: x.isNotNull(),
    )
    out = parsed.select(*[F.col(k) for k in keep], kind.alias("__kind"), failed.alias("__failed"))
    out = out.select(
        *[F.col(k) for k in keep],
        (F.col("__kind") != "object").alias("bad_message"),
        F.when(F.col("__kind") != "object", F.col("__kind")).alias("reason"),
        F.when(F.col("__kind") != "object", F.array().cast("array<string>"))
        .otherwise(F.col("__failed")).alias("failed_fields"),
    )
    return out.filter(F.col("bad_message") | (F.size("failed_fields") > 0))


def with_message_kind(df: DataFrame, value_col: str = "value", schema=None) -> DataFrame:
    """Add ``message_kind``: ``object`` or the reason the value is unusable."""
    fields = _schema(schema) if schema is not None else [("__none", "null")]
    parsed = _parsed_frame(df, fields, value_col)
    return parsed.withColumn("message_kind", message_kind(F.col(value_col), F.col(PARSED))).drop(PARSED)
