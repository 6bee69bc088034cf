"""Typed rows to JSON messages.

``project_sink`` keeps the result columns a sink schema names, in its order and
cast to its types; ``encode`` writes each such row as one compact JSON object.
A null value omits its key, a ``null``-typed field never appears, dates are
written as ``yyyy-MM-dd``, maps as objects and ``object`` values as the JSON
they hold.  Both run as JVM expressions (``to_json`` over a struct).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsql.spec import TYPE_TOKENS, SpecError, parse_schema


def _schema(schema) -> list[tuple[str, str]]:
    return schema if isinstance(schema, list) else parse_schema(schema)


def check_sink_columns(df: DataFrame, schema) -> None:
    """Fail before anything is written when a declared sink column is absent."""
    present = {c.lower() for c in df.columns}
    missing = [n for n, t in _schema(schema) if t != "null" and n.lower() not in present]
    if missing:
        raise SpecError(f"result has no column for sink field(s): {', '.join(missing)}")


def project_sink(df: DataFrame, schema, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the sink schema's columns, in its order, cast to its types.

    ``keep`` names extra columns (such as a batch key) carried in front.
    """
    fields = _schema(schema)
    check_sink_columns(df, fields)
    cols = [F.col(k) for k in keep]
    for name, tok in fields:
        if tok == "null":
            cols.append(F.lit(None).cast("void").alias(name))
            continue
        target = TYPE_TOKENS[tok]
        c = F.col(f"`{name}`")
        if df.schema[name].dataType == target:
            cols.append(c.alias(name))
        else:
            cols.append(c.try_cast(target).alias(name))
    return df.select(*cols)


def encode_column(schema, date_format: str = "iso"):
    """The ``to_json`` expression of a projected row (see ``project_sink``)."""
    fields = [(n, t) for n, t in _schema(schema) if t != "null"]
    parts = []
    for name, tok in fields:
        c = F.col(f"`{name}`")
        if tok == "date" and date_format == "epoch_millis":
            c = F.unix_millis(F.to_timestamp(c))
        parts.append(c.alias(name))
    if not parts:
        return F.lit("{}")
    return F.to_json(F.struct(*parts))


def encode(df: DataFrame, schema, date_format: str = "iso", keep: tuple[str, ...] = ()) -> DataFrame:
    """Project to the sink schema and write each row as one JSON message ``value``.

    ``keep`` names columns (such as a batch key) carried beside ``value``.
    """
    projected = project_sink(df, schema, keep)
    return projected.select(*[F.col(k) for k in keep], encode_column(schema, date_format).alias("value"))
