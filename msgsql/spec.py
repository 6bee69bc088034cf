"""Job settings: field schemas, type tokens and function lists.

A job is declared with text settings: a source schema and a sink schema, each a
JSON object ``{field: type token}``, a JSON list of user functions, one SQL
statement over the view ``source`` and a few stream settings.  This module turns
that text into Spark types and reports what is wrong with it, so that a job is
checked once, before any stream starts.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import types as T

# The fifteen type tokens a schema may use, after lower-casing and removing
# white space, with the Spark type each one becomes.
TYPE_TOKENS: dict[str, T.DataType] = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "long": T.LongType(),
    "null": T.NullType(),
    "object": T.VariantType(),
    "date": T.DateType(),
    "array<int>": T.ArrayType(T.IntegerType()),
    "array<string>": T.ArrayType(T.StringType()),
    "map<string,string>": T.MapType(T.StringType(), T.StringType()),
    "map<string,int>": T.MapType(T.StringType(), T.IntegerType()),
    "map<string,object>": T.MapType(T.StringType(), T.VariantType()),
    "array<map<string,string>>": T.ArrayType(T.MapType(T.StringType(), T.StringType())),
}

# Return-type tokens a user function may declare; anything else means string.
RETURN_TOKENS: dict[str, str] = {
    "string": "string",
    "int": "int",
    "float": "float",
    "double": "double",
    "long": "bigint",
    "boolean": "boolean",
    "null": "void",
    "date": "date",
}

DECODE_MODES = ("strict", "permissive")


class SpecError(ValueError):
    """A job setting that cannot be used."""


def normalize_token(token: str) -> str:
    """Lower-case a type token and drop all white space inside it."""
    return "".join(str(token).lower().split())


def known_token(token: str) -> bool:
    return normalize_token(token) in TYPE_TOKENS


def token_type(token: str) -> T.DataType:
    """Spark type of a type token; an unknown token means string."""
    return TYPE_TOKENS.get(normalize_token(token), T.StringType())


def canonical_token(token: str) -> str:
    """The token as used internally: normalized, unknown tokens read as string."""
    t = normalize_token(token)
    return t if t in TYPE_TOKENS else "string"


def parse_schema(text: str | dict | list) -> list[tuple[str, str]]:
    """Parse a schema setting into ``[(field, canonical token), ...]``.

    Fields keep their declaration order.  Raises ``SpecError`` when the text is
    not a JSON object with at least one field.
    """
    if isinstance(text, list):
        pairs = [(str(k), canonical_token(v)) for k, v in text]
    else:
        obj = text
        if not isinstance(text, dict):
            try:
                obj = json.loads(text)
            except (TypeError, ValueError) as exc:
                raise SpecError(f"schema is not valid JSON: {text!r}") from exc
        if not isinstance(obj, dict):
            raise SpecError(f"schema is not a JSON object: {text!r}")
        pairs = [(str(k), canonical_token(v)) for k, v in obj.items()]
    if not pairs:
        raise SpecError("schema declares no field")
    return pairs


def return_type(token: str | None) -> str:
    """SQL type name of a declared function return type; unknown means string."""
    if token is None:
        return "string"
    return RETURN_TOKENS.get(str(token).strip().lower(), "string")


@dataclass(frozen=True)
class FunctionEntry:
    """One entry of a job's function list."""

    func_name: str
    main_class: str
    in_params: str
    declared_return: str | None
    position: int = 0

    @property
    def arity(self) -> int:
        return len(self.in_params.split(","))

    @property
    def return_type(self) -> str:
        return return_type(self.declared_return)


def parse_function_info(text: str | None) -> list[FunctionEntry]:
    """Parse a function list setting.

    Null, empty text and ``[]`` give no entries.  Raises ``SpecError`` unless the
    text is a JSON array of objects whose ``funcName``, ``mainClass``,
    ``inParams`` and ``returnType`` are all text.
    """
    if text is None or str(text).strip() == "":
        return []
    try:
        arr = json.loads(text)
    except ValueError as exc:
        raise SpecError(f"function list is not valid JSON: {text!r}") from exc
    if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
        raise SpecError("function list is not a JSON array of objects")
    out = []
    for i, e in enumerate(arr):
        keys = ("funcName", "mainClass", "inParams", "returnType")
        if not all(isinstance(e.get(k), str) for k in keys):
            raise SpecError(f"function entry {i} lacks one of {keys}")
        out.append(FunctionEntry(e["funcName"], e["mainClass"], e["inParams"], e["returnType"], i))
    return out


def parse_function_entries_loose(text: str | None) -> list[FunctionEntry]:
    """Every entry of a function list that is a JSON array of objects.

    Unlike ``parse_function_info`` this keeps entries with missing fields (their
    values become null or empty), which is what a return-type report needs.
    """
    if text is None or str(text).strip() == "":
        return []
    try:
        arr = json.loads(text)
    except ValueError:
        return []
    if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
        return []
    out = []
    for i, e in enumerate(arr):
        ret = e.get("returnType")
        out.append(FunctionEntry(
            str(e.get("funcName")) if e.get("funcName") is not None else None,
            str(e.get("mainClass", "")),
            str(e.get("inParams", "")),
            ret if isinstance(ret, str) else (None if ret is None else json.dumps(ret)),
            i,
        ))
    return out


@dataclass
class JobSpec:
    """A checked job: everything needed to run it as a batch or a stream."""

    name: str
    source_topic: str
    sink_topic: str | None
    group_id: str | None
    trigger_seconds: int
    source_schema: list[tuple[str, str]]
    sink_schema: list[tuple[str, str]]
    functions: list[FunctionEntry] = field(default_factory=list)
    sql: str = "select * from source"
    decode_mode: str = "strict"


def validate_spec_row(row: dict) -> list[str]:
    """Problem codes of one job settings row, sorted and without repeats."""
    problems: set[str] = set()
    for col, code in (("source_schema", "source_schema_json"), ("sink_schema", "sink_schema_json")):
        text = row.get(col)
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or not obj:
            problems.add(code)
            continue
        for tok in obj.values():
            if not isinstance(tok, str) or not known_token(tok):
                problems.add("unknown_token")
    try:
        parse_function_info(row.get("function_info"))
    except SpecError:
        problems.add("function_info_json")
    sink = row.get("sink_topic")
    if sink is None or sink == "":
        problems.add("empty_sink_topic")
    trig = row.get("trigger_seconds")
    if trig is None or trig < 1:
        problems.add("bad_trigger")
    mode = row.get("decode_mode")
    if mode is not None and str(mode).lower() not in DECODE_MODES:
        problems.add("bad_decode_mode")
    return sorted(problems)


def spec_from_row(row: dict) -> JobSpec:
    """Build a ``JobSpec`` from a settings row; raises ``SpecError`` if invalid."""
    problems = validate_spec_row(row)
    if problems:
        raise SpecError(f"job {row.get('job_name')!r} is invalid: {', '.join(problems)}")
    mode = row.get("decode_mode")
    return JobSpec(
        name=row["job_name"],
        source_topic=row["source_topic"],
        sink_topic=row["sink_topic"],
        group_id=row.get("group_id") or None,
        trigger_seconds=int(row["trigger_seconds"]),
        source_schema=parse_schema(row["source_schema"]),
        sink_schema=parse_schema(row["sink_schema"]),
        functions=parse_function_info(row.get("function_info")),
        sql=row["sql_text"],
        decode_mode=(mode or "strict").lower(),
    )
