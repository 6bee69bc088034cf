"""Session function registry for jobs.

Every job first gets the built-in ``myudf`` (its text argument followed by
``_new``; null reads as ``null``), then each entry of its function list, in
order.  A listed entry with the name of an earlier function, case aside,
replaces it, including the built-in.  Registration happens once per session,
before a stream starts, never per batch.

``myudf`` is a SQL function, so it stays inside generated JVM code.  Listed
entries name a Python implementation by import path (``module.attr``); the
short prefix ``udfs.`` resolves to ``msgsql.functions.udfs``.  It may be a
pandas function (its arguments are annotated ``pd.Series``) or an ordinary one
that takes one value per argument.  A path that is no Python module names a
compiled class on Spark's class path.
"""

from __future__ import annotations

import importlib
import importlib.util
import typing
from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from msgsql.spec import FunctionEntry

BUILTIN_SUFFIX_NAME = "myudf"
# The built-in suffix function, as a temporary SQL function.
BUILTIN_SUFFIX_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION myudf(s STRING) RETURNS STRING "
    "RETURN concat(coalesce(s, 'null'), '_new')"
)

_SHORT_PREFIX = "udfs."


def resolve(main_class: str) -> Callable:
    """Import the implementation an entry names."""
    path = main_class
    if path.startswith(_SHORT_PREFIX):
        path = "msgsql.functions.udfs." + path[len(_SHORT_PREFIX):]
    module, _, attr = path.rpartition(".")
    if not module:
        raise ImportError(f"function implementation {main_class!r} is not a module path")
    return getattr(importlib.import_module(module), attr)


def _as_udf(fn: Callable, entry: FunctionEntry):
    """The function as Spark runs it, with the declared return type."""
    if hasattr(fn, "evalType"):
        return fn
    if pd.Series in typing.get_type_hints(fn).values():
        return F.pandas_udf(fn, entry.return_type)
    return F.udf(fn, entry.return_type, useArrow=True)


def is_compiled(main_class: str) -> bool:
    """Whether an entry names a compiled class: its first part is no Python package."""
    return not main_class.startswith(_SHORT_PREFIX) and importlib.util.find_spec(main_class.split(".")[0]) is None


def register_builtins(spark: SparkSession) -> None:
    # A previous job may have replaced the built-in with a listed function.
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {BUILTIN_SUFFIX_NAME}")
    spark.sql(BUILTIN_SUFFIX_SQL)


def register_functions(spark: SparkSession, entries: list[FunctionEntry],
                       overrides: dict[str, Callable] | None = None) -> list[dict]:
    """Register the built-in and the listed functions; return the registry.

    ``overrides`` maps a lower-case function name to an implementation used in
    place of the one the entry names (for example the deterministic digit
    function in reproducible runs).  Each returned item has ``func_name``,
    ``arity``, ``return_type`` and ``origin`` (``builtin`` or ``list``).
    """
    overrides = overrides or {}
    register_builtins(spark)
    registry: dict[str, dict] = {
        BUILTIN_SUFFIX_NAME: {"func_name": BUILTIN_SUFFIX_NAME, "arity": 1,
                              "return_type": "string", "origin": "builtin"}
    }
    for e in entries:
        name = e.func_name.lower()
        if name not in overrides and is_compiled(e.main_class):
            spark.udf.registerJavaFunction(name, e.main_class, e.return_type)
        else:
            spark.udf.register(name, _as_udf(overrides.get(name) or resolve(e.main_class), e))
        registry[name] = {"func_name": name, "arity": e.arity, "return_type": e.return_type, "origin": "list"}
    return list(registry.values())


def function_registry(entries: list[FunctionEntry]) -> list[dict]:
    """The registry ``register_functions`` would build, without a session."""
    registry: dict[str, dict] = {
        BUILTIN_SUFFIX_NAME: {"func_name": BUILTIN_SUFFIX_NAME, "arity": 1,
                              "return_type": "string", "origin": "builtin"}
    }
    for e in entries:
        name = e.func_name.lower()
        registry[name] = {"func_name": name, "arity": e.arity, "return_type": e.return_type, "origin": "list"}
    return list(registry.values())
