"""What captured messages hold: the paths of untyped JSON, and messages that two captures hold unequally often."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsql.operators.decode import decode, with_message_kind
from msgsql.plans.messages import PROFILE_SCHEMA, profiles, records
from msgsql.plans.streams import replay_across_files
from msgsql.sources.tables import ACTIVITY

# Different paths a task counts before it passes them on. Bounds its memory where keys are data.
HELD_PATHS = 100_000


class _Decimal(str):
    """A number written with a fraction or an exponent."""


class _Integer(str):
    """Any other number, of any length."""


def json_paths(message: str) -> set[tuple[str, str]]:
    """Every path of a JSON text with the type found there, at any depth."""
    found, left = set(), [("$", json.loads(message, parse_float=_Decimal, parse_int=_Integer))]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            kind = "object"
            left += [("{}['{}']".format(path, k.replace("\\", "\\\\").replace("'", "\\'")), v) for k, v in value.items()]
        elif isinstance(value, list):
            kind = "array"
            left += [(f"{path}[*]", v) for v in value]
        else:
            kinds = {_Decimal: "decimal", _Integer: "integer", str: "string", bool: "boolean", type(None): "null"}
            kind = kinds[type(value)]
        found.add((path, kind))
    return found


def path_counts(messages: DataFrame) -> DataFrame:
    """``path``, ``json_type`` and the number of ``messages`` of a column of JSON texts that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for message in batch.column(0).to_pylist():
                held.update(json_paths(message))
                if len(held) > HELD_PATHS:
                    yield rows(held)
                    held.clear()
        yield rows(held)

    def rows(held: Counter) -> pa.RecordBatch:
        # Keys may hold halves of surrogate pairs, which are no text.
        paths = [pa.array([x[i].encode("utf-8", "replace") for x in held], pa.binary()).cast(pa.string()) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([*paths, pa.array(list(held.values()), pa.int64())], ["path", "json_type", "messages"])

    found = messages.mapInArrow(count, "path string, json_type string, messages bigint")
    return found.groupBy("path", "json_type").agg(F.sum("messages").alias("messages"))


def activity_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every path in the activity topic's objects with its JSON types, to declare a source schema by.

    A path is ``$`` for the message, ``['key']`` for a key and ``[*]`` for any
    element of a list.  A message counts once per path and type.
    """
    kinds = with_message_kind(records(spark, folder, ACTIVITY))
    return path_counts(kinds.filter(F.col("message_kind") == "object").select("value"))


def capture_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded profiles that the live capture and the replayed history hold unequally often.

    Both sides are counted in one aggregate that Spark combines before the
    shuffle, so no message has to meet its copies on the other side.
    """
    live = profiles(spark, folder, keep=())
    history = decode(replay_across_files(spark, folder), PROFILE_SCHEMA)
    sides = live.select("*", F.lit(1).alias("live"), F.lit(0).alias("history")).unionByName(
        history.select("*", F.lit(0).alias("live"), F.lit(1).alias("history")))
    counts = sides.groupBy("name", "age", "score").agg(F.sum("live").alias("live_n"), F.sum("history").alias("history_n"))
    return counts.filter("live_n <> history_n")
