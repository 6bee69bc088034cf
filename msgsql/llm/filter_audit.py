"""How text filters interact: what each removes in every order they may run in.

A document's mask says which filters it fails. Each mask stands for one wide integer with a 64-bit field for every step
of every order, set where that step removes the document. Adding up the integers of a part's documents counts all steps
of all orders at once, and the sum is read back as an array of counters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsql.llm.blocks import text_blocks
from msgsql.session import shared_dir
from msgsql.sources.tables import read_table

#: In the order of a mask's bits: few words, few different words, many capitals, special characters, repeated text.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SPECIAL = b"#$%&*|"

_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that begin no code point
_REPEATED = 1 << FILTERS.index("E")

COUNTS = "part string, mask int, good boolean, toxic boolean, documents long"
OUTCOMES = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
            "good_lost long, toxic_lost long, shapley long")


def failed_alone(text: bytes) -> int:
    """Mask of the filters that a text fails by itself, whatever the other documents."""
    words = text.split()
    points = len(text.translate(None, _CONTINUATION))
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * (len(text) - len(text.translate(None, _CAPITALS))) > MOST_CAPITALS_PERCENT * points,
        len(text.translate(None, SPECIAL)) < len(text),
    )
    return sum(fail << i for i, fail in enumerate(fails))


def measured(docs: DataFrame, key: str, part: str, text: str) -> DataFrame:
    """``key``, ``part``, ``mask`` (without repeated texts) and ``digest`` of every row's whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], batch.column(1)[rows], pa.array(map(failed_alone, texts), pa.int32()),
                     pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], ["key", "part", "mask", "digest"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))
    return rows.mapInArrow(measure, f"key {rows.schema['key'].dataType.simpleString()}, part string, mask int, digest binary")


def mask_counts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", part: str = "source", text: str = "text") -> DataFrame:
    """Documents per ``part``, ``mask`` of all failed filters, and label (``good``, ``toxic``).

    A text is repeated if a smaller key has the same one; null keys count as the largest. Of rows that repeat both text
    and key, one counts as the first. Null texts equal empty ones, and a null part is the empty string. ``labels`` has
    ``key``, ``good`` and ``toxic``; documents without a label are neither, and of several labels any true one counts.
    """
    shared_dir(docs.sparkSession)
    known = labels.groupBy(F.col(key).alias("key")).agg(*(F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("good", "toxic")))
    rows = measured(docs, key, part, text).join(known, "key", "left").select(
        "key", "digest", "part", F.col("mask").bitwiseOR(F.lit(_REPEATED)).alias("mask"), *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))).checkpoint()
    # Every document counts as a repeat; then the first of each text is counted anew without that bit. So a text with any
    # number of copies sends one row per task.
    what = ["part", "mask", "good", "toxic"]
    firsts = rows.groupBy("digest").agg(F.min(F.struct(F.col("key").isNull().alias("none"), "key", *what)).alias("first")).select("first.*")
    again = firsts.select("part", F.explode(F.array(F.struct("mask", F.lit(-1).alias("n")), F.struct((F.col("mask") - _REPEATED).alias("mask"), F.lit(1).alias("n")))).alias("x"), "good", "toxic")
    both = rows.select(*what, F.lit(1).alias("n")).union(again.select("part", "x.mask", "good", "toxic", "x.n"))
    return both.groupBy(*what).agg(F.sum("n").alias("documents")).where("documents > 0")


def wide_counters(filters: str) -> tuple[list[str], list[int]]:
    """All orders of the filters, and for each mask the integer with a field for every step of every order.

    A field is 1 where that step removes the document. The last field counts the document itself.
    """
    orders = ["".join(o) for o in permutations(filters)]
    wide = []
    for mask in range(1 << len(filters)):
        fields = np.zeros(len(orders) * len(filters) + 1, "<u8")
        fields[-1] = 1
        for i, order in enumerate(orders):
            step = next((s for s, f in enumerate(order) if mask >> filters.index(f) & 1), None)
            if step is not None:
                fields[i * len(filters) + step] = 1
        wide.append(int.from_bytes(fields.tobytes(), "little"))
    return orders, wide


def interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every step removes in every order of the filters, per part; for columns see ``OUTCOMES``.

    ``counts`` is as ``mask_counts`` returns it. A part's counters hold up to 2**63 documents, more than a long counts.
    ``redundant`` documents fail the step's filter but went earlier, ``unique_fails`` fail no other, and ``shapley`` is
    what the step's filter removes over all orders.
    """
    orders, wide = wide_counters(filters)
    steps = len(filters)
    at = np.array([[filters.index(f) for f in order] for order in orders])

    def unpack(total: int) -> tuple[np.ndarray, int]:
        fields = np.frombuffer(total.to_bytes(8 * (len(orders) * steps + 1), "little"), "<u8").astype(np.int64)
        return fields[:-1].reshape(len(orders), steps), int(fields[-1])

    def count(part: pa.Table) -> pa.Table:
        every = good = toxic = 0
        for mask, is_good, is_toxic, documents in zip(*(part.column(c).to_pylist() for c in ("mask", "good", "toxic", "documents")), strict=True):
            added = wide[mask] * documents
            every, good, toxic = every + added, good + is_good * added, toxic + is_toxic * added
        (removed, documents), (good_lost, _), (toxic_lost, _) = map(unpack, (every, good, toxic))
        fails, alone, shapley = np.zeros((3, steps), np.int64)
        fails[at[:, 0]] = removed[:, 0]  # whoever runs first removes all that fail it
        alone[at[:, -1]] = removed[:, -1]  # and the last one those that fail no other
        np.add.at(shapley, at, removed)
        columns = (documents - removed.cumsum(1), removed, fails[at] - removed, alone[at], good_lost, toxic_lost, shapley[at])
        return pa.Table.from_arrays(
            [pa.array([part.column("part")[0].as_py()] * removed.size, pa.string()), pa.array(np.repeat(orders, steps).tolist(), pa.string()),
             pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(orders))), *(pa.array(c.ravel()) for c in columns)],
            ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])

    return counts.groupBy("part").applyInArrow(count, OUTCOMES)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Five filters over all documents, for every source and in all 120 orders."""
    labels = read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return interactions(mask_counts(read_table(spark, folder, "documents"), labels))
