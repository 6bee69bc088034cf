"""Near-duplicate embeddings by random-hyperplane hashing and exact cosine.

Which side of random planes a vector lies on gives it one code per hash table; vectors that share a code are compared
exactly. Longer codes keep the buckets of unlike vectors small as the table grows, and the number of hash tables follows
from the code length, so that the share of links found stays the same at every size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsql.llm.components import connected_components
from msgsql.session import shared_dir
from msgsql.sources.tables import read_table

SIMILARITY = 0.9
#: Share of pairs at the very threshold that may go unseen; of closer pairs it is far less.
MISSED = 0.001
#: Vectors that a bucket of unlike vectors holds on average.
BUCKET = 128
#: Larger buckets are compared in parts of this many vectors, two parts to a task's step.
PART = 512


def table_sizes(vectors: int, similarity: float, missed: float) -> tuple[int, int]:
    """Bits of a code and number of hash tables."""
    bits = min(30, max(4, math.ceil(math.log2(max(1, vectors) / BUCKET + 1))))
    same = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log1p(-same))


def units(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def codes(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], bits * tables))
    sides = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))


def compare(ids: np.ndarray, copies: np.ndarray, parts: np.ndarray, vectors: np.ndarray, code: np.ndarray, table: int,
            similarity: float) -> Iterator[tuple[int, int, int]]:
    """For each vector of a bucket (or of two parts of it): links found here first, and the smallest id they lead to."""
    close = vectors @ vectors.T >= similarity
    if parts.min() != parts.max():
        close &= parts[:, None] != parts
    i, j = np.nonzero(np.triu(close, 1))
    if not len(i):
        return
    new = np.ones(len(i), bool)
    for t in range(table):  # pairs that share an earlier table's code were counted there
        new &= code[i, t] != code[j, t]
    i, j = i[new], j[new]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    least = ids.copy()
    while True:
        low = least.copy()
        np.minimum.at(low, i, least[j])
        np.minimum.at(low, j, least[i])
        if (low == least).all():
            break
        least = low
    for k in np.flatnonzero(links):
        yield int(ids[k]), int(links[k]), int(least[k])


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", similarity: float = SIMILARITY) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two vectors are linked when their cosine, in double precision, is at least ``similarity``. Links form components,
    named by their smallest key, whose vector is kept. Vectors that are null, empty or zero, or that hold null or
    non-finite numbers, have no links; nor do vectors of different lengths. Equal vectors are compared once for all.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    # Vectors travel as they are stored; single-precision ones take half the room.
    stored_as = np.float32 if rows.schema[vector].dataType.simpleString() == "array<float>" else np.float64
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector"))).withColumn("name", F.sha2(F.to_json(F.struct("vector")), 256))
    distinct = rows.where("vector is not null").groupBy("name").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")).checkpoint()
    bits, tables = table_sizes(distinct.count(), similarity, MISSED)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(2)
            sizes = np.diff(found.offsets.to_numpy())
            flat = found.flatten().to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                x = flat[(np.cumsum(sizes) - sizes)[at][:, None] + np.arange(size)]
                code = codes(units(x), bits, tables)
                packed = [pa.array([r.tobytes() for r in part], pa.binary()) for part in (x.astype(stored_as), code.astype(np.int32))]
                ids, copies = (batch.column(c).take(pa.array(at)) for c in (0, 1))
                for t in range(tables):
                    yield pa.RecordBatch.from_arrays([ids, copies, pa.array(code[:, t] + (t << 30) + (int(size) << 44)), *packed], ["id", "copies", "bucket", "vector", "code"])

    dealt = distinct.select("id", "copies", "vector").mapInArrow(deal, "id long, copies long, bucket long, vector binary, code binary")
    # A bucket of many parts is compared part against part, each pair of parts on its own.
    parts = dealt.groupBy("bucket").count().where("count > 1").select("bucket", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    split = dealt.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    cells = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id", "copies", "vector", "code")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in groups(batches, 3):
            ids, copies, part = (cell.column(c).to_numpy() for c in (4, 5, 3))
            x, code = (np.frombuffer(b"".join(cell.column(c).to_pylist()), kind).reshape(len(ids), -1) for c, kind in ((6, stored_as), (7, np.int32)))
            found = list(compare(ids, copies, part, units(x), code, (cell.column(0)[0].as_py() >> 30) & 0x3FFF, similarity))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["id", "links", "least"])

    place = ["bucket", "low", "high"]
    found = cells.repartition(*place).sortWithinPartitions(*place).mapInArrow(link, "id long, links long, least long").checkpoint()
    components = connected_components(found.select("id", "least").distinct())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    distinct = distinct.select("name", "id", "copies").join(links, "id", "left").join(components, "id", "left").select(
        "name", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    out = rows.select("id", F.when(F.col("vector").isNotNull(), F.col("name")).alias("name")).join(distinct, "name", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows that are equal in the first ``keys`` columns; a group may run over several batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = [batch.column(c).to_numpy() for c in range(keys)]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        if held and any(held[-1].column(c)[len(held[-1]) - 1].as_py() != v[0] for c, v in enumerate(values)):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            held.append(batch.slice(a, b - a))
            if b < len(batch):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(read_table(spark, folder, "embeddings"))
