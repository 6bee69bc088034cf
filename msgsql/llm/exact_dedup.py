"""Exact de-duplication of whole texts with a cuckoo-filter index of live digests.

Texts are equal when they are identical after lower-casing A-Z. Each text becomes a SHA-256 digest. The digests are
dealt out by value, and every task keeps an index of the digests it has seen: a cuckoo filter of short fingerprints,
whose buckets also hold the full digests. Most new texts miss the filter. A hit is verified against the bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsql.llm.blocks import text_blocks, use_small_batches
from msgsql.session import shared_dir
from msgsql.sources.tables import read_table

SLOTS = 4
MAX_KICKS = 200


class CuckooIndex:
    """Live digests with a value each. Fingerprints answer most misses; full digests verify every hit.

    A digest may lie in one of two buckets. When both are full, entries move to their other bucket; when that
    goes on for too long, the index doubles and is filled again from the digests it stores.
    """

    def __init__(self, buckets: int = 256):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets, self.size = buckets, 0
        self.prints = [bytearray() for _ in range(buckets)]
        self.entries: list[list[tuple[bytes, object]]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = digest[0]
        first = int.from_bytes(digest[1:9], "big") % self.buckets
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark + 1) * 0x5BD1E995 % self.buckets)  # the number of buckets is a power of two

    def _find(self, digest: bytes) -> tuple[int, int] | None:
        mark, *places = self._places(digest)
        for bucket in places:
            if mark in self.prints[bucket]:
                for slot, (stored, _) in enumerate(self.entries[bucket]):
                    if stored == digest:
                        return bucket, slot
        return None

    def get(self, digest: bytes):
        """The digest's value, or None if it isn't live."""
        at = self._find(digest)
        return self.entries[at[0]][at[1]][1] if at else None

    def delete(self, digest: bytes) -> bool:
        """Removes a live digest; False if there was none."""
        at = self._find(digest)
        if at:
            del self.prints[at[0]][at[1]], self.entries[at[0]][at[1]]
            self.size -= 1
        return bool(at)

    def insert(self, digest: bytes, value: object) -> None:
        """Adds a digest that isn't live yet."""
        mark, bucket, second = self._places(digest)
        if len(self.entries[bucket]) >= SLOTS:
            bucket = second
        entry = (digest, value)
        for kick in range(MAX_KICKS):
            self.prints[bucket].append(mark)
            self.entries[bucket].append(entry)
            if len(self.entries[bucket]) <= SLOTS:
                self.size += 1
                return
            slot = kick % SLOTS
            mark, entry = self.prints[bucket].pop(slot), self.entries[bucket].pop(slot)
            bucket = self._other(bucket, mark)
        stored = [*self.items(), entry]
        self._clear(2 * self.buckets)
        for x in stored:
            self.insert(*x)

    def items(self) -> Iterator[tuple[bytes, object]]:
        for bucket in self.entries:
            yield from bucket


def text_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``digest`` (SHA-256 of the UTF-8 text with A-Z in lower case) of every row; null counts as empty."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                raw = data.tobytes().lower()  # of bytes, this changes A-Z only
                found = [hashlib.sha256(raw[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(found, pa.binary())], ["key", "digest"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(digests, f"key {rows.schema['key'].dataType.simpleString()}, digest binary").withColumnRenamed("key", key)


def live_groups(digests: DataFrame, key: str = "doc_id") -> DataFrame:
    """For each digest, ``keep_id`` (the largest key with it) and ``group_size``.

    A task first sums up its own copies, so a text with any number of copies sends one row per task.
    """

    def index(rows: Iterator[tuple[bytes, int | None, int]]) -> CuckooIndex:
        live = CuckooIndex()
        for digest, keep, size in rows:
            old = live.get(digest)
            if old:
                keep = max((x for x in (keep, old[0]) if x is not None), default=None)
                size += old[1]
                live.delete(digest)  # its place goes to the copy that stays
            live.insert(digest, (keep, size))
        return live

    def summed(partial: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), *([[1] * len(b)] if partial else []), strict=True))
            chunk = []
            for digest, (keep, size) in index(rows).items():
                chunk.append((digest, keep, size))
                if len(chunk) == 10_000:
                    yield record(chunk)
                    chunk = []
            yield record(chunk)
        return run

    def record(rows: list) -> pa.RecordBatch:
        kinds = (pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], ["digest", "keep_id", "group_size"])

    schema = "digest binary, keep_id long, group_size long"
    local = digests.select("digest", F.col(key).cast("long")).mapInArrow(summed(True), schema)
    return local.repartition("digest").mapInArrow(summed(False), schema)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the largest key stays. Null texts equal empty ones. Rows that repeat a key with the
    same text count as copies, and each of them says that it is kept if its key is.
    """
    shared_dir(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    digests = text_digests(docs, key, text).checkpoint()
    found = digests.join(live_groups(digests, key), "digest")
    return found.select(key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))
