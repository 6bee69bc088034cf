"""Text columns as byte buffers: what the operators' Arrow tasks share."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of text worked on at once, unless a single text is longer. Bounds a task's memory.
BLOCK_BYTES = 1 << 19
#: Bytes of rows that Spark hands a Python worker at once.
BATCH_BYTES = 1 << 22


def use_small_batches(spark: SparkSession) -> None:
    """Has the session send rows to Python in small batches, unless its user set their size.

    Spark's own limit of 64 MB suits narrow rows. With whole texts, each task would hold that several times over, in
    the executor as well as in its Python worker.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_BYTES))


def worker_cache() -> dict:
    """Values that later tasks of the same Python worker reuse, such as loaded tokenizers."""
    return sys.__dict__.setdefault("_msgsql_worker_cache", {})


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows of a batch in blocks: (rows, their UTF-8 bytes end to end, offsets of each row in them).

    A null text has no bytes, like an empty one.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    n = len(texts)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8) if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1)
        yield slice(row, last), data[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last
    pa.default_memory_pool().release_unused()  # else a worker holds on to the room of all earlier batches
