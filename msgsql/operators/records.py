"""Captured topic records: one row per record, and batch keys.

A capture holds each record of a topic as ``(topic, kafka_partition,
msg_offset)`` plus its key, times and message text.  Redelivered records appear
more than once as identical rows, so one row per record is a plain ``distinct``
over the columns a job needs (always including the record key): a hash
aggregate with a map-side combine, shuffled on the record key, which has no
hot values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ("topic", "kafka_partition", "msg_offset")


def distinct_records(df: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per record, with ``columns`` (all columns when None) plus the key."""
    if columns is None:
        cols = list(df.columns)
    else:
        cols = list(RECORD_KEY) + [c for c in columns if c not in RECORD_KEY]
    return df.select(*cols).distinct()


def batch_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long batch (aligned to the Unix epoch) holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if seconds == 1:
        return F.date_trunc("second", ts)
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))
