"""Joining rows of two tables whose times lie close together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_in_band(left: DataFrame, right: DataFrame, key: str, ts: str, seconds: int) -> DataFrame:
    """Every pair of rows with the same ``key`` where ``right`` came at most ``seconds`` before ``left``.

    Both ends count, and null keys match nothing.  Time is cut into bins as long
    as the band.  A right row lies in one bin and a left row looks into two, so
    each pair is found once, by an ordinary join on key and bin.  A frequent key
    is spread over all its bins, and Spark can split a bin that is still large.
    Other columns must have different names in both tables; the result has them
    all, with ``ts`` of the left row.
    """
    band = seconds * 1_000_000
    at = F.unix_micros(ts)
    bin_of = F.floor(at / F.lit(band))
    looks = left.filter(F.col(key).isNotNull()).withColumn("__bin", F.explode(F.array(bin_of, bin_of - 1)))
    lies = right.filter(F.col(key).isNotNull()).withColumn("__bin", bin_of).withColumnRenamed(ts, "__right_ts")
    wait = F.unix_micros(ts) - F.unix_micros("__right_ts")
    return looks.join(lies, [key, "__bin"]).filter(wait.between(0, band)).drop("__bin", "__right_ts")
