"""Joining rows to per-key results when a few keys hold much of the data.

``join_per_key`` joins a large table of rows to a table with at most one row
per key (per-key counts, means, latest states).  A plain shuffle join would
send all rows of a hot key to one task.  Here keys whose count exceeds
``hot_share`` of all rows are hot; there are at most ``1 / hot_share`` of
them, a bound that does not grow with the data.  Rows of a hot key are spread
over ``salts`` sub-keys by a hash of the row, and the hot key's per-key row is
repeated once per sub-key, so each sub-key joins in its own task.  Rows
without a key are spread in the same way.  The rows
are read once and take one ordinary shuffle join.

``join_in_parts`` does the same where nobody has counted the rows of each key,
such as when the per-key table comes from other data.  It reads the rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.001
DEFAULT_SALTS = 64


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count_col: str, how: str = "inner",
                 hot_share: float = DEFAULT_HOT_SHARE, salts: int = DEFAULT_SALTS) -> DataFrame:
    """``rows`` joined on ``key`` to ``per_key`` (one row per key).

    ``count_col`` in ``per_key`` is how many rows each key has; keys above
    ``hot_share`` of the total are hot.  ``how`` is ``inner`` or ``left``.
    Columns: those of ``rows`` then those of ``per_key`` other than ``key``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    threshold = per_key.select(F.sum(F.col(count_col)) * F.lit(hot_share)).scalar()
    # At most 1 / hot_share keys can exceed the share: a fixed bound.
    hot = per_key.filter(F.col(count_col) > threshold).select(key, F.lit(True).alias("__hot"))
    salt = "__salt"
    # A hash of the whole row picks the sub-key, so a retried task picks the same.
    # Rows without a key match nothing, so they may go anywhere too.
    row_salt = F.when(F.col("__hot") | F.col(key).isNull(), F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]),
                                             F.lit(salts))).otherwise(F.lit(0))
    salted_rows = rows.join(F.broadcast(hot), key, "left").withColumn(salt, row_salt).drop("__hot")
    copies = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_keys = (per_key.join(F.broadcast(hot), key, "left")
                   .withColumn(salt, F.explode(copies)).drop("__hot"))
    joined = salted_rows.join(salted_keys, [key, salt], how).drop(salt)
    return joined.select(*rows.columns, *[c for c in per_key.columns if c != key])


def join_in_parts(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner", parts: int = DEFAULT_SALTS) -> DataFrame:
    """``rows`` joined on ``key`` to ``per_key`` (one row per key), whichever keys are hot.

    A hash of the row deals each key's rows into ``parts``, and the key's
    result goes to each part that has rows.  Rows without a key are spread in
    the same way.  ``how`` is ``inner`` or ``left``.  Columns: those of
    ``rows`` then those of ``per_key`` other than ``key``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    part = "__part"
    dealt = rows.withColumn(part, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(parts)))
    results = dealt.filter(F.col(key).isNotNull()).select(key, part).distinct().join(per_key, key)
    return dealt.join(results, [key, part], how).select(*rows.columns, *[c for c in per_key.columns if c != key])
