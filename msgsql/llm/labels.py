"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """A third of all documents, chosen by a hash of their key: no model learns from them."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text`` and ``label`` of at most ``most`` documents, which depend on a hash of their key.

    ``labels`` has ``key`` and ``label`` (0 or 1; other rows are left out). Keys that several documents or labels share
    teach nothing, nor do missing ones. The documents are chosen by key alone, so only their own texts are passed on.
    """
    labels = labels.where("label in (0, 1)").select(key, F.col("label").cast("int").alias("label"))
    known = docs.select(key).join(labels, key).groupBy(key).agg(F.count("*").alias("n"), F.first("label").alias("label"))
    chosen = known.where("n = 1").orderBy(F.xxhash64(key), key).limit(most).select(key, "label")
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)  # `most` rows at most
