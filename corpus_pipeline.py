"""From raw documents to packed training sequences.

Toxic and bad documents go first, then copies and near copies, and what is left is packed. Each stage's documents are
written as Parquet and read again by the next, so a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsql.llm.exact_dedup import exact_duplicates
from msgsql.llm.line_quality import learn_from_labels, without_bad
from msgsql.llm.near_dedup import near_duplicates, stored
from msgsql.llm.packing import VOCABULARY, pack_documents
from msgsql.llm.toxicity import training_labels, without_toxic
from msgsql.sources.tables import read_table

#: Names each row while copies are sought, as ids may be missing or repeated.
ROW = "pipeline_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_toxic(docs, training_labels(read_table(spark, folder, "labels")))


def drop_bad(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_bad(docs, learn_from_labels(docs, read_table(spark, folder, "labels")))


def with_rows(docs: DataFrame) -> DataFrame:
    """Numbers the rows. They are written with their numbers, so that all later reads agree."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def first_of_each(rows: DataFrame, groups: DataFrame, group: str, order: Column) -> DataFrame:
    """The row that comes first in each group; only ids are compared, so no text moves for it."""
    first = groups.select(ROW, group).join(rows.select(ROW, "doc_id"), ROW).groupBy(group).agg(F.min_by(ROW, order).alias(ROW))
    return rows.join(first.select(ROW), ROW, "left_semi").drop(ROW)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts the one with the largest id stays."""
    rows = with_rows(docs)
    largest = F.struct(F.col("doc_id").isNull(), F.bitwise_not("doc_id"), ROW)
    return first_of_each(rows, exact_duplicates(rows, key=ROW), "keep_id", largest)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near copies the one with the smallest id stays."""
    rows = with_rows(docs)
    smallest = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    return first_of_each(rows, near_duplicates(rows, key=ROW), "component_id", smallest)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_bad),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns every piece of the training sequences: its place and token ids."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
