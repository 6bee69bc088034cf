"""Connected components of a graph of any size, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgsql.session import shared_dir

#: An id's links are dealt in up to this many parts.
PARTS = 64


def with_lowest(links: DataFrame) -> DataFrame:
    """Adds ``low``, the smallest ``to`` linked with the row's ``id``.

    An id may have a large share of all links, so they stay in parts: only each part's smallest meet in one task.
    """
    links = links.withColumn("part", F.pmod(F.xxhash64("to"), F.lit(PARTS)))
    lowest = links.groupBy("id", "part").agg(F.min("to").alias("low")).withColumn("low", F.min("low").over(Window.partitionBy("id")))
    return links.join(lowest, ["id", "part"]).drop("part")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for all ids but the smallest of each component.

    ``links`` has two columns of ids. Each round hangs all neighbours of an id on the smallest of them, until every
    component is a star. Repeated links, links to itself and null ids change nothing.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where("id > to").distinct().checkpoint()
    state = None
    while True:
        both = with_lowest(links.union(links.select("to", "id")))
        upward = with_lowest(both.where("to > id").select(F.col("to").alias("id"), F.least("id", "low").alias("to")))
        # The smallest of an id's neighbours keeps its link to the id; the others now hang on the smallest.
        links = upward.select(F.when(F.col("to") > F.col("low"), F.col("to")).otherwise(F.col("id")).alias("id"), F.col("low").alias("to")).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == state:
            return links.withColumnRenamed("to", "component")
        state = now


def with_component(rows: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Adds ``component``: the one found for the row's ``key``, or the key itself."""
    found = components.withColumnRenamed("id", key)
    return rows.join(found, key, "left").withColumn("component", F.coalesce("component", key))
