"""How the sources of a language differ in their terms, with exact whole-number arithmetic.

Terms are counted under 64-bit digests: only digests travel between tasks. The smallest and the largest text behind each
kept digest show whether different terms share it; those are then counted by their texts. All other terms get their text
back only where a result names them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgsql.llm.near_dedup import stored
from msgsql.session import shared_dir
from msgsql.sources.tables import read_table

#: A language keeps the terms that so many of its documents hold.
LEAST_DOCUMENTS = 10
#: Terms that set a source apart, in the result.
TOP_TERMS = 10
#: Different terms that a task counts before it passes them on. Bounds its memory.
HELD_TERMS = 600_000
#: Sources that are compared with each other at once.
SOURCES = 256
SHARE = 1_000_000_000

TERM = re.compile(rb"[a-z\x80-\xff]+")


def term_counts(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Of rows with ``lang``, ``source`` and ``text``: occurrences and documents of each term, in several rows.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case. ``named`` is true for one row of each
    term among those counted together.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = TERM.findall(text.encode("utf-8", "surrogatepass").lower())
                mine = times[lang, source]
                held -= len(mine)
                mine.update(words)
                documents[lang, source].update(set(words))
                held += len(mine)
                if held > HELD_TERMS:
                    yield from records(times, documents)
                    times.clear()
                    documents.clear()
                    held = 0
        yield from records(times, documents)

    def records(times: dict, documents: dict) -> Iterator[pa.RecordBatch]:
        known: set[bytes] = set()
        for (lang, source), found in times.items():
            if found:
                terms, seen = list(found), documents[lang, source]
                new = [t not in known for t in terms]
                known.update(terms)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(new),
                     pa.array(list(found.values()), pa.int64()), pa.array([seen[t] for t in terms], pa.int64())], ["lang", "source", "term", "named", "n", "docs"])

    counted = docs.select("lang", "source", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        count, "lang string, source string, term string, named boolean, n long, docs long")
    digest = F.xxhash64("term")
    return counted.withColumn("digest", digest if digest_bits == 64 else F.pmod(digest, F.lit(1 << digest_bits)))


def kept_terms(counts: DataFrame, least: int, *name: str) -> DataFrame:
    """The terms that enough documents of a language hold: ``lang``, their ``name``, ``n``, and ``n`` by source."""
    dealt = counts.select("lang", "source", *name, "n", "docs").repartition("lang", *name)  # serves both groupings
    sums = dealt.groupBy("lang", *name, "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = sums.groupBy("lang", *name).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return terms.where(F.col("docs") >= least).drop("docs")


def named_terms(counts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Kept terms by ``digest`` and ``twin`` (0, or 1, 2, ... for terms that share a digest), and the text of each."""
    spelled = counts
    # A term's text is stored once for all sources that were counted together. Where digests are shared, which is rare,
    # the documents are read again.
    counts = stored(counts.withColumn("term", F.when(F.col("named"), F.col("term"))), "term-counts")
    kept = kept_terms(counts, least, "digest").checkpoint()
    texts = counts.where("named").select("digest", "term").join(kept.select("digest").distinct(), "digest", "left_semi")
    texts = texts.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")).checkpoint()
    shared = texts.where("term < last").select("digest")
    kept, texts = kept.withColumn("twin", F.lit(0)), texts.select("digest", F.lit(0).alias("twin"), "term")
    if shared.isEmpty():
        return kept, texts
    split = kept_terms(spelled.join(shared, "digest", "left_semi"), least, "digest", "term")
    split = split.withColumn("twin", F.dense_rank().over(Window.partitionBy("digest").orderBy("term"))).checkpoint()
    return (kept.join(shared, "digest", "left_anti").unionByName(split.drop("term")),
            texts.join(shared, "digest", "left_anti").unionByName(split.select("digest", "twin", "term").distinct()))


def share(n: Column | str, total: str = "total", terms: str = "terms") -> Column:
    """A term's share among ``total`` occurrences of ``terms`` different terms, in whole billionths, never 0."""
    n = F.col(n) if isinstance(n, str) else n
    return F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(SHARE).cast("decimal(10,0)"), (F.col(total) + 2 * F.col(terms)).cast("decimal(20,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def summed_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` for each pair ``no`` < ``other`` of a language's sources: the distances of all terms added up.

    Sources are numbered within their language, in parts of ``SOURCES``. A step compares two parts, so its memory is
    bounded whatever the number of sources.
    """
    groups = groups.withColumn("part", F.floor(F.col("no") / SOURCES))
    parts = groups.groupBy("lang", "part").agg(F.transform(F.array_sort(F.collect_list(F.struct("no", "rare"))), lambda x: x["rare"]).alias("rare"))
    right = parts.select("lang", F.col("part").alias("part_2"), F.col("rare").alias("rare_2"))
    cells = parts.join(right, "lang").where("part <= part_2")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, total = None, None
        for batch in batches:
            langs, one, two = (batch.column(c).to_pylist() for c in (0, 1, 2))
            cuts = [i for i in range(1, len(langs)) if (langs[i], one[i], two[i]) != (langs[i - 1], one[i - 1], two[i - 1])]
            for a, b in zip([0, *cuts], [*cuts, len(langs)], strict=True):
                if a == b:
                    continue
                if cell != (langs[a], one[a], two[a]):
                    yield from record(cell, total)
                    cell, total = (langs[a], one[a], two[a]), None
                # Each term's share in every source: that of absent terms first, then those it occurs in.
                left, right = (batch.column(c)[a:b].flatten().to_numpy().reshape(b - a, -1).copy() for c in (3, 4))
                found = batch.column(5)[a:b]
                row = np.repeat(np.arange(b - a), np.diff(found.offsets.to_numpy()))
                no, p = (found.flatten().field(f).to_numpy() for f in (0, 1))
                for dense, part in ((left, one[a]), (right, two[a])):
                    mine = no // SOURCES == part
                    dense[row[mine], no[mine] % SOURCES] = p[mine]
                if total is None:
                    total = np.zeros((left.shape[1], right.shape[1]), np.int64)
                for i, p in enumerate(left.T):
                    p = p[:, None]
                    total[i] += ((p - right) ** 2 // (p + right)).sum(0)
        yield from record(cell, total)

    def record(cell: tuple | None, total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if cell:
            no, other = (x.ravel() + SOURCES * part for x, part in zip(np.indices(total.shape), cell[1:], strict=True))
            upper = no < other
            yield pa.RecordBatch.from_arrays([pa.array([cell[0]] * int(upper.sum())), *(pa.array(x[upper]) for x in (no, other, total.ravel()))], ["lang", "no", "other", "value"])

    # The result has a row for every pair of sources, so a table of sources is small beside it.
    rows = terms.join(F.broadcast(cells), "lang").select("lang", "part", "part_2", "rare", "rare_2", "shares")
    sums = rows.sortWithinPartitions("lang", "part", "part_2").mapInArrow(add, "lang string, no long, other long, value long")
    return sums.groupBy("lang", "no", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """For each ``lang`` and ``source``, how far each other source is (part ``pair``), and the terms it uses more than
    its language does (part ``term``, the first ``top``), with ``item``, ``value`` and ``rank``.

    Null text, language and source count as empty strings. A source without any term has all kept terms equally often.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms, texts = named_terms(term_counts(docs, digest_bits), least)
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = terms.select("lang", F.explode("sources").alias("x")).groupBy("lang", "x.source").agg(F.sum("x.n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long").alias("no"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total"))).checkpoint()

    known = F.broadcast(groups)  # small beside the result, see summed_distances
    uses = terms.select("lang", "digest", "twin", F.col("n").alias("lang_n"), F.explode("sources").alias("x")).select("lang", "digest", "twin", "lang_n", "x.source", "x.n")
    uses = uses.join(known, ["lang", "source"]).withColumn("p", share("n"))
    shares = uses.groupBy("lang", "digest", "twin").agg(F.collect_list(F.struct("no", "p")).alias("shares"))
    rare = groups.where("terms > 0").select("lang", "no", share(F.lit(0)).alias("rare"))
    far = summed_distances(shares, rare)
    far = far.union(far.select("lang", "other", "no", "value"))
    names = groups.select("lang", "no", "source")
    pairs = names.join(names.select("lang", F.col("no").alias("other"), F.col("source").alias("item")), "lang").where("no != other")
    pairs = pairs.join(far, ["lang", "no", "other"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    more = uses.withColumn("q", share("lang_n", "lang_total")).where("p > q").select("lang", "source", "digest", "twin", distance(F.col("p"), F.col("q")).alias("value"))
    # All that may be among the first, ties included; only these get their text.
    first = more.withColumn("at", F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))).where(F.col("at") <= top)
    named = first.join(texts, ["digest", "twin"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    ranked = pairs.union(named).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(read_table(spark, folder, "documents"))
