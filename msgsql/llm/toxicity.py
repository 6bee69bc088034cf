"""Toxicity by the nearest labelled examples, with exact TF-IDF cosine.

The terms that count are those whose presence tells the labels apart beyond chance. Labelled examples are indexed by
term in blocks that know their largest weight, so a search reads the blocks that may still hold a near example and skips
the rest without changing the result. The nearest examples vote, closer ones with more weight, and are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsql.llm.blocks import text_blocks, use_small_batches
from msgsql.llm.labels import held_out, labelled_texts
from msgsql.llm.near_dedup import FACTORS, shingles
from msgsql.llm.words import NOT_ALPHANUMERIC, word_hashes
from msgsql.session import shared_dir
from msgsql.sources.tables import read_table

#: Labelled documents to learn from, at most; which ones depends on a hash of their key.
TRAINING_DOCUMENTS = 10_000
#: Terms that tell labels apart, at most: the most telling.
MAX_TERMS = 4096
#: A term's presence must be this many times likelier under one label than under the other.
LEAST_RATIO = 4.0
NEAREST = 15
#: Score from which on a document counts as toxic.
TOXIC = 0.7
#: Weight of the share of toxic examples without any telling term, in votes.
PRIOR = 0.2
BLOCK = 64
#: Lowest shingles by which near copies among the labelled documents are known.
SKETCH = 8


def cases(sketches: np.ndarray) -> np.ndarray:
    """A number for each row, the same for rows that share a value in any column, directly or through others."""
    out = np.arange(len(sketches))
    while True:
        new = out.copy()
        for column in sketches.T:
            _, same = np.unique(column, return_inverse=True)
            least = np.full(len(out), len(out))
            np.minimum.at(least, same, new)
            new = least[same]
        if (new == out).all():
            return out
        out = new


def telling_terms(labelled: DataFrame, key: str = "doc_id") -> list[int]:
    """Hashes of the terms that tell labels apart, of at most ``TRAINING_DOCUMENTS`` rows with ``text`` and ``label``.

    Near copies count once: documents that share one of a few lowest shingles are one case.
    """
    kind = labelled.schema[key].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                runs, first = shingles(data, offsets, 4)
                runs = np.append(runs, np.uint64(0))
                lowest = np.stack([np.minimum.reduceat(runs * f, first[:-1]) for f in FACTORS[:SKETCH]], 1)
                yield pa.RecordBatch.from_arrays([batch.column(1)[rows], batch.column(2)[rows], pa.array([x.tobytes() for x in lowest], pa.binary())], ["key", "label", "sketch"])

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                words, first = word_hashes(data, offsets, NOT_ALPHANUMERIC)
                out = [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
                at = pa.array(np.repeat(np.arange(rows.start, rows.stop), [len(x) for x in out]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).view(np.int64)), batch.column(1).take(at)], ["term", "key"])

    labelled = labelled.select("text", F.col(key).alias("key"), "label")
    rows = labelled.mapInArrow(sketch, f"key {kind}, label int, sketch binary").collect()
    if len({r["label"] for r in rows}) < 2:
        return []
    case = cases(np.array([np.frombuffer(r["sketch"], np.uint64) for r in rows]).reshape(len(rows), -1))
    known = labelled.sparkSession.createDataFrame([(r["key"], int(c), r["label"]) for r, c in zip(rows, case, strict=True)], f"key {kind}, case long, label int")
    found = labelled.mapInArrow(terms, f"term long, key {kind}").join(F.broadcast(known), "key").select("term", "case", "label").distinct()
    counts = found.groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).where("toxic + clean > 2").checkpoint()
    n1, n0 = (float(len({c for r, c in zip(rows, case, strict=True) if r["label"] == y})) for y in (1, 0))
    # Likelihood ratio of presence under each label; by chance alone, the largest of n terms stays near 2 ln n.
    total = F.col("toxic") + F.col("clean")

    def part(seen, of):
        expected = of * total / (n1 + n0)
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) + F.when(seen < of, (of - seen) * F.log((of - seen) / (of - expected))).otherwise(0.0)

    ratio = ((F.col("toxic") + 0.5) / (n1 + 1)) / ((F.col("clean") + 0.5) / (n0 + 1))
    gain = 2 * (part(F.col("toxic"), n1) + part(F.col("clean"), n0))
    chance = 2 * float(np.log(max(2, counts.count()))) + 4
    best = counts.where((total < n1 + n0) & ((ratio >= LEAST_RATIO) | (ratio <= 1 / LEAST_RATIO))).select("term", gain.alias("gain")).where(F.col("gain") > chance)
    return sorted(r["term"] for r in best.orderBy(F.desc("gain"), "term").limit(MAX_TERMS).collect())


class TermFinder:
    """Finds the telling terms in texts."""

    def __init__(self, terms: list[int]):
        terms = np.array(terms, np.int64).view(np.uint64)
        self.place = np.argsort(terms)
        self.ordered = terms[self.place]

    def counts(self, texts: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """For blocks of rows: the terms' numbers, how often each occurs, and where each row's begin."""
        size = len(self.ordered)
        for rows, data, offsets in text_blocks(texts):
            words, first = word_hashes(data, offsets, NOT_ALPHANUMERIC)
            hits, at = np.zeros(0, np.int64), np.searchsorted(self.ordered, words)
            if size:
                hits = np.flatnonzero(self.ordered[np.minimum(at, size - 1)] == words)
            owner = np.searchsorted(first, hits, "right") - 1
            both, times = np.unique(owner * size + self.place[at[hits]], return_counts=True)
            owner, term = np.divmod(both, max(1, size))
            yield rows, term, times, np.searchsorted(owner, np.arange(len(offsets)))


def term_counts(docs: DataFrame, terms: list[int], key: str = "doc_id") -> DataFrame:
    """``key``, and the numbers and counts of the ``terms`` in every row's whole ``text``."""
    finder = docs.sparkSession.sparkContext.broadcast(TermFinder(terms))  # MAX_TERMS at most

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, term, times, first in finder.value.counts(batch):
                lists = [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(x.astype(np.int32))) for x in (term, times)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], *lists], ["key", "terms", "times"])

    rows = docs.select(docs[key].alias("key"), "text")
    return rows.mapInArrow(count, f"key {rows.schema['key'].dataType.simpleString()}, terms array<int>, times array<int>").withColumnRenamed("key", key)


class ExampleIndex:
    """Unit TF-IDF vectors of labelled examples, by term, in blocks of examples that know their largest weight."""

    def __init__(self, keys: list, labels: list[int], terms: list[list[int]], times: list[list[int]], idf: np.ndarray):
        self.idf, self.keys, self.labels = idf, np.array(keys), np.array(labels, float)
        sizes = np.array([len(t) for t in terms], np.int64)
        bare = self.labels[sizes == 0]
        # Examples of one label tell nothing.
        self.prior = (bare.sum() + 0.01) / (len(bare) + 1) if len(set(labels)) > 1 else 0.5
        example = np.repeat(np.arange(len(keys)), sizes)
        term = np.concatenate([np.array(t, np.int64) for t in terms]) if len(terms) else example
        weight = (1 + np.log(np.concatenate([np.array(t, float) for t in times]))) * idf[term] if len(term) else np.zeros(0)
        norm = np.sqrt(np.bincount(example, weight ** 2, len(keys)))
        weight = weight / norm[example]
        self.blocks = -(-len(keys) // BLOCK)
        place = term * self.blocks + example // BLOCK
        order = np.lexsort((example, place))
        self.example, self.weight = example[order], weight[order]
        self.cuts = np.searchsorted(place[order], np.arange(len(idf) * self.blocks + 1))
        self.most = np.zeros(len(idf) * self.blocks)
        np.maximum.at(self.most, place, weight)
        self.most = self.most.reshape(len(idf), self.blocks)

    def nearest(self, terms: np.ndarray, times: np.ndarray, k: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of the highest cosine above 0, and the cosines; of equals, the first ones."""
        if not len(terms):
            return np.zeros(0, np.int64), np.zeros(0)
        query = (1 + np.log(times)) * self.idf[terms]
        query = query / np.sqrt((query ** 2).sum())
        bound = query @ self.most[terms]
        order = np.argsort(-bound, kind="stable")
        best, cosines, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        step = 8
        for i in range(0, len(order), step):
            some = order[i:i + step]
            some = some[(bound[some] > 0) & (bound[some] >= least - 1e-12)]
            if not len(some):
                break
            cosine = np.zeros((len(some), BLOCK))
            for j, block in enumerate(some):
                for t, q in zip(terms, query, strict=True):
                    a, b = self.cuts[t * self.blocks + block:t * self.blocks + block + 2]
                    cosine[j, self.example[a:b] - block * BLOCK] += q * self.weight[a:b]
            ids = (some[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            some = np.flatnonzero(cosine.ravel() > 0)
            best, cosines = np.append(best, ids[some]), np.append(cosines, cosine.ravel()[some])
            keep = np.lexsort((best, -cosines))[:k]
            best, cosines = best[keep], cosines[keep]
            least = cosines[-1] if len(best) == k else 0.0
        return best, cosines

    def vote(self, best: np.ndarray, cosines: np.ndarray) -> float:
        weight = 1 / (1.1 - np.minimum(cosines, 1))
        return float((weight @ self.labels[best] + PRIOR * self.prior) / (weight.sum() + PRIOR)) if len(best) else float(self.prior)


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", most: int = TRAINING_DOCUMENTS) -> tuple[list[int], ExampleIndex, DataFrame]:
    """The telling terms, the index of labelled examples, and the terms' counts in all documents.

    ``labels`` has ``key`` and ``label`` (1 is toxic) of the documents to learn from; see ``labelled_texts``.
    How rare a term is follows from all documents.
    """
    shared_dir(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    chosen = labelled_texts(docs, labels, most, key).checkpoint()
    terms = telling_terms(chosen, key)
    found = term_counts(docs, terms, key).checkpoint()
    seen = {r["term"]: r["count"] for r in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}  # MAX_TERMS at most
    total = found.count()
    idf = np.array([np.log((total + 1) / (seen.get(i, 0) + 1)) + 1e-3 for i in range(len(terms))])
    examples = found.join(chosen.select(key, "label"), key).orderBy(key).collect()  # `most` at most
    return terms, ExampleIndex(*([r[c] for r in examples] for c in (key, "label", "terms", "times")), idf), found


def with_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``evidence`` (the nearest examples) of every row's whole ``text``.

    Null and empty texts score as examples without any telling term do. Without examples of both labels, every text
    scores one half. See ``learn_toxicity`` for ``labels``.
    """
    _, examples, found = learn_toxicity(docs, labels, key, most)
    index = docs.sparkSession.sparkContext.broadcast(examples)
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            scores, evidence = [], []
            for terms, times in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                best, cosines = known.nearest(np.array(terms, np.int64), np.array(times, np.int64))
                scores.append(known.vote(best, cosines))
                evidence.append([{"example": k, "cosine": c, "label": int(y)} for k, c, y in zip(known.keys[best].tolist(), cosines.tolist(), known.labels[best], strict=True)])
            kinds = pa.list_(pa.struct([("example", batch.schema.field(0).type), ("cosine", pa.float64()), ("label", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, kinds)], [key, "score", "evidence"])

    return found.mapInArrow(score, f"`{key}` {kind}, score double, evidence array<struct<example: {kind}, cosine: double, label: int>>")


def without_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The rows that score below ``TOXIC``, with all their columns."""
    terms, examples, _ = learn_toxicity(docs, labels, key, most)
    model = docs.sparkSession.sparkContext.broadcast((TermFinder(terms), examples))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        finder, index = model.value
        out = [index.vote(*index.nearest(term[a:b], times[a:b]))
               for _, term, times, first in finder.counts(pa.RecordBatch.from_arrays([texts], ["text"]))
               for a, b in zip(first[:-1], first[1:], strict=True)]
        return pa.array(out, pa.float64())

    return docs.where(score(F.coalesce("text", F.lit(""))) < TOXIC)


def training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    scored = with_toxicity(read_table(spark, folder, "documents"), training_labels(read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")
