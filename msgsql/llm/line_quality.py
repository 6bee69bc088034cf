"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad from its own features, those of the lines around it and the labels next to it.
A document's quality is the mean probability of its lines being good, weighted by their length. Training needs labels of
documents only: their lines take the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsql.llm.blocks import text_blocks, use_small_batches
from msgsql.llm.labels import held_out, labelled_texts
from msgsql.sources.tables import read_table

#: Labelled documents to learn from, at most; which ones depends on a hash of their key.
TRAINING_DOCUMENTS = 6000
#: Each feature is told apart by this many ranges of its values.
RANGES = 12
FEATURES = ("length", "symbols", "capitals", "digits", "word length", "distinct words", "repeated words", "repeated line")

_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def line_features(text: bytes) -> np.ndarray:
    """A row of features for each line of a text."""
    lines, out, before = text.split(b"\n"), [], None
    for line in lines:
        n, words = len(line) or 1, line.split()
        w = len(words) or 1
        shares = [(len(line) - len(line.translate(None, kind))) / n for kind in (_SYMBOLS, _CAPITALS, _DIGITS)]
        out.append((len(line), *shares, n / w, len(set(words)) / w, sum(map(eq, words, words[1:])) / w, line == before))
        before = line
    return np.array(out, np.float64)


class LineField:
    """A linear-chain conditional random field with two labels, 0 for bad and 1 for good lines."""

    def __init__(self, edges: np.ndarray, weights: np.ndarray, moves: np.ndarray, scale: tuple[float, float] = (1.0, 0.0)):
        self.edges, self.weights, self.moves, self.scale = edges, weights, moves, scale

    @staticmethod
    def ranges(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, f, "right") for e, f in zip(edges, features.T, strict=True)], 1)

    @staticmethod
    def around(ranges: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Numbers of the weights that hold for each line: its own ranges, and those of the lines before and after."""
        n, k = ranges.shape
        own = ranges + np.arange(k) * RANGES
        none = np.full((1, k), 3 * k * RANGES)
        before = np.concatenate([none, own[:-1] + k * RANGES])
        after = np.concatenate([own[1:] + 2 * k * RANGES, none])
        before[first[:-1]] = none
        after[first[1:] - 1] = none
        return np.concatenate([own, before, after], 1)

    def marginals(self, active: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each line the probability of being good, and how often neighbouring labels are expected to follow each
        other; all documents advance together, one line a step."""
        drive = self.weights[active].sum(1)  # log odds of good
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        start, sizes = first[:-1][order], sizes[order]
        local = np.exp(np.stack([-drive, drive], 1).clip(-60, 60) / 2)
        moves = np.exp(self.moves)
        forward, backward = np.empty_like(local), np.ones_like(local)
        longest = int(sizes[0]) if len(sizes) else 0
        counts = np.searchsorted(-sizes, -np.arange(longest), "left")  # documents with more than i lines
        for i in range(longest):
            at = start[:counts[i]] + i
            f = local[at] if i == 0 else forward[at - 1] @ moves * local[at]
            total = f.sum(1, keepdims=True)
            forward[at] = f / total
        for i in range(longest - 2, -1, -1):
            at = start[:counts[i + 1]] + i
            b = (backward[at + 1] * local[at + 1]) @ moves.T
            backward[at] = b / b.sum(1, keepdims=True)
        both = forward * backward
        good = both[:, 1] / both.sum(1)
        inner = np.ones(len(drive), bool)
        inner[first[:-1]] = False
        at = np.flatnonzero(inner)
        pair = forward[at - 1][:, :, None] * moves * (local[at] * backward[at])[:, None, :]
        pair /= pair.sum((1, 2), keepdims=True)
        return good, pair.sum(0)

    @classmethod
    def train(cls, features: list[np.ndarray], labels: np.ndarray, steps: int = 150) -> LineField:
        """Maximises the likelihood of the labels, with a penalty on large weights, by adaptive gradient steps.

        Documents count alike, whatever their number of lines.
        """
        lines = np.concatenate(features)
        first = np.concatenate([[0], np.cumsum([len(f) for f in features])])
        edges = np.quantile(lines, np.arange(1, RANGES) / RANGES, axis=0).T
        active = cls.around(cls.ranges(lines, edges), first)
        sizes = np.diff(first)
        truth, share = np.repeat(labels, sizes).astype(float), np.repeat(1 / sizes, sizes)
        out = cls(edges, np.zeros(3 * len(FEATURES) * RANGES + 1), np.zeros((2, 2)))
        same = np.zeros((2, 2))
        np.add.at(same, (labels, labels), sizes - 1)
        speed, speed_moves = np.full_like(out.weights, 1e-8), np.full((2, 2), 1e-8)
        for _ in range(steps):
            good, pairs = out.marginals(active, first)
            step = np.bincount(active.ravel(), np.repeat((truth - good) * share, active.shape[1]), len(out.weights)) - 0.02 * out.weights
            step[-1] = 0
            moves = (same - pairs) / max(1, len(lines)) * len(sizes) - 5 * out.moves
            speed += step ** 2
            speed_moves += moves ** 2
            out.weights += 0.3 * step / np.sqrt(speed)
            out.moves += 0.1 * moves / np.sqrt(speed_moves)
        raw = np.array([out.raw(f) for f in features])
        out.scale = _logistic(raw, labels)
        return out

    def raw(self, features: np.ndarray) -> float:
        first = np.array([0, len(features)])
        return self.raw_many(features, first)[0]

    def raw_many(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        good, _ = self.marginals(self.around(self.ranges(features, self.edges), first), first)
        weight = features[:, 0] + 1
        return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])

    def score(self, features: list[np.ndarray]) -> np.ndarray:
        """Quality of documents, from 0 to 1."""
        first = np.concatenate([[0], np.cumsum([len(f) for f in features])])
        a, b = self.scale
        return 1 / (1 + np.exp(-(a * self.raw_many(np.concatenate(features), first) + b)))


def _logistic(x: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn a score into the probability of label 1 (Newton steps, slightly damped)."""
    data, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-data @ w))
        w += np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + 0.01 * np.eye(2), data.T @ (labels - p) - 0.01 * w)
    return float(w[0]), float(w[1])


def features_of(batch: pa.RecordBatch) -> Iterator[tuple[slice, list[np.ndarray]]]:
    for rows, data, offsets in text_blocks(batch):
        yield rows, [line_features(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def learn_quality(labelled: DataFrame) -> LineField:
    """Learns from rows with ``text`` and ``label`` (1 is good). Without rows of both labels, every document scores one half."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in features_of(batch):
                yield pa.RecordBatch.from_arrays([batch.column(1)[rows], batch.column(2)[rows], pa.array([f.astype(np.float32).tobytes() for f in found], pa.binary())], ["label", "place", "features"])

    rows = labelled.select("text", "label", F.xxhash64("doc_id").alias("place")).mapInArrow(measure, "label int, place long, features binary").collect()
    rows.sort(key=lambda r: r["place"])  # tasks end in any order, and sums of many numbers depend on theirs
    if len({r["label"] for r in rows}) < 2:
        return LineField(np.zeros((len(FEATURES), RANGES - 1)), np.zeros(3 * len(FEATURES) * RANGES + 1), np.zeros((2, 2)), (0.0, 0.0))
    return LineField.train([np.frombuffer(r["features"], np.float32).reshape(-1, len(FEATURES)).astype(float) for r in rows], np.array([r["label"] for r in rows]))


def with_quality(docs: DataFrame, field: LineField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is better) of every row's whole text; null counts as empty."""
    model = docs.sparkSession.sparkContext.broadcast(field)  # a few hundred weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in features_of(batch):
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(model.value.score(found))], ["key", "score"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(score, f"key {rows.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def without_bad(docs: DataFrame, field: LineField, text: str = "text") -> DataFrame:
    """The rows whose quality is at least one half, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.value.score(found) for _, found in features_of(pa.RecordBatch.from_arrays([texts], ["text"]))]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.where(score(F.coalesce(text, F.lit(""))) >= 0.5)


def learn_from_labels(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineField:
    """Learns from the labelled documents that aren't held out."""
    use_small_batches(docs.sparkSession)
    return learn_quality(labelled_texts(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")), most))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents")
    scored = with_quality(docs, learn_from_labels(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
