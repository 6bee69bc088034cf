"""A bigram language model kept as an Elias-Fano trie in memory-mapped files.

The first level holds all training words in the order of their hashes, with their counts. The second holds each word's
successors in the same order, with quantised probabilities; monotone pointers, coded after Elias and Fano, lead from a
word to its successors, among which a pair is found by binary search. Both levels are written by Spark tasks in shards of
about equal size. Scoring tasks map them into memory, so they hold only the pages that their texts touch.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsql.llm.blocks import text_blocks, worker_cache
from msgsql.llm.embedding_dedup import groups
from msgsql.llm.words import word_hashes
from msgsql.session import run_dir
from msgsql.sources.tables import read_table

#: Hash of the token that ends every text, and stands before its first word.
END = np.uint64(0x5EED_0F_7E47_E0D5)
#: Different words or pairs that a task counts before it sends them on. Bounds its memory.
HELD = 3_000_000
#: Steps of a stored probability for each halving.
STEPS = 8
#: Shares of the single-word probability among which the mix is chosen, for contexts of each size in powers of two.
SHARES = np.array([0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.98, 0.99, 1.0])

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ONES = _BITS.sum(1).astype(np.int64)
_SELECT = np.stack([np.pad(np.flatnonzero(b), (0, 8 - int(b.sum()))) for b in _BITS])


class Pointers:
    """A non-decreasing sequence of numbers: low bytes as they are, the rest in unary in a bit vector."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        self.low, self.high, self.ones = low, high, ones

    @classmethod
    def of(cls, values: np.ndarray) -> Pointers:
        wide = len(values) > 0 and int(values[-1]) > 64 * len(values)
        low = (values & 255).astype(np.uint8) if wide else np.zeros(0, np.uint8)
        top = values >> 8 if wide else values
        bits = np.zeros((int(top[-1]) if len(top) else 0) + len(top) + 1, np.uint8)
        bits[top + np.arange(len(top))] = 1
        high = np.packbits(bits, bitorder="little")
        high = np.pad(high, (0, -len(high) % 8))
        return cls(low, high, np.append(0, np.cumsum(_ONES[high].reshape(-1, 8).sum(1)))[:-1].astype(np.uint32))

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, i, "right") - 1
        left = i - self.ones[word]
        some = self.high.reshape(-1, 8)[word]
        seen = np.cumsum(_ONES[some], 1)
        byte = (seen <= left[:, None]).sum(1)
        row = np.arange(len(i))
        left = left - np.where(byte > 0, seen[row, byte - 1], 0)
        top = word * 64 + byte * 8 + _SELECT[some[row, byte], left] - i
        return top * 256 + self.low[i] if len(self.low) else top


def local_path(folder: str) -> str:
    """The path by which tasks open files of the shared folder."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"the model needs a shared folder that tasks can map into memory, not {folder}")
    return parts.path


def save(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Writes a shard's arrays; a repeated task replaces them by the same ones."""
    os.makedirs(folder, exist_ok=True)
    for part, array in arrays.items():
        path = os.path.join(folder, f"{name}-{part}.npy")
        own = f"{path}.{os.getpid()}.{os.urandom(4).hex()}"
        with open(own, "wb") as f:
            np.save(f, array)
        os.replace(own, path)


def load(folder: str, name: str, part: str) -> np.ndarray:
    return np.load(os.path.join(folder, f"{name}-{part}.npy"), mmap_mode="r")


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where the texts begin among them."""
    words, first = word_hashes(data, offsets)
    n = len(first) - 1
    out = np.full(len(words) + n, END)
    out[np.arange(len(words)) + np.repeat(np.arange(n), np.diff(first))] = words
    return out, first + np.arange(n + 1)


def added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


class Words:
    """The first level: sorted hashes, counts, and where each word's pairs would begin if all were different."""

    def __init__(self, folder: str, shards: list[tuple[int, int, int, int]]):
        # shards: (number, words, tokens, pairs at most), in order
        self.folder, self.shards = folder, shards
        self.base = np.cumsum([0, *(s[1] for s in shards)])
        self.pairs = np.cumsum([0, *(s[3] for s in shards)])
        self.total, self.distinct = sum(s[2] for s in shards), int(self.base[-1])

    def open(self) -> Words:
        self.hashes, self.counts, self.room = ([load(self.folder, f"words-{s[0]}", part) for s in self.shards] for part in ("hashes", "counts", "room"))
        self.lowest = np.array([h[0] for h in self.hashes], np.uint64)
        return self

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places of sorted hashes among all words, or -1."""
        out = np.full(len(hashes), -1)
        cuts = np.append(np.searchsorted(hashes, self.lowest), len(hashes))
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                at = np.searchsorted(self.hashes[i], hashes[a:b])
                hit = self.hashes[i][np.minimum(at, len(self.hashes[i]) - 1)] == hashes[a:b]
                out[a:b][hit] = at[hit] + self.base[i]
        return out

    def take(self, parts: list[np.ndarray], at: np.ndarray) -> np.ndarray:
        """Values at places among all words."""
        shard = np.searchsorted(self.base, at, "right") - 1
        out = np.zeros(len(at), np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(len(self.shards) + 1))
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                out[order[a:b]] = parts[i][at[order[a:b]] - self.base[i]]
        return out

    def shard_of(self, context: np.ndarray, word: np.ndarray, count: np.ndarray, shards: int) -> np.ndarray:
        """Shard of each pair. Pairs lie in order, and a frequent context spreads over as many shards as it needs."""
        shard = np.searchsorted(self.base, context, "right") - 1
        begin = self.take(self.room, context) + self.pairs[shard]
        place = begin + np.minimum(count, self.distinct) * (word / self.distinct)
        return np.minimum(place * (shards / self.pairs[-1]), shards - 1).astype(np.int64)


def opened(words: Words) -> Words:
    cache = worker_cache()
    if words.folder not in cache:
        cache[words.folder] = words.open()
    return cache[words.folder]


def counted(docs: DataFrame, keys_of: Callable, shard_of: Callable) -> DataFrame:
    """Counts what ``keys_of`` finds in the texts: per task and shard one row with its keys and counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, data, offsets in text_blocks(batch):
                held.append(keys_of(data, offsets))
                size += len(held[-1][0])
                if size > HELD:
                    held = [added(*map(np.concatenate, zip(*held, strict=True)))]
                    size = len(held[0][0])
                    if size > HELD // 2:
                        yield sent(*held[0])
                        held, size = [], 0
        if held:
            yield sent(*added(*map(np.concatenate, zip(*held, strict=True))))

    def sent(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        shards = shard_of(keys)
        first = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])) if len(keys) else np.zeros(0, np.int64)
        rows = []
        for a, b in zip(first, [*first[1:], len(keys)], strict=True):
            once = counts[a:b] == 1  # most are: no need to send their counts
            rows.append((int(shards[a]), keys[a:b][once].tobytes(), keys[a:b][~once].tobytes(), counts[a:b][~once].astype(np.uint32).tobytes()))
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), *[pa.binary()] * 3))], ["shard", "once", "more", "counts"])

    return docs.select("text").mapInArrow(count, "shard long, once binary, more binary, counts binary").repartition("shard").sortWithinPartitions("shard")


def merged(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    once, more, counts = (np.frombuffer(b"".join(shard.column(c).to_pylist()), t) for c, t in ((1, np.uint64), (2, np.uint64), (3, np.uint32)))
    return added(np.concatenate([once, more]), np.concatenate([np.ones(len(once), np.int64), counts.astype(np.int64)]))


def learn_words(docs: DataFrame, folder: str, shards: int) -> Words:
    def found(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(tokens(data, offsets)[0], return_counts=True)

    def shard(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in groups(batches, 1):
            number = part.column(0)[0].as_py()
            hashes, counts = merged(part)
            # The number of different words isn't known yet; a context can't have more pairs than it has followers.
            room = np.cumsum(counts)
            save(folder, f"words-{number}", hashes=hashes, counts=counts.astype(np.uint32 if counts.max() < 1 << 32 else np.int64), room=room - counts)
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (number, len(hashes), int(counts.sum()), int(room[-1]))], ["shard", "words", "tokens", "room"])

    rows = counted(docs, found, shard).mapInArrow(write, "shard long, words long, tokens long, room long").collect()  # one for each shard
    return Words(folder, sorted(map(tuple, rows)))


def pair_keys(words: Words, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each token: its place among the words (or -1), its count, and its context's place; and where texts begin."""
    found, first = tokens(data, offsets)
    distinct, which = np.unique(np.append(found, END), return_inverse=True)
    at = words.find(distinct)
    counts = np.where(at >= 0, words.take(words.counts, np.maximum(at, 0)), 0) if words.distinct else np.zeros(len(at), np.int64)
    end = at[which[-1]]
    at, counts = at[which[:-1]], counts[which[:-1]]
    context = np.append(end, at[:-1])
    context[first[:-1]] = end
    return at, counts, context, first


def learn_pairs(docs: DataFrame, words: Words, shards: int) -> tuple[np.ndarray, frozenset[int]]:
    """Writes the second level. Returns the share of the single-word probability for contexts of each size, and the
    numbers of the shards written."""

    def found(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, _, context, _ = pair_keys(opened(words), data, offsets)
        return np.unique(context.astype(np.uint64) << np.uint64(32) | at.astype(np.uint64), return_counts=True)

    def parted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        context, word = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        return context, word, opened(words).take(opened(words).counts, context)

    def shard(keys: np.ndarray) -> np.ndarray:
        context, word, count = parted(keys)
        return opened(words).shard_of(context, word, count, shards)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in groups(batches, 1):
            number = part.column(0)[0].as_py()
            keys, counts = merged(part)
            context, word, total = parted(keys)
            low = int(context[0])
            pointers = Pointers.of(np.searchsorted(context, np.arange(low, int(context[-1]) + 2)))
            stored = np.round(-np.log2(counts / total) * STEPS).astype(np.uint16)
            stored = stored.astype(np.uint8) if stored.max() < 256 else stored
            save(words.folder, f"pairs-{number}", words=word.astype(np.uint32), chances=stored, first=np.array([low, context[-1]]),
                 low=pointers.low, high=pointers.high, ones=pointers.ones)
            # How well each share would have foretold every pair from all others.
            single = (opened(words).take(opened(words).counts, word) + 1) / (words.total + words.distinct + 1)
            others = (counts - 1) / np.maximum(total - 1, 1)
            size = np.log2(total).astype(np.int64)
            gain = np.stack([np.bincount(size, counts * np.log(s * single + (1 - s) * others), 64) for s in SHARES], 1)
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([gain.tobytes()], pa.binary())], ["shard", "gain"])

    if words.distinct >= 1 << 32:
        raise ValueError("the model numbers words with 32 bits, and there are more different ones")
    rows = counted(docs, found, shard).mapInArrow(write, "shard long, gain binary").collect()  # one small table for each shard
    gain = sum((np.frombuffer(r["gain"]).reshape(64, -1) for r in rows), np.zeros((64, len(SHARES))))
    gain[:, -1] += 1e-9  # without any pair, the single-word probability
    return SHARES[gain.argmax(1)], frozenset(r["shard"] for r in rows)


class Pairs:
    """The second level, each shard opened when first needed."""

    def __init__(self, folder: str, written: frozenset[int]):
        self.folder, self.written, self.shards = folder, written, {}

    def shard(self, number: int):
        if number not in self.written:
            return None  # no pair fell there
        if number not in self.shards:
            parts = [load(self.folder, f"pairs-{number}", p) for p in ("words", "chances", "first", "low", "high", "ones")]
            self.shards[number] = (*parts[:3], Pointers(*parts[3:]))
        return self.shards[number]

    def chances(self, number: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Probability of each word after its context, 0 for pairs that weren't seen."""
        out, shard = np.zeros(len(word)), self.shard(number)
        if shard is None:
            return out
        words, chances, (low, high), pointers = shard
        some = np.flatnonzero((context >= low) & (context <= high))
        if not len(some):
            return out
        begin, end = pointers[context[some] - low], pointers[context[some] - low + 1]
        stop = end.copy()
        while (open_ := begin < end).any():
            middle = (begin + end) >> 1
            less = open_ & (words[np.minimum(middle, len(words) - 1)] < word[some])
            begin, end = np.where(less, middle + 1, begin), np.where(open_ & ~less, middle, end)
        hit = (begin < stop) & (words[np.minimum(begin, len(words) - 1)] == word[some])
        out[some[hit]] = 2.0 ** (-chances[begin[hit]].astype(float) / STEPS)
        return out


def score_texts(docs: DataFrame, words: Words, shares: np.ndarray, written: frozenset[int], shards: int, key: str) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, cache = opened(words), worker_cache()
        pairs = cache.setdefault(("pairs", words.folder), Pairs(words.folder, written))
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                at, counts, context, first = pair_keys(known, data, offsets)
                single = (counts + 1) / (known.total + known.distinct + 1)
                both = np.flatnonzero((at >= 0) & (context >= 0))
                chance = single.copy()
                if len(both):
                    keys, which = np.unique(context[both] << 32 | at[both], return_inverse=True)
                    before, word = keys >> 32, keys & 0xFFFFFFFF
                    total = known.take(known.counts, before)
                    shard = known.shard_of(before, word, total, shards)
                    cuts = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(keys))
                    seen = np.concatenate([pairs.chances(int(shard[a]), before[a:b], word[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
                    share = shares[np.log2(total).astype(np.int64)]
                    chance[both] = share[which] * single[both] + ((1 - share) * seen)[which]
                new = np.flatnonzero((at < 0) & (context >= 0))
                if len(new):  # unseen words share what the context leaves to single words
                    before, which = np.unique(context[new], return_inverse=True)
                    chance[new] *= shares[np.log2(known.take(known.counts, before)).astype(np.int64)][which]
                sums = [np.add.reduceat(x, first[:-1]) for x in ((counts > 0).astype(np.int64), np.log10(single), np.log10(chance))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], *map(pa.array, (np.diff(first), *sums))], ["key", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(docs[key].alias("key"), "text")
    return rows.mapInArrow(score, f"key {rows.schema['key'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("key", key)


def score_by_corpus(docs: DataFrame, training: DataFrame, key: str = "doc_id") -> DataFrame:
    """Log10 probability of every row's whole ``text`` under a model of the texts of ``training``.

    Per row: ``key``, ``n_tokens`` (words and the end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (by single words with one added to each count) and ``score`` (by pairs of words, mixed with single
    ones). Null and empty texts have their end alone. Without training texts both scores are those of unknown words.
    """
    spark = docs.sparkSession
    folder = local_path(run_dir(spark, "language-model"))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = learn_words(training, folder, shards)
    shares, written = learn_pairs(training, words, shards) if words.distinct else (np.ones(64), frozenset())
    return score_texts(docs, words, shares, written, shards, key).withColumn("train_tokens", F.lit(words.total).cast("long"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document, learned from all but the seventh that is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_by_corpus(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
