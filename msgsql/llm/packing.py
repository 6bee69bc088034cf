"""Packing of tokenized documents into training sequences of a fixed length.

Shortest-pack-first over the histogram of lengths: lengths are placed longest first, each in the open packs with the
most room, and what is kept is only how many packs follow each pattern. The histogram has at most as many entries as a
sequence has tokens, whatever the size of the corpus. Documents then find their places by their rank among
those of the same length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgsql.llm.blocks import text_blocks, use_small_batches, worker_cache
from msgsql.session import shared_dir
from msgsql.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_TOKEN = 2

#: Words whose ids a worker remembers; it starts afresh beyond that. Bounds memory to about 250 MB.
MAX_WORDS = 1_000_000
#: Punctuation that ends a word.
LAST_SIGNS = re.compile(rb"(?<=[a-z0-9])[!-/:-@\[-`{-~]+(?=\s|$)")
#: Documents of one length are ranked in this many parts.
RANK_PARTS = 1024


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up; ``new`` lists those without ids as yet."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


def joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids, one after another, and their sizes."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum()), sizes


def slices(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of ``values``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class WordTokenizer:
    """Token ids of texts for a tokenizer that ignores case and never joins what white space parts.

    Such a tokenizer gives a text the ids of its words, one after another, so each word is looked up once. It parts
    letters from punctuation too, so that a word is the same one before a comma, and a run of the letters a-z goes to
    its merges as it is.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.merges = self.library.model
        self.reset()

    def reset(self) -> None:
        self.number = WordNumbers()
        self.ends = np.zeros(1024, np.int64)  # of each word's ids in the pool, after a first 0
        self.pool = np.zeros(4096, np.uint32)

    def encoded(self, word: bytes) -> list[int]:
        text = word.decode()
        if text.isascii() and text.isalpha():
            return [token.id for token in self.merges.tokenize(text)]
        return self.library.encode(text, add_special_tokens=False).ids

    def encoded_all(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and how many each has."""
        return joined([self.encoded(word) for word in words])

    def learn(self) -> None:
        """Finds the ids of all new words."""
        ids, sizes = self.encoded_all(self.number.new)
        last = len(self.number)
        first = last - len(sizes)
        if last >= len(self.ends):
            self.ends = np.resize(self.ends, 2 * last)
        self.ends[first + 1:last + 1] = self.ends[first] + np.cumsum(sizes)
        begin, end = self.ends[first], self.ends[last]
        if end > len(self.pool):
            self.pool = np.resize(self.pool, 2 * end)
        self.pool[begin:end] = ids
        self.number.new = []

    def ids(self, text: bytes) -> np.ndarray:
        if b"<|" in text:  # the library looks for special tokens in the text as it is
            return np.array(self.library.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
        return self.ids_of(LAST_SIGNS.sub(rb" \g<0>", text.lower()).split())  # at ASCII white space

    def ids_of(self, words: list[bytes]) -> np.ndarray:
        if len(self.number) > MAX_WORDS:
            self.reset()
        return self.ids_at(self.numbers(words))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers, with their ids known from now on."""
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        if self.number.new:
            self.learn()
        return at

    def ids_at(self, at: np.ndarray) -> np.ndarray:
        """The ids of numbered words, one after another."""
        first = self.ends[at]
        return slices(self.pool, first, self.ends[at + 1] - first)


def word_tokenizer(path: str) -> WordTokenizer:
    cache = worker_cache()
    if path not in cache:
        cache[path] = WordTokenizer(path)
    return cache[path]


def token_pieces(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS, end: int = END_TOKEN,
                 with_ids: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's tokens and its ``end`` token, cut after each ``most`` tokens.

    Per piece: ``key``, ``start``, ``length``, ``ids_crc32`` (of the ids as unsigned little-endian 32-bit numbers),
    ``doc_tokens`` and, ``with_ids``, the ``ids``. A null or empty text has its end token alone.
    """
    columns = ["key", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokenizer(vocabulary)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                raw, out = data.tobytes(), []
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    ids = np.append(tokens.ids(raw[a:b]), end).astype("<u4")
                    for start in range(0, len(ids), most):
                        piece = ids[start:start + most]
                        out.append((rows.start + i, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), *[piece] * with_ids))
                at, *rest = zip(*out, strict=True)
                kinds = [pa.int64()] * 4 + [pa.list_(pa.int32())] * with_ids
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *(pa.array(x, t) for x, t in zip(rest, kinds, strict=True))], columns)

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long"
    return rows.mapInArrow(cut, schema + ", ids array<int>" * with_ids).withColumnRenamed("key", key)


def packing_patterns(histogram: dict[int, int], most: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that together fill a sequence, and how many sequences follow each."""
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by room left
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r in open_packs if r >= length), default=None)
            if room is None:  # new packs, each filled with this length as far as it goes
                fill = most // length
                for pieces, count in ((fill, left // fill), (left % fill, 1)):
                    if pieces and count:
                        open_packs[most - pieces * length].append(((length,) * pieces, count))
                break
            pattern, count = open_packs[room].pop()
            used = min(left, count)
            if used < count:
                open_packs[room].append((pattern, count - used))
            if not open_packs[room]:
                del open_packs[room]
            open_packs[room - length].append(((*pattern, length), used))
            left -= used
    return [pack for packs in open_packs.values() for pack in packs]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Runs of ranks: (length, first rank, one past the last, sequence of the first, offset in the sequence)."""
    ranks: dict[int, int] = defaultdict(int)
    out, sequence = [], 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            out.append((length, ranks[length], ranks[length] + count, sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return out


def packed(pieces: DataFrame, most: int = SEQUENCE_TOKENS, key: str = "doc_id") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``most`` tokens.

    The pieces must come from a checkpoint or a table, as they are read several times.
    """
    spark = pieces.sparkSession
    parted = pieces.withColumn("part", F.pmod(F.xxhash64(key, "start"), F.lit(RANK_PARTS)))
    counts = parted.groupBy("length", "part").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most `most` rows
    runs = spark.createDataFrame(places(packing_patterns(histogram, most)), "length long, low long, high long, first long, offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(key, "start"))
    ranked = parted.withColumn("rank", within).join(counts, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before") - 1)
    # The runs follow from the histogram, so the corpus doesn't add to them.
    placed = ranked.join(F.broadcast(runs), "length").where("rank >= low and rank < high")
    return placed.select(*pieces.columns, (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Documents packed into sequences: one row per piece, with its place. An empty table gives no rows."""
    shared_dir(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    return packed(token_pieces(docs, vocabulary, most, with_ids=with_ids).checkpoint(), most)


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's place in the training sequences."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(read_table(spark, folder, "documents"), vocabulary)
