"""SentencePiece BPE encoding with seeded merge-dropout, and decoding.

Encoding merges the best neighbours first, from an agenda of candidate merges. With dropout, each candidate is skipped
with the same chance, drawn anew wherever a word stands, so a word is cut in many ways within a text and over the corpus,
and a model trained on such cuts sees rare pieces too. Every cut decodes to the same text.

How a word is cut depends only on which of its candidates are skipped. So the draws are made for each place of a word, by
a hash of the text, the place and the seed, while the cut that follows from them is remembered.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from msgsql.llm.blocks import text_blocks, worker_cache
from msgsql.llm.packing import MAX_WORDS, WordTokenizer, joined, slices
from msgsql.llm.words import mixed
from msgsql.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
DROPOUT = 0.1
SEED = 1
#: Characters from which on a unit's agenda is a heap.
LONG_UNIT = 200
#: Units of up to so many bytes are merged side by side, so many at a time.
SHORT_UNIT, SIDE_BY_SIDE = 40, 4096
#: Piece ids that a worker remembers; it starts afresh beyond that.
MAX_IDS = 1 << 24

GAP = "▁"  # how pieces write a space
LITERAL = "\udfff"  # stands for that sign where the text itself has it; no text holds a lone surrogate
LINE_FEED = -1  # instead of a rank, between units
PLACE, DRAW = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)  # odd factors that part the draws' hashes


class PieceEncoder(WordTokenizer):
    """Encodes and decodes texts with a SentencePiece BPE model that falls back to bytes."""

    def __init__(self, path: str, dropout: float, seed: int):
        from sentencepiece import SentencePieceProcessor

        if not 0 <= dropout <= 1:
            raise ValueError(f"dropout is a share from 0 to 1, not {dropout}")
        self.library = model = SentencePieceProcessor(model_file=path)
        self.dropout, self.seed = dropout, str(seed).encode()
        self.piece_ids: dict[str, int] = {}
        self.bytes_of: list[bytes] = []
        byte_ids = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.piece_ids[piece] = i
                self.bytes_of.append(piece.replace(GAP, " ").encode())
        if len(byte_ids) < 256 or any("\n" in p or GAP in p.lstrip(GAP) for p in self.piece_ids):
            raise ValueError(f"{path} lacks byte pieces, or has pieces that go on after a space or line feed")
        best_first = sorted(self.piece_ids.items(), key=lambda p: (-model.get_score(p[1]), p[1]))
        self.ranks = {piece: rank for rank, (piece, _) in enumerate(best_first)}
        self.byte_ids = [byte_ids[b] for b in range(256)]
        self.learn_pairs()
        self.units = re.compile(rb" *[^ \n]+|\n| +")  # no piece reaches from one of these into the next
        self.reset()

    def reset(self) -> None:
        super().reset()
        self.tries = np.zeros(1024, np.int64)  # candidate merges that each cut looks at

    def cut(self, key: bytes) -> tuple[list[int], int]:
        """Piece ids of a unit, and how many candidate merges were looked at.

        After the unit, ``key`` names the candidates to skip by their places in that order, each after a line feed.
        """
        unit, *skips = [key] if key == b"\n" else key.split(b"\n")
        # A gap sign in the text itself is written in bytes, so that it doesn't come back as a space.
        parts = list(unit.decode().replace(GAP, LITERAL).replace(" ", GAP))
        merge = self.merge_long if len(parts) > LONG_UNIT else self.merge
        tried = merge(parts, map(int, skips))
        ids, pieces = [], self.piece_ids
        for part in parts:
            if part in pieces:
                ids.append(pieces[part])
            else:  # a single character that isn't a piece
                ids += [self.byte_ids[b] for b in (GAP if part == LITERAL else part).encode()]
        return ids, tried

    def learn_pairs(self) -> None:
        """Which pieces two neighbours merge into, as a table: pieces are named by their ranks.

        What a piece merges with lies in the table from that piece's own begin on, in places that no other piece uses.
        """
        ranks, none = self.ranks, len(self.ranks)
        merges = defaultdict(list)
        for piece, rank in ranks.items():
            for i in range(1, len(piece)):
                one, two = ranks.get(piece[:i]), ranks.get(piece[i:])
                if one is not None and two is not None:
                    merges[one].append((two, rank))
        self.begin = np.zeros(none + 1, np.int64)
        self.owner = np.full(2 * none + 2, -1, np.int32)
        self.merged = np.full(2 * none + 2, none, np.int32)
        for one, pairs in sorted(merges.items(), key=lambda m: -len(m[1])):
            two, rank = np.array(pairs).T
            begin = one
            while (self.owner[begin + two] >= 0).any():
                begin += 997
                if begin + none >= len(self.owner):
                    self.owner = np.append(self.owner, np.full(begin + none, -1, np.int32))
                    self.merged = np.append(self.merged, np.full(begin + none, none, np.int32))
            self.begin[one], self.owner[begin + two], self.merged[begin + two] = begin, one, rank
        self.id_of = np.array([self.piece_ids[p] for p in ranks], np.int64)
        self.rank_of_character = np.full(0x110000, none, np.int32)
        for piece, rank in ranks.items():
            if len(piece) == 1:
                self.rank_of_character[ord(piece)] = rank
        self.rank_of_character[ord(" ")] = self.rank_of_character[ord(GAP)]
        self.rank_of_character[ord(GAP)] = none  # in a text that sign is written in bytes
        self.rank_of_character[ord("\n")] = LINE_FEED
        self.known = re.compile("[" + "".join(re.escape(p.replace(GAP, " ")) for p in ranks if len(p) == 1) + r"]+(\n|\Z)")

    def all_known(self, key: bytes) -> bool:
        """Whether a unit has no character that isn't a piece."""
        return self.known.match(key.decode()) is not None

    def rank_of_pair(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Ranks of merged neighbours, or the number of ranks where they don't merge."""
        at = self.begin[one] + two
        return np.where(self.owner[at] == one, self.merged[at], len(self.ranks))

    def cut_short(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of short units without unknown characters, one after another, and how many ids and candidates each has."""
        units, _, skips = zip(*[k.partition(b"\n") for k in keys], strict=True)
        texts = b"\n".join(units).decode()
        ranks = self.rank_of_character[np.frombuffer(texts.encode("utf-32-le"), np.uint32)]
        ends = np.append(np.flatnonzero(ranks == LINE_FEED), len(ranks))
        first = np.append(0, ends[:-1] + 1)
        ids, sizes, tries = [], np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        order = np.argsort(ends - first, kind="stable")
        for begin in range(0, len(order), SIDE_BY_SIDE):  # of about the same length
            some = order[begin:begin + SIDE_BY_SIDE]
            found, sizes[some], tries[some] = self.merge_all(ranks, first[some], (ends - first)[some], [skips[i] for i in some.tolist()])
            ids.append(found)
        begins = np.zeros(len(keys), np.int64)
        begins[order] = np.cumsum(sizes[order]) - sizes[order]
        return slices(np.concatenate(ids), begins, sizes), sizes, tries

    def merge_all(self, ranks: np.ndarray, first: np.ndarray, sizes: np.ndarray, skips: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merges many units, a column each, which all take their next candidate at the same time.

        ``first`` and ``sizes`` say where each unit's characters lie among ``ranks``.
        """
        n, width, none = len(first), int(sizes.max()), len(self.ranks)
        rows = np.arange(width + 2)[:, None]  # a row for each character, and one before and after them
        inside = (rows > 0) & (rows <= sizes)
        parts = np.where(inside, ranks[np.where(inside, first + rows - 1, 0)], none).astype(np.int32)
        # Each part's rank with the next one, and its row, so that the smallest number is the leftmost of the best.
        agenda = np.full((width + 2, n), none << 8, np.int32)
        agenda[:-1] = self.rank_of_pair(parts[:-1], parts[1:]) << 8 | rows[:-1]
        before, after = (np.repeat(x, n).astype(np.int32) for x in (rows - 1, rows + 1))
        many = np.array([s.count(b"\n") + 1 if s else 0 for s in skips])
        skip_at = np.full((n, many.max() + 1), -1)
        skip_at[np.arange(many.max() + 1) < many[:, None]] = np.array(b"\n".join(filter(None, skips)).split(), np.int64)
        skipped, tried = np.zeros(n, np.int64), np.zeros(n, np.int64)
        flat, plan = parts.reshape(-1), agenda.reshape(-1)
        while True:
            best = agenda.min(0)
            unit = np.flatnonzero(best < none << 8)
            if not len(unit):
                break
            best = best[unit]
            row = best & 255
            skip = skip_at[unit, skipped[unit]] == tried[unit]
            tried[unit] += 1
            if skip.any():
                plan[row[skip] * n + unit[skip]] = none << 8
                skipped[unit[skip]] += 1
                unit, best, row = unit[~skip], best[~skip], row[~skip]
            here, new = row * n + unit, best >> 8
            gone = after[here] * n + unit
            left, right = before[here], after[gone]
            flat[here], flat[gone], plan[gone] = new, none, none << 8
            after[here], before[right * n + unit] = right, row
            plan[here] = self.rank_of_pair(new, flat[right * n + unit]) << 8 | row
            plan[left * n + unit] = self.rank_of_pair(flat[left * n + unit], new) << 8 | left
        parts = parts.T
        kept = parts < none
        return self.id_of[parts[kept]], kept.sum(1), tried

    def merge(self, parts: list[str], skips: Iterator[int]) -> int:
        """Merges the parts of a short unit in place; the agenda is a list of each part's rank with the next."""
        get, none = self.ranks.get, len(self.ranks)
        agenda = [get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        tried, skip = 0, next(skips, -1)
        while agenda:
            best = min(agenda)
            if best == none:
                break
            i = agenda.index(best)
            tried += 1
            if tried - 1 == skip:
                agenda[i], skip = none, next(skips, -1)
                continue
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = get(parts[i - 1] + parts[i], none)
            if i < len(agenda):
                agenda[i] = get(parts[i] + parts[i + 1], none)
        return tried

    def merge_long(self, parts: list[str], skips: Iterator[int]) -> int:
        """The same for a long unit, with the agenda in a heap."""
        n, tried, skip = len(parts), 0, next(skips, -1)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda: list[tuple] = []

        def add(a: int, b: int) -> None:
            rank = self.ranks.get(parts[a] + parts[b]) if a >= 0 and b < n else None
            if rank is not None:
                heapq.heappush(agenda, (rank, a, b, len(parts[a]), len(parts[b])))

        for i in range(n - 1):
            add(i, i + 1)
        while agenda:
            _, i, j, *sizes = heapq.heappop(agenda)
            if [len(parts[i]), len(parts[j])] != sizes:
                continue  # one of them has been merged meanwhile
            tried += 1
            if tried - 1 == skip:
                skip = next(skips, -1)
                continue
            parts[i], parts[j] = parts[i] + parts[j], ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            add(before[i], i)
            add(i, k)
        parts[:] = filter(None, parts)
        return tried

    def encoded_all(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The library cuts plain words as they are; it puts the space before them itself.
        plain = [w[:1] == b" " and w[-1:] != b" " and w.isascii() and b"\n" not in w for w in words]
        short = [not p and len(w) <= SHORT_UNIT and w[:1] != b"\n" and self.all_known(w) for w, p in zip(words, plain, strict=True)]
        kind = np.where(plain, 0, np.where(short, 1, 2))
        plain, short, others = ([words[i] for i in np.flatnonzero(kind == k).tolist()] for k in range(3))
        ids, sizes = joined(self.library.encode([w[1:].decode() for w in plain], num_threads=1))
        found = [(ids, sizes, np.fromiter(map(len, plain), np.int64, len(plain)) - sizes)]
        if short:
            found.append(self.cut_short(short))
        if others:
            lists, tries = zip(*map(self.cut, others), strict=True)
            found.append((*joined(lists), np.array(tries)))
        ids, sizes, tries = map(np.concatenate, zip(*found, strict=True))
        place = np.argsort(np.argsort(kind, kind="stable"))  # of each word among those found
        begins = np.cumsum(sizes) - sizes
        last = len(self.number)
        if last > len(self.tries):
            self.tries = np.resize(self.tries, 2 * last)
        self.tries[last - len(words):last] = tries[place]
        return slices(ids, begins[place], sizes[place]), sizes[place]

    def merged_between(self, keys: np.ndarray, draw: int | np.ndarray) -> np.ndarray:
        """How many candidates are merged before the next one is skipped: as many as if each were drawn by itself."""
        drawn = ((mixed(keys + np.asarray(draw, np.uint64) * DRAW) >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53
        with np.errstate(divide="ignore"):
            return np.minimum(np.log(drawn) / np.log1p(-self.dropout), 1 << 40).astype(np.int64)

    def with_skips(self, units: list[bytes], keys: np.ndarray) -> np.ndarray:
        """Numbers of the cuts of all units, each with the skips that its own key draws."""
        begin = np.zeros(len(units), np.int64)  # the first candidate not drawn for yet
        for i in [i for i, u in enumerate(units) if len(u) > LONG_UNIT]:  # these have many, so all are drawn at once
            most = 3 * len(units[i])  # each merge adds two candidates at most
            skips = np.cumsum(self.merged_between(keys[i:i + 1], np.arange(most)) + 1) - 1
            units[i] = b"\n".join([units[i], *(b"%d" % s for s in skips[skips < most].tolist())])
            begin[i] = 1 << 40
        at = self.numbers(units)
        left, draw = np.arange(len(units)), 0
        while len(left):
            skip = begin[left] + self.merged_between(keys[left], draw)
            hit = skip < self.tries[at[left]]
            left, skip = left[hit], skip[hit]
            for i, s in zip(left.tolist(), skip.tolist(), strict=True):
                units[i] = b"%b\n%d" % (units[i], s)
            at[left] = self.numbers([units[i] for i in left.tolist()])
            begin[left] = skip + 1
            draw += 1
        return at

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Piece ids of UTF-8 texts."""
        if len(self.number) > MAX_WORDS or self.ends[len(self.number)] > MAX_IDS:
            self.reset()
        found = [self.units.findall(b" " + t) if t else [] for t in texts]
        sizes = np.array([len(x) for x in found], np.int64)
        ends = np.cumsum(sizes)
        units = list(chain.from_iterable(found))
        if self.dropout:
            of_text = np.array([int.from_bytes(hashlib.blake2b(t, digest_size=8, key=self.seed).digest(), "big") for t in texts], np.uint64)
            places = np.arange(len(units)) - np.repeat(ends - sizes, sizes)
            at = self.with_skips(units, mixed(np.repeat(of_text, sizes) + places.astype(np.uint64) * PLACE))
        else:
            at = self.numbers(units)
        until = np.append(0, np.cumsum(self.ends[at + 1] - self.ends[at]))[ends]
        return np.split(self.ids_at(at), until[:-1])

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of piece ids."""
        of = self.bytes_of
        return b"".join([of[i] for i in ids.tolist()])[1:]


def piece_encoder(path: str, dropout: float, seed: int) -> PieceEncoder:
    cache, key = worker_cache(), ("pieces", path, dropout, seed)
    if key not in cache:
        cache[key] = PieceEncoder(path, dropout, seed)
    return cache[key]


def encode_pieces(docs: DataFrame, vocabulary: str, dropout: float = DROPOUT, seed: int = SEED, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` and ``n_pieces`` of every row's whole text, and ``restored``: whether the ids decode to it.

    The same text, seed and dropout always give the same ids; without dropout they are those of the SentencePiece
    library. Null and empty texts have no pieces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary, dropout, seed)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                ids = encoder.encode(texts)
                sizes = np.array([len(x) for x in ids], np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(np.concatenate(ids).astype(np.int32)))
                restored = [encoder.decode(x) == t for x, t in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], lists, pa.array(sizes), pa.array(restored)], ["key", "ids", "n_pieces", "restored"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>, n_pieces long, restored boolean").withColumnRenamed("key", key)


def decode_pieces(rows: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and ``text`` of rows of piece ids; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary, 0.0, 0)
        for batch in batches:
            texts = [None if x is None else encoder.decode(np.array(x, np.int64)).decode(errors="replace") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "text"])

    chosen = rows.select(rows[key].alias("key"), rows[ids].alias("ids"))
    return chosen.mapInArrow(decode, f"key {chosen.schema['key'].dataType.simpleString()}, text string").withColumnRenamed("key", key)


def document_pieces(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document cut into pieces with merge-dropout."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_pieces(read_table(spark, folder, "documents"), vocabulary)
