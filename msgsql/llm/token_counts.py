"""Token counts of whole texts by a byte-level BPE tokenizer compiled to a finite-state transducer.

A byte-level BPE file splits a text into pieces by a fixed pattern and merges bytes inside each piece.
Counting needs no token ids, so the merges are compiled into a deterministic transducer over bytes. Each
transition carries how many tokens the piece read so far gains (or loses, when a merge joins some). States
hold the longest suffix that a token may still extend, with the last token at each position in it. States and
transitions are compiled when a text first needs them, and kept by the Python worker.

Texts are cut into chunks of equal length that all advance together, one byte per step. A chunk maps the
state it is entered in to its exit state and count. From the chunk's first piece boundary on that map is constant. For
chunks without a boundary it is worked out for the states that the chunk before may end in, which are few, and a
parallel scan composes the maps. So a long text without any word boundary takes no longer than others.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from msgsql.llm.blocks import text_blocks, worker_cache
from msgsql.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Documents with more tokens than this don't fit the context window that most training runs use.
TOKEN_LIMIT = 1024

CHUNK = 256
#: A worker starts afresh with its states beyond this number, which bounds their memory to about 200 MB.
MAX_STATES = 200_000

#: Follows the last byte of a chunk's head.
END = 256
#: The low half of a number that joins two.
STATE = (1 << 32) - 1

# Classes of characters that the split pattern tells apart.
SPACE, BLANK, LETTER, NUMBER, OTHER, QUOTE = range(6)


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def character_classes() -> np.ndarray:
    """Class of each code point."""
    out = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, (c for c in range(0x110000) if not 0xD800 <= c < 0xE000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        for m in regex.finditer(pattern, every):
            first, last = ord(m[0][0]), ord(m[0][-1])
            out[first:last + 1] = kind
    out[0xD800:0xE000] = OTHER
    out[ord(" ")], out[ord("'")] = SPACE, QUOTE
    return out


def piece_starts(code: np.ndarray, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a new piece starts at each character; ``first`` marks characters that begin a text.

    The pattern is 's|'t|'re|'ve|'m|'ll|'d| ?L+| ?N+| ?[^ws L N]+|ws+(?!not ws)|ws+: what a character starts
    depends on its neighbours alone.
    """
    kind = classes[code]
    n = len(code)
    before = np.empty_like(kind)
    before[1:], before[:1] = kind[:-1], BLANK
    before[first] = BLANK
    blank, was_blank = kind <= BLANK, before <= BLANK
    other = kind >= OTHER
    starts = np.where(other, before < OTHER, kind != before) & ~blank & (before != SPACE)
    # White space: a run is one piece but for its last character, if text follows.
    ends_run = np.ones(n, bool)
    ends_run[:-1] = ~blank[1:]
    followed = np.zeros(n, bool)
    followed[:-1] = ~first[1:]
    starts |= blank & (~was_blank | (ends_run & followed))
    starts |= first
    # Contractions, where a piece starts with the quote itself.
    at = np.flatnonzero((kind == QUOTE) & starts)
    if len(at):
        limit = np.append(np.flatnonzero(first), n)
        room = limit[np.searchsorted(limit, at, "right")] - at
        one, two = code[np.minimum(at + 1, n - 1)], code[np.minimum(at + 2, n - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"]) & (room > 1)
        long = np.isin(one.astype(np.int64) << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]) & (room > 2)
        for hit, size in ((short, 2), (long, 3)):
            cut = at[hit] + size
            starts[at[hit] + 1] = False
            cut = cut[cut < n]
            # A space after the contraction starts a piece already; anything else starts one here.
            starts[cut] = True
    return starts


def spans(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``low`` to before its ``high``, one span after another."""
    sizes = high - low
    return np.repeat(high - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class CountingTransducer:
    """Counts the BPE tokens of byte strings; ``advance`` moves many states by one byte each."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        letters = byte_alphabet()
        as_bytes = lambda s: bytes(letters[c] for c in s)
        self.rank = {}
        for rank, pair in enumerate(merges):
            a, b = map(as_bytes, pair.split(" ") if isinstance(pair, str) else pair)
            self.rank.setdefault((a, b), rank)
        self.tokens = {t for t in map(as_bytes, vocabulary) if self.merged(t) == [t]}
        self.extends = {t[:i] for t in self.tokens for i in range(len(t))}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def merged(self, text: bytes) -> list[bytes]:
        """The tokens of one piece, by repeated merging of the best pair."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            best, i = min((self.rank.get(p, 1 << 60), i) for i, p in enumerate(zip(parts, parts[1:], strict=False)))
            if best == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def reset(self) -> None:
        # A state: (suffix, last token at each position in and around it, token count there less the count now).
        start = (b"", (b"",), (0,))
        self.states, self.number = [start], {start: 0}
        self.table = np.full((1024, 256), -1, np.int32)  # next state * 64 + tokens gained + 32

    def fits(self, a: bytes, b: bytes) -> bool:
        """Whether two tokens stay apart when they meet."""
        if (a, b) not in self.pairs:
            self.pairs[a, b] = self.merged(a + b) == [a, b]
        return self.pairs[a, b]

    def compile(self, state: int, byte: int) -> None:
        suffix, last, counts = self.states[state]
        text = suffix + bytes([byte])
        for i in range(len(text)):
            token = text[i:]
            if token in self.tokens and (not last[i] or self.fits(last[i], token)):
                break
        else:
            raise ValueError("the vocabulary lacks a single byte")
        gained = counts[i] + 1
        keep = next(i for i in range(len(text) + 1) if text[i:] in self.extends)
        new = (text[keep:], (*last, token)[keep:], tuple(c - gained for c in (*counts, gained)[keep:]))
        if new not in self.number:
            self.number[new] = len(self.states)
            self.states.append(new)
            if len(self.states) > len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        self.table[state, byte] = self.number[new] * 64 + gained + 32

    def advance(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and tokens gained."""
        at = states * 256 + data
        found = self.table.ravel()[at]
        if found.min(initial=0) < 0:
            for x in np.unique(at[found < 0]):
                self.compile(int(x) >> 8, int(x) & 255)
            found = self.table.ravel()[at]
        return found >> 6, (found & 63) - 32

    def count(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Number of tokens of each piece; ``starts`` marks the first byte of every piece."""
        if len(self.states) > MAX_STATES:
            self.reset()
        n = len(data)
        if not n:
            return np.zeros(0, np.int64)
        chunks = -(-n // CHUNK)
        pad = chunks * CHUNK - n
        columns = np.pad(data, (0, pad)).reshape(chunks, CHUNK).T.astype(np.int64)
        fresh = np.pad(starts, (0, pad), constant_values=True).reshape(chunks, CHUNK).T
        gained = np.empty((CHUNK, chunks), np.int8)
        # Each chunk as if a piece began with it: right from its first boundary on.
        state = np.zeros(chunks, np.int64)
        for i in range(CHUNK):
            state[fresh[i]] = 0
            state, gained[i] = self.advance(state, columns[i])
        # Chunks that begin inside a piece count anew up to their first boundary.
        heads = np.flatnonzero(~fresh[0])
        before = ~np.logical_or.accumulate(fresh[:, heads])
        gained[:, heads] = np.where(before, 0, gained[:, heads])
        counts = np.add.reduceat(gained.T.ravel()[:n], np.flatnonzero(starts), dtype=np.int64)
        piece = np.cumsum(starts)[heads * CHUNK] - 1
        np.add.at(counts, piece, self.head_counts(heads, np.where(before, columns[:, heads], END), state))
        return counts

    def head_counts(self, heads: np.ndarray, data: np.ndarray, exits: np.ndarray) -> np.ndarray:
        """Tokens gained by the head of each chunk in ``heads``: its bytes in ``data`` up to ``END``.

        ``exits`` holds each chunk's exit state if a piece began with it. That is right for chunks with a boundary, and a
        good guess for the others.
        """
        if not len(heads):
            return np.zeros(0, np.int64)
        is_open = data[-1] != END  # no boundary, so the exit depends on the entry
        follows = np.append(is_open[:-1] & (np.diff(heads) == 1), False)  # the next head is entered from this one
        # Equal heads share one map. Without open chunks each is entered in one state only.
        kind = np.arange(len(heads))
        if follows.any():
            rows = np.ascontiguousarray(data.T.astype(np.int16))
            kind = np.unique(rows.view(f"V{2 * CHUNK}").ravel(), return_inverse=True)[1].ravel()
        sample = np.zeros(kind.max() + 1, np.int64)
        sample[kind] = np.arange(len(heads))
        links = np.unique(kind[:-1][follows[:-1]] << 32 | kind[1:][follows[:-1]])
        # The maps: by kind and entry state, the exit state and count. They grow until they hold every exit of the maps before.
        entry = kind << 32 | exits[heads - 1]
        keys, ends, gains = (np.zeros(0, np.int64) for _ in range(3))
        new = np.unique(entry)
        while len(new):
            end, gain = self.run(new & STATE, data[:, sample[new >> 32]])
            keys, ends, gains = (np.concatenate(x) for x in ((keys, new), (ends, end), (gains, gain)))
            low, high = np.searchsorted(links, new >> 32 << 32), np.searchsorted(links, (new >> 32) + 1 << 32)
            new = np.setdiff1d((links[spans(low, high)] & STATE) << 32 | np.repeat(end, high - low), keys)
        order = np.argsort(keys)
        keys, ends, gains = keys[order], ends[order], gains[order]
        # Composition: a node is a head with one of its entry states, and a hop leads to the node it enters next. Each
        # step doubles the hops, and with them the nodes known to be passed.
        low, high = np.searchsorted(keys, kind << 32), np.searchsorted(keys, kind + 1 << 32)
        base = np.cumsum(high - low) - high  # node = base + place in the maps
        head, at = np.repeat(np.arange(len(heads)), high - low), spans(low, high)
        hop = np.full(len(at) + 1, len(at))
        onward = np.flatnonzero(follows[head])
        after = head[onward] + 1
        hop[onward] = base[after] + np.searchsorted(keys, kind[after] << 32 | ends[at[onward]])
        passed = np.zeros(len(at) + 1, bool)
        known = ~np.append(False, follows[:-1])
        passed[base[known] + np.searchsorted(keys, entry[known])] = True
        for _ in range(len(heads).bit_length() if follows.any() else 0):
            passed[hop[passed]] = True
            hop = hop[hop]
        return gains[at[passed[:-1]]]

    def run(self, state: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exit states and tokens gained by columns of bytes that go on to ``END``."""
        state, total = state.copy(), np.zeros(len(state), np.int64)
        at = np.arange(len(state))
        for row in data:
            at = at[row[at] != END]
            if not len(at):
                break
            state[at], gained = self.advance(state[at], row[at])
            total[at] += gained
        return state, total


class TokenCounter:
    """Counts tokens of texts for a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"].get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.needles = [s.encode() for s in special]
        self.transducer = CountingTransducer(spec["model"]["vocab"], spec["model"]["merges"])
        self.classes = character_classes()

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text in a block of UTF-8 bytes. A special token's string counts as one token."""
        raw = data.tobytes()
        extra = np.zeros(len(offsets) - 1, np.int64)
        texts = offsets[:-1]
        if self.special and any(s in raw for s in self.needles):
            # Cut the special strings out; what lies between them is split and merged on its own.
            parts, owner = [], []
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                pieces = self.special.split(raw[a:b].decode())
                extra[i] = len(pieces) - 1
                parts += pieces
                owner += [i] * len(pieces)
            sizes = np.array([len(p.encode()) for p in parts])
            raw, data = "".join(parts).encode(), None
            texts = np.cumsum(sizes) - sizes
            owner = np.array(owner)
        else:
            owner = np.arange(len(extra))
        if not raw:
            return extra
        data = np.frombuffer(raw, np.uint8)
        code = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        lead = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
        real = np.append(texts[1:], len(data)) > texts
        first = np.zeros(len(data), bool)
        first[texts[real]] = True
        starts = np.zeros(len(data), bool)
        starts[lead] = piece_starts(code, self.classes, first[lead])
        pieces = np.flatnonzero(starts)
        per_piece = self.transducer.count(data, starts)
        per_text = np.add.reduceat(per_piece, np.searchsorted(pieces, texts[real]))
        np.add.at(extra, owner[real], per_text)
        return extra


def counter(path: str) -> TokenCounter:
    cache = worker_cache()
    if path not in cache:
        cache[path] = TokenCounter(path)
    return cache[path]


def with_token_counts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``vocabulary`` is the path of a byte-level BPE tokenizer file that executors can open. Null and empty texts
    have no tokens. Repeated rows are counted each on their own, and other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(vocabulary)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(np.diff(offsets)), pa.array(tokens.count(data, offsets))],
                    ["key", "n_bytes", "n_tokens"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds the usual context window."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counts = with_token_counts(read_table(spark, folder, "documents"), vocabulary)
    return counts.withColumn("over_limit", counts.n_tokens > TOKEN_LIMIT)
