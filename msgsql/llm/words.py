"""Hashes of all words in a block of text, computed over the bytes at once instead of word by word."""

from __future__ import annotations

import numpy as np

from msgsql.llm.blocks import BLOCK_BYTES, worker_cache

#: ASCII white space, which parts words here.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: White space, punctuation and control characters: leaves runs of letters, digits and non-ASCII characters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers so that each bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _bytes(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Whether a byte belongs to a word, and its number (the same for a letter of either case)."""
    cache = worker_cache()
    if ("words", separators) not in cache:
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        number = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        number[ord("A"):ord("Z") + 1] = number[ord("a"):ord("z") + 1]
        cache["words", separators] = inside, number
    return cache["words", separators]


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64. Those for a block are kept, longer ones made when needed."""
    cache = worker_cache()
    known = cache.get("powers")
    if known is None or len(known[0]) < length:
        base, size = 0xD1342543DE82EF95, max(length, BLOCK_BYTES + 1)
        known = tuple(np.cumprod(np.full(size, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
        if size == BLOCK_BYTES + 1:
            cache["powers"] = known
    return known


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z counting as a-z, and where each text's words begin among them.

    ``offsets`` parts the bytes into texts, and words end with their text.
    """
    n = len(data)
    inside, number = _bytes(separators)
    powers, inverses = _powers(n + 1)
    word = np.zeros(n + 1, bool)
    word[:n] = inside[data]
    begins = word[:n].copy()
    begins[1:] &= ~word[:n - 1]
    cuts = offsets[:-1][offsets[:-1] < n]
    begins[cuts] = word[cuts]
    first = np.flatnonzero(begins)
    # A word ends before white space or where the next text begins.
    ends = word[:n] & ~word[1:]
    cuts = cuts[cuts > 0] - 1
    ends[cuts] = word[cuts]
    last = np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(number[data] * powers[:n], out=total[1:])
    return mixed((total[last] - total[first]) * inverses[first]), np.searchsorted(first, offsets)
