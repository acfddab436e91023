"""Hashes of words and word n-grams for whole batches of texts at once.

Texts arrive as Arrow arrays, whose bytes lie in one buffer. Words are found
and hashed on that buffer with array operations, so no Python object is made
for a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

NGRAM = 5
_SPACE = 32
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1


def letter_table(punctuation_parts: bool = False) -> np.ndarray:
    """Byte map that lower-cases A-Z and turns white space, and ASCII punctuation if asked, into blanks."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[9:14] = _SPACE
    if punctuation_parts:
        table[[b for b in range(128) if not chr(b).isalnum()]] = _SPACE
    return table


WORDS = letter_table()
LETTERS = letter_table(punctuation_parts=True)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, modulo 2^64, as far as texts have needed them."""

    up, down = _powers(_BASE, 2), _powers(pow(_BASE, -1, 1 << 64), 2)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def _blocks(data: np.ndarray, breaks: np.ndarray) -> list[tuple[int, int]]:
    """Cut the bytes into blocks that end between texts or, in long texts, between words."""
    cuts, at = [], 0
    while at < len(data):
        end = at + _BLOCK
        if end >= len(data):
            end = len(data)
        else:
            border = int(breaks[np.searchsorted(breaks, end, side="right") - 1])
            if border > at:
                end = border
            else:
                while end < len(data) and data[end] != _SPACE:
                    end += 1
        cuts.append((at, end))
        at = end
    return cuts


def word_hashes(texts: pa.Array, table: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin; a NULL text has none.

    The words of text ``i`` are ``hashes[first[i]:first[i + 1]]``. ``table``
    maps bytes before words are cut at blanks.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    breaks = offsets - offsets[0]
    if not breaks[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(breaks), np.int64)
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    data = table[raw]
    starts, hashes = [], []
    for a, b in _blocks(data, breaks):
        part = data[a:b]
        _Powers.reach(b - a + 1)
        letter = part != _SPACE
        first = letter.copy()
        first[1:] &= ~letter[:-1]
        inner = breaks[np.searchsorted(breaks, a) : np.searchsorted(breaks, b)] - a
        first[inner] = letter[inner]  # texts touch in the buffer
        start = np.flatnonzero(first)
        if not len(start):
            continue
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        # One is added, or a NUL character would not count; no byte of UTF-8 is 255.
        np.cumsum((part + np.uint8(1)) * _Powers.up[: b - a] * letter, out=sums[1:])
        # Blanks add nothing, so a word's sum may run up to the next word's start.
        ends = np.append(start[1:], b - a)
        hashes.append(mix((sums[ends] - sums[start]) * _Powers.down[start]))
        starts.append(start + a)
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(breaks), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), breaks)


def range_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each ``first`` up to its ``end``; equal ranges have equal hashes."""
    _Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * _Powers.up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[first]) * _Powers.down[first])


def ngram_hashes(words: np.ndarray, first: np.ndarray, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's ``n`` successive words, and where each text's begin.

    A text with fewer words, but at least one, has all its words as its only
    n-gram.
    """
    sizes = np.diff(first)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    begins = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(begins[-1]) - np.repeat(begins[:-1] - first[:-1], counts)
    ends = np.repeat(first[1:], counts)
    padded = np.concatenate((words, np.zeros(n, np.uint64)))
    total = np.zeros(len(at), dtype=np.uint64)
    short = bool((sizes < n).any())
    for k in range(n):
        word = padded[at + k]
        if short:
            word = np.where(at + k < ends, word, np.uint64(0))
        total = total * np.uint64(_BASE) + word
    return mix(total), begins
