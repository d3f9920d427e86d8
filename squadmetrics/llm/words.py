"""Hashes of words and of word shingles for whole Arrow columns of text.

The hash of a word depends on its bytes alone, so tables computed by
different tasks, runs and machines agree. Texts are hashed a few at a time to
bound memory; only a single text longer than ``SLICE_BYTES`` takes more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(11).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


class Words:
    """The words of some texts: ``hashes``, byte ``starts`` and ``ends``, and ``first[i]`` to ``first[i + 1]`` for text i."""

    def __init__(self, data, sums, starts, ends, first):
        self.data, self.sums, self.starts, self.ends, self.first = data, sums, starts, ends, first
        self.hashes = self._hash(ends)

    def _hash(self, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[self.starts]) * _power("inverse", _INVERSE, len(self.sums))[self.starts])

    def beginnings(self, *lengths: int) -> list[np.ndarray]:
        """For each length the hashes of the words' first so many characters; a shorter word is hashed whole."""
        characters = np.flatnonzero((self.data & 0xC0) != 0x80)
        own = np.searchsorted(characters, self.starts)
        characters = np.append(characters, np.full(max(lengths), len(self.data)))
        return [self._hash(np.minimum(characters[own + n], self.ends)) for n in lengths]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def parting(chars: bytes) -> np.ndarray:
    """A table that is true for the bytes that part words."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


BETWEEN_WORDS = parting(WHITE_SPACE)
# Letters are those of ASCII and every byte of longer characters.
BETWEEN_LETTERS = parting(bytes(b for b in range(128) if not chr(b).isalpha()))


def word_slices(texts: pa.Array, between: np.ndarray = BETWEEN_WORDS, fold_case: bool = False) -> Iterator[tuple[int, int, int, Words]]:
    """``(first text, last text, byte where they begin, Words)`` for slices of ``texts``; null texts have no words.

    ``between`` marks the bytes between words. Starts and ends count from the
    first byte of the slice. With ``fold_case``, letters of ASCII and Latin-1
    are hashed in lower case.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        yield i, j, int(offsets[i]), _hashed(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], between, fold_case)
        i = j


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= SLICE_BYTES + 1:
            _powers[name] = known
    return known[:n]


def _hashed(data: np.ndarray, offsets: np.ndarray, between: np.ndarray, fold_case: bool) -> Words:
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~between[data]
    begins = np.zeros(n + 1, bool)
    begins[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | begins[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | begins[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_lower(data) if fold_case else data] * _power("base", _BASE, n), out=sums[1:])
    return Words(data, sums, starts, ends, np.searchsorted(starts, offsets))


def _lower(data: np.ndarray) -> np.ndarray:
    upper = (data >= 65) & (data <= 90)
    # In UTF-8 the letters from U+00C0 to U+00DE are C3 and a byte from 80 to 9E; D7 is the multiplication sign.
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + (upper * np.uint8(32))


def joined_words(words: Words, kept: np.ndarray, valid: pa.Array) -> pa.Array:
    """For each text its ``kept`` words, joined by single spaces; null where not ``valid``."""
    counts = np.concatenate([[0], np.cumsum(kept)])[words.first]
    begins, sizes = words.starts[kept], words.ends[kept] - words.starts[kept] + 1
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    copied = np.append(words.data, np.uint8(32))[np.repeat(begins - offsets[:-1], sizes) + np.arange(offsets[-1])]
    copied[offsets[1:] - 1] = 32
    # The last word of every text has no space behind it.
    filled = np.diff(counts) > 0
    copied = np.delete(copied, offsets[counts[1:][filled]] - 1)
    ends = offsets[counts] - np.concatenate([[0], np.cumsum(filled)])
    mask = pa.py_buffer(np.packbits(valid.to_numpy(zero_copy_only=False), bitorder="little"))
    return pa.Array.from_buffers(pa.string(), len(valid), [mask, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(copied)])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of five words, sorted; a shorter text is one shingle, a text without words none."""
    for i, j, _, words in word_slices(texts):
        h = words.hashes
        reach = max(0, len(h) - SHINGLE_WORDS + 1)
        shingles = np.zeros(reach, np.uint64)
        for k in range(SHINGLE_WORDS):
            shingles += h[k : k + reach] * _PLACES[k]
        shingles = mixed(shingles)
        for t in range(j - i):
            a, b = words.first[t], words.first[t + 1]
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mixed((h[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64, keepdims=True))
            else:
                yield np.empty(0, np.uint64)
