"""Hashes of byte ranges, words and word sequences, for many texts at once in numpy.

A range hash is a polynomial over 64-bit arithmetic. Prefix sums make the
hash of any range cost the same whatever its length, and equal content gives
equal hashes wherever it stands. Texts are handled in pieces of bounded size,
but a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
PIECE_BYTES = 2 << 20

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1); the table is kept and grows as needed."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = 1 << max(10, int(n - 1).bit_length())
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[int(base)] = have
    return have[:n]


class Prefix:
    """Range hashes over one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.sums[1:])
        self.back = powers(INVERSE, len(values) + 1)

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.raw(start, end) + (end - start).astype(np.uint64))


def text_pieces(texts: pa.Array | pa.ChunkedArray, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of rows of about ``piece_bytes``; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the value each byte counts as."""

    inside: np.ndarray
    values: np.ndarray


def alphabet(separators: bytes, lower: bool) -> Alphabet:
    """Words are runs of bytes outside ``separators``; ``lower`` folds A-Z to a-z first."""
    fold = np.arange(256)
    if lower:
        fold[65:91] += 32
    inside = np.ones(256, dtype=bool)
    inside[np.frombuffer(separators, dtype=np.uint8)] = False
    return Alphabet(inside[fold], BYTE_VALUES[fold])


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
CASED_WORDS = alphabet(WHITE_SPACE, lower=False)
FOLDED_WORDS = alphabet(WHITE_SPACE, lower=True)


class Words(NamedTuple):
    """The words of a piece: their byte ranges, hashes, and each row's first word (one more entry than rows)."""

    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, letters: Alphabet) -> Words:
    inside = letters.inside[data]
    n = len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    key = Prefix(letters.values[data]).hash(start, end)
    return Words(start, end, key, np.searchsorted(start, offsets))


def windows(w: Words, size: int, short: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, hash) of every run of ``size`` words within a row.

    With ``short``, a row of fewer words, but not none, gives its whole sequence.
    """
    counts = np.diff(w.first)
    length = np.minimum(counts, size) if short else np.full(len(counts), size)
    n = np.where(counts > 0, np.maximum(counts - length + 1, 0), 0)
    row = np.repeat(np.arange(len(counts)), n)
    start = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + w.first[row]
    return row, start, Prefix(w.key).hash(start, start + length[row])
