"""Hashes of words and word sequences, computed on whole Arrow batches of text.

Texts are read in place as bytes, so a batch costs a few array operations
instead of one Python object per word.  A word is a run of characters other
than space and the control characters tab to carriage return; A-Z count as
a-z.  A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SEQUENCE = np.uint64(0xD6E8FEB86659FD93)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_EXACT = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_EXACT[IS_SPACE] = 0
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        table = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        table[0] = 1
        _powers[base] = have = np.multiply.accumulate(table)
    return have[:n]


@dataclass
class Texts:
    """The UTF-8 bytes of consecutive texts; text i spans offsets[i] to offsets[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column, without copying them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    buffers = column.buffers()
    if len(column) == 0:
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def blocks(texts: Texts, size: int = BLOCK_BYTES) -> Iterator[tuple[int, Texts]]:
    """Groups of whole texts of about ``size`` bytes, each with the index of its first text.

    Array operations then stay within the processor's cache, and temporary
    arrays stay small; a text longer than ``size`` forms a group of its own.
    """
    first, n = 0, len(texts)
    while first < n:
        last = int(np.searchsorted(texts.offsets, texts.offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        lo, hi = texts.offsets[first], texts.offsets[last]
        yield first, Texts(texts.data[lo:hi], texts.offsets[first:last + 1] - lo)
        first = last


def word_starts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which words start, and for each text the index of its first word (plus the total)."""
    solid = ~IS_SPACE[texts.data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    begins[heads] = solid[heads]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, texts.offsets)


def word_ends(texts: Texts) -> np.ndarray:
    """Byte positions just behind each word, in the order of ``word_starts``."""
    solid = ~IS_SPACE[texts.data]
    stops = solid.copy()
    stops[:-1] &= ~solid[1:]
    tails = texts.offsets[1:][np.diff(texts.offsets) > 0] - 1
    stops[tails] = solid[tails]
    return np.flatnonzero(stops) + 1


def run_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each run of bytes from one of ``starts`` to the next; bytes whose value is 0 don't count at its end."""
    if not len(starts):
        return np.empty(0, np.uint64)
    # A run's hash is a polynomial in its bytes; dividing by the power at its start makes it independent of place.
    sums = np.add.reduceat(values[data] * _power_table(_MULTIPLIER, len(data)), starts)
    return mix(sums * _power_table(_INVERSE, len(data))[starts])


def word_hashes(texts: Texts, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, and for each text the index of its first word (plus the total)."""
    starts, firsts = word_starts(texts)
    return run_hashes(texts.data, starts, _FOLDED if fold_case else _EXACT), firsts


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = np.full(n, length, np.uint64)
    for k in range(length):
        h = h * _SEQUENCE + words[k:k + n]
    return mix(h)


def shingle_hashes(texts: Texts) -> Iterator[np.ndarray]:
    """For each text the hashes of its five-word shingles in order, repeats included.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    words, firsts = word_hashes(texts)
    runs = sequence_hashes(words, SHINGLE_WORDS)
    for lo, hi in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if hi - lo >= SHINGLE_WORDS:
            yield runs[lo:hi - SHINGLE_WORDS + 1]
        else:
            yield sequence_hashes(words[lo:hi], hi - lo) if hi > lo else words[:0]


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    if len(hashes) < 2:
        return hashes
    ordered = np.sort(hashes)
    keep = np.empty(len(ordered), bool)
    keep[0] = True
    np.not_equal(ordered[1:], ordered[:-1], out=keep[1:])
    return ordered[keep]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text of a column the ascending hashes of its distinct shingles."""
    for _, block in blocks(texts_of(column)):
        for hashes in shingle_hashes(block):
            yield distinct(hashes)
