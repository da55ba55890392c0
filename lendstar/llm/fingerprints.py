"""Context-triggered piecewise fingerprints of documents, and their likeness.

A rolling hash over eight bytes cuts a text into chunks wherever it ends in k
zero bits, so an edit changes only the chunks it touches.  Each chunk becomes
a symbol of two characters.  k (the block size is 2**k bytes on average) is
the smallest for which a text has at most 64 chunks; the signatures for k + 1
and k + 2 are kept too, so that texts of different lengths can be compared.
A text that repeats one passage has the same few cuts again and again, so one
more zero bit may leave next to none; there the cuts behind chunks with a
smaller hash than their neighbours are kept instead, or every second one where
all chunks are equal.

A fingerprint reads ``k:signature:signature:signature``.  Two fingerprints are
compared at the smallest block size that both have: 1 minus the edit distance
(insertions and deletions) over the number of symbols.  Without a common block
size the likeness is 0; equal fingerprints have 1, those of empty texts
included.  NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendstar.llm.arrow_text import mix, texts_of

MOST_CHUNKS = 64
# One more zero bit halves 64 cuts; it leaves fewer than 8 only if the same cuts recur.
FEWEST_CUTS = 8
LEVELS = 3
WINDOW = 8
BLOCK_CHARS = 1 << 20

_DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_BYTE_VALUE = np.random.default_rng(8).integers(1, 1 << 32, 256, dtype=np.uint32)
_BYTE_VALUE[0] = 0
_STEP = 0x2C9277B5
_SEPARATOR = bytes(WINDOW - 1)


def _rolling(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the eight bytes that end at each position."""
    h = _BYTE_VALUE[data]
    for width in (1, 2, 4):
        earlier = h[:-width] * np.uint32(pow(_STEP, width, 1 << 32))
        h[width:] += earlier
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x85EBCA6B)
    return h ^ (h >> np.uint32(13))


def _groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > BLOCK_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _symbols(total: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for every chunk of a text, from the running total of its rolling hashes and the position behind each chunk."""
    return mix(np.diff(total[np.concatenate([[0], ends])]))


def _thinned(total: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """About half of a text's cuts or fewer, chosen by what lies before them, so that an edit elsewhere changes nothing."""
    h = _symbols(total, ends)
    lowest = np.flatnonzero((h[1:-1] < h[:-2]) & (h[1:-1] <= h[2:])) + 1
    return ends[lowest] if len(lowest) > 1 else ends[1::2]


def _cuts(zeros: np.ndarray, total: np.ndarray) -> tuple[int, list[np.ndarray]]:
    """The smallest level of a text, and the position behind every cut at this and the next levels."""
    if len(zeros) <= MOST_CHUNKS:
        return 0, [np.flatnonzero(zeros >= k) + 1 for k in range(LEVELS)]
    counts = np.cumsum(np.bincount(zeros, minlength=33)[::-1])[::-1]
    level = int(np.argmax(counts < MOST_CHUNKS))
    if counts[level] >= FEWEST_CUTS:
        return level, [np.flatnonzero(zeros >= level + k) + 1 for k in range(LEVELS)]
    ends = _thinned(total, np.flatnonzero(zeros >= level - 1) + 1)
    while len(ends) >= MOST_CHUNKS:
        level, ends = level + 1, _thinned(total, ends)
    found = [ends]
    while len(found) < LEVELS:
        found.append(_thinned(total, found[-1]))
    return level, found


def signatures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every text its smallest level k, and its symbols at levels k to k + 2 (-1 after the last)."""
    levels = np.zeros(len(texts), np.int64)
    symbols = np.full((len(texts), LEVELS, MOST_CHUNKS), -1, np.int16)
    row = 0
    for group in _groups(texts):
        # Null bytes between texts keep the hash window of one text clear of the one before.
        rolling = _rolling(np.frombuffer(_SEPARATOR.join(group), np.uint8))
        zeros = np.bitwise_count((rolling & -rolling) - np.uint32(1))
        total = np.concatenate([[np.uint64(0)], np.cumsum(rolling * np.uint64(0x9E3779B97F4A7C15))])
        begin = 0
        for text in group:
            stop = begin + len(text)
            if text:
                here = total[begin:stop + 1]
                levels[row], cuts = _cuts(zeros[begin:stop], here)
                for k, ends in enumerate(cuts):
                    if not len(ends) or ends[-1] < len(text):
                        ends = np.append(ends, len(text))
                    symbols[row, k, :len(ends)] = _symbols(here, ends) & np.uint64(4095)
            row += 1
            begin = stop + len(_SEPARATOR)
    return levels, symbols


def as_text(levels: np.ndarray, symbols: np.ndarray) -> list[str]:
    """The printable form of signatures."""
    pairs = np.stack([_DIGITS[(symbols >> 6) & 63], _DIGITS[symbols & 63]], axis=-1)
    sizes = (symbols >= 0).sum(axis=2)
    return [":".join([str(level), *(pairs[i, k, :sizes[i, k]].tobytes().decode() for k in range(LEVELS))])
            for i, level in enumerate(levels.tolist())]


def likeness(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The likeness of each signature in ``x`` to the one at the same place in ``y``, from 0 to 1."""
    top = np.maximum(x[0], y[0])
    rows = np.arange(len(top))
    common = (top - np.minimum(x[0], y[0])) < LEVELS
    a = x[1][rows, np.where(common, top - x[0], 0)]
    b = y[1][rows, np.where(common, top - y[0], 0)]
    sizes = (a >= 0).sum(axis=1) + (b >= 0).sum(axis=1)
    # Longest common subsequence, one bit per symbol of ``a``: a zero bit marks a matched symbol.
    state = np.full(len(top), ~np.uint64(0))
    for j in range(MOST_CHUNKS):
        here = b[:, j:j + 1]
        if (here < 0).all():
            break
        equal = np.packbits((a == here) & (here >= 0), axis=1, bitorder="little").view("<u8")[:, 0]
        hit = state & equal
        state = (state + hit) | (state - hit)
    matched = np.bitwise_count(~state).astype(np.int64)
    same = (x[0] == y[0]) & (x[1] == y[1]).all(axis=(1, 2))
    return np.where(same, 1.0, np.where(common, 2.0 * matched / np.maximum(sizes, 1), 0.0))


def compare_batches(batches: Iterator[pa.RecordBatch], text: str, others: list[str]) -> Iterator[pa.RecordBatch]:
    """Fingerprints the string column ``text`` and each of ``others`` in every batch, and compares the others with it.

    The string columns give way to ``fingerprint``, ``<other>_fingerprint`` and
    ``near_<other>`` (the likeness to ``text``, from 0 to 1), behind all others.
    """
    names = [text, *others]
    for batch in batches:
        kept = [c for c in batch.schema.names if c not in names]
        # Texts that occur more than once in a batch, also in different columns, are fingerprinted once.
        every = pa.chunked_array([batch.column(n).fill_null("") for n in names]).combine_chunks().dictionary_encode()
        levels, symbols = signatures([t.encode() for t in every.dictionary.to_pylist()])
        printed = pa.array(as_text(levels, symbols), pa.string())
        places = [every.indices[i * batch.num_rows:(i + 1) * batch.num_rows] for i in range(len(names))]
        found = [(levels[p.to_numpy()], symbols[p.to_numpy()]) for p in places]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), *(printed.take(p) for p in places),
             *(pa.array(likeness(found[0], other)) for other in found[1:])],
            [*kept, "fingerprint", *(f"{o}_fingerprint" for o in others), *(f"near_{o}" for o in others)])


def compare_texts(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``compare_batches`` for the rows of a table; all columns but the texts stay."""
    names = [text, *others]
    kept = [c for c in rows.columns if c not in names]
    schema = T.StructType([*(rows.schema[c] for c in kept), T.StructField("fingerprint", T.StringType()),
                           *(T.StructField(f"{o}_fingerprint", T.StringType()) for o in others),
                           *(T.StructField(f"near_{o}", T.DoubleType()) for o in others)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return compare_batches((part for batch in batches for part in _slices(batch, names)), text, others)

    return rows.select(*kept, *[F.col(n).cast("string").alias(n) for n in names]).mapInArrow(compare, schema)


def _slices(batch: pa.RecordBatch, names: list[str]) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``BLOCK_CHARS`` bytes of text, so that memory doesn't grow with the batch."""
    sizes = sum(np.diff(texts_of(batch.column(n)).offsets) for n in names)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_CHARS, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last
