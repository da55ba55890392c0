"""Finds benchmark items inside documents, whole or slightly changed.

Every benchmark item is compared with windows of its own length in words.
Windows and items get 128-bit SimHash fingerprints of their words.  The
fingerprints of the items are indexed by 32 blocks of 4 bits: two fingerprints
that differ in at most 31 bits agree on one block at least, so the lookup
returns every item within that radius.  Unrelated texts differ in 64 bits,
give or take 6; a window at the threshold, in 20 or fewer on average.  A candidate counts when the weighted
Jaccard similarity of its five-word shingles (each weighted by how often it
occurs) and the window's is 0.75 or more.

A window and an item of one length have equally many shingles, so at this
similarity they share six of seven.  Windows with fewer shingles from items of
their length get no fingerprint.

An item of fewer than five words is one shingle, as is each window of its
length, so it is found wherever it occurs unchanged.  Empty items and empty or
NULL texts match nothing.  A benchmark of any size is worked through in blocks
of ``BLOCK_ITEMS`` items, each a pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.llm.arrow_text import SHINGLE_WORDS, Texts, blocks, mix, sequence_hashes, texts_of, word_hashes

LEAST_SIMILARITY = 0.75
RADIUS = 31
BLOCK_ITEMS = 5000
_BITS = 128
_SECOND_HALF = np.uint64(0xA0761D6478BD642F)


def _signs(words: np.ndarray) -> np.ndarray:
    """128 values of +1 or -1 for every word."""
    halves = np.stack([words, mix(words ^ _SECOND_HALF)], axis=1)
    return np.unpackbits(halves.view(np.uint8).reshape(len(words), -1), axis=1).astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    """16 bytes for every row of summed signs."""
    return np.packbits(sums > 0, axis=1)


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    """The 32 blocks of every fingerprint as values below 16."""
    return np.concatenate([fingerprints >> 4, fingerprints & 15], axis=1)


def _shingles(words: np.ndarray) -> np.ndarray:
    return sequence_hashes(words, min(SHINGLE_WORDS, len(words))) if len(words) else words


def weighted_similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles, repeats counted."""
    values, places = np.unique(np.concatenate([x, y]), return_inverse=True)
    in_x = np.bincount(places[:len(x)], minlength=len(values))
    in_y = np.bincount(places[len(x):], minlength=len(values))
    return float(np.minimum(in_x, in_y).sum() / max(1, np.maximum(in_x, in_y).sum()))


class BenchmarkIndex:
    """A bounded block of benchmark items, ready to be sent to every task."""

    def __init__(self, items: list[tuple[int, str | None]]):
        column = pa.array([text for _, text in items], pa.large_string())
        words, firsts = word_hashes(texts_of(column))
        each = [words[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
        full = [i for i, w in enumerate(each) if len(w)]
        self.ids = [items[i][0] for i in full]
        self.shingles = [_shingles(each[i]) for i in full]
        self.words = np.array([len(each[i]) for i in full], np.int64)
        self.lengths = np.unique(self.words)
        self.known = np.unique(np.concatenate([*self.shingles, np.empty(0, np.uint64)]))
        self.fingerprints = (np.concatenate([_fingerprints(_signs(each[i]).sum(axis=0, keepdims=True)) for i in full])
                             if full else np.empty((0, _BITS // 8), np.uint8))
        # postings[block][value]: the items whose fingerprint has that value in that block
        self.postings = [[np.flatnonzero(block == value) for value in range(16)]
                         for block in _blocks(self.fingerprints).T]
        # The lengths of the items that hold known[i]: lengths[length_of[first_length[i]:first_length[i + 1]]]
        holders = np.repeat(np.searchsorted(self.lengths, self.words), [len(s) for s in self.shingles])
        places = np.searchsorted(self.known, np.concatenate([*self.shingles, np.empty(0, np.uint64)]))
        places, self.length_of = np.divmod(np.unique(places * max(1, len(self.lengths)) + holders), max(1, len(self.lengths)))
        self.first_length = np.searchsorted(places, np.arange(len(self.known) + 1))
        # For every length below a shingle's: the hashes of such items in order, and the items of each.
        self.short: dict[int, tuple[np.ndarray, list[np.ndarray]]] = {}
        for length in self.lengths[self.lengths < SHINGLE_WORDS].tolist():
            items_of = np.flatnonzero(self.words == length)
            hashes = np.array([self.shingles[i][0] for i in items_of], np.uint64)
            keys = np.unique(hashes)
            self.short[length] = keys, [items_of[hashes == key] for key in keys]
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[self.known & np.uint64(0xFFFFF)] = True

    def _is_known(self, shingles: np.ndarray) -> np.ndarray:
        known = self.sieve[shingles & np.uint64(0xFFFFF)]
        at = np.flatnonzero(known)
        if len(at):
            place = np.searchsorted(self.known, shingles[at]).clip(max=len(self.known) - 1)
            known[at] = self.known[place] == shingles[at]
        return known

    def _within_radius(self, fingerprint: np.ndarray) -> np.ndarray:
        """The items whose fingerprints differ from this one in at most ``RADIUS`` bits."""
        values = _blocks(fingerprint[None])[0].tolist()
        candidates = np.unique(np.concatenate([self.postings[b][v] for b, v in enumerate(values)]))
        distance = np.bitwise_count(self.fingerprints[candidates] ^ fingerprint).sum(axis=1)
        return candidates[distance <= RADIUS]

    def matches(self, words: np.ndarray) -> dict[int, tuple[float, int]]:
        """For each item found in a document's words: the best similarity and the first word of its window."""
        shingles = _shingles(words)
        at = np.flatnonzero(self._is_known(shingles))
        place = np.searchsorted(self.known, shingles[at])
        first, several = self.first_length[place], np.diff(self.first_length)[place]
        at = np.repeat(at, several)
        length_of = self.length_of[np.arange(len(at)) + np.repeat(first - np.cumsum(several) + several, several)]
        spans = np.maximum(1, self.lengths - SHINGLE_WORDS + 1)
        enough = 7 * np.bincount(length_of, minlength=len(spans)) >= 6 * spans
        found = {}
        for k in np.flatnonzero(enough & (self.lengths <= len(words))).tolist():
            length, span = int(self.lengths[k]), int(spans[k])
            seen = np.concatenate([[0], np.cumsum(np.bincount(at[length_of == k], minlength=len(shingles)))])
            inside = seen[span:] - seen[:-span]
            for start in np.flatnonzero(7 * inside >= 6 * span).tolist():
                window = shingles[start:start + span]
                sums = _signs(words[start:start + length]).sum(axis=0, keepdims=True)
                for item in self._within_radius(_fingerprints(sums)[0]).tolist():
                    if self.words[item] == length:
                        similarity = weighted_similarity(window, self.shingles[item])
                        if similarity >= LEAST_SIMILARITY and similarity > found.get(item, (0.0, 0))[0]:
                            found[item] = (similarity, start)
        return found

    def _short_matches(self, words: np.ndarray, firsts: np.ndarray) -> dict[int, dict[int, tuple[float, int]]]:
        """For each row of a block: where the items shorter than a shingle first occur in it."""
        found: dict[int, dict[int, tuple[float, int]]] = {}
        for length, (keys, items) in self.short.items():
            windows = sequence_hashes(words, length)
            at = np.flatnonzero(np.isin(windows, keys))
            row = np.searchsorted(firsts, at, side="right") - 1
            inside = at + length <= firsts[row + 1]
            at, row = at[inside], row[inside]
            key = np.searchsorted(keys, windows[at])
            for i in np.unique(row * len(keys) + key, return_index=True)[1].tolist():
                for item in items[key[i]].tolist():
                    found.setdefault(int(row[i]), {})[item] = (1.0, int(at[i] - firsts[row[i]]))
        return found

    def search(self, column: pa.Array) -> Iterator[tuple[int, dict[int, tuple[float, int]]]]:
        """(row, matches) for every text of a column that holds an item."""
        if not self.ids:
            return
        for first, block in blocks(texts_of(column)):
            yield from self._search_block(first, block)

    def _search_block(self, first: int, block: Texts) -> Iterator[tuple[int, dict[int, tuple[float, int]]]]:
        words, firsts = word_hashes(block)
        known = self._is_known(sequence_hashes(words, SHINGLE_WORDS))
        hits = np.concatenate([[0], np.cumsum(known)])
        last = len(known)
        short = self._short_matches(words, firsts)
        for row, (lo, hi) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
            found = short.get(row, {})
            if hi > lo and hits[min(hi, last)] > hits[min(lo, last)]:
                found = self.matches(words[lo:hi]) | found
            if found:
                yield first + row, found


def _indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """The benchmark (item_id, text) in blocks of bounded size."""
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    block: list[tuple[int, str | None]] = []
    for row in rows.toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == BLOCK_ITEMS:
            yield BenchmarkIndex(block)
            block = []
    yield BenchmarkIndex(block)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, start_word) for every document and benchmark item found in it.

    ``start_word`` is the position of the first word of the most similar
    window.  ``docs`` needs doc_id and text; more columns are ignored.
    """
    schema = "doc_id long, item_id long, similarity double, start_word long"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def finder(index: BenchmarkIndex):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(row, index.ids[item], similarity, start)
                        for row, found in index.search(batch.column(1))
                        for item, (similarity, start) in sorted(found.items())]
                rows, items, similarities, starts = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                     pa.array(similarities, pa.float64()), pa.array(starts, pa.int64())],
                    ["doc_id", "item_id", "similarity", "start_word"])
        return find

    parts = [texts.mapInArrow(finder(index), schema) for index in _indexes(benchmark)]
    return reduce(DataFrame.unionByName, parts)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns.

    Rows are judged where they are read: nothing is shuffled, and a row with a
    NULL or repeated doc_id is judged like any other.
    """
    def judge(index: BenchmarkIndex):
        def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                clean = np.ones(len(texts), bool)
                clean[[row for row, _ in index.search(texts)]] = False
                yield pa.array(clean)
        return F.arrow_udf(is_clean, "boolean")

    for index in _indexes(benchmark):
        docs = docs.where(judge(index)(F.col("text").cast("string")))
    return docs
