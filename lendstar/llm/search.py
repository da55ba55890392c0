"""Ranked lexical search with the roles reversed: many documents stream past a fixed set of items.

The items' terms form an inverted index, which is small and goes to every task.
Each document is reduced to its counts of those terms, looked up in the index,
and scored against all items that share a term with it.  A task keeps a bounded
heap of the best documents per item; the heaps of all tasks are merged at the
end.  Work per item set is one pass over the documents, however many items ask.

Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count
as a-z.  Scores weigh rare terms higher and discount long documents and
repetition.  They are whole numbers, so every run ranks alike: a term's weight
is floor(1000 ln((2N + 2) / (2 df + 1))), and it is multiplied by
10**9 tf div (1000 tf + 12 m), where m = 75 + 25 n N div L is the document's
length in per cent of the mean, taken by a quarter.  N counts the documents
with at least one term, L all their terms, n those of one document; df is the
number of documents with the term and tf its occurrences in the document.
Items repeat a term's share as often as they repeat the term.

A NULL or empty text has no terms: such documents and items match nothing.
Every row of the documents counts and may be ranked, also a repeated one; a row
without a doc_id counts, but is not ranked.  Repeated rows of items count once;
of several texts under one item_id, NULL included, the greatest is used.  With
an empty table on either side the result is empty.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendstar.llm.staging import staged

BEST = 20
# The index of one pass holds at most so many (term, item) entries, or one item: some 50 MB in every task.
INDEX_ENTRIES = 500_000
# Index entries and scores that a task looks at together, or those of one document.
BLOCK_ENTRIES = 1 << 20

# Bytes between terms become spaces; capital letters become small.
_FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """All terms of a text, repeats included."""
    return (text or "").encode().translate(_FOLD).split()


def _index_blocks(items: DataFrame) -> Iterator[tuple[list, list[Counter]]]:
    """Item ids with their term counts, in groups that fit one index."""
    once = items.groupBy("item_id").agg(F.max(F.col("text").cast("string")).alias("text"))
    ids, counts, size = [], [], 0
    for row in once.toLocalIterator():
        found = Counter(terms(row.text))
        if not found:
            continue
        if ids and size + len(found) > INDEX_ENTRIES:
            yield ids, counts
            ids, counts, size = [], [], 0
        ids.append(row.item_id)
        counts.append(found)
        size += len(found)
    if ids:
        yield ids, counts


def term_counts(docs: DataFrame, wanted: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts) for every document with terms: how often it holds each of the ``wanted`` ones.

    Terms are given by their numbers in ``wanted``, which is sent to all tasks.
    """
    numbers = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value
        for batch in batches:
            rows, total, found, often, sizes = [], [], [], [], [0]
            for row, text in enumerate(batch.column(1)):
                every = terms(text.as_py())
                if every:
                    held = Counter(filter(number.__contains__, every))
                    rows.append(row)
                    total.append(len(every))
                    found.extend(map(number.__getitem__, held))
                    often.extend(held.values())
                    sizes.append(len(found))
            ends = pa.array(sizes, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(total, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(often, pa.int64()))],
                ["doc_id", "n_terms", "terms", "counts"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<long>"))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column one after another, and where each list begins (plus the total)."""
    begins = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), begins - begins[0]


class _Index:
    """For each term its weight and the items that hold it, and how often."""

    def __init__(self, counts: list[Counter], wanted: dict[bytes, int], documents: int, total: int, df: dict[int, int]):
        entries = sorted((wanted[term], item, often) for item, found in enumerate(counts) for term, often in found.items())
        term, self.item, self.often = (np.array(c, np.int64) for c in zip(*entries))
        self.begin = np.searchsorted(term, np.arange(len(wanted) + 1))
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df.get(t, 0) + 1)))
                                for t in range(len(wanted))], np.int64)
        self.items, self.documents, self.total = len(counts), documents, total

    def parts(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The batch in slices of bounded work."""
        found, begins = _flat(batch.column("terms"))
        entries = np.concatenate([[0], np.cumsum(self.begin[found + 1] - self.begin[found])])[begins]
        work = entries + self.items * np.arange(batch.num_rows + 1)
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(work, work[first] + BLOCK_ENTRIES, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """The score of every document (rows) for every item (columns)."""
        found, begins = _flat(batch.column("terms"))
        often = _flat(batch.column("counts"))[0]
        length = 75 + 25 * batch.column("n_terms").to_numpy() * self.documents // self.total
        doc = np.repeat(np.arange(batch.num_rows), np.diff(begins))
        share = self.weight[found] * (1_000_000_000 * often // (1000 * often + 12 * length[doc]))
        # One line per document, term and item with that term.
        sizes = self.begin[found + 1] - self.begin[found]
        line = np.repeat(np.arange(len(found)), sizes)
        place = np.arange(len(line)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.begin[found[line]]
        scores = np.zeros(batch.num_rows * self.items, np.int64)
        np.add.at(scores, doc[line] * self.items + self.item[place], share[line] * self.often[place])
        return scores.reshape(batch.num_rows, self.items)


def _best_of_each_task(counted: DataFrame, index: _Index) -> DataFrame:
    """(item, doc_id, score): per task, the documents that may be among the best of an item."""
    shared = counted.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = shared.value
        heaps = [[] for _ in range(lookup.items)]
        least = np.ones(lookup.items, np.int64)  # the score that a document needs to enter a heap
        for batch in batches:
            for part in lookup.parts(batch):
                ids, scores = part.column("doc_id").to_numpy(), lookup.scores(part)
                # Of one slice, an item can take up to BEST documents, and others of the same score.
                enough = np.partition(scores, -BEST, axis=0)[-BEST] if len(ids) > BEST else least
                for row, item in np.argwhere(scores >= np.maximum(enough, least)).tolist():
                    heap, entry = heaps[item], (int(scores[row, item]), -int(ids[row]))
                    if len(heap) < BEST:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == BEST:
                        least[item] = heap[0][0]
        best = [(item, -doc, score) for item, heap in enumerate(heaps) for score, doc in heap]
        columns = np.array(best, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    return counted.where("doc_id IS NOT NULL").mapInArrow(search, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(item_id, rank, doc_id, score): the best documents (doc_id, text) for each item (item_id, text).

    An item has up to ``BEST`` rows with scores above 0, ranked from 1; equal
    scores rank by ascending doc_id.  Items whose index exceeds
    ``INDEX_ENTRIES`` are searched in groups, one pass over the documents each.
    """
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for ids, counts in _index_blocks(items):
        wanted = {term: number for number, term in enumerate(dict.fromkeys(t for c in counts for t in c))}
        counted = staged(term_counts(docs, wanted), "term-counts")
        documents, total = counted.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
        if not documents:
            break
        # One row per term of the index at most.
        df = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        best = _best_of_each_task(counted, _Index(counts, wanted, documents, total, df))
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {id_type}")
        found = found.unionByName(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return found
