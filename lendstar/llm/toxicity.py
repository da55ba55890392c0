"""Toxicity of documents from subword embeddings.

A text is the bag of its character n-grams, taken within words including the
edges of words.  Every n-gram has an embedding vector; the vectors of a text
are averaged and go into a linear softmax over the classes.  Embeddings and
softmax are trained jointly.  A misspelt or inflected insult shares most
n-grams with known ones, and so most of their vectors.  N-grams that are about
as frequent in both classes keep a zero vector; without this, a few thousand
training texts would be learned by heart.

Scoring needs one number per n-gram, its vector's product with the softmax
weights, so a text of any length is scored in one pass over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.llm.arrow_text import IS_SPACE, Texts, blocks, texts_of
from lendstar.llm.labelled import is_held_out, training_rows

SIZES = (4, 5, 6)  # of n-grams, in bytes
BUCKETS = 1 << 20
DIMENSIONS = 8
STEPS = 300
SCALE = 100.0
LEAST_DIFFERENCE = 5.0  # standard errors between the classes' shares of texts with an n-gram
BLOCK = 1 << 17
TRAINING_PER_CLASS = 4000
TRAINING_CHARS = 20_000
THRESHOLD = 0.3

_VALUE = np.random.default_rng(3).integers(1, 1 << 32, 256, dtype=np.uint32)
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_VALUE[IS_SPACE] = _VALUE[32]


def _with_edges(texts: Texts) -> Texts:
    """The same texts with a space before each, and enough of them behind the last for the longest n-gram."""
    data = np.full(len(texts.data) + len(texts) + max(SIZES), 32, np.uint8)
    data[np.arange(len(texts.data)) + np.repeat(np.arange(1, len(texts) + 1), np.diff(texts.offsets))] = texts.data
    return Texts(data, texts.offsets + np.arange(len(texts) + 1))


def subwords(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every n-gram size: the bucket of the n-gram at each byte, and whether it lies within a word and its edges."""
    values, space = _VALUE[texts.data], IS_SPACE[texts.data]
    grams, whole = values, np.ones(len(values), bool)
    for size in range(2, max(SIZES) + 1):
        grams = grams[:-1] * np.uint32(0x01000193) + values[size - 1:]
        whole = whole[:-1]
        if size > 2:
            whole = whole & ~space[size - 2:-1]
        if size in SIZES:
            mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1)
            yield (mixed >> np.uint32(12)).astype(np.int32), whole


class ToxicityModel:
    """One weight per n-gram bucket, and an intercept."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept = weights, intercept

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of the toxic class for every text; an empty text has that of the intercept."""
        out = [np.empty(0)]
        for _, block in blocks(texts_of(column), BLOCK):
            texts = _with_edges(block)
            heads = texts.offsets[:-1]
            sums, sizes = np.zeros(len(block)), np.zeros(len(block))
            for buckets, whole in subwords(texts):
                sums += np.add.reduceat(self.weights[buckets] * whole, heads, dtype=np.float64)
                sizes += np.add.reduceat(whole, heads, dtype=np.int64)
            out.append(sums / np.maximum(sizes, 1))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out) + self.intercept, -30, 30)))


def _bags(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, bucket, share) for the distinct n-grams of every text; a text's shares add up to 1."""
    for first, block in blocks(texts_of(column), BLOCK):
        texts = _with_edges(block)
        every = [(np.searchsorted(texts.offsets, np.flatnonzero(whole), side="right") - 1) * BUCKETS + buckets[whole]
                 for buckets, whole in subwords(texts)]
        pairs, counts = np.unique(np.concatenate(every), return_counts=True)
        doc = pairs // BUCKETS
        yield doc + first, pairs % BUCKETS, counts / np.bincount(doc, counts, len(block))[doc]


def fit(rows: pa.Table, shift: float = 0.0) -> ToxicityModel:
    """Trains on (text, label) rows.  With rows of one class only, every text is given that class; without rows, it counts as clean.

    ``shift`` is added to the log odds, for rows whose class shares differ from those of the documents to score.
    """
    truth = rows.column("label").to_numpy().astype(np.float64)
    share = float(truth.mean()) if len(truth) else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 10.0 * (2 * share - 1))
    texts_with, toxic_with = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for doc, gram, _ in _bags(rows.column("text")):
        texts_with += np.bincount(gram, minlength=BUCKETS)
        toxic_with += np.bincount(gram, truth[doc], BUCKETS)
    toxic, clean = truth.sum(), (1 - truth).sum()
    expected = (texts_with + 1) / (len(truth) + 2)
    error = np.sqrt(expected * (1 - expected) * (1 / toxic + 1 / clean))
    used = np.abs(toxic_with / toxic - (texts_with - toxic_with) / clean) >= LEAST_DIFFERENCE * error
    n = int(used.sum())
    if not n:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))) + shift)
    doc, gram, part = (np.concatenate(c) for c in zip(*(
        (d[used[g]], g[used[g]], p[used[g]]) for d, g, p in _bags(rows.column("text")))))
    gram, part = (np.cumsum(used) - 1)[gram], part * SCALE

    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.01, (n, DIMENSIONS))
    softmax = random.normal(0, 1 / np.sqrt(DIMENSIONS), (DIMENSIONS, 2))
    bias = np.log([1 - share, share])
    state = [[p, np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax, bias)]
    for step in range(1, STEPS + 1):
        # The average of a text's vectors times the softmax weights equals the average of the products.
        contrast = softmax[:, 1] - softmax[:, 0]
        logits = np.bincount(doc, part * (vectors @ contrast)[gram], len(truth)) + bias[1] - bias[0]
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - truth) / len(truth)
        pull = np.bincount(gram, part * error[doc], n)
        toward = vectors.T @ pull
        slopes = (np.outer(pull, contrast), np.stack([-toward, toward], axis=1), np.array([-error.sum(), error.sum()]))
        for (values, mean, square), slope in zip(state, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            values -= 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = SCALE * (vectors @ (softmax[:, 1] - softmax[:, 0]))
    return ToxicityModel(weights, float(bias[1] - bias[0]) + shift)


def fit_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from a bounded sample of the documents that ``labels`` (doc_id, toxic) marks."""
    return fit(*training_rows(docs, labels, "toxic", TRAINING_PER_CLASS, TRAINING_CHARS))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text); NULL texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, score double")
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
