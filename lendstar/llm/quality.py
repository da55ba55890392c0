"""Quality of documents from a support vector machine on naive Bayes features.

A text is the set of its n-grams of one to three word shapes, and of its
words.  A shape says which kinds of characters a word starts with and which
one it ends with, and whether it repeats the word before: boilerplate, lists
of fragments, shouting and repetition differ from prose in how their words
look, in any language.

Each n-gram's indicator is scaled by the log ratio of its frequencies in good
and bad texts (naive Bayes); a linear classifier with hinge loss is then
fitted to these features by dual coordinate descent.  A logistic curve fitted
to the margins of texts outside that fit turns a margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.llm.arrow_text import (IS_SPACE, Texts, blocks, distinct, mix, sequence_hashes, texts_of, word_ends,
                                     word_hashes, word_starts)
from lendstar.llm.labelled import is_held_out, training_rows

BUCKETS = 1 << 18
COST = 1.0
PASSES = 20
TRAINING_PER_CLASS = 4000
TRAINING_CHARS = 20_000
THRESHOLD = 0.7

# Kinds of bytes: every ASCII mark is a kind of its own.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[ord("a"):ord("z") + 1] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[ord("0"):ord("9") + 1] = 3
_KIND[128:] = 4
_KIND[IS_SPACE] = 5


def features(texts: Texts) -> Iterator[np.ndarray]:
    """The ascending buckets of the distinct n-grams of every text."""
    words, firsts = word_hashes(texts)
    if not len(words):
        yield from (np.empty(0, np.int64) for _ in range(len(texts)))
        return
    starts, stops = word_starts(texts)[0], word_ends(texts)
    repeats = np.zeros(len(words), np.uint64)
    repeats[1:] = words[1:] == words[:-1]
    second = _KIND[texts.data[np.minimum(starts + 1, stops - 1)]]
    shape = ((_KIND[texts.data[starts]] * np.uint64(256) + second) * np.uint64(256)
             + _KIND[texts.data[stops - 1]]) * np.uint64(2) + repeats
    shape = mix(shape + np.uint64(1))
    grams = [words, *(sequence_hashes(shape, n) for n in (1, 2, 3))]
    grams = [(g >> np.uint64(46)).astype(np.int64) for g in grams]
    for lo, hi in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        yield distinct(np.concatenate([grams[0][lo:hi], *(g[lo:max(lo, hi - n)] for n, g in enumerate(grams[1:]))]))


def joined(each: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all texts one after another, and where each text's begin (plus the total)."""
    return np.concatenate([np.empty(0, np.int64), *each]), np.cumsum([0, *map(len, each)])


class QualityModel:
    """A weight per bucket for margins, and the curve from margins to probabilities."""

    def __init__(self, ratios: np.ndarray, weights: np.ndarray, slope: float, intercept: float):
        self.ratios, self.weights, self.slope, self.intercept = ratios, weights, slope, intercept

    def margins(self, column: pa.Array) -> np.ndarray:
        out = [np.empty(0)]
        for _, block in blocks(texts_of(column)):  # only the margins of a block outlive it
            found, begins = joined(list(features(block)))
            ratios = self.ratios[found]
            sums = np.concatenate([[0.0], np.cumsum(ratios * self.weights[found], dtype=np.float64)])
            sizes = np.concatenate([[0.0], np.cumsum(ratios ** 2, dtype=np.float64)])
            out.append(np.diff(sums[begins]) / np.sqrt(np.maximum(np.diff(sizes[begins]), 1e-9)))
        return np.concatenate(out)

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of good quality for every text."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(column) + self.intercept, -30, 30)))


def _dual_coordinate_descent(values: list[np.ndarray], places: list[np.ndarray], signs: np.ndarray,
                             costs: np.ndarray, size: int) -> np.ndarray:
    """The weights of a linear classifier with hinge loss: one dual variable per text, solved exactly in turn."""
    weights, dual = np.zeros(size), np.zeros(len(signs))
    lengths = np.array([max(float(v @ v), 1e-12) for v in values])
    random = np.random.default_rng(0)
    for _ in range(PASSES):
        moved = 0.0
        for i in random.permutation(len(signs)).tolist():
            slope = signs[i] * (weights[places[i]] @ values[i]) - 1
            new = min(max(dual[i] - slope / lengths[i], 0.0), costs[i])
            if new != dual[i]:
                weights[places[i]] += (new - dual[i]) * signs[i] * values[i]
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3:
            break
    return weights


def _logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the curve that best explains the labels, by Newton's method with a slight prior."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (p - good) + 0.01 * curve
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        curve -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(curve[0], 1e-3)), float(curve[1])


def fit(rows: pa.Table, shift: float = 0.0) -> QualityModel:
    """Trains on (text, label) rows.  With rows of one class only, every text is given that class; without rows, it counts as good.

    ``shift`` is added to the log odds, for rows whose class shares differ from those of the documents to score.
    """
    good = rows.column("label").to_numpy().astype(np.float64)
    fitted = np.arange(len(good)) % 4 != 3  # the others set the curve
    if not 0 < good[fitted].sum() < fitted.sum():
        share = round(float(good.mean())) if len(good) else 1
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 1.0, 10.0 * (2 * share - 1))
    found, begins = joined([f for _, block in blocks(texts_of(rows.column("text"))) for f in features(block)])
    text = np.repeat(np.arange(len(good)), np.diff(begins))
    in_good = 1 + np.bincount(found, (good * fitted)[text], BUCKETS)
    in_bad = 1 + np.bincount(found, ((1 - good) * fitted)[text], BUCKETS)
    ratios = np.log(in_good / (good[fitted].sum() + 2)) - np.log(in_bad / ((1 - good)[fitted].sum() + 2))
    ratios[(in_good + in_bad) <= 4] = 0.0  # seen in two texts at most

    places = [found[a:b] for a, b in zip(begins, begins[1:])]
    values = [ratios[p] / max(float(np.linalg.norm(ratios[p])), 1e-9) for p in places]
    train = np.flatnonzero(fitted).tolist()
    signs = 2 * good[fitted] - 1
    costs = COST * np.where(signs > 0, 0.5 / good[fitted].mean(), 0.5 / (1 - good[fitted].mean()))
    weights = _dual_coordinate_descent([values[i] for i in train], [places[i] for i in train], signs, costs, BUCKETS)
    model = QualityModel(ratios, weights, 1.0, 0.0)
    margins = np.array([weights[p] @ v for p, v in zip(places, values)])
    model.slope, intercept = _logistic_curve(margins[~fitted], good[~fitted])
    model.intercept = intercept + shift
    return model


def fit_on(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from a bounded sample of the documents that ``labels`` (doc_id, quality) marks."""
    return fit(*training_rows(docs, labels, "quality", TRAINING_PER_CLASS, TRAINING_CHARS))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text); NULL texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, score double")
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose score reaches the threshold, with all their columns."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(texts))

    # Only the texts go to Python, and only their scores come back.
    return docs.where(F.arrow_udf(run, "double")(F.col("text").cast("string")) >= THRESHOLD)
