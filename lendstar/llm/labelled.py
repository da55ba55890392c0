"""Training rows for classifiers of documents, and rows held out to measure them."""

from __future__ import annotations

from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of their id; labels of these are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int) -> tuple[pa.Table, float]:
    """(text, label) of labelled documents outside the held-out quarter, fetched to fit a small model, and a shift.

    The sample is bounded: about ``per_class`` documents of each class, picked
    by a hash of doc_id, none longer than ``max_chars``.  Labels other than 0
    and 1 and texts that are NULL or empty are left out.

    A class with more documents is thinned more.  The shift is what to add to
    the log odds of label 1 in the sample to get those among all labelled
    documents; it is 0 where no class is thinned.
    """
    marks = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))).distinct())
    sizes = {row["label"]: row["count"] for row in marks.groupBy("label").count().collect()}
    rates = {value: min(1.0, per_class / size) for value, size in sizes.items()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    picked = [(F.col("label") == value) & (draw < rate) for value, rate in rates.items()]
    sample = marks.where(picked[0] | picked[-1]) if picked else marks
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        F.length("text").between(1, max_chars))
    rows = texts.join(F.broadcast(sample), "doc_id").orderBy("doc_id", "text", "label").select("text", "label").toArrow()
    return rows, log(rates.get(0, 1.0) / rates.get(1, 1.0))
