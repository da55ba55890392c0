"""Quality rules for documents, kept as a ledger of failure bits.

Every text is measured once, and every rule is evaluated once on the
measurements.  The ledger stores both: the measurements, and one bit per rule
that the document fails.  Policies are versioned sets of rules.  They are
applied to the stored bits, so a new policy, or the question what a rule
costs, needs neither the texts nor the rules again.

Words are runs of characters other than space and the control characters tab
to carriage return.  A NULL text counts as an empty one.  Every row is measured
on its own, so repeated rows have repeated results, and an empty table has
none.  A text longer than a block is measured whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendstar.llm.arrow_text import IS_SPACE, Texts, blocks, mix, run_hashes, sequence_hashes, texts_of, word_hashes, word_starts

WINDOW_WORDS = 3
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words")

# Each rule is named for what it rejects, with its condition on the measurements.  A rule's place is its bit, so new rules go to the end.
RULES = {
    "too few words": "n_words < 50",
    "repeated passages": "100 * n_repeat_words > 50 * n_words",
    "very short or long words": "word_chars < 2 * n_words OR word_chars > 14 * n_words",
    "many symbols": "10 * n_symbols > n_words",
    "repeated lines": "100 * n_dup_lines > 50 * n_lines",
    "few words with letters": "100 * n_letter_words < 80 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of the rules that reject a document: failing more than ``allowed`` of them does."""

    version: str
    rules: tuple[str, ...]
    allowed: int = 0


BASE = Policy("base", ("too few words", "repeated passages"))
POLICIES = (BASE, Policy("2024-1", (*BASE.rules, "many symbols", "repeated lines")), Policy("2024-2", tuple(RULES)))

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # the first byte of a character
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_LINE_BYTE = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)
_LINE_BYTE[ord("\n")] = 0


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of hashes that a text holds before and again: all but the last of each group, and all but the first."""
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    return order[:-1][same], order[1:][same]


def _measured(texts: Texts) -> list[np.ndarray]:
    """The measurements of a block of texts, in the order of ``MEASUREMENTS``."""
    data, n = texts.data, len(texts)

    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[texts.offsets])

    words, firsts = word_hashes(texts, fold_case=False)
    starts = word_starts(texts)[0]
    n_words = np.diff(firsts)
    word_text = np.repeat(np.arange(n), n_words)
    with_letter = np.bincount(word_text, np.logical_or.reduceat(_LETTER[data], starts) if len(starts) else None, n)

    windows = sequence_hashes(words, WINDOW_WORDS)
    inside = np.flatnonzero(word_text[:len(windows)] == word_text[WINDOW_WORDS - 1:])
    earlier, later = _repeats(windows[inside], word_text[inside])
    repeated = np.zeros(len(words), bool)
    for k in range(WINDOW_WORDS):
        repeated[inside[earlier] + k] = repeated[inside[later] + k] = True

    begins = np.zeros(len(data), bool)
    begins[1:] = data[:-1] == ord("\n")
    begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    lines = np.flatnonzero(begins)
    if len(lines):
        filled = np.logical_or.reduceat(~IS_SPACE[data], lines)
        line_text = np.searchsorted(texts.offsets, lines, side="right")[filled] - 1
        line_hashes = run_hashes(data, lines, _LINE_BYTE)[filled]
    else:
        line_text, line_hashes = np.empty(0, np.int64), np.empty(0, np.uint64)
    again = _repeats(line_hashes, line_text)[1]
    return [n_words, per_text(_CHARACTER[data] & ~IS_SPACE[data]), per_text(_SYMBOL[data]), np.bincount(line_text, minlength=n),
            np.bincount(line_text[again], minlength=n), np.bincount(word_text[repeated], minlength=n), with_letter]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, block in blocks(texts_of(batch.column(1))):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(block)), *(pa.array(m.astype(np.int64)) for m in _measured(block))],
                ["doc_id", *MEASUREMENTS])


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in set(rules))


def ledger(docs: DataFrame) -> DataFrame:
    """(doc_id, the measurements, failed) for every row of ``docs`` (doc_id, text); ``failed`` has a bit per failed rule."""
    measured = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                .mapInArrow(_measure, ", ".join(["doc_id long", *(f"{m} long" for m in MEASUREMENTS)])))
    bits = [F.when(F.expr(rule), F.lit(1 << place)).otherwise(F.lit(0)).cast("long") for place, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", reduce(Column.bitwiseOR, bits))


def fails(policy: Policy) -> Column:
    """Whether a ledger row fails a policy."""
    return F.bit_count(F.col("failed").bitwiseAND(F.lit(mask(policy.rules)).cast("long"))) > policy.allowed


def ablations(entries: DataFrame, policies: tuple[Policy, ...] = POLICIES) -> DataFrame:
    """What each rule does within each policy: one row per (version, rule).

    ``fail_rule`` counts the documents that fail the rule, ``rejected`` those
    that the policy rejects, and ``kept_without`` those of them that it would
    keep without the rule.  The ledger is reduced to one count per combination
    of bits first, so rules and policies add no work per document.
    """
    combinations = entries.groupBy("failed").agg(F.count(F.lit(1)).alias("documents"))
    asked = F.array(*[F.struct(F.lit(p.version).alias("version"), F.lit(rule).alias("rule"), F.lit(p.allowed).alias("allowed"),
                               F.lit(mask(p.rules)).cast("long").alias("policy_bits"), F.lit(mask((rule,))).cast("long").alias("rule_bit"))
                      for p in policies for rule in p.rules])
    pairs = combinations.select("failed", "documents", F.inline(asked))
    failed = F.bit_count(F.expr("failed & policy_bits"))
    rejected = failed > F.col("allowed")
    has_rule = F.expr("failed & rule_bit") != 0

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("documents")).otherwise(0))

    return pairs.groupBy("version", "rule").agg(
        total(has_rule).alias("fail_rule"), total(rejected).alias("rejected"),
        total(rejected & has_rule & (failed - 1 <= F.col("allowed"))).alias("kept_without"))


def judged(docs: DataFrame, policy: Policy = POLICIES[-1]) -> DataFrame:
    """The ledger of ``docs`` with two verdicts: ``base_failed``, and ``kept`` if neither the base rules nor the policy reject it."""
    return ledger(docs).withColumn("base_failed", fails(BASE)).withColumn("kept", ~(fails(BASE) | fails(policy)))
