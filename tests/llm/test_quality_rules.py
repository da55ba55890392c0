"""Quality rules against a plain count of every measurement.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lendstar.llm import quality_rules
from lendstar.llm.quality_rules import BASE, RULES, Policy

DOCS = "source string, doc_id long, failed string, text string"
SPACE = r"\x20\x09-\x0D"


def counted(text: str | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and n_letter_words, word by word."""
    words = re.findall(f"[^{SPACE}]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    lines = [line for line in (text or "").split("\n") if re.search(f"[^{SPACE}]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if w in often for k in range(3)}),
            sum(bool(re.search("[A-Za-z]|[^\x00-\x7f]", w)) for w in words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    some = random.Random(4)
    drawn = ["".join(some.choices(["a", "b", "é", "😀", "#", "<", "7", " ", " ", "\n", "\r", "\t", "\x1f", "\x85"], k=some.randint(1, 300)))
             for _ in range(400)]
    return [None, "", " \n\t", "one", "one\n", "a a", "a a a a", "x\nx", "x\nx ", "\n\nx\n\nx", "é é é é", "A a A a A a", *drawn,
            *drawn[:20], " ".join(drawn) * 20, "word " * 300_000, "x" * 2_000_000]


def test_measurements_match_a_plain_count(spark, texts):
    docs = spark.createDataFrame([("s", i, "clash", t) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row, want = got[i], counted(text)
        assert tuple(row[m] for m in quality_rules.MEASUREMENTS) == want, (i, (text or "")[:80])
        assert row.base_failed == (want[0] < 50 or 100 * want[5] > 50 * want[0])
        assert not (row.base_failed and row.kept)


def test_tables_without_rows_or_ids(spark):
    assert quality_rules.judged(spark.createDataFrame([], DOCS)).collect() == []
    rows = quality_rules.judged(spark.createDataFrame([(None, None, None, "a b"), (None, None, None, "a b")], DOCS)).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].doc_id is None and rows[0].n_words == 2


def test_ablations_match_applying_the_policy_without_each_rule(spark, texts):
    entries = quality_rules.ledger(spark.createDataFrame([("s", i, None, t) for i, t in enumerate(texts)], DOCS)).cache()
    policies = (BASE, Policy("strict", tuple(RULES)), Policy("lenient", tuple(RULES), allowed=1))
    failed = [r.failed for r in entries.collect()]

    def rejected(rules, allowed):
        return {i for i, bits in enumerate(failed) if (bits & quality_rules.mask(rules)).bit_count() > allowed}

    got = {(r.version, r.rule): (r.fail_rule, r.rejected, r.kept_without) for r in quality_rules.ablations(entries, policies).collect()}
    assert got == {
        (p.version, rule): (len(rejected((rule,), 0)), len(rejected(p.rules, p.allowed)),
                            len(rejected(p.rules, p.allowed) - rejected(tuple(r for r in p.rules if r != rule), p.allowed)))
        for p in policies for rule in p.rules}
