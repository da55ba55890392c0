"""Ranked search against scoring every document for every item.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from lendstar.llm import search

ROWS = "rank string, {} long, text string"


def by_hand(docs: list[tuple], items: dict) -> list[tuple]:
    """All scores computed pair by pair, with words from a pattern."""
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counts = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items.items():
        scored = []
        for doc, c in counts:
            m = 100 - 25 + 25 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (1000000000 * c[w] // (1000 * c[w] + 12 * m))
                        for w in words(text) if w in c)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:20], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    some = random.Random(2)
    vocabulary = ["the", "The", "of", "é", "É", "x1", "1", "a\x7fb", "don't", "naïve", "zz-top", "　", *(f"w{i}" for i in range(60))]
    texts = [" ".join(some.choices(vocabulary, k=some.randint(1, 80))) for _ in range(300)]
    return [*enumerate(texts), *((1000 + i, texts[7]) for i in range(50)), (5, texts[5]), (None, texts[9]), (2000, None), (2001, ""),
            (2002, "\x00 --"), (-3, texts[11]), (2003, " ".join(texts) * 30)]


def test_search_matches_scoring_every_pair(spark, docs, monkeypatch):
    items = {i: docs[i][1][:60 + i] for i in range(25)} | {90: "nowhere", 91: docs[3][1] * 3, 92: None, 93: "", None: "the w1"}
    rows = [("clash", i, t) for i, t in [*items.items(), *list(items.items())[:5]]]
    tables = (spark.createDataFrame([("clash", i, t) for i, t in docs], ROWS.format("doc_id")).repartition(5),
              spark.createDataFrame(rows, ROWS.format("item_id")))
    want = by_hand(docs, {(-1 if i is None else i): t for i, t in items.items()})

    def found():
        return sorted((-1 if r.item_id is None else r.item_id, r["rank"], r.doc_id, r.score) for r in search.search(*tables).collect())

    assert found() == want
    monkeypatch.setattr(search, "INDEX_ENTRIES", 200)  # several passes
    assert found() == want


def test_search_in_tables_without_rows(spark, docs):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert search.search(none, some).collect() == search.search(some, none).collect() == []
    assert search.search(some, some).columns == ["item_id", "rank", "doc_id", "score"]
