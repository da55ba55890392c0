"""The manifest against a tree built in one piece.  All texts are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from lendstar.llm import manifest

DOCS = "tree string, text string, n_chars long, lang string, source string, doc_id long, copy string"


def digest(*inputs: str) -> str:
    return sha256("".join(inputs).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node the digests to the left and right of its path."""
    beside, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for sides, p in zip(beside, place):
            first = p // 3 * 3
            sides.append(("".join(nodes[first:p]), "".join(nodes[p + 1:first + 3])))
        place = [p // 3 for p in place]
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def whole_tree(rows: list[tuple]) -> list[tuple]:
    """The expected result; rows are (doc_id, source, lang, n_chars, text, copy)."""
    def order(value):
        return value is not None, value.encode() if isinstance(value, str) else value or 0

    sources = sorted({r[1] for r in rows}, key=order)
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (order(r[0]), leaf(*r[:5]), leaf(*r[:4], r[5]))) for s in sources]
    built = [tree([leaf(*r[:5]) for r in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in built])
    out = []
    for group, (subroot, beside), upper in zip(groups, built, above):
        for r, sides in zip(group, beside):
            folded = leaf(*r[:4], r[5])
            for left, right in sides + upper:
                folded = digest(left, folded, right)
            out.append((r[0], leaf(*r[:5]), subroot, root, digest(*(x for s in sides + upper for x in s)), folded, folded == root))
    return sorted(out, key=str)


def rows(spread: dict) -> list[tuple]:
    """So many documents per source; every fifth copy differs."""
    return [(i * 7 % 1009 + i, source, "en", i, f"é {i}\n", f"é {i}" if i % 5 == 0 else f"é {i}\n") for source, n in spread.items() for i in range(n)]


ODD = [(None, None, None, None, None, None), (3, None, None, 1, "", ""), (3, "b", "en", 1, "x", "y"), (3, "b", "en", 1, "x", "x"),
       (4, "b", "en", 1, "x", "x"), (4, "b", "en", 1, "x", "x"), (-5, "é", "", None, "x" * 3_000_000, "x" * 3_000_000), (9, "", None, 0, None, "")]


@pytest.mark.parametrize("data", [rows({"a": 1}), rows({"a": 300, "z": 4, "é": 28, "Z": 1, None: 3}) + ODD,
                                  rows({f"s{i}": 1 + i % 5 for i in range(95)})], ids=["one", "odd", "many sources"])
def test_manifest_matches_a_tree_in_one_piece(spark, data):
    docs = spark.createDataFrame([("clash", text, n, lang, source, i, copy) for i, source, lang, n, text, copy in data], DOCS).repartition(3)
    assert sorted(map(tuple, manifest.prove(docs, "copy").collect()), key=str) == whole_tree(data)
    if len(data) < 300:
        assert all(r.verified for r in manifest.prove(docs).collect())


def test_trees_of_several_subtrees(spark):
    data = rows({"big": manifest.LEAVES * 2 + 1, "exact": manifest.LEAVES, "small": 10})
    docs = spark.createDataFrame([("clash", text, n, lang, source, i, copy) for i, source, lang, n, text, copy in data], DOCS)
    assert sorted(map(tuple, manifest.prove(docs, "copy").collect()), key=str) == whole_tree(data)


def test_no_documents(spark):
    assert manifest.prove(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("levels", range(1, 10))
def test_addresses_fill_a_tree_and_keep_halves_together(levels):
    every = [manifest.address(levels, level, np.arange(3 ** level)) for level in range(levels)]
    assert sorted(np.concatenate(every).tolist()) == list(range((3 ** levels - 1) // 2))
    upper = np.concatenate(every[:max(1, levels // 2)])
    assert upper.max() == len(upper) - 1
