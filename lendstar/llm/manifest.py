"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Each document is a leaf.  A source's leaves, in the order of their ids, are
hashed in runs of three, level by level, to the source's subroot; the subroots,
in the order of their sources, are hashed the same way to the root.  A changed
document no longer leads to the root, which its own text and the digests beside
its path are enough to show.

Trees are stored as aligned subtrees of up to eight levels, each a row.  The
root of a subtree is a leaf of the subtree above, so building, and later
handing the paths down, repeat one step for eight levels at a time.  Within a
subtree, digests lie in van Emde Boas order: the upper half of the levels comes
first, then the lower subtrees one after another, each laid out the same way.
A walk from a leaf to the root then stays within few neighbouring stretches of
memory, whatever their size, and positions follow from arithmetic alone.

A digest is the SHA-256 of its inputs one after another.  A document's inputs
are doc_id, source, lang, n_chars and text, each as its length in bytes, a colon
and its value, or ``-`` for NULL; a node's inputs are the hexadecimal digests
below it.  NULL ids and sources come first.  Rows that share source and doc_id
are ordered by digest, so repeated rows are leaves of their own.  An empty table
has no root and gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendstar.llm.staging import staged
from lendstar.operators.sequence import assign_ids

RUN = 3
LEVELS = 8  # that a subtree hashes
LEAVES = RUN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
HEX = 64  # characters of a digest

_SUBTREE = "tree long, block long, size long, nodes binary, root binary"
_PATH = "tree long, block long, subroot binary, path array<string>"


def _count(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (RUN ** levels - 1) // (RUN - 1)


def address(levels: int, level: int, nodes: np.ndarray) -> np.ndarray:
    """Where nodes of a level (0: the root) lie in van Emde Boas order, in a tree of ``levels`` levels."""
    at = np.zeros_like(nodes)
    while levels > 1:
        upper = levels // 2
        if level < upper:
            levels = upper
            continue
        below = RUN ** (level - upper)  # nodes of this level in each lower subtree
        at += _count(upper) + nodes // below * _count(levels - upper)
        nodes, level, levels = nodes % below, level - upper, levels - upper
    return at


def _height(size: int) -> int:
    """Levels that a subtree hashes, when its tree has ``size`` leaves at this height."""
    return next((h for h in range(LEVELS) if RUN ** h >= size), LEVELS)


def _filled(size: int, block: int) -> int:
    """Leaves of a tree's subtree number ``block``."""
    return min(LEAVES, size - block * LEAVES)


def _level(nodes: np.ndarray, height: int, level: int, count: int) -> str:
    """The digests of a level's first ``count`` nodes, one after another."""
    return nodes[address(height + 1, level, np.arange(count))].tobytes().hex()


def _build(rows: pa.Table) -> pa.Table:
    """One subtree from its leaves."""
    rows = rows.sort_by("position")
    tree, size, position = (rows.column(c)[0].as_py() for c in ("tree", "size", "position"))
    height, count = _height(size), rows.num_rows
    nodes = np.zeros((_count(height + 1), 32), np.uint8)
    digests = rows.column("digest").to_pylist()
    for level in range(height, -1, -1):
        nodes[address(height + 1, level, np.arange(count))] = np.frombuffer(b"".join(digests), np.uint8).reshape(count, 32)
        below = _level(nodes, height, level, count).encode()
        digests = [sha256(below[i:i + RUN * HEX]).digest() for i in range(0, len(below), RUN * HEX)]
        count = len(digests)
    return pa.table({"tree": [tree], "block": [position // LEAVES], "size": [size], "nodes": [nodes.tobytes()],
                     "root": [nodes[0].tobytes()]}, pa.schema([
                         ("tree", pa.int64()), ("block", pa.int64()), ("size", pa.int64()), ("nodes", pa.binary()), ("root", pa.binary())]))


def _subtrees(nodes: DataFrame) -> list[DataFrame]:
    """All subtrees over the leaves (tree, position, size, digest), from the lowest upward; ``size`` is the tree's leaves."""
    found = []
    while True:
        found.append(staged(nodes.groupBy("tree", F.floor(F.col("position") / LEAVES)).applyInArrow(_build, _SUBTREE), "subtrees"))
        nodes = found[-1].where(F.col("size") > LEAVES).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("size") / LEAVES).alias("size"), F.col("root").alias("digest"))
        if nodes.isEmpty():
            return found


def _beside(size: int, block: int, nodes: bytes) -> Iterator[list[str]]:
    """For each leaf of a subtree, the digests to the left and to the right of its path, level by level upward."""
    height, filled = _height(size), _filled(size, block)
    stored = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    levels = [_level(stored, height, height - k, -(-filled // RUN ** k)) for k in range(height)]
    for leaf in range(filled):
        sides = []
        for digests in levels:
            run, place = leaf // RUN * RUN * HEX, leaf * HEX
            sides += [digests[run:place], digests[place + HEX:run + RUN * HEX]]
            leaf //= RUN
        yield sides


def _hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The paths of the subtrees below, from subtrees with their own paths."""
    for batch in batches:
        for row in range(batch.num_rows):
            tree, block, size, nodes, subroot, path = (batch.column(c)[row].as_py() for c in
                                                       ("tree", "block", "size", "nodes", "subroot", "path"))
            paths = [sides + path for sides in _beside(size, block, nodes)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree] * len(paths), pa.int64()), pa.array(np.arange(len(paths)) + block * LEAVES),
                 pa.array([subroot] * len(paths), pa.binary()), pa.array(paths, pa.list_(pa.string()))],
                ["tree", "block", "subroot", "path"])


def _with_paths(subtrees: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest subtrees with the paths from their roots upward; ``above`` (tree, subroot, path) continues each tree's own."""
    handed = None
    for tier in reversed(subtrees):
        paths = tier.where(F.col("size") <= LEAVES).select("tree", "block").join(above, "tree").select("tree", "block", "subroot", "path")
        placed = tier.join(paths if handed is None else paths.unionByName(handed), ["tree", "block"])
        handed = placed.mapInArrow(_hand_down, _PATH)
    return placed


def _prove(leaves: pa.Table, subtree: pa.Table) -> pa.Table:
    """The proof of every leaf of a subtree, and the root that it and the digest found lead to."""
    leaves = leaves.sort_by("position")
    size, block, nodes, path = (subtree.column(c)[0].as_py() for c in ("size", "block", "nodes", "path"))
    proofs, folded = [], []
    for digest, sides in zip(leaves.column("found").to_pylist(), _beside(size, block, nodes)):
        sides += path
        proofs.append(sha256("".join(sides).encode()).hexdigest())
        digest = digest.hex()
        for left, right in zip(sides[::2], sides[1::2]):
            digest = sha256((left + digest + right).encode()).hexdigest()
        folded.append(digest)
    subroot = pa.array([subtree.column("subroot")[0].as_py()] * leaves.num_rows, pa.binary())
    return pa.table([leaves.column("doc_id"), leaves.column("digest"), subroot, pa.array(proofs, pa.string()), pa.array(folded, pa.string())],
                    ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])


def document_digest(text: str = "text") -> Column:
    """The digest of a document whose text is in the column ``text``."""
    values = [F.col(text if f == "text" else f).cast("string") for f in FIELDS]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256))


def prove(docs: DataFrame, found: str = "text") -> DataFrame:
    """Builds the manifest of ``docs`` and checks a copy of their texts, in the column ``found``, against it.

    Returns a row per document: doc_id; its digest ``leaf``, its source's
    ``subroot`` and the ``root``; proof_sha256, a digest of all digests beside
    its path; folded_root, the root that the text found leads to; and
    ``verified``, whether that is the root.
    """
    digests = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                 document_digest().alias("digest"), document_digest(found).alias("found")), "digests")
    numbered = assign_ids(digests, [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("digest"), F.asc("found")],
                          name="place", start=0)
    # A source's tree goes by the place of its first document, which also orders the sources.
    sources = staged(numbered.groupBy("source").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size")), "sources")
    leaves = staged(numbered.alias("n").join(sources.alias("s"), F.col("n.source").eqNullSafe(F.col("s.source"))).select(
        "doc_id", "digest", "found", "tree", "size", (F.col("place") - F.col("tree")).alias("position")), "leaves")
    subtrees = _subtrees(leaves.select("tree", "position", "size", "digest"))

    subroots = [tier.where(F.col("size") <= LEAVES).select("tree", F.col("root").alias("digest")) for tier in subtrees]
    every = subroots[0]
    for more in subroots[1:]:
        every = every.unionByName(more)
    ordered = assign_ids(every, [F.asc("tree")], name="position", start=0)
    top = _subtrees(ordered.select(F.lit(-1).cast("long").alias("tree"), "position", F.lit(sources.count()).alias("size"), "digest"))
    last = top[-1].select(F.hex("root")).first()
    root = F.lit(last[0].lower() if last else None).cast("string")

    nothing = docs.sparkSession.range(1).select(
        F.lit(-1).cast("long").alias("tree"), F.lit(None).cast("binary").alias("subroot"), F.array().cast("array<string>").alias("path"))
    above = _with_paths(top, nothing).mapInArrow(_hand_down, _PATH).select(F.col("block").alias("position"), "path")
    above = staged(ordered.join(above, "position").select("tree", F.col("digest").alias("subroot"), "path"), "source-paths")
    placed = _with_paths(subtrees, above)
    proved = (leaves.groupBy("tree", F.floor(F.col("position") / LEAVES)).cogroup(placed.groupBy("tree", "block"))
              .applyInArrow(_prove, "doc_id long, leaf binary, subroot binary, proof_sha256 string, folded_root string"))
    return proved.select("doc_id", F.lower(F.hex("leaf")).alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"), root.alias("root"),
                         "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
