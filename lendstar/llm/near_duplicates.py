"""Groups of near-duplicate documents, from fast similarity sketches with exact verification.

A document is the set of its distinct five-word shingles (a shorter text is
one shingle; a text without words is the empty set and is linked to nothing).
Two documents are linked when the Jaccard similarity of their sets is at least
0.75, and a group is a connected component of links.

1. Every text is sketched once.  Sketching throws the shingles into
   ``COORDINATES`` bins round after round until each bin holds a value; later
   rounds visit each bin in turn, so every coordinate is sure to fill.  The
   share of equal coordinates concentrates around the similarity.
2. Documents with equal sets form a class, and one document stands for it.
3. Classes whose sketches agree on a whole band are candidates.  Each is first
   compared with two leaders of its band's bucket, not with every member.
   These links are confirmed on the full shingle sets.
4. Documents that buckets connect, but confirmed links do not, meet inside
   tasks, block by block: sketches pick the pairs close to the threshold, the
   full sets decide, and only links that join two groups leave the task.

At a similarity of exactly 0.75 a pair misses all bands with a probability of
five in a million, and less above it.

Rows sharing a doc_id count as one document in the graph.  A NULL doc_id
cannot be linked: such a row has no component and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.llm.arrow_text import blocks, distinct, mix, shingle_hashes, shingle_sets, texts_of
from lendstar.llm.staging import staged
from lendstar.operators.graph import components, star_links

COORDINATES, BAND_ROWS = 128, 4
BANDS = COORDINATES // BAND_ROWS
_BIN_BITS = np.uint64(64 - COORDINATES.bit_length() + 1)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ROUNDS = np.random.default_rng(7).integers(0, 1 << 63, 2 * COORDINATES, dtype=np.uint64)

# Of 128 coordinates, a pair at the threshold agrees on 96 on average, with a standard deviation of
# at most 5; fewer than 66 is six deviations below.
LEAST_EQUAL = 66
BLOCK_MEMBERS, BLOCK_CHARS = 1024, 8 << 20
SKETCHED_SHINGLES = 1 << 17


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit coordinates per non-empty set; sets are sketched some at a time, so that memory stays bounded."""
    ends = np.cumsum([0, *map(len, sets)])
    parts, first = [np.empty((0, COORDINATES), np.uint16)], 0
    while first < len(sets):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SKETCHED_SHINGLES, side="right")) - 1)
        parts.append(_sketches(sets[first:last]))
        first = last
    return np.concatenate(parts)


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    n = len(sets)
    table = np.full(n * COORDINATES, _EMPTY)
    items = np.concatenate(sets)
    base = np.repeat(np.arange(n) * COORDINATES, [len(s) for s in sets])
    for seed in _ROUNDS[:COORDINATES]:
        h = mix(items ^ seed)
        slot = base + (h >> _BIN_BITS).astype(np.int64)
        free = table[slot] == _EMPTY
        np.minimum.at(table, slot[free], h[free])
        unfilled = (table.reshape(n, COORDINATES) == _EMPTY).any(axis=1)
        if not unfilled.any():
            break
        left = unfilled[base // COORDINATES]
        items, base = items[left], base[left]
    else:
        for bin_, seed in enumerate(_ROUNDS[COORDINATES:]):
            slot = base + bin_
            free = table[slot] == _EMPTY
            np.minimum.at(table, slot[free], mix(items[free] ^ seed))
    return (mix(table) & np.uint64(0xFFFF)).astype(np.uint16).reshape(n, COORDINATES)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, block in blocks(texts_of(batch.column(1))):  # only the sketches of a block outlive it
            sets = [distinct(hashes) for hashes in shingle_hashes(block)]
            full = [i for i, s in enumerate(sets) if len(s)]
            bands = sketches([sets[i] for i in full]).view(np.uint64).view(np.int64)
            marks = np.array([np.frombuffer(blake2b(sets[i], digest_size=16).digest(), np.int64) for i in full],
                             np.int64).reshape(-1, 2)
            row_of = np.full(len(sets), -1)
            row_of[full] = np.arange(len(full))
            rows = pa.array(row_of, mask=row_of < 0)
            lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(block)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(marks[:, 0]).take(rows), pa.array(marks[:, 1]).take(rows), lists.take(rows)],
                ["doc_id", "n_shingles", "set_hi", "set_lo", "bands"])


def _linked_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirms candidate pairs on the full sets of both texts."""
    for batch in batches:
        keep = []
        for x, y in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
            both = len(x) + len(y)
            union = len(distinct(np.concatenate([x, y])))
            keep.append(union > 0 and 100 * (both - union) >= 75 * union)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of document ids whose full shingle sets have a similarity of 0.75 or more."""
    ids = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    joined = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
              .select("a", "b", "text_a", "text_b"))
    return staged(joined.mapInArrow(_linked_batches, pairs.select("a", "b").schema), "confirmed-links")


def _joining_links(table: pa.Table) -> pa.Table:
    """Links between left and right members that join two groups which nothing joined before."""
    ids, groups = table.column("doc_id").to_numpy(), table.column("component").to_numpy().copy()
    is_left = table.column("is_left").to_numpy()
    sets = list(shingle_sets(table.column("text")))
    coordinates = sketches(sets)
    right, found = np.flatnonzero(~is_left), []
    for i in np.flatnonzero(is_left).tolist():
        near = right[groups[right] != groups[i]]
        equal = (coordinates[near] == coordinates[i]).sum(axis=1)
        near = near[np.argsort(-equal, kind="stable")][:np.count_nonzero(equal >= LEAST_EQUAL)]
        for j in near.tolist():
            small, large = sorted((len(sets[i]), len(sets[j])))
            if groups[i] == groups[j] or not small or 100 * small < 75 * large:
                continue
            place = np.searchsorted(sets[i], sets[j])
            both = np.count_nonzero(sets[i][np.minimum(place, len(sets[i]) - 1)] == sets[j])
            if 100 * both >= 75 * (small + large - both):
                found.append((ids[i], ids[j]))
                groups[groups == groups[j]] = groups[i]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _remaining_links(docs: DataFrame, candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between documents that candidate pairs connect but ``groups`` (node, component) do not.

    Among the documents that candidates connect, the members of the most common
    group need no comparison with each other, so the others (left) meet
    everyone (right).  Both sides are cut into blocks of bounded size, one pair
    of blocks to a task.
    """
    connected = components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    labelled = staged(connected.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "cluster", "doc_id", F.coalesce("component", "doc_id").alias("component")), "candidate-clusters")
    sizes = labelled.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
    open_ = sizes.groupBy("cluster").agg(F.count(F.lit(1)).alias("groups"),
                                         F.max(F.struct("n", "component"))["component"].alias("main")).where("groups > 1")
    members = staged(labelled.join(open_, "cluster").select("cluster", "doc_id", "component", "main"), "open-clusters")
    # The ids alone may be few enough to send to every task; texts outside open clusters are then never shuffled.
    texts = staged(docs.select("doc_id", "text").join(members.select("doc_id"), "doc_id", "left_semi")
                   .join(members, "doc_id"), "open-texts")
    blocks = staged(texts.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum(F.length("text")) / BLOCK_CHARS)).cast("int").alias("blocks")), "blocks")
    rows = texts.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    right = rows.select("cluster", "doc_id", "component", "text", F.explode(every).alias("block_left"),
                        F.col("own").alias("block_right"), F.lit(False).alias("is_left"))
    left = rows.where(F.col("component") != F.col("main")).select(
        "cluster", "doc_id", "component", "text", F.col("own").alias("block_left"),
        F.explode(every).alias("block_right"), F.lit(True).alias("is_left"))
    return staged(right.unionByName(left).groupBy("cluster", "block_left", "block_right")
                  .applyInArrow(_joining_links, "a long, b long"), "joining-links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text; more columns are ignored).

    component_id is the smallest doc_id that links reach; ``kept`` marks it.
    An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = staged(docs.mapInArrow(
        _sketch_batches, "doc_id long, n_shingles long, set_hi long, set_lo long, bands array<long>"), "sketches")
    identified = sketched.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = staged(identified.groupBy("set_hi", "set_lo").agg(F.min("doc_id").alias("class_id")), "classes")
    marks = staged(identified.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
                   .dropDuplicates(["doc_id", "set_hi", "set_lo"]).select("doc_id", "bands"), "class-sketches")
    repeated = identified.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    same_id = star_links(identified.join(repeated, "doc_id", "left_semi").join(classes, ["set_hi", "set_lo"]),
                         "class_id", "doc_id")

    exploded = marks.select("doc_id", F.posexplode("bands").alias("band", "value"))
    buckets = exploded.groupBy("band", "value").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    leaders = staged(exploded.join(buckets, ["band", "value"])
                     .select(F.col("doc_id").alias("a"), F.explode(F.array("first", "last")).alias("b"))
                     .where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "leader-pairs")
    links = confirmed(docs, leaders).unionByName(same_id)
    groups = staged(components(links), "groups")
    joining = _remaining_links(docs, leaders, groups)
    if not joining.isEmpty():
        groups = staged(components(links.unionByName(joining)), "groups")

    labels = classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        "set_hi", "set_lo", F.coalesce("component", "class_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sketched.join(labels, ["set_hi", "set_lo"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group, all columns kept.

    Rows that repeat both doc_id and text are kept once; rows without a doc_id
    or without words all stay.
    """
    found = near_duplicates(docs)
    dropped = staged(found.where("NOT kept").select("doc_id").distinct(), "duplicates")
    repeated = staged(found.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("doc_id"), "repeated-ids")
    rest = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return rest
    once = rest.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return rest.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)
