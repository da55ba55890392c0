"""Keyed merges for dimension upserts and insert-only fact loads.

Parquet tables have no MERGE, so an upsert is an anti-join plus a union: the
target rows whose key the source does not carry, then every source row.  A
source NULL overwrites the old value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """New keys inserted, known keys take the source row; keys gone from the source stay."""
    cols = target.columns
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(source.select(*cols))


def insert_missing(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source rows whose key the target lacks: what an insert-only load appends."""
    return source.join(target.select(key), key, "left_anti")


def latest_version(feed: DataFrame, key: str, order: list[Column], cols: list[str]) -> DataFrame:
    """The newest version of each key: the greatest struct of ``order`` then all ``cols``.

    Exact repeats collapse naturally; ties on ``order`` fall to the remaining
    columns so the choice is deterministic.  A grouped ``max`` combines
    map-side, so a key with many versions never lands whole on one task.
    """
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                    *[F.col(c) for c in cols if c != key])
    best = F.max(rank).alias("_v")
    return (feed.groupBy(key).agg(best)
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in cols if c != key]))


def nulls_lowest(c) -> Column:
    """A sort key where NULL ranks below every value (for use inside ``max``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.struct(c.isNotNull().alias("present"), c.alias("value"))
