"""Merges the small files that frequent loads leave in the warehouse fact."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.operators import sequence
from lendstar.plans.jobs import FACT, FACT_PARTITION, LoadCheckFailed
from lendstar.sources import files
from lendstar.sources.store import Store

MAX_ROWS = 5_000_000
MONTH = FACT_PARTITION[0]


def _files_per_month(dw: Store) -> dict:
    """month -> (rows, files) of the fact; NULL is a month of its own."""
    found = dw.table(FACT).select(MONTH, F.col("_metadata.file_path").alias("file")).groupBy(MONTH, "file").count()
    return {r[0]: (r.orders, r.files) for r in found.groupBy(MONTH).agg(
        F.sum("count").alias("orders"), F.count(F.lit(1)).alias("files")).collect()}


def _in_full_files(rows: DataFrame, counts: dict, max_rows: int) -> DataFrame:
    """Distributes rows so that every file but a month's last holds ``max_rows`` rows, in order of their ids.

    A large month is written by many tasks.  Tasks with several parts of one
    month split them at ``max_rows`` again, which gives the same files.
    """
    months = sorted(counts, key=lambda m: (m is not None, m))  # NULL first
    starts = dict(zip(months, accumulate((counts[m][0] for m in months), initial=0)))
    first = F.lit(starts.get(None, 0))
    for month in months:
        if month is not None:
            first = F.when(F.col(MONTH) == F.lit(month), F.lit(starts[month])).otherwise(first)
    numbered = sequence.assign_ids(rows, [F.asc_nulls_first(MONTH), F.asc("order_id")], name="_at", start=0)
    part = F.floor((F.col("_at") - first) / max_rows)
    return numbered.withColumn("_part", part).repartition(MONTH, "_part").sortWithinPartitions(MONTH, "order_id").select(*rows.columns)


def _fingerprint(rows: DataFrame) -> list[tuple]:
    """Rows per month and the sum of their hashes, which does not depend on their order."""
    hashes = F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))
    return sorted(map(tuple, rows.groupBy(MONTH).agg(F.count(F.lit(1)), hashes).collect()), key=str)


def compact_fact(dw: Store, max_rows: int = MAX_ROWS) -> DataFrame:
    """Rewrites each month of the fact into the fewest files of at most ``max_rows`` rows.

    Months that have so few already stay as they are, so a second run rewrites
    nothing.  The new files replace the old ones only once they are known to hold
    the same rows, and a version from before stays on record: if the driver is
    lost during the change, ``jobs.undo_load`` brings the old files back.

    Returns rows and files before and after per month.
    """
    before = _files_per_month(dw)
    crowded = {month: n for month, n in before.items() if n[1] > -(-n[0] // max_rows)}
    after = before
    if crowded:
        month = F.col(MONTH)
        chosen = month.isin([m for m in crowded if m is not None])
        rows = dw.table(FACT).where(F.coalesce(chosen, F.lit(None in crowded)))
        new = dw.stage(FACT, _in_full_files(rows, crowded, max_rows), FACT_PARTITION, max_rows)
        if _fingerprint(rows) != _fingerprint(dw.read_staged(new)):
            raise LoadCheckFailed("the compacted fact differs from the fact")
        names = {m and str(m) for m in crowded}
        old = {p for p in dw.current(FACT).partitions if files.partition_values(p)[MONTH] in names}
        with dw.all_or_none(FACT):
            dw.swap(new, old)
        after = _files_per_month(dw)
    return dw.spark.createDataFrame(
        [(m and m.year, m and m.month, after[m][0], before[m][1], after[m][1]) for m in before],
        "year int, month int, orders bigint, files_before bigint, files_after bigint")
