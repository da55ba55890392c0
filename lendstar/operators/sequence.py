"""Consecutive numbering in a total order without a global window.

A window with no partition key sorts the whole table in one task.  Instead the
rows are range-partitioned on the order (the sampler splits even a heavily
repeated leading key, because the later keys break its ties), sorted within
each partition and tagged with their partition and position.  The tagged rows
are checkpointed to the shared checkpoint folder, so the two passes below see
one fixed layout and a lost executor does not renumber anything.  Per-partition
counts (one row per partition) become offsets, which are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendstar.sources.workspace import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def assign_ids(df: DataFrame, order_by: list[Column], name: str = "seq", start: int = 1,
               num_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: start, start + 1, ... in the order of ``order_by`` (a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is bounded by the partition count.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + F.lit(start))
            .drop("_pid", "_pos", "_off"))


def positions(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """1-based position of every row in a total order (see ``assign_ids``)."""
    return assign_ids(df, order_by, name=name, start=1)
