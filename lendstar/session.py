"""Session settings this library is tuned for.

Adaptive execution re-plans joins and partition counts from runtime sizes:
it turns a join into a broadcast only when the measured side is small,
splits skewed partitions (a guest account or marketplace merchant holding a
large share of orders), and coalesces small shuffle partitions.  The RocksDB
state store keeps large streaming state (latest versions, seen ids) on disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

# For streams whose state outgrows executor memory (seen ids, waiting orders, latest versions).
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(app_name: str = "lendstar", shuffle_partitions: int | None = None,
            large_state: bool = False) -> SparkSession.Builder:
    """A session builder with the recommended settings (cluster settings come from spark-submit)."""
    b = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED, **(LARGE_STATE if large_state else {})}.items():
        b = b.config(key, value)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def shuffle_partitions_for(input_bytes: int, cores: int, target_bytes: int = 128 * 1024 * 1024) -> int:
    """A starting shuffle partition count: about ``target_bytes`` per partition, at least 3 per core.

    Adaptive execution then coalesces partitions that come out small, so
    starting high costs little while starting low makes tasks spill.
    """
    return max(3 * cores, -(-input_bytes // target_bytes))
