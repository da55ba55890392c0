"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from lendstar.sources.workspace import checkpoint_root, run_id


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Where none is configured, a session whose executors run inside its own
    process gets a temporary one; any other session has to name one in
    ``spark.checkpoint.dir``.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lendstar-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder of this run in the shared folder."""
    return f"{shared_folder(spark)}/{run_id(name)}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared folder and reads it back.

    Later steps then neither repeat the work behind it nor lose it with an
    executor, and Spark knows its size when it picks a join.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
