"""Readers for the operational tables.

Tables live as Parquet under one root folder, one dataset per table
(``{root}/{name}.parquet`` by default).  Every reader applies the declared
schema, so a projection or filter written later reaches the Parquet scan as
``ReadSchema`` / ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendstar.sources import schemas

DEFAULT_LAYOUT = "{root}/{name}.parquet"


def table_path(root: str, name: str, layout: str = DEFAULT_LAYOUT) -> str:
    """Location of one table under ``root``."""
    return layout.format(root=root.rstrip("/"), name=name)


def read_table(spark: SparkSession, root: str, name: str, layout: str = DEFAULT_LAYOUT) -> DataFrame:
    """Full scan of one table with its declared schema."""
    return spark.read.schema(schemas.ALL_TABLES[name]).parquet(table_path(root, name, layout))


def read_keys(spark: SparkSession, root: str, name: str, layout: str = DEFAULT_LAYOUT) -> DataFrame:
    """The key column of a table alone (column pruning keeps the scan narrow)."""
    return read_table(spark, root, name, layout).select(schemas.KEYS[name])


def read_operational(spark: SparkSession, root: str, layout: str = DEFAULT_LAYOUT) -> dict[str, DataFrame]:
    """All seven operational tables, keyed by name."""
    return {name: read_table(spark, root, name, layout) for name in schemas.LOAD_ORDER}


def from_records(spark: SparkSession, rows, schema) -> DataFrame:
    """Literal records (a small lookup) as a typed DataFrame."""
    return spark.createDataFrame(rows, schema)
