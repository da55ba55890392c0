"""Operational tables read from and written to a relational database over JDBC.

Reads are split into ``num_partitions`` ranges of the key column so that each
task pulls its own slice; zone-less timestamps stay zone-less.  Writes append
or overwrite; ``truncate`` keeps the table definition (and its constraints)
when overwriting.  The database driver jar must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendstar.sources import schemas


def read_table(spark: SparkSession, url: str, name: str, lower: int, upper: int, num_partitions: int,
               properties: dict[str, str] | None = None) -> DataFrame:
    """A partitioned scan of one operational table, cast to its declared schema."""
    key = schemas.KEYS.get(name) or schemas.ALL_TABLES[name].fields[0].name
    df = spark.read.jdbc(url, name, column=key, lowerBound=lower, upperBound=upper,
                         numPartitions=num_partitions,
                         properties={"preferTimestampNTZ": "true", **(properties or {})})
    target = schemas.ALL_TABLES[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.fields])


def write_table(df: DataFrame, url: str, name: str, mode: str = "append",
                properties: dict[str, str] | None = None, truncate: bool = True) -> None:
    """Appends to, or overwrites (truncating, not dropping) a database table."""
    writer = df.write.mode(mode)
    if mode == "overwrite" and truncate:
        writer = writer.option("truncate", "true")
    writer.jdbc(url, name, properties=properties or {})
