"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from lendstar.sources import schemas


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("lendstar-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        # Tests run on one machine, so a local scratch folder stands in for the shared one.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lendstar-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return os.path.join(data_dir(), "sf0.01")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.ALL_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(root: str, sql: str) -> list[tuple]:
    con = duck(root)
    try:
        return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    finally:
        con.close()


def assert_same(spark_df, root: str, sql: str):
    got = rows_of(spark_df)
    want = sql_rows(root, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i}: spark {a} != sql {b}"
