"""Erasing personal details of customers who are no longer active."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.functions import time as tf


def inactive_customers(customers: DataFrame, feed: DataFrame, purchases: DataFrame, balances: DataFrame, as_of, idle: str) -> DataFrame:
    """Ids of customers who owe nothing and whose last activity is longer ago than ``idle``.

    Signing up, an order landing and a change of their details are activity.
    Customers without any such date are not listed.
    """
    seen = reduce(DataFrame.unionByName, [
        customers.select("customer_id", F.col("signup_date").alias("at")),
        feed.select("customer_id", F.col("updated_at").alias("at")),
        purchases.select("customer_id", F.col("loaded_at").alias("at"))])
    last = seen.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("at").alias("last_activity"))
    idle_ones = last.where(F.col("last_activity") < tf.ts_literal(as_of) - tf.interval(idle))
    return idle_ones.join(balances, "customer_id", "left_anti").select("customer_id")


def erase(df: DataFrame, ids: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``df`` with these columns NULL for the given customers; all rows and other values stay."""
    marked = df.join(ids.withColumn("_erased", F.lit(True)), "customer_id", "left")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])
