"""Dimension upserts from the customer and merchant change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendstar.operators import merges, warehouse
from lendstar.plans.context import Lending
from lendstar.plans.sql_fragments import clean_customers_cte, with_
from lendstar.sources import schemas
from lendstar.sources.store import Store
from lendstar.sources.workspace import new_workspace, run_id
from lendstar.streaming.loads import apply_customer_versions, latest_customer_versions

MERCHANT_VERSION_COLUMNS = ("merchant_id", "merchant_name", "category", "commission_rate", "updated_at")


def latest_merchant_versions(feed: DataFrame) -> DataFrame:
    """Newest version per merchant (ties to the greatest commission rate, NULL lowest)."""
    order = [F.col("updated_at"), merges.nulls_lowest("commission_rate")]
    return merges.latest_version(feed, "merchant_id", order, list(MERCHANT_VERSION_COLUMNS))


def apply_customer_feed(dw: Store, feed: DataFrame, table: str = "dim_customers") -> DataFrame:
    """Overwrites the customer dimension with the newest cleaned version of every fed customer."""
    versions = latest_customer_versions(feed)
    dw.replace(table, apply_customer_versions(dw.table(table), versions))
    return dw.table(table)


def apply_merchant_feed(dw: Store, feed: DataFrame, table: str = "dim_merchants") -> DataFrame:
    """Overwrites the merchant dimension with the newest version of every fed merchant, as given."""
    versions = warehouse.dim_merchants(latest_merchant_versions(feed))
    current = dw.table(table).select(*schemas.DIM_MERCHANTS.fieldNames())
    dw.replace(table, merges.upsert(current, versions, "merchant_id"))
    return dw.table(table)


def _dimension_store(spark: SparkSession, name: str) -> Store:
    return Store(spark, f"dw_{run_id(name).replace('-', '_')}", new_workspace(spark, name)).ensure()


def apply_customer_updates(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension after the change feed under ``root`` is applied."""
    ctx = Lending(spark, root)
    dw = _dimension_store(spark, "customer-updates")
    dw.replace("dim_customers", warehouse.dim_customers(ctx.customers))
    return apply_customer_feed(dw, ctx.raw("customer_updates"))


def apply_merchant_updates(spark: SparkSession, root: str) -> DataFrame:
    """Merchant dimension after the change feed under ``root`` is applied."""
    ctx = Lending(spark, root)
    dw = _dimension_store(spark, "merchant-updates")
    dw.replace("dim_merchants", warehouse.dim_merchants(ctx.merchants))
    return apply_merchant_feed(dw, ctx.raw("merchant_updates"))


# Newest version per key; ties fall to the greatest credit limit / commission rate (NULL lowest), then to
# the greatest remaining columns, the same order the Spark job's struct maximum uses.
LATEST_CUSTOMER_VERSIONS = """
latest_customer_versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC,
             credit_limit DESC NULLS LAST, full_name DESC NULLS LAST, city DESC NULLS LAST,
             phone_number DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
    FROM customer_updates) WHERE rn = 1
)"""

APPLY_CUSTOMER_UPDATES_SQL = with_(clean_customers_cte(), LATEST_CUSTOMER_VERSIONS,
                                   clean_customers_cte("latest_customer_versions", "clean_versions")) + """
SELECT customer_id, full_name, city, credit_limit FROM clean_customers
WHERE customer_id NOT IN (SELECT customer_id FROM clean_versions)
UNION ALL
SELECT customer_id, full_name, city, credit_limit FROM clean_versions"""

APPLY_MERCHANT_UPDATES_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY updated_at DESC,
             commission_rate DESC NULLS LAST, merchant_name DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM merchant_updates) WHERE rn = 1)
SELECT merchant_id, merchant_name, category, commission_rate FROM merchants
WHERE merchant_id NOT IN (SELECT merchant_id FROM latest)
UNION ALL
SELECT merchant_id, merchant_name, category, commission_rate FROM latest"""
