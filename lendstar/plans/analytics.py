"""Linked accounts, approximate distinct counts and quantiles, and the late-payment model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendstar.operators import graph, model
from lendstar.plans.context import Lending
from lendstar.plans.sql_fragments import clean_customers_cte, with_
from lendstar.sources.workspace import ensure_checkpoint_dir

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.9)


def linked_customer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customer accounts linked by a shared phone, or the same name in the same city."""
    return graph.linked_customer_groups(Lending(spark, root).customers)


# The same groups by a recursive walk over customer pairs that share a key (fine as a test statement on
# small tables; the Spark job never forms pairs).
LINKED_CUSTOMER_GROUPS_SQL = "WITH RECURSIVE" + with_(clean_customers_cte())[len("WITH"):] + """,
link_keys AS (
  SELECT customer_id, 'phone:' || phone_number AS k FROM clean_customers WHERE phone_number IS NOT NULL
  UNION
  SELECT customer_id, 'name:' || lower(full_name) || chr(0) || 'city:' || coalesce(city, chr(0)) FROM clean_customers
  WHERE full_name IS NOT NULL),
edges AS (SELECT a.customer_id AS src, b.customer_id AS dst FROM link_keys a JOIN link_keys b ON a.k = b.k
          WHERE a.customer_id <> b.customer_id),
walk(node, label) AS (
  SELECT src, src FROM edges
  UNION
  SELECT e.dst, w.label FROM walk w JOIN edges e ON w.node = e.src),
groups AS (SELECT node AS customer_id, min(label) AS group_id FROM walk GROUP BY 1)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""


def approx_distinct_customers_per_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Orders and an estimated count of distinct buyers per merchant, in one sketching pass."""
    orders = Lending(spark, root).raw("purchases").where(F.col("merchant_id").isNotNull())
    return orders.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_buyers"))


APPROX_DISTINCT_CUSTOMERS_PER_MERCHANT_EXACT_SQL = """
SELECT merchant_id, count(*) AS orders, CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_buyers
FROM purchases WHERE merchant_id IS NOT NULL GROUP BY 1"""


def approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of order amounts per merchant category."""
    ctx = Lending(spark, root)
    orders = ctx.raw("purchases").where(F.col("total_amount").isNotNull()).select("merchant_id", "total_amount")
    categories = ctx.merchants.select("merchant_id", "category")
    rows = orders.join(categories, "merchant_id", "inner")
    q = F.percentile_approx(F.col("total_amount").cast("double"), list(QUANTILES), QUANTILE_ACCURACY)
    per = rows.groupBy("category").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return per.select("category", "orders", *[F.col("_q")[i].cast("double").alias(f"p{int(p * 100)}")
                                             for i, p in enumerate(QUANTILES)])


APPROX_ORDER_AMOUNT_QUANTILES_EXACT_SQL = """
SELECT m.category, count(*) AS orders,
       CAST(quantile_disc(o.total_amount, 0.25) AS DOUBLE) AS p25,
       CAST(quantile_disc(o.total_amount, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_disc(o.total_amount, 0.75) AS DOUBLE) AS p75,
       CAST(quantile_disc(o.total_amount, 0.9) AS DOUBLE) AS p90
FROM purchases o JOIN merchants m ON o.merchant_id = m.merchant_id
WHERE o.total_amount IS NOT NULL GROUP BY 1"""


def late_payment_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Trains on settled installments and scores every open one with a late probability."""
    ctx = Lending(spark, root)
    ensure_checkpoint_dir(spark)
    # Written once to the shared checkpoint folder: fitting passes over it several times.
    features = model.installment_features(ctx.installments, ctx.plans, ctx.raw("purchases"), ctx.customers,
                                          ctx.merchants).checkpoint(eager=True)
    fitted = model.fit_late_model(model.settled(features))
    return model.score_open(fitted, model.open_installments(features))
