"""Credit-risk views of the installment book.

Installments reach their order, customer and merchant through the plan.  The
plan-to-order link is resolved first (two tables the size of the order book),
then installments join it on plan_id.  A legacy catch-all plan that holds a
large share of installments is a hot key there; adaptive execution splits its
partition, and the aggregates that follow combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.functions import money
from lendstar.functions import time as tf

OPEN = ("active", "late")
SETTLED = ("completed", "late")
AGING_BUCKETS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180"))
AGING_LAST = "181+"


def plan_owners(plans: DataFrame, purchases: DataFrame) -> DataFrame:
    """plan_id -> order_id, customer_id, merchant_id through the (raw) order."""
    links = plans.where(F.col("order_id").isNotNull()).select("plan_id", "order_id")
    orders = purchases.select("order_id", "customer_id", "merchant_id")
    return links.join(orders, "order_id", "inner")


def installment_owners(installments: DataFrame, plans: DataFrame, purchases: DataFrame) -> DataFrame:
    """Installments with the order, customer and merchant their plan belongs to."""
    return installments.join(plan_owners(plans, purchases), "plan_id", "inner")


def _open(df: DataFrame) -> DataFrame:
    return df.where(F.col("installment_status").isin(*OPEN))


def customer_outstanding_balance(installments: DataFrame, plans: DataFrame, purchases: DataFrame,
                                 as_of, customers: DataFrame | None = None) -> DataFrame:
    """Unpaid balance per customer and the part of it overdue at ``as_of``.

    With ``customers`` given, installments of orders whose customer is not in
    it are left out (a semi-join; the key side is never repeated).
    """
    rows = _open(installment_owners(installments, plans, purchases)).where(F.col("customer_id").isNotNull())
    if customers is not None:
        rows = rows.join(customers.select("customer_id"), "customer_id", "left_semi")
    overdue = F.col("due_date") < tf.ts_literal(as_of)
    amount = F.col("monthly_payment_amount")
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_installments"),
        money.money_total(amount).alias("outstanding"),
        F.count_if(overdue).alias("overdue_installments"),
        money.money_total(F.when(overdue, amount)).alias("overdue"))


def credit_utilization(customers: DataFrame, balances: DataFrame) -> DataFrame:
    """Outstanding balance against credit limit for customers with a positive limit."""
    limits = customers.where(F.col("credit_limit") > 0).select("customer_id", "credit_limit")
    out = limits.join(balances.select("customer_id", "outstanding"), "customer_id", "left")
    outstanding = F.coalesce(F.col("outstanding"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
    return out.select(
        "customer_id", "credit_limit", outstanding.alias("outstanding"),
        (outstanding.cast("double") / F.col("credit_limit").cast("double")).alias("utilization"),
        (outstanding > F.col("credit_limit")).alias("over_limit"))


def portfolio_snapshot(balances: DataFrame, utilization: DataFrame) -> DataFrame:
    """The whole portfolio in one row: balances, overdue share, customers over limit."""
    totals = balances.agg(
        F.count(F.lit(1)).alias("customers_with_balance"),
        money.money_sum("outstanding").alias("outstanding"),
        money.money_sum("overdue").alias("overdue"))
    over = utilization.agg(F.count_if("over_limit").alias("over_limit_customers"))
    # Both sides are single-row aggregates.
    return (totals.join(over, how="inner")
            .select("customers_with_balance", "outstanding", "overdue",
                    money.ratio("overdue", "outstanding").alias("overdue_share"),
                    "over_limit_customers"))


def installment_aging(installments: DataFrame, as_of) -> DataFrame:
    """Open installments past due at ``as_of`` in 30-day buckets."""
    cutoff = tf.ts_literal(as_of)
    rows = _open(installments).where(F.col("due_date") < cutoff)
    past = tf.whole_days_between(cutoff, "due_date")
    bucket = F.when(past <= AGING_BUCKETS[0][0], AGING_BUCKETS[0][1])
    for limit, label in AGING_BUCKETS[1:]:
        bucket = bucket.when(past <= limit, label)
    bucket = bucket.otherwise(AGING_LAST)
    return rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("installments"),
        money.money_sum("monthly_payment_amount").alias("amount"),
        F.count_if(F.col("installment_status") == "late").alias("late_marked"))


def cash_flow_forecast(installments: DataFrame, as_of) -> DataFrame:
    """Expected incoming payments per future month of due date."""
    rows = _open(installments).where(F.col("due_date") >= tf.ts_literal(as_of))
    return rows.groupBy(F.year("due_date").cast("int").alias("year"),
                        F.month("due_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("installments"),
        money.money_sum("monthly_payment_amount").alias("expected"))


def _late_counts(rows: DataFrame, key) -> DataFrame:
    settled = rows.where(F.col("installment_status").isin(*SETTLED))
    keys = [key] if isinstance(key, str) else list(key)
    return (settled.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("settled"),
                 F.count_if(F.col("installment_status") == "late").alias("late"))
            .withColumn("late_rate", money.ratio("late", "settled")))


def late_rate_by_merchant(installments: DataFrame, plans: DataFrame, purchases: DataFrame,
                          merchants: DataFrame | None = None) -> DataFrame:
    """Settled and late installments per merchant, through plan and order (known merchants only if given)."""
    rows = installment_owners(installments, plans, purchases).where(F.col("merchant_id").isNotNull())
    if merchants is not None:
        rows = rows.join(merchants.select("merchant_id"), "merchant_id", "left_semi")
    return _late_counts(rows, "merchant_id")


def late_rate_by_duration(installments: DataFrame, plans: DataFrame) -> DataFrame:
    """Settled and late installments per plan duration."""
    rows = installments.join(plans.select("plan_id", "duration_months"), "plan_id", "inner")
    return _late_counts(rows, "duration_months")


def installment_status_by_due_month(installments: DataFrame) -> DataFrame:
    """Installments and amounts per due month and status."""
    return (installments.where(F.col("due_date").isNotNull())
            .groupBy(F.year("due_date").cast("int").alias("year"),
                     F.month("due_date").cast("int").alias("month"),
                     "installment_status")
            .agg(F.count(F.lit(1)).alias("installments"),
                 money.money_sum("monthly_payment_amount").alias("amount")))


def merchant_risk_scorecard(merchants: DataFrame, fact: DataFrame, installments: DataFrame,
                            plans: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per merchant: volume, interest, commission, late rate and open balance."""
    volume = fact.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money.money_sum("total_amount").alias("gmv"),
        money.interest_sum().alias("interest_revenue"))
    owned = installment_owners(installments, plans, purchases).where(F.col("merchant_id").isNotNull())
    book = owned.groupBy("merchant_id").agg(
        F.count_if(F.col("installment_status").isin(*SETTLED)).alias("settled"),
        F.count_if(F.col("installment_status") == "late").alias("late"),
        money.money_sum(F.when(F.col("installment_status").isin(*OPEN),
                               F.col("monthly_payment_amount"))).alias("outstanding"))
    base = merchants.select("merchant_id", "merchant_name", "commission_rate")
    out = base.join(volume, "merchant_id", "left").join(book, "merchant_id", "left")
    zero = F.lit(0).cast("long")
    settled = F.coalesce("settled", zero)
    late = F.coalesce("late", zero)
    return out.select(
        "merchant_id", "merchant_name",
        F.coalesce("orders", zero).alias("orders"),
        "gmv", "interest_revenue",
        money.percent_amount("gmv", "commission_rate").alias("commission"),
        settled.alias("settled"), late.alias("late"),
        money.ratio(late, settled).alias("late_rate"),
        F.coalesce("outstanding", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("outstanding"))


def vintage_delinquency(installments: DataFrame, plans: DataFrame, purchases: DataFrame) -> DataFrame:
    """Late rate of settled installments by order month (vintage) and months on book."""
    orders = purchases.select("order_id", "order_date")
    links = plans.where(F.col("order_id").isNotNull()).select("plan_id", "order_id")
    rows = (installments.where(F.col("installment_status").isin(*SETTLED) & F.col("due_date").isNotNull())
            .join(links, "plan_id", "inner").join(orders, "order_id", "inner")
            .where(F.col("order_date").isNotNull()))
    vintage = (F.year("order_date") * 100 + F.month("order_date")).cast("int")
    on_book = ((F.year("due_date") * 12 + F.month("due_date"))
               - (F.year("order_date") * 12 + F.month("order_date"))).cast("int")
    return _late_counts(rows.withColumn("vintage", vintage).withColumn("months_on_book", on_book),
                        ["vintage", "months_on_book"])
