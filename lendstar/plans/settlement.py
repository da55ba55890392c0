"""Jobs that settle accounts: money received against installments, merchant payouts, expected losses, inactive customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendstar.operators import ledger, payouts, privacy, risk, warehouse
from lendstar.plans.context import DEFAULT_AS_OF, Lending
from lendstar.plans.risk import CUSTOMER_OUTSTANDING_BALANCE_SQL
from lendstar.plans.sql_fragments import CLEAN_INSTALLMENTS, CLEAN_ORDERS, CLEAN_REPAYMENTS, with_
from lendstar.sources.store import Store
from lendstar.sources.workspace import new_workspace, run_id

IDLE = "365 days"
# Where a customer's personal details are kept.
PERSONAL = {"customers": ("full_name", "phone_number"), "customer_updates": ("full_name", "phone_number"), "dim_customers": ("full_name",)}


def allocate_repayments(spark: SparkSession, root: str) -> DataFrame:
    """What each installment received and still owes, once each plan's money went to the oldest dues first."""
    ctx = Lending(spark, root)
    return ledger.allocate(ctx.installments, ctx.raw("repayments_log"))


def merchant_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly payout to each merchant, less the commission in force when each order was placed."""
    ctx = Lending(spark, root)
    return payouts.merchant_payouts(ctx.orders, ctx.plans, ctx.merchants, ctx.raw("merchant_updates"))


def expected_credit_loss(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How much of the open balance in each overdue stage will be lost, going by how plans moved so far."""
    ctx = Lending(spark, root)
    return ledger.expected_loss(ledger.with_settlement(ctx.installments, ctx.repayments), as_of)


def erase_customers(store: Store, ids: DataFrame) -> None:
    """Erases personal details of these customers in all tables of ``store`` that keep them, or in none.

    Doing it again changes nothing, so a run that was cut off is finished by the
    next one.  The tables' earlier folders keep the details until they are
    deleted; ``jobs.unused_folders`` lists them.
    """
    found = store.read_staged(store.stage("_inactive_customers", ids))
    store.publish(*[store.stage(name, privacy.erase(store.table(name), found, columns)) for name, columns in PERSONAL.items()])


def forget_inactive_customers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, idle: str = IDLE) -> DataFrame:
    """Erases names and phone numbers of customers who owe nothing and were long inactive; returns the customers."""
    ctx = Lending(spark, root)
    store = Store(spark, f"ops_{run_id('forget').replace('-', '_')}", new_workspace(spark, "forget")).ensure()
    store.publish(store.stage("customers", ctx.raw("customers")), store.stage("customer_updates", ctx.raw("customer_updates")),
                  store.stage("dim_customers", warehouse.dim_customers(ctx.customers)))
    customers, purchases = store.table("customers"), ctx.raw("purchases")
    balances = risk.customer_outstanding_balance(ctx.installments, ctx.plans, purchases, as_of, customers)
    erase_customers(store, privacy.inactive_customers(customers, store.table("customer_updates"), purchases, balances, as_of, idle))
    return store.table("customers")


ALLOCATE_REPAYMENTS_SQL = with_(CLEAN_INSTALLMENTS, CLEAN_REPAYMENTS) + """,
dues AS (
  SELECT installment_id, plan_id, due_date, greatest(coalesce(monthly_payment_amount, 0), 0) AS amount_due
  FROM clean_installments WHERE plan_id IS NOT NULL),
received AS (
  SELECT plan_id, greatest(coalesce(sum(CASE WHEN amount_paid > 50000 THEN amount_due ELSE amount_paid END), 0), 0) AS money
  FROM dues JOIN clean_repayments r USING (installment_id) GROUP BY 1),
running AS (
  SELECT *, coalesce(money, 0) - sum(amount_due) OVER (PARTITION BY plan_id ORDER BY due_date NULLS LAST, installment_id) AS money_left,
         lead(plan_id) OVER (PARTITION BY plan_id ORDER BY due_date NULLS LAST, installment_id) IS NULL AS is_last
  FROM dues LEFT JOIN received USING (plan_id))
SELECT installment_id, plan_id, amount_due, greatest(least(amount_due, money_left + amount_due), 0) AS applied,
       amount_due - greatest(least(amount_due, money_left + amount_due), 0) AS still_owed,
       CASE WHEN is_last THEN greatest(money_left, 0) ELSE 0 END AS surplus
FROM running"""

MERCHANT_PAYOUTS_SQL = with_(CLEAN_ORDERS) + """,
landed AS (
  SELECT o.*, greatest(o.loaded_at, p.financed_at) AS landed_at
  FROM clean_orders o JOIN (SELECT order_id, min(loaded_at) AS financed_at FROM payment_plans GROUP BY 1) p USING (order_id)
  WHERE merchant_id IS NOT NULL),
rates AS (
  SELECT merchant_id, NULL AS valid_from, commission_rate FROM merchants
  UNION ALL SELECT merchant_id, updated_at, commission_rate FROM merchant_updates WHERE updated_at IS NOT NULL),
rated AS (
  SELECT l.*, CASE WHEN order_date IS NOT NULL THEN commission_rate END AS rate,
         CAST(landed_at + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS DATE) AS from_day
  FROM landed l LEFT JOIN rates r ON r.merchant_id = l.merchant_id AND (valid_from IS NULL OR valid_from <= order_date)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY valid_from DESC NULLS LAST, commission_rate DESC NULLS LAST) = 1),
priced AS (SELECT *, round(total_amount * rate * 0.01, 2) AS fee FROM rated)
SELECT merchant_id, CAST(from_day + CAST((7 - dayofweek(from_day)) % 7 AS INTEGER) AS DATE) AS payout_date,
       count(rate) AS orders, coalesce(sum(total_amount) FILTER (WHERE rate IS NOT NULL), 0) AS gross,
       coalesce(sum(fee), 0) AS commission, coalesce(sum(total_amount - fee), 0) AS payout,
       count(*) - count(rate) AS held_orders, coalesce(sum(total_amount) FILTER (WHERE rate IS NULL), 0) AS held
FROM priced GROUP BY 1, 2"""

FORGET_INACTIVE_CUSTOMERS_SQL = f"""
WITH seen AS (
  SELECT customer_id, max(seen_at) AS last_activity FROM (
    SELECT customer_id, signup_date AS seen_at FROM customers UNION ALL SELECT customer_id, updated_at FROM customer_updates
    UNION ALL SELECT customer_id, loaded_at FROM purchases) GROUP BY 1),
forgotten AS (
  SELECT customer_id FROM seen WHERE last_activity < TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 365 DAY
    AND customer_id NOT IN (SELECT customer_id FROM ({CUSTOMER_OUTSTANDING_BALANCE_SQL})))
SELECT c.customer_id, CASE WHEN f.customer_id IS NULL THEN full_name END AS full_name, city,
       CASE WHEN f.customer_id IS NULL THEN phone_number END AS phone_number, credit_limit, signup_date
FROM customers c LEFT JOIN forgotten f ON f.customer_id = c.customer_id"""
