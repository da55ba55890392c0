"""Loan-book jobs: schedules, repayments, reconciliation and load diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendstar.operators import lending as L
from lendstar.plans.context import DEFAULT_AS_OF, Lending
from lendstar.plans.sql_fragments import (CLEAN_INSTALLMENTS, CLEAN_ORDERS, CLEAN_REPAYMENTS, divide_half_up,
                                          exact_mean, money_sum, strip, whole_days, with_)


def installment_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Expected monthly schedule of every plan: equal principal, due every 30 days."""
    ctx = Lending(spark, root)
    return L.installment_schedule(ctx.raw("payment_plans"), ctx.raw("purchases"))


SCHEDULE = f"""
schedule AS (
  SELECT p.plan_id, CAST(m AS INTEGER) AS installment_no,
         o.order_date + to_days(CAST(30 * m AS INTEGER)) AS due_date,
         {divide_half_up('coalesce(nullif(o.total_amount, 0), 12000.00)', 'p.duration_months')} AS amount
  FROM payment_plans p JOIN purchases o ON p.order_id = o.order_id,
       range(1, p.duration_months + 1) AS t(m)
  WHERE p.order_id IS NOT NULL AND p.duration_months >= 1
)"""

INSTALLMENT_SCHEDULE_SQL = with_(SCHEDULE) + "SELECT * FROM schedule"


def schedule_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Plans whose recorded installments disagree with the expected schedule."""
    ctx = Lending(spark, root)
    expected = L.installment_schedule(ctx.raw("payment_plans"), ctx.raw("purchases"))
    longest = ctx.raw("payment_plans").agg(F.max("duration_months")).first()[0] or 0
    return L.schedule_mismatches(expected, ctx.raw("installments"), longest)


SCHEDULE_MISMATCHES_SQL = with_(SCHEDULE) + """,
actual AS (
  SELECT plan_id, CAST(row_number() OVER (PARTITION BY plan_id ORDER BY due_date NULLS LAST, installment_id)
         AS INTEGER) AS installment_no, due_date, monthly_payment_amount AS amount
  FROM installments WHERE plan_id IS NOT NULL),
pairs AS (
  SELECT coalesce(e.plan_id, a.plan_id) AS plan_id, e.plan_id IS NOT NULL AS has_e, a.plan_id IS NOT NULL AS has_a,
         e.due_date AS e_due, a.due_date AS a_due, e.amount AS e_amount, a.amount AS a_amount
  FROM schedule e FULL OUTER JOIN actual a ON e.plan_id = a.plan_id AND e.installment_no = a.installment_no),
per AS (
  SELECT plan_id, count(*) FILTER (WHERE has_e) AS expected_count, count(*) FILTER (WHERE has_a) AS actual_count,
         count(*) FILTER (WHERE has_e AND has_a AND e_due IS DISTINCT FROM a_due) AS date_mismatches,
         count(*) FILTER (WHERE has_e AND has_a AND e_amount IS DISTINCT FROM a_amount) AS amount_mismatches
  FROM pairs GROUP BY plan_id)
SELECT * FROM per
WHERE expected_count <> actual_count OR date_mismatches > 0 OR amount_mismatches > 0"""


def repayment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Installment statuses that disagree with the repayment ledger."""
    ctx = Lending(spark, root)
    return L.repayment_reconciliation(ctx.installments, ctx.raw("repayments_log"))


REPAYMENT_RECONCILIATION_SQL = with_(CLEAN_INSTALLMENTS) + f""",
paid AS (SELECT installment_id, {money_sum('amount_paid')} AS paid, count(*) AS payments
         FROM repayments_log WHERE installment_id IS NOT NULL GROUP BY 1),
rows AS (
  SELECT i.installment_id, i.installment_status, i.monthly_payment_amount AS amount_due,
         CASE WHEN p.payments IS NULL THEN CAST(0 AS DECIMAL(20,2)) ELSE p.paid END AS paid,
         coalesce(p.payments, 0) AS payments, p.payments IS NOT NULL AS has_paid
  FROM clean_installments i LEFT JOIN paid p ON i.installment_id = p.installment_id)
SELECT installment_id, installment_status, amount_due, paid, payments,
  CASE WHEN installment_status = 'completed' AND NOT has_paid THEN 'unpaid_completed'
       WHEN has_paid AND installment_status <> 'completed' THEN 'paid_not_completed'
       WHEN installment_status = 'completed' AND paid < amount_due THEN 'underpaid'
       WHEN installment_status = 'completed' AND paid > amount_due THEN 'overpaid' END AS finding
FROM rows WHERE finding IS NOT NULL"""


def payment_amount_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Repayments whose amount differs from the installment amount due."""
    ctx = Lending(spark, root)
    return L.payment_amount_mismatches(ctx.raw("repayments_log"), ctx.installments)


PAYMENT_AMOUNT_MISMATCHES_SQL = with_(CLEAN_INSTALLMENTS) + """
SELECT r.repayment_id, r.installment_id, r.amount_paid, i.monthly_payment_amount AS amount_due,
       CAST(r.amount_paid - i.monthly_payment_amount AS DECIMAL(11,2)) AS difference
FROM repayments_log r JOIN clean_installments i ON r.installment_id = i.installment_id
WHERE r.amount_paid IS NOT NULL AND i.monthly_payment_amount IS NOT NULL
  AND r.amount_paid <> i.monthly_payment_amount"""


def duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    """Double charges: the same installment paid the same amount more than once."""
    return L.duplicate_payments(Lending(spark, root).raw("repayments_log"))


DUPLICATE_PAYMENTS_SQL = """
SELECT installment_id, amount_paid, count(*) AS charges, min(repayment_id) AS first_repayment_id,
       min(payment_date) AS first_payment, max(payment_date) AS last_payment
FROM repayments_log WHERE installment_id IS NOT NULL AND amount_paid IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2"""


def early_payment_days(spark: SparkSession, root: str) -> DataFrame:
    """How many whole days before (negative: after) the due date installments are paid."""
    return L.early_payment_days(Lending(spark, root).repayments_with_due)


EARLY_PAYMENT_DAYS_SQL = with_(CLEAN_REPAYMENTS) + f"""
SELECT {whole_days('due_date', 'payment_date')} AS days_early, count(*) AS payments
FROM clean_repayments WHERE payment_date IS NOT NULL AND due_date IS NOT NULL GROUP BY 1"""

METHOD_SQL = f"coalesce(lower({strip('payment_method')}), 'unknown')"


def monthly_collections(spark: SparkSession, root: str) -> DataFrame:
    """Money collected per month of payment and payment method."""
    return L.monthly_collections(Lending(spark, root).repayments)


MONTHLY_COLLECTIONS_SQL = with_(CLEAN_REPAYMENTS) + f"""
SELECT CAST(year(payment_date) AS INTEGER) AS year, CAST(month(payment_date) AS INTEGER) AS month,
       {METHOD_SQL} AS method, count(*) AS payments, {money_sum('amount_paid')} AS collected
FROM clean_repayments WHERE payment_date IS NOT NULL GROUP BY 1, 2, 3"""


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of repayments and money per payment method."""
    return L.payment_method_mix(Lending(spark, root).repayments)


PAYMENT_METHOD_MIX_SQL = with_(CLEAN_REPAYMENTS) + f"""
SELECT {METHOD_SQL} AS method, count(*) AS payments, {money_sum('amount_paid')} AS collected,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM clean_repayments) AS payment_share
FROM clean_repayments GROUP BY 1"""


def ledger_sequence_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive ledger numbers for all repayments in payment order."""
    return L.ledger_sequence_numbers(Lending(spark, root).raw("repayments_log"))


LEDGER_SEQUENCE_NUMBERS_SQL = """
SELECT repayment_id, row_number() OVER (ORDER BY payment_date NULLS LAST, repayment_id) AS seq
FROM repayments_log"""


def multi_plan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders financed by more than one plan, with the plan the warehouse keeps."""
    return L.multi_plan_orders(Lending(spark, root).raw("payment_plans"))


MULTI_PLAN_ORDERS_SQL = """
SELECT order_id, count(*) AS plans, min(plan_id) AS kept_plan_id, max(plan_id) AS last_plan_id,
       count(DISTINCT (duration_months, interest_rate)) AS distinct_terms
FROM payment_plans WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""


def orders_without_plan(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders that no plan finances, so they never reach the fact."""
    ctx = Lending(spark, root)
    return L.orders_without_plan(ctx.orders, ctx.plans)


ORDERS_WITHOUT_PLAN_SQL = with_(CLEAN_ORDERS) + """
SELECT * FROM clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM payment_plans p WHERE p.order_id = o.order_id)"""


def merchant_catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue size and price range per merchant, flagging unknown merchants."""
    ctx = Lending(spark, root)
    return L.merchant_catalog_summary(ctx.raw("products"), ctx.merchants)


MERCHANT_CATALOG_SUMMARY_SQL = f"""
SELECT p.merchant_id, p.merchant_id IN (SELECT merchant_id FROM merchants) AS known,
       count(*) AS products, count(price) AS priced, min(price) AS min_price, max(price) AS max_price,
       {exact_mean('price')} AS avg_price
FROM products p WHERE p.merchant_id IS NOT NULL GROUP BY p.merchant_id"""


def missed_by_hourly_window(spark: SparkSession, root: str) -> DataFrame:
    """Orders an hourly one-hour-lookback load would never pick up (late order or plan)."""
    ctx = Lending(spark, root)
    return L.missed_by_hourly_window(ctx.raw("purchases"), ctx.raw("payment_plans"))


MISSED_BY_HOURLY_WINDOW_SQL = """
WITH firsts AS (SELECT order_id, min(loaded_at) AS plan_loaded FROM payment_plans
                WHERE order_id IS NOT NULL GROUP BY 1),
r AS (SELECT o.order_id, o.order_date, greatest(o.loaded_at, f.plan_loaded) AS ready
      FROM purchases o JOIN firsts f ON o.order_id = f.order_id),
h AS (SELECT *, CASE WHEN date_trunc('hour', ready) = ready THEN ready
                     ELSE date_trunc('hour', ready) + INTERVAL 1 HOUR END AS first_run FROM r)
SELECT order_id, order_date, ready, first_run,
       CAST(floor(date_diff('microsecond', order_date, ready) / 60000000.0) AS BIGINT) AS delay_minutes
FROM h WHERE order_date IS NULL OR order_date < first_run - INTERVAL 1 HOUR"""


def recent_orders_window(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                         lookback: str = "1 hour") -> DataFrame:
    """Raw orders placed at or after ``as_of - lookback``: where an hourly load starts."""
    return L.recent_rows(Lending(spark, root).raw("purchases"), "order_date", as_of, lookback)


RECENT_ORDERS_WINDOW_SQL = f"""
SELECT * FROM purchases WHERE order_date >= TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 1 HOUR"""



def collection_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Cash collected against each due month's installments, and the collected share."""
    ctx = Lending(spark, root)
    return L.collection_efficiency(ctx.installments, ctx.repayments)


COLLECTION_EFFICIENCY_SQL = with_(CLEAN_INSTALLMENTS, CLEAN_REPAYMENTS) + f""",
paid AS (SELECT installment_id, sum(amount_paid) AS paid, count(*) AS payments
         FROM clean_repayments GROUP BY 1),
per AS (
  SELECT CAST(year(i.due_date) AS INTEGER) AS year, CAST(month(i.due_date) AS INTEGER) AS month,
         count(*) AS installments, {money_sum('i.monthly_payment_amount')} AS due,
         count(*) FILTER (WHERE p.payments > 0) AS paid_installments,
         CAST(coalesce(sum(p.paid), 0) AS DECIMAL(20,2)) AS collected
  FROM clean_installments i LEFT JOIN paid p ON i.installment_id = p.installment_id
  WHERE i.due_date IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN due <> 0 THEN CAST(collected AS DOUBLE) / CAST(due AS DOUBLE) END AS collected_share FROM per"""
