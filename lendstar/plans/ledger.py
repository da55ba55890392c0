"""Jobs that keep installments and the repayment ledger in step, and follow customers and interest over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendstar.operators import history, ledger
from lendstar.plans.context import DEFAULT_AS_OF, Lending
from lendstar.plans.sql_fragments import (CLEAN_CUSTOMERS, CLEAN_INSTALLMENTS, CLEAN_REPAYMENTS, FACT, clean_customers_cte, divide_half_up,
                                          whole_days, with_)
from lendstar.sources.store import Store
from lendstar.sources.workspace import new_workspace, run_id

LEDGER = "repayments_log"
LEDGER_PARTITION = ("payment_month",)


def update_statuses(ops: Store, as_of) -> DataFrame:
    """Rewrites the installments in ``ops`` with statuses as of a time, from the ledger beside them; safe to replay."""
    ops.replace("installments", ledger.refresh_statuses(ops.table("installments"), ops.table(LEDGER), as_of))
    return ops.table("installments")


def _ledger_layout(entries: DataFrame) -> DataFrame:
    return entries.withColumn("payment_month", F.trunc("payment_date", "month"))


def add_missing_repayments(ops: Store) -> DataFrame:
    """Appends an entry for every completed installment that the ledger in ``ops`` lacks; returns the new entries.

    All entries appear at once, and a second run finds nothing to add.
    """
    entries = ledger.missing_repayments(ops.table("installments"), ops.table(LEDGER).drop(*LEDGER_PARTITION))
    new = ops.stage(LEDGER, _ledger_layout(entries), LEDGER_PARTITION)
    ops.add(new)
    return ops.read_staged(new).select(*entries.columns)


def _store(spark: SparkSession, name: str) -> Store:
    return Store(spark, f"ops_{run_id(name).replace('-', '_')}", new_workspace(spark, name)).ensure()


def refresh_installment_statuses(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All installments after their statuses were brought up to date: paid ones completed, unpaid ones past due late."""
    ctx, ops = Lending(spark, root), _store(spark, "statuses")
    ops.publish(ops.stage("installments", ctx.installments), ops.stage(LEDGER, ctx.repayments))
    return update_statuses(ops, as_of)


def backfill_repayment_ledger(spark: SparkSession, root: str) -> DataFrame:
    """New ledger entries for completed installments without any repayment."""
    ctx, ops = Lending(spark, root), _store(spark, "backfill")
    ops.publish(ops.stage("installments", ctx.installments),
                ops.stage(LEDGER, _ledger_layout(ctx.raw(LEDGER)), LEDGER_PARTITION))
    return add_missing_repayments(ops)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes every version of each customer with the time it was valid, and returns the table."""
    ctx, dw = Lending(spark, root), _store(spark, "history")
    dw.replace("customer_history", history.customer_history(ctx.raw("customers"), ctx.raw("customer_updates")))
    return dw.table("customer_history")


def credit_limit_check_at_order(spark: SparkSession, root: str) -> DataFrame:
    """What each financed order's customer owed at that moment, against the credit limit then in force."""
    ctx = Lending(spark, root)
    return history.credit_limit_check(ctx.fact, history.customer_history(ctx.raw("customers"), ctx.raw("customer_updates")))


def delinquency_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """How payment plans move between overdue stages from month to month."""
    ctx = Lending(spark, root)
    return ledger.roll_rates(ledger.with_settlement(ctx.installments, ctx.repayments))


def interest_earned_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Interest booked, earned and still deferred per calendar month."""
    return ledger.interest_by_month(Lending(spark, root).fact)


REFRESH_INSTALLMENT_STATUSES_SQL = with_(CLEAN_INSTALLMENTS, CLEAN_REPAYMENTS) + f"""
SELECT installment_id, plan_id, due_date, monthly_payment_amount,
       CASE WHEN installment_status <> 'active' THEN installment_status
            WHEN payments > 0 AND coalesce(paid, 0) >= monthly_payment_amount THEN 'completed'
            WHEN due_date < TIMESTAMP '{DEFAULT_AS_OF}' THEN 'late' ELSE 'active' END AS installment_status
FROM clean_installments LEFT JOIN (
  SELECT installment_id, count(*) AS payments, sum(amount_paid) AS paid FROM clean_repayments
  WHERE payment_date < TIMESTAMP '{DEFAULT_AS_OF}' GROUP BY 1) USING (installment_id)"""

BACKFILL_REPAYMENT_LEDGER_SQL = with_(CLEAN_INSTALLMENTS) + """
SELECT (SELECT coalesce(max(repayment_id), 0) FROM repayments_log)
         + row_number() OVER (ORDER BY due_date NULLS LAST, installment_id) AS repayment_id,
       installment_id, monthly_payment_amount AS amount_paid, due_date - INTERVAL 1 DAY AS payment_date,
       'Backfill' AS payment_method
FROM clean_installments
WHERE installment_status = 'completed'
  AND installment_id NOT IN (SELECT installment_id FROM repayments_log WHERE installment_id IS NOT NULL)"""

HISTORY = ",".join([CLEAN_CUSTOMERS, """
feed_versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY credit_limit DESC NULLS LAST,
             full_name DESC NULLS LAST, city DESC NULLS LAST) AS rn
    FROM customer_updates) WHERE rn = 1)""",
    clean_customers_cte("feed_versions", "clean_feed").replace("signup_date\n", "updated_at\n"), """
versions AS (
  SELECT customer_id, full_name, city, credit_limit, CAST(NULL AS TIMESTAMP) AS valid_from FROM clean_customers
  UNION ALL SELECT customer_id, full_name, city, credit_limit, updated_at FROM clean_feed),
compared AS (
  SELECT *, row_number() OVER w AS n, lag(full_name) OVER w AS old_name, lag(city) OVER w AS old_city,
         lag(credit_limit) OVER w AS old_limit
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)),
history AS (
  SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, full_name, city, credit_limit, valid_from,
         lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
  FROM compared
  WHERE n = 1 OR full_name IS DISTINCT FROM old_name OR city IS DISTINCT FROM old_city OR credit_limit IS DISTINCT FROM old_limit
  WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST))"""])

CUSTOMER_HISTORY_SQL = with_(HISTORY) + "SELECT * FROM history"

CREDIT_LIMIT_CHECK_AT_ORDER_SQL = with_(HISTORY, FACT) + f""",
placed AS (
  SELECT *, coalesce({divide_half_up('total_amount', 'duration_months')}, 0) AS part
  FROM fact WHERE order_time IS NOT NULL AND duration_months >= 1),
owed AS (
  SELECT o.order_id, CAST(sum(p.part) AS DECIMAL(20,2)) AS exposure
  FROM placed o JOIN (SELECT customer_id, order_time, part, unnest(range(1, duration_months + 1)) AS m FROM placed) p
    ON p.customer_id = o.customer_id AND p.order_time <= o.order_time
   AND p.order_time + to_days(CAST(30 * p.m AS INTEGER)) > o.order_time
  GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_time, h.credit_limit, w.exposure, w.exposure > h.credit_limit AS over_limit
FROM placed o JOIN owed w ON w.order_id = o.order_id
LEFT JOIN history h ON h.customer_id = o.customer_id AND (h.valid_from IS NULL OR h.valid_from <= o.order_time)
                   AND (h.valid_to IS NULL OR o.order_time < h.valid_to)"""


def _stage_sql(at: str) -> str:
    days = whole_days(at, "earliest")
    return (f"CASE WHEN earliest IS NULL THEN 'closed' WHEN earliest >= {at} THEN 'current' WHEN {days} <= 30 THEN '0-30' "
            f"WHEN {days} <= 60 THEN '31-60' WHEN {days} <= 90 THEN '61-90' ELSE '91+' END")


DELINQUENCY_ROLL_RATES_SQL = with_(CLEAN_INSTALLMENTS, CLEAN_REPAYMENTS) + f""",
settled AS (
  SELECT i.*, coalesce(paid_at, CASE WHEN installment_status = 'completed' THEN due_date END) AS settled_at
  FROM clean_installments i LEFT JOIN (
    SELECT installment_id, min(payment_date) AS paid_at FROM clean_repayments GROUP BY 1) USING (installment_id)
  WHERE plan_id IS NOT NULL AND due_date IS NOT NULL),
months AS (SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS t),
at_month AS (
  SELECT plan_id, t, bool_or(due_date < t) AS has_due,
         min(due_date) FILTER (WHERE settled_at IS NULL OR settled_at >= t) AS earliest
  FROM settled, months GROUP BY 1, 2),
staged AS (SELECT plan_id, t, has_due, {_stage_sql('t')} AS stage FROM at_month),
moves AS (
  SELECT CAST(a.t AS DATE) AS month_start, a.stage AS from_stage, b.stage AS to_stage, count(*) AS plans
  FROM staged a JOIN staged b ON a.plan_id = b.plan_id AND b.t = a.t + INTERVAL 1 MONTH
  WHERE a.has_due AND a.stage <> 'closed' GROUP BY 1, 2, 3)
SELECT *, CAST(plans AS DOUBLE) / sum(plans) OVER (PARTITION BY month_start, from_stage) AS share FROM moves"""

INTEREST_EARNED_BY_MONTH_SQL = with_(FACT) + f""",
orders_ AS (
  SELECT order_time, duration_months AS n, CAST(round(total_amount * interest_rate * 0.01, 2) AS DECIMAL(20,2)) AS interest
  FROM fact WHERE order_time IS NOT NULL AND duration_months >= 1 AND total_amount IS NOT NULL AND interest_rate IS NOT NULL),
steps AS (
  SELECT order_time AS t, interest AS booked, 0 AS earned FROM orders_
  UNION ALL
  SELECT order_time + to_days(CAST(30 * m AS INTEGER)), 0,
         CASE WHEN m < n THEN {divide_half_up('interest', 'n')} ELSE interest - (n - 1) * {divide_half_up('interest', 'n')} END
  FROM (SELECT *, unnest(range(1, n + 1)) AS m FROM orders_)),
per_month AS (
  SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(sum(booked) AS DECIMAL(20,2)) AS booked,
         CAST(sum(earned) AS DECIMAL(20,2)) AS earned FROM steps GROUP BY 1, 2)
SELECT *, CAST(sum(booked - earned) OVER (ORDER BY year, month) AS DECIMAL(20,2)) AS deferred FROM per_month"""
