"""Credit-risk jobs over the installment book, as jobs of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendstar.operators import risk
from lendstar.plans.context import DEFAULT_AS_OF, Lending
from lendstar.plans.sql_fragments import (CLEAN_CUSTOMERS, CLEAN_INSTALLMENTS, FACT, interest, money_sum,
                                          whole_days, with_)

AS_OF_SQL = f"TIMESTAMP '{DEFAULT_AS_OF}'"


def _balances(ctx: Lending, as_of) -> DataFrame:
    return risk.customer_outstanding_balance(ctx.installments, ctx.plans, ctx.raw("purchases"), as_of,
                                             ctx.raw("customers"))


def customer_outstanding_balance(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: open installment balance and the part overdue at ``as_of``."""
    return _balances(Lending(spark, root), as_of)


OWNED = CLEAN_INSTALLMENTS + """,
owned AS (
  SELECT i.*, o.order_id, o.customer_id, o.merchant_id
  FROM clean_installments i
  JOIN payment_plans p ON i.plan_id = p.plan_id AND p.order_id IS NOT NULL
  JOIN purchases o ON p.order_id = o.order_id
)"""

BALANCES = OWNED + f""",
balances AS (
  SELECT customer_id, count(*) AS open_installments,
         coalesce({money_sum('monthly_payment_amount')}, 0.00) AS outstanding,
         count(*) FILTER (WHERE due_date < {AS_OF_SQL}) AS overdue_installments,
         coalesce({money_sum(f'CASE WHEN due_date < {AS_OF_SQL} THEN monthly_payment_amount END')}, 0.00) AS overdue
  FROM owned WHERE installment_status IN ('active', 'late') AND customer_id IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM customers) GROUP BY 1
)"""

CUSTOMER_OUTSTANDING_BALANCE_SQL = with_(BALANCES) + "SELECT * FROM balances"

UTILIZATION = CLEAN_CUSTOMERS + "," + BALANCES + """,
utilization AS (
  SELECT c.customer_id, c.credit_limit, CAST(coalesce(b.outstanding, 0) AS DECIMAL(20,2)) AS outstanding,
         CAST(coalesce(b.outstanding, 0) AS DOUBLE) / CAST(c.credit_limit AS DOUBLE) AS utilization,
         coalesce(b.outstanding, 0) > c.credit_limit AS over_limit
  FROM clean_customers c LEFT JOIN balances b ON c.customer_id = b.customer_id
  WHERE c.credit_limit > 0
)"""


def credit_utilization(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Outstanding balance against credit limit per customer, flagging those over limit."""
    ctx = Lending(spark, root)
    return risk.credit_utilization(ctx.customers, _balances(ctx, as_of))


CREDIT_UTILIZATION_SQL = with_(UTILIZATION) + "SELECT * FROM utilization"


def portfolio_snapshot(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open balance, overdue balance and customers over limit, in one row."""
    ctx = Lending(spark, root)
    balances = _balances(ctx, as_of)
    return risk.portfolio_snapshot(balances, risk.credit_utilization(ctx.customers, balances))


PORTFOLIO_SNAPSHOT_SQL = with_(UTILIZATION) + f"""
SELECT (SELECT count(*) FROM balances) AS customers_with_balance,
       (SELECT {money_sum('outstanding')} FROM balances) AS outstanding,
       (SELECT {money_sum('overdue')} FROM balances) AS overdue,
       CASE WHEN (SELECT sum(outstanding) FROM balances) <> 0
            THEN CAST((SELECT sum(overdue) FROM balances) AS DOUBLE)
                 / CAST((SELECT sum(outstanding) FROM balances) AS DOUBLE) END AS overdue_share,
       (SELECT count(*) FILTER (WHERE over_limit) FROM utilization) AS over_limit_customers"""


def installment_aging(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open installments past due at ``as_of`` in 30-day buckets."""
    return risk.installment_aging(Lending(spark, root).installments, as_of)


INSTALLMENT_AGING_SQL = with_(CLEAN_INSTALLMENTS) + f""",
aged AS (SELECT *, {whole_days(AS_OF_SQL, 'due_date')} AS d FROM clean_installments
         WHERE installment_status IN ('active', 'late') AND due_date < {AS_OF_SQL})
SELECT CASE WHEN d <= 30 THEN '0-30' WHEN d <= 60 THEN '31-60' WHEN d <= 90 THEN '61-90'
            WHEN d <= 180 THEN '91-180' ELSE '181+' END AS bucket,
       count(*) AS installments, {money_sum('monthly_payment_amount')} AS amount,
       count(*) FILTER (WHERE installment_status = 'late') AS late_marked
FROM aged GROUP BY 1"""


def cash_flow_forecast(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Expected incoming installment payments per month from ``as_of`` on."""
    return risk.cash_flow_forecast(Lending(spark, root).installments, as_of)


CASH_FLOW_FORECAST_SQL = with_(CLEAN_INSTALLMENTS) + f"""
SELECT CAST(year(due_date) AS INTEGER) AS year, CAST(month(due_date) AS INTEGER) AS month,
       count(*) AS installments, {money_sum('monthly_payment_amount')} AS expected
FROM clean_installments WHERE installment_status IN ('active', 'late') AND due_date >= {AS_OF_SQL}
GROUP BY 1, 2"""


def late_rate_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Share of settled installments that went late, per merchant."""
    ctx = Lending(spark, root)
    return risk.late_rate_by_merchant(ctx.installments, ctx.plans, ctx.raw("purchases"), ctx.merchants)


LATE_RATE_BY_MERCHANT_SQL = with_(OWNED) + """
SELECT merchant_id, count(*) AS settled, count(*) FILTER (WHERE installment_status = 'late') AS late,
       CAST(count(*) FILTER (WHERE installment_status = 'late') AS DOUBLE) / count(*) AS late_rate
FROM owned WHERE merchant_id IS NOT NULL AND installment_status IN ('completed', 'late')
  AND merchant_id IN (SELECT merchant_id FROM merchants) GROUP BY 1"""


def late_rate_by_duration(spark: SparkSession, root: str) -> DataFrame:
    """Share of settled installments that went late, per plan duration."""
    ctx = Lending(spark, root)
    return risk.late_rate_by_duration(ctx.installments, ctx.plans)


LATE_RATE_BY_DURATION_SQL = with_(CLEAN_INSTALLMENTS) + """
SELECT p.duration_months, count(*) AS settled, count(*) FILTER (WHERE installment_status = 'late') AS late,
       CAST(count(*) FILTER (WHERE installment_status = 'late') AS DOUBLE) / count(*) AS late_rate
FROM clean_installments i JOIN payment_plans p ON i.plan_id = p.plan_id
WHERE installment_status IN ('completed', 'late') GROUP BY 1"""


def installment_status_by_due_month(spark: SparkSession, root: str) -> DataFrame:
    """Installment counts and amounts per due month and status."""
    return risk.installment_status_by_due_month(Lending(spark, root).installments)


INSTALLMENT_STATUS_BY_DUE_MONTH_SQL = with_(CLEAN_INSTALLMENTS) + f"""
SELECT CAST(year(due_date) AS INTEGER) AS year, CAST(month(due_date) AS INTEGER) AS month, installment_status,
       count(*) AS installments, {money_sum('monthly_payment_amount')} AS amount
FROM clean_installments WHERE due_date IS NOT NULL GROUP BY 1, 2, 3"""


def merchant_risk_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: volume, interest, commission, late rate and open balance."""
    ctx = Lending(spark, root)
    return risk.merchant_risk_scorecard(ctx.merchants, ctx.fact, ctx.installments, ctx.plans, ctx.raw("purchases"))


MERCHANT_RISK_SCORECARD_SQL = with_(FACT, OWNED) + f""",
vol AS (SELECT merchant_id, count(*) AS orders, {money_sum('total_amount')} AS gmv,
               {interest()} AS interest_revenue FROM fact WHERE merchant_id IS NOT NULL GROUP BY 1),
book AS (SELECT merchant_id,
                count(*) FILTER (WHERE installment_status IN ('completed', 'late')) AS settled,
                count(*) FILTER (WHERE installment_status = 'late') AS late,
                {money_sum("CASE WHEN installment_status IN ('active', 'late') THEN monthly_payment_amount END")}
                  AS outstanding
         FROM owned WHERE merchant_id IS NOT NULL GROUP BY 1)
SELECT m.merchant_id, m.merchant_name, coalesce(v.orders, 0) AS orders, v.gmv, v.interest_revenue,
       CAST(round(v.gmv * m.commission_rate * 0.01, 2) AS DECIMAL(20,2)) AS commission,
       coalesce(b.settled, 0) AS settled, coalesce(b.late, 0) AS late,
       CASE WHEN coalesce(b.settled, 0) <> 0 THEN CAST(b.late AS DOUBLE) / b.settled END AS late_rate,
       CAST(coalesce(b.outstanding, 0) AS DECIMAL(20,2)) AS outstanding
FROM merchants m LEFT JOIN vol v ON m.merchant_id = v.merchant_id
LEFT JOIN book b ON m.merchant_id = b.merchant_id"""


def installment_vintage_delinquency(spark: SparkSession, root: str) -> DataFrame:
    """Late rate of settled installments by order month and months on book: the vintage curve."""
    ctx = Lending(spark, root)
    return risk.vintage_delinquency(ctx.installments, ctx.plans, ctx.raw("purchases"))


INSTALLMENT_VINTAGE_DELINQUENCY_SQL = with_(CLEAN_INSTALLMENTS) + """,
rows AS (
  SELECT i.installment_status,
         CAST(year(o.order_date) * 100 + month(o.order_date) AS INTEGER) AS vintage,
         CAST((year(i.due_date) * 12 + month(i.due_date)) - (year(o.order_date) * 12 + month(o.order_date))
              AS INTEGER) AS months_on_book
  FROM clean_installments i
  JOIN payment_plans p ON i.plan_id = p.plan_id AND p.order_id IS NOT NULL
  JOIN purchases o ON p.order_id = o.order_id
  WHERE i.installment_status IN ('completed', 'late') AND i.due_date IS NOT NULL AND o.order_date IS NOT NULL)
SELECT vintage, months_on_book, count(*) AS settled, count(*) FILTER (WHERE installment_status = 'late') AS late,
       CAST(count(*) FILTER (WHERE installment_status = 'late') AS DOUBLE) / count(*) AS late_rate
FROM rows GROUP BY 1, 2"""
