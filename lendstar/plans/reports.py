"""Dashboard reports over the warehouse star, as jobs of ``(spark, root)``.

``root`` is the folder holding the operational tables.  Each job cleans the
tables it needs, derives the fact (one row per financed order, with its
lowest plan's terms) and aggregates.  Next to each job is a plain-SQL
statement of the same result, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendstar.operators import reports as R
from lendstar.plans.context import RFM_AS_OF, Lending
from lendstar.plans.sql_fragments import (CALENDAR, CLEAN_CUSTOMERS, FACT, STAR, interest, money_sum,
                                          exact_mean, whole_days, with_)


def gmv(spark: SparkSession, root: str) -> DataFrame:
    """Gross merchandise value over all financed orders."""
    return R.gmv(Lending(spark, root).fact)


GMV_SQL = with_(FACT) + f"SELECT {money_sum('total_amount')} AS gmv FROM fact"


def total_orders(spark: SparkSession, root: str) -> DataFrame:
    """Number of financed orders (fact rows)."""
    return R.total_orders(Lending(spark, root).fact)


TOTAL_ORDERS_SQL = with_(FACT) + "SELECT count(*) AS orders FROM fact"


def interest_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Total flat interest: amount times plan rate, summed exactly, rounded once."""
    return R.interest_revenue(Lending(spark, root).fact)


INTEREST_REVENUE_SQL = with_(FACT) + f"SELECT {interest()} AS interest_revenue FROM fact"


def executive_overview(spark: SparkSession, root: str) -> DataFrame:
    """GMV, order count and interest revenue in one row."""
    return R.executive_overview(Lending(spark, root).fact)


EXECUTIVE_OVERVIEW_SQL = with_(FACT) + (
    f"SELECT {money_sum('total_amount')} AS gmv, count(*) AS orders, {interest()} AS interest_revenue FROM fact")


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """GMV, orders and interest revenue per calendar month of order time."""
    return R.monthly_trend(Lending(spark, root).fact)


MONTHLY_TREND_SQL = with_(FACT) + f"""
SELECT CAST(year(order_time) AS INTEGER) AS year, CAST(month(order_time) AS INTEGER) AS month,
       {money_sum('total_amount')} AS gmv, count(*) AS orders, {interest()} AS interest_revenue
FROM fact WHERE order_time IS NOT NULL GROUP BY 1, 2"""


def merchant_volumes(spark: SparkSession, root: str) -> DataFrame:
    """GMV and order count per merchant id, with its name."""
    ctx = Lending(spark, root)
    return R.merchant_volumes(ctx.fact, ctx.merchants)


MERCHANT_VOLUMES_SQL = with_(FACT) + f"""
SELECT f.merchant_id, m.merchant_name, f.gmv, f.orders FROM (
  SELECT merchant_id, {money_sum('total_amount')} AS gmv, count(*) AS orders FROM fact GROUP BY 1) f
LEFT JOIN merchants m ON f.merchant_id = m.merchant_id"""


def orders_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Order count per hour of day."""
    return R.orders_by_hour(Lending(spark, root).fact)


ORDERS_BY_HOUR_SQL = with_(FACT) + """
SELECT CAST(hour(order_time) AS INTEGER) AS hour, count(*) AS orders
FROM fact WHERE order_time IS NOT NULL GROUP BY 1"""


def peak_order_hour(spark: SparkSession, root: str) -> DataFrame:
    """The busiest hour of day; the earliest wins a tie."""
    return R.peak_order_hour(Lending(spark, root).fact)


PEAK_ORDER_HOUR_SQL = ORDERS_BY_HOUR_SQL + " ORDER BY orders DESC, hour LIMIT 1"


def interest_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Interest drilled down vertical -> merchant -> loan duration with subtotals."""
    return R.interest_decomposition(Lending(spark, root).star(merchants=True))


INTEREST_DECOMPOSITION_SQL = with_(STAR) + f"""
SELECT CAST(3 - (grouping(category) + grouping(merchant_name) + grouping(duration_months)) AS INTEGER) AS level,
       category, merchant_name, duration_months, count(*) AS orders, {interest()} AS interest_revenue
FROM star GROUP BY ROLLUP (category, merchant_name, duration_months)"""


def avg_credit_limit_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Average credit limit of customers per (cleaned) city."""
    return R.avg_credit_limit(Lending(spark, root).customers, "city")


AVG_CREDIT_LIMIT_BY_CITY_SQL = with_(CLEAN_CUSTOMERS) + f"""
SELECT city, count(*) AS customers, {exact_mean('credit_limit')} AS avg_credit_limit
FROM clean_customers GROUP BY city"""


def merchant_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Interest-revenue rank of each merchant per year and its move from the year before."""
    return R.merchant_rank_by_year(Lending(spark, root).fact)


MERCHANT_RANK_BY_YEAR_SQL = with_(FACT) + f""",
per AS (
  SELECT CAST(year(order_time) AS INTEGER) AS year, merchant_id, {interest()} AS revenue
  FROM fact WHERE merchant_id IS NOT NULL AND order_time IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank FROM per)
SELECT a.year, a.merchant_id, a.revenue, a.rank, b.rank AS prev_rank,
       CAST(b.rank - a.rank AS INTEGER) AS rank_change
FROM ranked a LEFT JOIN ranked b ON a.merchant_id = b.merchant_id AND b.year = a.year - 1"""


def merchant_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Merchant GMV per year and growth over the previous calendar year."""
    return R.merchant_yoy_growth(Lending(spark, root).fact)


MERCHANT_YOY_GROWTH_SQL = with_(FACT) + f""",
per AS (
  SELECT merchant_id, CAST(year(order_time) AS INTEGER) AS year, {money_sum('total_amount')} AS gmv
  FROM fact WHERE merchant_id IS NOT NULL AND order_time IS NOT NULL GROUP BY 1, 2)
SELECT a.merchant_id, a.year, a.gmv, b.gmv AS prev_gmv,
       CASE WHEN b.gmv <> 0 THEN CAST(a.gmv - b.gmv AS DOUBLE) / CAST(b.gmv AS DOUBLE) END AS growth
FROM per a LEFT JOIN per b ON a.merchant_id = b.merchant_id AND b.year = a.year - 1"""


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the highest spend."""
    ctx = Lending(spark, root)
    return R.top_customers(ctx.fact, ctx.customers, 10)


TOP_CUSTOMERS_SQL = with_(CLEAN_CUSTOMERS, FACT) + f""",
per AS (
  SELECT customer_id, {money_sum('total_amount')} AS gmv, count(*) AS orders
  FROM fact WHERE customer_id IS NOT NULL GROUP BY 1),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY gmv DESC NULLS LAST, customer_id) AS INTEGER) AS position FROM per)
SELECT t.position, t.customer_id, c.full_name, t.gmv, t.orders
FROM top t LEFT JOIN clean_customers c ON t.customer_id = c.customer_id WHERE t.position <= 10"""


def top_merchants_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The three merchants with the highest GMV in each category."""
    return R.top_merchants_per_category(Lending(spark, root).star(merchants=True), 3)


TOP_MERCHANTS_PER_CATEGORY_SQL = with_(STAR) + f""",
per AS (
  SELECT category, merchant_id, {money_sum('total_amount')} AS gmv, count(*) AS orders
  FROM star WHERE merchant_id IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY gmv DESC NULLS LAST, merchant_id)
         AS INTEGER) AS position FROM per)
SELECT category, position, merchant_id, gmv, orders FROM ranked WHERE position <= 3"""


def city_order_volume(spark: SparkSession, root: str) -> DataFrame:
    """Financed orders, buyers and GMV per cleaned customer city."""
    return R.city_order_volume(Lending(spark, root).star(customers=True))


CITY_ORDER_VOLUME_SQL = with_(STAR) + f"""
SELECT city, count(*) AS orders, count(DISTINCT customer_id) AS buyers, {money_sum('total_amount')} AS gmv
FROM star GROUP BY city"""


def plan_mix_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Orders and GMV by vertical, loan duration and rate, with each term's share."""
    return R.plan_mix_by_category(Lending(spark, root).star(merchants=True))


PLAN_MIX_BY_CATEGORY_SQL = with_(STAR) + f""",
per AS (
  SELECT category, duration_months, interest_rate, count(*) AS orders, {money_sum('total_amount')} AS gmv
  FROM star GROUP BY 1, 2, 3)
SELECT *, CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY category) AS order_share FROM per"""


def quarterly_interest_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Interest revenue per quarter and vertical."""
    return R.quarterly_interest_by_category(Lending(spark, root).star(merchants=True))


QUARTERLY_INTEREST_BY_CATEGORY_SQL = with_(STAR) + f"""
SELECT CAST(year(order_time) AS INTEGER) AS year, CAST(quarter(order_time) AS INTEGER) AS quarter, category,
       count(*) AS orders, {interest()} AS interest_revenue
FROM star WHERE order_time IS NOT NULL GROUP BY 1, 2, 3"""


def merchant_commission_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Commission earned per merchant and month: GMV times the merchant's rate."""
    ctx = Lending(spark, root)
    return R.merchant_commission_revenue(ctx.fact, ctx.merchants)


MERCHANT_COMMISSION_REVENUE_SQL = with_(FACT) + f""",
per AS (
  SELECT merchant_id, CAST(year(order_time) AS INTEGER) AS year, CAST(month(order_time) AS INTEGER) AS month,
         count(*) AS orders, {money_sum('total_amount')} AS gmv
  FROM fact WHERE merchant_id IS NOT NULL AND order_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.*, CAST(round(p.gmv * m.commission_rate * 0.01, 2) AS DECIMAL(20,2)) AS commission
FROM per p LEFT JOIN merchants m ON p.merchant_id = m.merchant_id"""


def weekend_vs_weekday_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order volume and value on weekend days (Friday, Saturday) versus working days."""
    return R.weekend_vs_weekday(Lending(spark, root).star(dates=True))


WEEKEND_VS_WEEKDAY_ORDERS_SQL = with_(FACT, CALENDAR) + f"""
SELECT d.is_weekend, count(*) AS orders, count(DISTINCT f.order_date_key) AS days,
       {money_sum('f.total_amount')} AS gmv, {exact_mean('f.total_amount', 'DECIMAL(20,2)')} AS avg_order_value
FROM fact f JOIN calendar d ON f.order_date_key = d.date_key GROUP BY 1"""


def rolling_7day_gmv(spark: SparkSession, root: str) -> DataFrame:
    """Daily GMV and orders with trailing seven-day totals."""
    return R.rolling_gmv(Lending(spark, root).fact, 7)


ROLLING_7DAY_GMV_SQL = with_(FACT) + f""",
daily AS (
  SELECT order_date_key AS day, count(*) AS orders, {money_sum('total_amount')} AS gmv
  FROM fact WHERE order_date_key IS NOT NULL GROUP BY 1)
SELECT a.day, a.orders, a.gmv, sum(b.orders) AS orders_7d, CAST(sum(b.gmv) AS DECIMAL(20,2)) AS gmv_7d
FROM daily a JOIN daily b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.day, a.orders, a.gmv"""


def signup_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, orders and GMV by signup-month cohort and months since signup."""
    ctx = Lending(spark, root)
    return R.signup_cohort_activity(ctx.fact, ctx.customers)


SIGNUP_COHORT_ACTIVITY_SQL = with_(CLEAN_CUSTOMERS, FACT) + f"""
SELECT CAST(year(c.signup_date) * 100 + month(c.signup_date) AS INTEGER) AS cohort,
       CAST((year(f.order_time) * 12 + month(f.order_time)) - (year(c.signup_date) * 12 + month(c.signup_date))
            AS INTEGER) AS months_since,
       count(DISTINCT f.customer_id) AS buyers, count(*) AS orders, {money_sum('f.total_amount')} AS gmv
FROM fact f JOIN clean_customers c ON f.customer_id = c.customer_id
WHERE c.signup_date IS NOT NULL AND f.order_time IS NOT NULL GROUP BY 1, 2"""


def first_order_lag(spark: SparkSession, root: str) -> DataFrame:
    """Whole days from signup to each customer's first financed order."""
    ctx = Lending(spark, root)
    return R.first_order_lag(ctx.fact, ctx.customers)


FIRST_ORDER_LAG_SQL = with_(CLEAN_CUSTOMERS, FACT) + f""",
firsts AS (SELECT customer_id, min(order_time) AS first_order FROM fact
           WHERE order_time IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1)
SELECT f.customer_id, c.signup_date, f.first_order, {whole_days('f.first_order', 'c.signup_date')} AS lag_days
FROM firsts f JOIN clean_customers c ON f.customer_id = c.customer_id WHERE c.signup_date IS NOT NULL"""


def repeat_customers_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Buyers per merchant and how many of them came back for a second financed order."""
    return R.repeat_customers_by_merchant(Lending(spark, root).fact)


REPEAT_CUSTOMERS_BY_MERCHANT_SQL = with_(FACT) + """,
pairs AS (SELECT merchant_id, customer_id, count(*) AS n FROM fact
          WHERE merchant_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2)
SELECT merchant_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM pairs GROUP BY 1"""


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: financed orders, spend, interest, first and last order, average order."""
    return R.customer_lifetime_value(Lending(spark, root).fact)


CUSTOMER_LIFETIME_VALUE_SQL = with_(FACT) + f"""
SELECT customer_id, count(*) AS orders, {money_sum('total_amount')} AS gmv, {interest()} AS interest,
       min(order_time) AS first_order, max(order_time) AS last_order,
       {exact_mean('total_amount', 'DECIMAL(20,2)')} AS avg_order_value
FROM fact WHERE customer_id IS NOT NULL GROUP BY 1"""


def customer_rfm_segments(spark: SparkSession, root: str, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) of every buying customer."""
    return R.customer_rfm_segments(Lending(spark, root).fact, as_of)


CUSTOMER_RFM_SEGMENTS_SQL = with_(FACT) + f""",
per AS (
  SELECT customer_id, {whole_days(f"TIMESTAMP '{RFM_AS_OF}'", 'max(order_time)')} AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS monetary
  FROM fact WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(order_time) > 0),
n AS (SELECT count(*) AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / (SELECT n FROM n))
       AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / (SELECT n FROM n))
       AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / (SELECT n FROM n))
       AS INTEGER) AS m_score
FROM per"""


def decomposition_high_value_split(spark: SparkSession, root: str) -> DataFrame:
    """Which dimension's single best value carries the most interest: the next drill-down."""
    return R.decomposition_high_value_split(Lending(spark, root).star(customers=True, merchants=True))


DECOMPOSITION_HIGH_VALUE_SPLIT_SQL = with_(STAR) + f""",
g AS (
  SELECT 'category' AS dimension, 0 AS ord, category AS v, {interest()} AS r FROM star GROUP BY category
  UNION ALL SELECT 'merchant_name', 1, merchant_name, {interest()} FROM star GROUP BY merchant_name
  UNION ALL SELECT 'duration_months', 2, CAST(duration_months AS VARCHAR), {interest()} FROM star
            GROUP BY duration_months
  UNION ALL SELECT 'city', 3, city, {interest()} FROM star GROUP BY city),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY r DESC NULLS LAST, v ASC NULLS LAST)
                 AS rn FROM g) WHERE rn = 1),
total AS (SELECT {interest()} AS t FROM star)
SELECT dimension, v AS top_value, r AS top_revenue,
       CASE WHEN (SELECT t FROM total) <> 0 THEN CAST(r AS DOUBLE) / CAST((SELECT t FROM total) AS DOUBLE) END
         AS share,
       row_number() OVER (ORDER BY r DESC NULLS LAST, ord) = 1 AS chosen
FROM best"""
