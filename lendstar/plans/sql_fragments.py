"""Shared pieces of the plain-SQL statements of the reports.

Each report module carries, next to its Spark job, one SQL statement that
states the same result in standard SQL (DuckDB dialect, over views named
after the operational tables).  The tests run both and compare.  Money stays
exact here too: means are taken in integer cents and rounded half up; interest
is summed in unscaled units and divided by 100 once.
"""

from __future__ import annotations

from lendstar.functions.text import WHITESPACE

DEFAULT_AS_OF = "2026-07-01 00:00:00"


def strip(expr: str) -> str:
    """SQL: the value without outer white space."""
    return f"trim({expr}, '{WHITESPACE}')"


def normalize_label(expr: str) -> str:
    """SQL: the normalised city label."""
    s = strip(expr)
    return (f"CASE WHEN {s} IS NULL OR lower({s}) = 'none' THEN 'Unknown' "
            f"ELSE upper(substr({s}, 1, 1)) || lower(substr({s}, 2)) END")


def exact_mean(expr: str, dtype: str = "DECIMAL(10,2)") -> str:
    """Mean of the non-NULL values rounded half up to cents, in integer arithmetic."""
    cents = f"CAST(sum({expr}) * 100 AS HUGEINT)"
    n = f"count({expr})"
    return (f"CAST(CAST(CASE WHEN {n} = 0 THEN NULL WHEN {cents} >= 0 "
            f"THEN (2 * {cents} + {n}) // (2 * {n}) "
            f"ELSE -((2 * (-{cents}) + {n}) // (2 * {n})) END AS DECIMAL(38,0)) * 0.01 AS {dtype})")


def divide_half_up(money: str, divisor: str, dtype: str = "DECIMAL(10,2)") -> str:
    """money / divisor rounded half up to cents, in integer arithmetic (non-negative money)."""
    cents = f"CAST({money} * 100 AS HUGEINT)"
    return f"CAST(CAST((2 * {cents} + {divisor}) // (2 * {divisor}) AS DECIMAL(38,0)) * 0.01 AS {dtype})"


def interest(amount: str = "total_amount", rate: str = "interest_rate") -> str:
    """Flat interest of a group: sum(amount * rate) / 100, rounded half up once."""
    return f"CAST(round(CAST(sum({amount} * {rate}) AS DECIMAL(30,4)) * 0.01, 2) AS DECIMAL(20,2))"


def money_sum(expr: str) -> str:
    """SQL: exact sum as DECIMAL(20,2)."""
    return f"CAST(sum({expr}) AS DECIMAL(20,2))"


def whole_days(later: str, earlier: str) -> str:
    """SQL: whole days from ``earlier`` to ``later``, rounded down."""
    return f"CAST(floor(date_diff('microsecond', {earlier}, {later}) / 86400000000.0) AS INTEGER)"


def ts(value: str) -> str:
    """SQL: a timestamp literal."""
    return f"TIMESTAMP '{value}'"


def clean_customers_cte(customers: str = "customers", name: str = "clean_customers") -> str:
    return f"""
{name} AS (
  SELECT customer_id,
         {strip('full_name')} AS full_name,
         {normalize_label('city')} AS city,
         replace(phone_number, 'ERR', '00') AS phone_number,
         abs(credit_limit) AS credit_limit,
         signup_date
  FROM {customers}
)"""


CLEAN_CUSTOMERS = clean_customers_cte()

def clean_orders_cte(purchases: str = "purchases", customers: str = "customers",
                     name: str = "clean_orders") -> str:
    return f"""
{name}_mean AS (SELECT {exact_mean('total_amount')} AS m FROM {purchases}),
{name} AS (
  SELECT p.order_id, p.customer_id, p.merchant_id,
         CAST(coalesce(p.total_amount, (SELECT m FROM {name}_mean)) AS DECIMAL(10,2)) AS total_amount,
         CASE WHEN p.order_date < c.signup_date THEN c.signup_date + INTERVAL 1 HOUR
              ELSE p.order_date END AS order_date,
         p.loaded_at
  FROM {purchases} p JOIN {customers} c ON p.customer_id = c.customer_id
)"""


CLEAN_ORDERS = clean_orders_cte()

def clean_installments_cte(installments: str = "installments", name: str = "clean_installments") -> str:
    return f"""
{name}_mean AS (
  SELECT {exact_mean('monthly_payment_amount')} AS m FROM {installments}
  WHERE monthly_payment_amount < 50000.00
),
{name} AS (
  SELECT installment_id, plan_id, due_date,
         CAST(CASE WHEN monthly_payment_amount > 50000.00 THEN (SELECT m FROM {name}_mean)
                   ELSE monthly_payment_amount END AS DECIMAL(10,2)) AS monthly_payment_amount,
         CASE WHEN installment_status IN ('completed', 'active', 'late') THEN installment_status
              ELSE 'active' END AS installment_status
  FROM {installments}
)"""


CLEAN_INSTALLMENTS = clean_installments_cte()

def clean_repayments_cte(repayments: str = "repayments_log", installments: str = "installments",
                         name: str = "clean_repayments") -> str:
    return f"""
{name} AS (
  SELECT r.repayment_id, r.installment_id, r.amount_paid,
         CASE WHEN r.payment_date < i.due_date - INTERVAL 360 DAY THEN i.due_date - INTERVAL 1 DAY
              ELSE r.payment_date END AS payment_date,
         r.payment_method, i.due_date
  FROM {repayments} r JOIN {installments} i ON r.installment_id = i.installment_id
)"""


CLEAN_REPAYMENTS = clean_repayments_cte()

def fact_cte(orders: str = "clean_orders", plans: str = "payment_plans", name: str = "fact") -> str:
    return f"""
{name}_first_plan AS (
  SELECT order_id, duration_months, interest_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY plan_id) AS rn
    FROM {plans} WHERE order_id IS NOT NULL) WHERE rn = 1
),
{name} AS (
  SELECT o.order_id, o.customer_id, o.merchant_id, CAST(o.order_date AS DATE) AS order_date_key,
         o.total_amount, o.order_date AS order_time, f.duration_months, f.interest_rate
  FROM {orders} o JOIN {name}_first_plan f ON o.order_id = f.order_id
)"""


FACT = CLEAN_ORDERS + "," + fact_cte()

CALENDAR = """
calendar AS (
  SELECT CAST(d AS DATE) AS date_key, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
         dayofweek(d) + 1 AS day_of_week, dayofweek(d) IN (5, 6) AS is_weekend
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS t(d)
)"""

STAR = CLEAN_CUSTOMERS + "," + FACT + "," + CALENDAR + """,
star AS (
  SELECT f.*, c.full_name, c.city, c.credit_limit, m.merchant_name, m.category, m.commission_rate,
         d.year, d.quarter, d.month, d.day_of_week, d.is_weekend
  FROM fact f
  LEFT JOIN clean_customers c ON f.customer_id = c.customer_id
  LEFT JOIN merchants m ON f.merchant_id = m.merchant_id
  LEFT JOIN calendar d ON f.order_date_key = d.date_key
)"""


def with_(*ctes: str) -> str:
    """SQL: a WITH clause of the given common table expressions."""
    return "WITH " + ",".join(ctes) + "\n"


def admitted_ctes(prefix: str = "ok_", source: str = "", tag: str = "") -> str:
    """SQL: per table, ``checked<tag>_<t>`` (rows with their rejection reasons) and ``<prefix><t>`` (accepted).

    Built from the same keys, text limits and references as the Spark job;
    tables are read from ``<source><t>``.
    """
    from lendstar.sources import schemas
    ctes = []
    for name in schemas.LOAD_ORDER:
        key = schemas.KEYS[name]
        dup, checked = f"dup{tag}_{name}", f"checked{tag}_{name}"
        reasons = [f"CASE WHEN t.{key} IS NULL THEN 'null key' END",
                   f"CASE WHEN t.{key} IN (SELECT {key} FROM {dup}) THEN 'duplicate key' END"]
        reasons += [f"CASE WHEN length(t.{col}) > {limit} THEN 'too long: {col}' END"
                    for col, limit in schemas.TEXT_LIMITS.get(name, {}).items()]
        for child, col, parent in schemas.REFERENCES:
            if child == name:
                reasons.append(f"CASE WHEN t.{col} IS NOT NULL AND t.{col} NOT IN "
                               f"(SELECT {schemas.KEYS[parent]} FROM {prefix}{parent}) THEN 'missing parent: {col}' END")
        ctes.append(f"{dup} AS (SELECT {key} FROM {source}{name} WHERE {key} IS NOT NULL GROUP BY 1 "
                    f"HAVING count(*) > 1)")
        ctes.append(f"{checked} AS (SELECT t.*, list_filter([{', '.join(reasons)}], lambda x: x IS NOT NULL) "
                    f"AS reasons FROM {source}{name} t)")
        ctes.append(f"{prefix}{name} AS (SELECT * EXCLUDE (reasons) FROM {checked} WHERE len(reasons) = 0)")
    return ",\n".join(ctes)


def snapshot_fact_ctes(at: str, tag: str) -> str:
    """SQL: the rebuilt fact ``fact<tag>`` of the rows visible at ``at`` (loaded_at <= at), admitted and cleaned."""
    from lendstar.sources import schemas
    visible = ",\n".join(
        f"v{tag}_{name} AS (SELECT * FROM {name}"
        + (f" WHERE loaded_at <= TIMESTAMP '{at}'" if "loaded_at" in schemas.OPERATIONAL[name].fieldNames() else "")
        + ")" for name in schemas.LOAD_ORDER)
    return ",".join([
        visible,
        admitted_ctes(f"ok{tag}_", f"v{tag}_", tag),
        clean_orders_cte(f"ok{tag}_purchases", f"ok{tag}_customers", f"cl{tag}_purchases"),
        fact_cte(f"cl{tag}_purchases", f"ok{tag}_payment_plans", f"fact{tag}"),
    ])


def quarantine_sql() -> str:
    """SQL: one row per rejected row and reason."""
    from lendstar.sources import schemas
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST({schemas.KEYS[name]} AS BIGINT) AS row_key, unnest(reasons) AS reason "
        f"FROM checked_{name} WHERE len(reasons) > 0" for name in schemas.LOAD_ORDER)


# Admitted, then cleaned: what the cleaning reload writes and the rebuild reads.
ADMITTED_CLEAN = (admitted_ctes() + "," + clean_customers_cte("ok_customers", "cl_customers") + ","
                  + clean_orders_cte("ok_purchases", "ok_customers", "cl_purchases") + ","
                  + clean_installments_cte("ok_installments", "cl_installments") + ","
                  + clean_repayments_cte("ok_repayments_log", "cl_installments", "cl_repayments") + ","
                  + fact_cte("cl_purchases", "ok_payment_plans", "dw_fact"))
